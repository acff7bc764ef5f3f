"""Ready-made corpus jobs.

Each takes (spark, folder), where ``folder`` holds the Parquet tables, and
returns one row for every document or page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widekey.llm import decontamination, language, language_model, line_dedup, mixing, set_join, toxicity, warc
from widekey.llm import repeated_text as repeated_passages
from widekey.llm.rows import id_remainder, table
from widekey.llm.sharding import assign_shards, jump_shard
from widekey.session import new_work_folder


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it reads back from web archives written for this run."""
    store = new_work_folder(spark, "archives")
    manifest = warc.write_archives(table(spark, folder, "pages"), store)
    return warc.read_archives(manifest, store).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is covered by benchmark items, and which."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(documents, table(spark, folder, "benchmark"))
    words = F.transform("leaks", lambda x: x["end_word"] - x["first_word"])
    return found.select(
        "doc_id",
        "n_words",
        F.aggregate(words, F.lit(0).cast("bigint"), lambda total, n: total + n).alias("n_hit"),
        F.size("leaked_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("leaked_items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("leaks") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the ids."""
    held_out = id_remainder("doc_id", 4) == 2
    documents = table(spark, folder, "documents")
    model = language.fit(documents.where(~held_out))
    found = language.identify(documents.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def document_severities(spark: SparkSession, folder: str) -> DataFrame:
    """The expected toxic severity of every document, and whether it is rejected."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = toxicity.score_severity(documents, toxicity.fit(documents, table(spark, folder, "labels")))
    return found.select("doc_id", "severity", (F.col("severity") >= toxicity.REJECT).alias("toxic"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    documents = table(spark, folder, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    weighted = mixing.with_quality(documents, table(spark, folder, "labels"))
    return mixing.mix_sources(weighted).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source"
    )


def sharded_documents(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """The shard of every document and its place there, and its shard if there were one more."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    documents = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(documents, "doc_id", shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without line runs that an earlier one has."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(documents).select("doc_id", "n_lines", "n_removed", "text")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that each belongs to (four-word shingles, 85 %)."""
    found = set_join.similar_groups(table(spark, folder, "documents").select("doc_id", "text"), n=4, percent=85)
    return found.select(
        "doc_id", "n_shingles", F.coalesce("component.doc_id", "doc_id").alias("component_id")
    )


def language_model_scores(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's log10 probability, learned from four fifths of the ids."""
    training = id_remainder("doc_id", 5) != 1
    found = language_model.score_texts(
        table(spark, folder, "documents"), training, tokenizer or language_model.default_tokenizer()
    )
    return found.withColumn("held_out", ~F.col("training")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left without passages that came earlier."""
    found = repeated_passages.remove_repeated_text(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("bigint").alias("n_spans"), "kept_sha256"
    )
