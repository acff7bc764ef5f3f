"""From raw documents to a training mix.

Five stages, each working on all that the one before kept: toxic documents go, line
runs that came earlier go, one document of each group of similar ones stays, documents
with benchmark passages go, and the rest is mixed by source.

Each stage returns the columns it was given.  Columns beside doc_id, text, source and
n_chars travel along unread, whatever they are called.  Every stage accepts null and
repeated ids, null and empty texts and an empty table; its docstring says what
becomes of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from widekey.llm import decontamination, line_dedup, mixing, set_join, toxicity
from widekey.llm.rows import table
from widekey.session import new_work_folder

#: Columns that stages read; all others are packed away.
READ = ("doc_id", "text", "source")


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns that no stage reads in one, so that no name can clash."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in READ]
    return docs.select(*READ, F.struct(F.lit(0), *rest).alias("rest"))


def _unpacked(found: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, some of them ``changed``."""

    def column(name: str) -> Column:
        if name in changed and name in docs.columns:
            return changed[name].cast(docs.schema[name].dataType)
        return F.col(name) if name in READ else F.col(f"rest.`{name}`")

    return found.select(*[column(c).alias(c) for c in docs.columns])


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose expected severity stays below the limit.

    Null and empty texts stay, and repeated rows share one fate.
    """
    model = toxicity.fit(docs, table(spark, sf_dir, "labels"))
    found = toxicity.score_severity(_packed(docs), model)
    return _unpacked(found.where(F.col("severity") < toxicity.REJECT), docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without line runs that an earlier one has.

    A document all of whose lines came earlier goes; one that had none stays, as do
    null texts.  Repeated rows are one document and all stay.
    """
    found = line_dedup.remove_repeated_lines(_packed(docs))
    found = found.where((F.col("n_lines") == 0) | (F.col("n_removed") < F.col("n_lines")))
    return _unpacked(found, docs, n_chars=F.char_length("text"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by 80 % of their five-word shingles.

    Null texts and texts without words stay.  Of repeated rows one stays.
    """
    return _unpacked(set_join.drop_similar(_packed(docs)), docs)


def reject_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no window of words with a benchmark item.

    Null and empty texts stay, and repeated rows share one fate.
    """
    found = decontamination.find_leaks(_packed(docs), table(spark, sf_dir, "benchmark"))
    return _unpacked(found.where(F.size("leaks") == 0), docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, with the number of the ``copy``.

    A null source is a source of its own.  Null texts, and texts without words, are taken
    once for each whole epoch of their source.  Repeated rows are taken equally often.  A
    column ``copy`` of the documents gives way.
    """
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != "copy"])
    hashed = _packed(docs).withColumn("hash", F.xxhash64("text"))
    sizes = hashed.select("doc_id", "hash", "source", mixing.word_count(F.col("text")).alias("size"))
    mixed = mixing.mix_sources(mixing.with_quality(sizes, table(spark, sf_dir, "labels")))
    taken = mixed.groupBy(F.col("doc_id").alias("id"), F.col("hash").alias("own")).agg(F.max("copies").alias("copies"))
    found = hashed.join(taken.where("copies > 0"), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("own")))
    found = found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return _unpacked(found, docs.withColumn("copy", F.lit(1)), copy=F.col("copy"))


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", cut_repeated_lines),
    ("n-gram jaccard join", keep_one_of_similar),
    ("benchmark decontamination", reject_leaked),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage."""
    docs = table(spark, sf_dir, "documents")
    folder = new_work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
