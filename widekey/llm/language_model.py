"""Scoring texts with a language model trained on the corpus.

``score`` is the log10 probability that a causal self-attention model over subword
ids gives a text (see ``attention``).  ``base_score`` is that of single words, by
how often the training texts have them.

The word counts cover all training texts and grow with them, so they stay in Spark.
Only words with at least one in ``FREQUENT`` of all tokens, of which there can be no
more than ``FREQUENT``, go to every task.  They make up most of a text and are scored
where it is read; the other words are joined with their counts.

The attention model learns from every training text.  Tasks learn from their own texts
side by side, and after each round only sums of fixed size are combined.

White space separates words and does not count otherwise; ASCII capitals are
lowered; every text ends with an end mark.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from copy import deepcopy
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widekey.llm.arrays import pieces, utf8, word_hashes
from widekey.llm.attention import AttentionModel
from widekey.plans.lineage import cut_lineage

FREQUENT = 1_000_000

#: Rounds in which the attention model is fitted.  Each takes GROWTH times as many texts
#: as the one before, and at least LEAST subwords if there are so many.
ROUNDS, GROWTH, LEAST = 10, 1.6, 1_500_000

#: Subwords that a task learns from, at least, if a round has so many.
PORTION = 1_000_000

#: The end mark's place among the word hashes.
END = 0


@cache
def _tokenizer(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def subwords(texts: list[str | None], tokenizer: str) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids of all texts end to end, each closed by the end id, and their offsets.

    Each distinct word of the batch is tokenised once.
    """
    model = _tokenizer(tokenizer)
    place: dict[bytes, int] = {}
    words, sizes = [], []
    for text in texts:
        # Bytes are split at ASCII white space only, and lowered like ASCII.
        own = (text or "").encode().lower().split()
        words += [place.setdefault(word, len(place)) for word in own]
        sizes.append(len(own))
    pieces_of = model.encode([word.decode() for word in place], num_threads=1)
    pieces_of.append([model.eos_id()])
    sizes = np.array(sizes)
    # An end mark after the words of each text.
    words = np.insert(np.array(words, np.int64), np.cumsum(sizes), len(place))
    length = np.fromiter(map(len, pieces_of), np.int64, len(pieces_of))
    begin = np.cumsum(length) - length
    flat = np.fromiter(chain.from_iterable(pieces_of), np.int64, length.sum())
    own = length[words]
    ends = np.cumsum(own)
    ids = flat[np.arange(own.sum()) - np.repeat(ends - own - begin[words], own)]
    return ids, np.append(0, ends[np.cumsum(sizes + 1) - 1])


def _count_words(documents: DataFrame) -> DataFrame:
    """``word`` (a hash) and ``count`` over all texts, end marks included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, limit=16 << 20):
            hashes, _ = word_hashes(*utf8(batch.column("text")))
            words, counts = np.unique(hashes, return_counts=True)
            words, counts = np.append(words.view(np.int64), END), np.append(counts, len(batch))
            yield pa.RecordBatch.from_arrays([words, counts.astype(np.int64)], ["word", "count"])

    counts = documents.select("text").mapInArrow(count, "word bigint, count bigint")
    return counts.groupBy("word").agg(F.sum("count").alias("count"))


def _packed(ids: np.ndarray, offsets: np.ndarray, kind: np.dtype) -> pa.Array:
    """The subword ids of each text as bytes, in numbers of type ``kind``."""
    ends = pa.py_buffer((offsets * kind.itemsize).astype(np.int32).tobytes())
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, ends, pa.py_buffer(ids.astype(kind).tobytes())])


def _unpacked(texts: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids end to end and their offsets, from ``_packed`` texts."""
    data, offsets = utf8(texts)
    return data.view(kind), offsets // kind.itemsize


def _turn() -> Column:
    """Spreads texts evenly from 0 to 1."""
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) / F.lit(float(1 << 40))


def _subword_table(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``ids`` of the subwords of each text, and its ``turn``."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = np.min_scalar_type(_tokenizer(tokenizer).vocab_size())
        for batch in pieces(batches, limit=2 << 20):
            texts = _packed(*subwords(batch.column("text").to_pylist(), tokenizer), kind)
            yield pa.RecordBatch.from_arrays([batch.column("turn"), texts], ["turn", "ids"])

    return documents.select(_turn().alias("turn"), "text").mapInArrow(split, "turn double, ids binary")


def _total(rows: DataFrame) -> np.ndarray | float:
    """The sum of the arrays in the only column, combined in steps; 0 without rows."""
    return rows.rdd.map(lambda row: np.frombuffer(row[0])).treeAggregate(0.0, np.add, np.add)


def fit_attention(documents: DataFrame, tokenizer: str) -> AttentionModel:
    """Fit the model on all texts, each of which is used in at least one round."""
    return _fit(cut_lineage(_subword_table(documents, tokenizer)), tokenizer)


def _fit(table: DataFrame, tokenizer: str) -> AttentionModel:
    """Fit the model on a stored table with the ``ids`` and the ``turn`` of each text."""
    context = table.sparkSession.sparkContext
    model = _tokenizer(tokenizer)
    size, end = model.vocab_size(), model.eos_id()
    kind = np.min_scalar_type(size)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += np.bincount(_unpacked(batch.column("ids"), kind)[0], minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["counts"])

    counts = np.zeros(size) + _total(table.select("ids").mapInArrow(count, "counts binary"))
    counts[end] = max(1, counts[end])
    attention = AttentionModel(counts, end)
    shares = GROWTH ** np.arange(ROUNDS)
    shares = np.minimum(1, np.maximum(shares / shares.sum(), LEAST / counts.sum()))
    begin = covered = 0.0
    for number, share in enumerate(shares.tolist()):
        shared = context.broadcast(attention)
        rate = 0.02 * min(1, 2 - 2 * number / ROUNDS)

        def learn(batches: Iterator[pa.RecordBatch], shared=shared, rate=rate) -> Iterator[pa.RecordBatch]:
            # Other tasks of this process start from the same object.
            own = deepcopy(shared.value)
            for batch in pieces(batches, "ids", limit=2 << 20):
                own.learn(*_unpacked(batch.column("ids"), kind), rate)
            if own.learned is not None:
                yield pa.RecordBatch.from_arrays([pa.array([own.sums().tobytes()])], ["sums"])

        # The last round ends where the first began, or further on; rounding must leave no gap.
        width = share if number < ROUNDS - 1 else min(1.0, share + 1e-9)
        chosen = table.where((F.col("turn") - begin + 1) % 1 < width).select("ids")
        tasks = max(1, int(share * counts.sum() / PORTION))
        sums = _total(chosen.coalesce(tasks).mapInArrow(learn, "sums binary"))
        if np.ndim(sums):
            # Counts of texts that this round has seen again are replaced.
            attention.update(sums, min(1.0, (1 - share) / covered) if covered else 0.0)
        shared.destroy()
        begin, covered = (begin + share) % 1, min(1.0, covered + share)
    return attention


def score_texts(documents: DataFrame, training: Column, tokenizer: str) -> DataFrame:
    """Scores of every row of ``documents`` (doc_id, text), learned from those where ``training`` holds.

    Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens that the training
    texts have), ``train_tokens``, ``base_score`` and ``score``.  Null and empty texts
    are a lone end mark.  Repeated rows are scored alike.  Without any training text
    no token is known, and the model knows nothing but end marks.
    ``tokenizer`` is the path of a sentencepiece model that all tasks can read.
    """
    documents = documents.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    learned = documents.where("training")
    counts = cut_lineage(_count_words(learned))
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    divisor = total.n + 0.5 * (total.v + 1)
    frequent = counts.where(F.col("count") >= total.n / FREQUENT).orderBy("word").toPandas()
    context = documents.sparkSession.sparkContext
    shared = context.broadcast((frequent["word"].to_numpy(np.int64), frequent["count"].to_numpy(np.int64)))
    kind = np.min_scalar_type(_tokenizer(tokenizer).vocab_size())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, times = shared.value
        logs = np.log10((times + 0.5) / divisor)
        for batch in pieces(batches, limit=2 << 20):
            texts = batch.column("text")
            hashes, at = word_hashes(*utf8(texts))
            hashes = np.insert(hashes.view(np.int64), at[1:], END)
            sizes = np.diff(at) + 1
            text = np.repeat(np.arange(len(texts)), sizes)
            place = np.minimum(np.searchsorted(words, hashes), max(0, len(words) - 1))
            known = words[place] == hashes if len(words) else np.zeros(len(hashes), bool)
            base = np.bincount(text[known], logs[place[known]], len(texts)) if len(words) else np.zeros(len(texts))
            rare, rare_text = hashes[~known], text[~known]
            ends = np.append(0, np.cumsum(np.bincount(rare_text, minlength=len(texts)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("training"),
                    batch.column("turn"),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(np.bincount(text[known], minlength=len(texts)).astype(np.int64)),
                    pa.array(base),
                    _packed(*subwords(texts.to_pylist(), tokenizer), kind),
                    pa.ListArray.from_arrays(ends, rare),
                ],
                ["doc_id", "training", "turn", "n_tokens", "known", "base", "ids", "rare"],
            )

    schema = "doc_id bigint, training boolean, turn double, n_tokens bigint, known bigint, base double, ids binary"
    found = documents.withColumn("turn", _turn()).mapInArrow(read, f"{schema}, rare array<bigint>")
    # The number of a row is only fixed once it is stored.
    stored = cut_lineage(found.withColumn("row", F.monotonically_increasing_id()))
    attention = context.broadcast(_fit(stored.where("training").select("turn", "ids"), tokenizer))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "ids", limit=2 << 20):
            scores = pa.array(attention.value.log10(*_unpacked(batch.column("ids"), kind)))
            yield batch.drop_columns("ids").append_column("score", scores)

    scored = stored.drop("turn", "rare").mapInArrow(
        score, "doc_id bigint, training boolean, n_tokens bigint, known bigint, base double, row bigint, score double"
    )
    times = F.coalesce("count", F.lit(0))
    rest = (
        stored.select("row", F.explode("rare").alias("word"))
        .groupBy("row", "word")
        .agg(F.count("*").alias("n"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.col("n") * F.log10((times + 0.5) / F.lit(float(divisor)))).alias("more_base"),
            F.sum(F.when(times > 0, F.col("n")).otherwise(0)).alias("more_known"),
        )
    )
    return scored.join(rest, "row", "left").select(
        "doc_id",
        "training",
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total.n).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        "score",
    )


def default_tokenizer() -> str:
    """The sentencepiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
