"""Toxicity as an ordered severity, by cumulative-link regression.

The model scores a text once, with one weight per word, and compares the score
with ordered thresholds: P(severity > k) = sigmoid(score - threshold k).  All
grades share the weights, so rare grave examples profit from the mild ones.  The
output is the expected severity, the sum of these probabilities.

A text's features are the words it has and the beginnings of words, each once.  They
are hashed, and only those that enough of the fitted documents share have a weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widekey.llm.arrays import pieces, utf8, word_hashes
from widekey.plans.lineage import cut_lineage

#: Labelled documents that the model is fitted on, about, by hash of their id.
SAMPLE = 12_000

#: A word needs this many of the fitted documents to have a weight.
LEAST_DOCUMENTS = 8

#: Standard deviations by which a word must be more frequent in toxic texts than by chance.
CLEAR = 6

#: How many times as frequent in toxic texts as in clean ones a word is that marks severity.
MARKS = 20

#: Bytes of a word's beginning, which is a feature beside the word itself.
STEM = 4

#: Expected severity from which a document counts as toxic.
REJECT = 0.5

#: Every byte but ASCII letters, digits and bytes of longer characters.
_GAP = np.array([not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b > 127) for b in range(256)])


def features(texts: pd.Series) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's words and of their beginnings."""
    rows: list[np.ndarray] = []
    column = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string(), from_pandas=True)], ["text"])
    for part in pieces(iter([column]), limit=1 << 19):
        data, offsets = utf8(part.column("text"))
        words, at = word_hashes(data, offsets, _GAP)
        # Cut every word after its first letters; endings vary with grammar.
        inside = ~_GAP[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[offsets[:-1][offsets[:-1] < len(data)]] = True
        place = np.arange(len(data))
        depth = place - np.maximum.accumulate(np.where(begins, place, 0))
        stems, _ = word_hashes(np.where(depth < STEM, data, np.uint8(32)), offsets, _GAP)
        both = np.stack([words, stems ^ np.uint64(1)], axis=1)
        rows += [np.unique(both[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
    return rows


@dataclass
class SeverityModel:
    """``words`` are sorted hashes with their ``weights``; ``thresholds`` ascend."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def expected(self, rows: list[np.ndarray]) -> np.ndarray:
        """Expected severity of texts given by their features, from 0 to the highest grade."""
        flat, at = _indices(rows, self.words)
        score = np.array([self.weights[flat[a:b]].sum() for a, b in zip(at[:-1], at[1:], strict=True)])
        return _sigmoid(score[:, None] - self.thresholds).sum(axis=1) if len(self.thresholds) else score * 0


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _indices(rows: list[np.ndarray], words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``words`` of each row's known words, end to end, and the rows' bounds."""
    flat = np.concatenate([np.zeros(0, np.uint64), *rows])
    at = np.cumsum([0, *map(len, rows)])
    place = np.minimum(np.searchsorted(words, flat), max(len(words) - 1, 0))
    known = words[place] == flat if len(words) else np.zeros(len(flat), bool)
    return place[known], np.append(0, np.cumsum(known))[at]


def fit_severity(rows: list[np.ndarray], grades: np.ndarray, steps: int = 400, penalty: float = 1e-4) -> SeverityModel:
    """Fit weights and thresholds by gradient descent with per-weight step sizes.

    A threshold is the first one plus positive steps, so they stay in order.
    """
    top = int(grades.max(initial=0))
    words, documents = np.unique(np.concatenate([np.zeros(0, np.uint64), *rows]), return_counts=True)
    if not top:
        return SeverityModel(words[:0], np.zeros(0), np.zeros(0))
    # Words that are not clearly more frequent in graded texts would only add noise,
    # and the more of it the longer a text is.
    graded_rows, _ = _indices([r for r, g in zip(rows, grades, strict=True) if g], words)
    chance = (grades > 0).mean()
    surplus = np.bincount(graded_rows, minlength=len(words)) - documents * chance
    clear = surplus >= CLEAR * np.sqrt(documents * chance * (1 - chance))
    words = words[(documents >= LEAST_DOCUMENTS) & clear]
    flat, at = _indices(rows, words)
    row = np.repeat(np.arange(len(rows)), np.diff(at))
    above = (grades[:, None] > np.arange(top)).astype(float)
    # weights, first threshold, logs of the steps between thresholds
    value = np.concatenate([np.zeros(len(words)), [2.0], np.zeros(top - 1)])
    mean, square = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        gaps = np.exp(value[len(words) + 1 :])
        thresholds = value[len(words)] + np.append(0, np.cumsum(gaps))
        score = np.bincount(row, value[flat], len(rows))
        error = (_sigmoid(score[:, None] - thresholds) - above) / len(rows)
        back = error.sum(axis=0)
        slope = np.concatenate(
            [
                np.bincount(flat, error.sum(axis=1)[row], len(words)) + penalty * value[: len(words)],
                [-back.sum()],
                [-back[k + 1 :].sum() * gaps[k] for k in range(top - 1)],
            ]
        )
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        value = value - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    gaps = np.exp(value[len(words) + 1 :])
    return SeverityModel(words, value[: len(words)], value[len(words)] + np.append(0, np.cumsum(gaps)))


def graded(rows: list[np.ndarray], toxic: np.ndarray, grades: int = 3) -> np.ndarray:
    """Severity grades for documents that are only marked toxic or not.

    A clean document has grade 0.  A toxic one has 1 to ``grades``: one more than
    the number of further words it has that mark toxicity, those which at least
    ``LEAST_DOCUMENTS`` toxic documents have and which are ``MARKS`` times as frequent in
    toxic documents as in clean ones.
    """
    toxic = toxic.astype(bool)
    out = toxic.astype(int)
    if toxic.all() or not toxic.any():
        return out
    words, counts = np.unique(np.concatenate([r for r, t in zip(rows, toxic, strict=True) if t]), return_counts=True)
    clean = np.concatenate([r for r, t in zip(rows, toxic, strict=True) if not t])
    flat, _ = _indices([clean], words)
    rate = (np.bincount(flat, minlength=len(words)) + 0.5) / (~toxic).sum()
    marks = words[(counts >= LEAST_DOCUMENTS) & (counts / toxic.sum() >= MARKS * rate)]
    _, at = _indices(rows, marks)
    return np.where(toxic, np.clip(np.diff(at), 1, grades), 0)


def fit(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> SeverityModel:
    """Fit on about ``sample`` labelled documents, read whole.

    ``labels`` has ``doc_id`` and ``toxic``, 0 or 1; rows where either is null
    teach nothing.  Spark counts in how many toxic and clean documents of the sample
    each feature occurs.  The driver receives only those that ``fit_severity`` gives a
    weight or ``graded`` takes for a mark.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = sample / max(sample, labels.count())
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < int(share * (1 << 40)))

    @F.pandas_udf("array<bigint>")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([x.view(np.int64) for x in features(texts)])

    # The sample is bounded, so it may be broadcast instead of moving the texts.
    known = documents.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    known = cut_lineage(known.select(F.monotonically_increasing_id().alias("row"), "toxic", hashed("text").alias("words")))
    total = known.agg(F.count(F.lit(1)).alias("all"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    chance = total.toxic / max(total["all"], 1)
    words = known.select("row", "toxic", F.explode("words").alias("word"))
    every, toxic = F.col("every"), F.col("toxic")
    weighty = toxic - every * chance >= CLEAR * F.sqrt(every * chance * (1 - chance))
    marks = toxic * (total["all"] - total.toxic) >= MARKS * total.toxic * (every - toxic + 0.5)
    chosen = (
        words.groupBy("word")
        .agg(F.count(F.lit(1)).alias("every"), F.sum("toxic").alias("toxic"))
        .where((every >= LEAST_DOCUMENTS) & (weighty | marks))
        .select("word")
    )
    kept = words.join(chosen, "word").groupBy("row").agg(F.sort_array(F.collect_list("word")).alias("words"))
    found = known.select("row", "toxic").join(kept, "row", "left").orderBy("row").toPandas()
    none = np.zeros(0, np.int64)
    rows = [np.asarray(none if x is None else x, np.int64).view(np.uint64) for x in found["words"]]
    return fit_severity(rows, graded(rows, found["toxic"].to_numpy(dtype=int)))


def score_severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """``documents`` with ``severity``, the expected grade of ``text``.

    Null and empty texts have the severity of a text without known words.  A
    model fitted without toxic examples gives 0.
    """
    learned = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def expected(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(learned.value.expected(features(texts)), dtype=float)

    return documents.withColumn("severity", expected("text"))
