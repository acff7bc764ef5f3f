"""Language identification by known words first, then ever shorter n-grams.

Each language keeps log frequencies of words, and of character n-grams for the
words it has not seen.  An unseen word is scored by its n-grams of the greatest
length of which the model knows any; only if it knows none does it fall back to
the next shorter length.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from widekey.plans.lineage import cut_lineage

#: Labelled documents that the model is fitted on, about, by hash of their id.  Like any classifier it needs enough examples, not all of them.
SAMPLE = 4000

#: N-gram lengths, longest first.  A word is padded with one space on each side.
LENGTHS = (5, 4, 3, 2, 1)

#: Words and n-grams kept of each length and language, most frequent first.
VOCABULARY = 10_000

WORD = re.compile(r"[^\W\d_]+")

UNKNOWN = "und"


def words_of(text: str) -> Counter:
    """How often each word of a text occurs; signs such as ½ and ² alone are no words."""
    found = Counter(WORD.findall(text.lower()))
    for word in [w for w in found if not w.isalpha() and not any(map(str.isalpha, w))]:
        del found[word]
    return found


def grams(word: str, n: int) -> list[str]:
    """All character n-grams of a padded word."""
    padded = f" {word} "
    return [padded[i : i + n] for i in range(len(padded) - n + 1)]


class LanguageModel:
    """Per-language log frequencies: of words under length 0, of n-grams under n."""

    def __init__(self, counts: dict[int, dict[str, dict[str, int]]]):
        self.languages = sorted({lang for level in counts.values() for row in level.values() for lang in row})
        place = {lang: i for i, lang in enumerate(self.languages)}
        self.levels: dict[int, tuple[dict[str, int], np.ndarray]] = {}
        for n, rows in counts.items():
            table = np.zeros((len(rows), len(place)))
            for i, row in enumerate(rows.values()):
                for lang, count in row.items():
                    table[i, place[lang]] = count
            logs = np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * (len(rows) + 1)))
            self.levels[n] = {gram: i for i, gram in enumerate(rows)}, logs

    def words(self, words: list[str]) -> np.ndarray:
        """Log frequency of each word in each language, one row a word."""
        out = np.zeros((len(words), len(self.languages)))
        left = list(range(len(words)))
        for n in (0, *LENGTHS):
            index, logs = self.levels.get(n, ({}, out))
            found, rows, starts, missing = [], [], [], []
            for i in left:
                pieces = grams(words[i], n) if n else (words[i],)
                hits = [index[g] for g in pieces if g in index]
                if hits:
                    found.append(i)
                    starts.append(len(rows))
                    rows += hits
                else:
                    missing.append(i)
            if found:
                sums = np.add.reduceat(logs[rows], starts, axis=0)
                out[found] = sums / np.diff(starts, append=len(rows))[:, None]
            left = missing
        return out

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """For each text the likeliest language and its share of the probability of all."""
        counts = [words_of(text or "") for text in texts]
        index = {word: i for i, word in enumerate(set().union(*counts))}
        table = self.words(list(index))
        out = []
        for found in counts:
            if not found or not self.languages:
                out.append((UNKNOWN, 0.0))
                continue
            total = np.fromiter(found.values(), float, len(found)) @ table[[index[w] for w in found]]
            share = np.exp(total - total.max())
            best = int(share.argmax())
            out.append((self.languages[best], float(share[best] / share.sum())))
        return out


def fit(labelled: DataFrame, sample: int = SAMPLE, vocabulary: int = VOCABULARY) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang``; rows without text or lang teach nothing.

    Spark counts words and n-grams over whole texts.  What reaches the driver is
    bounded by ``vocabulary`` entries for each length and language, so a large language
    leaves room for a small one.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    share = sample / max(sample, labelled.count())
    labelled = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < int(share * (1 << 40)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[tuple[int, str], Counter] = defaultdict(Counter)
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                found[0, lang].update(words_of(text))
            for lang in {lang for _, lang in found}:
                for word, times in found[0, lang].items():
                    for n in LENGTHS:
                        for gram in grams(word, n):
                            found[n, lang][gram] += times
            rows = [(n, lang, gram, times) for (n, lang), c in found.items() for gram, times in c.items()]
            yield pd.DataFrame(rows, columns=["n", "lang", "gram", "times"])

    counts = labelled.select("text", "lang").mapInPandas(count, "n int, lang string, gram string, times bigint")
    counts = counts.groupBy("n", "gram", "lang").agg(F.sum("times").alias("times"))
    place = F.row_number().over(Window.partitionBy("n", "lang").orderBy(F.desc("times"), "gram"))
    by_lang = F.map_from_entries(F.collect_list(F.struct("lang", "times"))).alias("by_lang")
    counts = counts.withColumn("place", place).groupBy("n", "gram").agg(by_lang, F.min("place").alias("place"))
    counts = cut_lineage(counts.where(F.col("place") <= vocabulary))
    levels: dict[int, dict[str, dict[str, int]]] = {}
    for n in (0, *LENGTHS):
        top = counts.where(F.col("n") == n).select("gram", "by_lang").toPandas()
        levels[n] = {gram: dict(row) for gram, row in zip(top["gram"], top["by_lang"], strict=True)}
    return LanguageModel(levels)


def identify(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """``texts`` with ``lang_pred`` and ``score``, from ``text`` alone.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when the model has learned nothing.  Whole texts are read.
    """
    learned = texts.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [r for i in range(0, len(batch), 500) for r in learned.value.predict(list(batch[i : i + 500]))]
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    found = texts.drop("lang_pred", "score").withColumn("_found", predict("text"))
    return found.select("*", "_found.*").drop("_found")
