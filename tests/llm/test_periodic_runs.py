"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import random

import numpy as np
import pytest

from widekey.llm.periodic_runs import collapse_runs, find_runs


def every_run(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) by trying all periods, the smallest first."""
    n, found = len(words), {}
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def repetitive(rng: random.Random) -> list[str]:
    """Random words with repeated stretches, some inside others."""
    words: list[str] = []
    for _ in range(rng.randint(0, 5)):
        part = rng.choices("abcdefgh"[: rng.randint(1, 8)], k=rng.randint(1, rng.choice([3, 12, 70])))
        words += part * rng.choice([1, 1, 3, 4, 5, 9]) + part[: rng.randint(0, len(part))]
        if rng.random() < 0.2:
            words = words[-200:] * 4
    return words


@pytest.mark.parametrize("seed", range(12))
def test_runs_are_those_of_a_full_search(seed):
    rng = random.Random(seed)
    texts = [repetitive(rng) for _ in range(40)]
    texts += [[], ["a"] * 900, ["a", "b"] * 300 + ["c"], rng.choices("ab", k=400)]
    offsets = np.cumsum([0] + [len(t) for t in texts])
    numbers = np.array([ord(w) for t in texts for w in t], np.int64)
    found = find_runs(numbers, offsets)
    for i, text in enumerate(texts):
        own = found[(found[:, 0] >= offsets[i]) & (found[:, 0] < offsets[i + 1])]
        got = [(s - offsets[i], e - s, p) for s, e, p in own.tolist()]
        assert got == every_run(text)


def test_texts_keep_one_period_of_each_run(spark):
    rng = random.Random(5)
    texts = [" ".join(repetitive(rng)) for _ in range(50)]
    long = " ".join([f"w{i}" for i in range(3000)] * 5)
    texts += [None, "", " \n\t ", "  x x\nx\tx x  x ", "X x X x X x X x", "é é é é é é é", "  " * 7, long, long]
    rows = [(i, t, "own", 3) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, runs string, `extra.column` int")
    result = collapse_runs(documents)
    assert result.columns == ["doc_id", "text", "extra.column", "collapsed", "runs"]
    got = {r.doc_id: r for r in result.collect()}
    for i, text in enumerate(texts):
        words = (text or "").replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        runs = [(0, 15000, 3000)] if text is long else every_run(words)
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].collapsed == without_repeats(words, runs)


def test_an_empty_table_gives_no_rows(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
