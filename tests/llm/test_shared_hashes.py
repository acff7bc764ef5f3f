"""Shared hashes of made-up sets against a plain count."""

from __future__ import annotations

from collections import Counter

import numpy as np

from widekey.llm import shared_hashes


def test_hashes_that_nearly_agree_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(shared_hashes, "PORTION", 150)
    rng = np.random.default_rng(6)
    # All names agree in their first 30 bits, as in a corpus with far more hashes than that.
    sets = {i: sorted(set(rng.integers(0, 1 << 14, rng.integers(1, 40)).tolist())) for i in range(300)}
    times = Counter(x for own in sets.values() for x in own)
    rows = [(" ".join(map(str, [i, *own])),) for i, own in sets.items()] + [("",), (None,)]

    def numbers(texts):
        for text in texts.to_pylist():
            if text:
                name, *own = map(int, text.split())
                yield name, np.array(own, np.uint64) << np.uint64(20)

    def choose(size, names, levels):
        assert size >= len(names) == len(levels)
        return names << np.uint64(8) | levels

    found = shared_hashes.shared_hashes(spark.createDataFrame(rows, "text string").repartition(3), numbers, choose)
    expected = [(x << 8 | int(np.log2(times[x])), i) for i, own in sets.items() for x in own if times[x] > 1]
    assert 0 < len(expected) < sum(times.values())
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert shared_hashes.shared_hashes(spark.createDataFrame([], "text string"), numbers, choose).isEmpty()
