"""Hard negatives against sorting all rows for every anchor; the matrix product against numpy's."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from widekey.llm import hard_negatives
from widekey.llm.strassen import multiply

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 70, 65), (130, 64, 201), (100, 0, 50), (0, 40, 40)])
def test_products_are_exact(shape):
    rng = np.random.default_rng(1)
    for reach in (3, 1 << 28):
        a = rng.integers(-reach, reach, shape[:2])
        b = rng.integers(-reach, reach, shape[1:])
        assert (multiply(a, b) == a @ b).all()


def brute_force(rows: list[tuple], anchor) -> set[tuple]:
    one = {}
    for i, v, label, _ in rows:
        if None in (i, v, label) or any(x is None or not math.isfinite(x) for x in v):
            continue
        row = (label, [math.floor(256 * float(np.float32(x))) for x in v])
        one[i] = min(one.get(i, row), row)
    out = set()
    for a in filter(anchor, one):
        label, vector = one[a]
        best = sorted((-sum(x * y for x, y in zip(vector, v)), i, l) for i, (l, v) in one.items() if i != a)
        for p, positive, _ in [r for r in best if r[2] == label][:5]:
            near = [(n, i) for n, i, l in best if l != label and 30 * -p <= 100 * -n <= 90 * -p]
            out |= {(a, positive, k, i, -p, -n) for k, (n, i) in enumerate(near[:10], 1)}
    return out


def made_up_rows(n: int) -> list[tuple]:
    rng = random.Random(n)
    hot = [rng.gauss(0.2, 0.3) for _ in range(40)]
    rows = []
    for i in range(n):
        vector = hot if i % 3 == 0 else [h + rng.gauss(0, 0.3) for h in hot]
        rows.append((i, vector, rng.choice([0, 0, 1, 2]), "x"))
    odd = [(None, hot, 1, "x"), (n, None, 1, "x"), (n + 1, hot, None, "x"), (n + 2, [*hot[1:], None], 1, "x")]
    odd += [(n + 3, [*hot[1:], math.nan], 1, "x"), (n + 4, [*hot[1:], math.inf], 1, "x"), (n + 5, [], 1, "x"), (n + 6, hot[:9], 2, "x")]
    return [*rows, *odd, rows[0], rows[7], (7, hot, 2, "other row of this id"), (10, hot, 0, "x")]


@pytest.mark.parametrize("tile_components", [1 << 24, 5000])
def test_negatives_are_those_of_a_full_search(spark, monkeypatch, tile_components):
    monkeypatch.setattr(hard_negatives, "TILE_COMPONENTS", tile_components)
    rows = made_up_rows(900)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(rows, lambda i: i % 10 == 0)


def test_tables_without_anchors_rows_or_labels_to_compare(spark):
    table = spark.createDataFrame(made_up_rows(30), SCHEMA)
    assert hard_negatives.mine_hard_negatives(table, F.lit(False)).collect() == []
    assert hard_negatives.mine_hard_negatives(table.where("false"), F.lit(True)).collect() == []
    assert hard_negatives.mine_hard_negatives(table.where("label = 0"), F.lit(True)).collect() == []


def test_scores_beyond_64_bits_fail(spark):
    table = spark.createDataFrame([(i, [1e12, 1e12], 1, "") for i in range(3)], SCHEMA)
    with pytest.raises(Exception, match="64 bits"):
        hard_negatives.mine_hard_negatives(table, F.lit(True)).collect()
