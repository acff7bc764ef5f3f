from __future__ import annotations

import random

from widekey.operators.components import connected_components
from widekey.operators.crosswalk import account_clusters


def _components(spark, pairs):
    df = spark.createDataFrame(pairs, "a bigint, b bigint")
    return {r.node: r.component for r in connected_components(df, "a", "b").collect()}


def test_random_graph_matches_a_union_find(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(60), rng.randrange(60)) for _ in range(35)]
    root = {n: n for p in pairs for n in p}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    linked = {n for a, b in pairs if a != b for n in (a, b)}
    assert _components(spark, pairs + [(None, 3), (7, None)] + pairs[:5]) == {n: find(n) for n in linked}


def test_no_edges_give_no_rows(spark):
    assert _components(spark, []) == {}
    assert _components(spark, [(4, 4)]) == {}


def test_a_chain_of_300_accounts_is_one_cluster(spark):
    order = list(range(300))
    random.Random(1).shuffle(order)
    rows = [(order[i], f"n{j}", None) for i in range(300) for j in (i, i + 1)]
    rows += [(900, None, None), (901, "alone", None)]
    out = account_clusters(spark.createDataFrame(rows, "legacy_id bigint, new_id string, username string")).collect()
    found = {r.legacy_id: (r.cluster_id, r.cluster_legacy_ids, r.cluster_new_ids) for r in out}
    assert all(found[i] == (0, 300, 301) for i in range(300))
    assert found[900] == (900, 1, 0) and found[901] == (901, 1, 1)
