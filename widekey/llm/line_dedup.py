"""Deleting runs of lines that already stood in an earlier document or place.

The corpus is read as one sequence of line ids, and its suffixes are ranked by
distributed prefix doubling.  At depth 1 two places are equal if their lines are;
at depth 2d they are equal if they are at depth d, here and d lines further on.
A rank is the first place with the same next lines.  So places of equal rank form
one longest-common-prefix interval, and every place after the first holds a copy.
Places whose lines are unique leave at once, and only repeated runs go on.

Runs of lengths between d and 2d are two overlapping runs of d lines.  Of all runs with
the least number of words, only those count that have fewer without their first or
without their last line.  Longer repeated runs are unions of these: one starts with the
run's first line, and one ends with each line that this one does not reach.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widekey.operators.ordering import global_row_number
from widekey.plans.lineage import cut_lineage

#: A repeated run with fewer words is left alone: short lines recur by chance.
LEAST_WORDS = 10

#: What a blank line consists of.
BLANK = " \t\r\v\f"


def _ranked(runs: DataFrame, *key: str) -> DataFrame:
    """``place``, ``rank``, ``lines`` and ``words`` of the runs that share ``key`` with another."""
    shared = runs.groupBy(*key).agg(F.min("place").alias("rank"), F.max("place").alias("_last")).where("rank < _last")
    # Spark splits a very common key in a join with a stored table, but not with a grouping.
    shared = cut_lineage(shared)
    return cut_lineage(runs.join(shared, list(key)).select("place", "rank", "lines", "words"))


def repeated_runs(places: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``place`` and number of ``lines`` of runs that are later copies.

    ``places`` has one row for each line: ``place``, its ``words`` (at least 1)
    and the hashes ``a`` and ``b`` of the line.  Together the runs cover all lines
    of every later copy with ``least_words`` or more.
    """
    total = F.aggregate("words", F.lit(0), lambda x, y: x + y)
    shortened = total - F.greatest(F.get("words", F.lit(0)), F.element_at("words", -1))
    depth = 1
    ranks = _ranked(places.select("place", "a", "b", F.lit(1).alias("lines"), F.array("words").alias("words")), "a", "b")
    found = None
    while True:
        copies = ranks.where((F.col("rank") < F.col("place")) & (total >= least_words)).select("place", "lines")
        found = copies if found is None else found.union(copies)
        # A run of more than least_words lines has enough words without its first.
        if depth >= least_words or ranks.isEmpty():
            return found
        ranks = ranks.where(F.col("lines") == depth)
        steps = F.explode(F.sequence(F.lit(1), F.lit(min(depth, least_words - depth)))).alias("step")
        ahead = ranks.select("place", F.col("rank").alias("b"), F.col("words").alias("more"), steps)
        pairs = ranks.join(ahead.withColumn("place", F.col("place") - F.col("step")), "place").select(
            "place",
            F.col("rank").alias("a"),
            "b",
            (F.col("step") + depth).alias("lines"),
            F.concat(F.slice("words", F.lit(1), F.col("step")), "more").alias("words"),
        )
        # Only runs of twice the depth are needed again if they have too few words.
        pairs = pairs.where((shortened < least_words) & ((F.col("lines") == 2 * depth) | (total >= least_words)))
        ranks = _ranked(pairs, "lines", "a", "b")
        depth *= 2


def _without(text: pd.Series, removed: pd.Series) -> pd.Series:
    """Each text without the lines numbered in ``removed``, nor blank lines right after them."""
    out = []
    for whole, numbers in zip(text, removed, strict=True):
        if numbers is None or not len(numbers):
            out.append(whole)
            continue
        gone, kept, after = set(numbers), [], False
        for i, line in enumerate(whole.split("\n")):
            after = i in gone or (after and not line.strip(BLANK))
            if not after:
                kept.append(line)
        out.append("\n".join(kept))
    return pd.Series(out, dtype=object)


def remove_repeated_lines(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``documents`` with later copies of repeated line runs cut from ``text``.

    Adds ``n_lines`` (lines that are not blank) and ``n_removed``.  Earlier means
    a smaller doc_id, then an earlier line; null ids come last and texts with
    equal ids are ordered by hash.  Repeated rows are one document, so neither
    loses lines to the other.  Blank lines do not interrupt a run.  Null and empty
    texts stay as they are.
    """
    documents = documents.drop("n_lines", "n_removed").withColumn("_hash", F.xxhash64("text"))
    lines = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("i"), line.alias("line")))
    lines = F.filter(lines, lambda x: F.length(F.btrim(x["line"], F.lit(BLANK))) > 0)
    ids = documents.select("doc_id", "_hash").where("text IS NOT NULL").distinct()
    numbers = cut_lineage(global_row_number(ids, [F.col("doc_id").asc_nulls_last(), F.col("_hash")], "_document"))
    key = F.struct(F.coalesce("doc_id", F.lit(0)), F.col("doc_id").isNull(), "_hash")
    rows = (
        documents.select(key.alias("_key"), F.posexplode(lines).alias("n", "x"))
        .select(
            "_key",
            "n",
            F.col("x.i").alias("line"),
            F.xxhash64("x.line").alias("a"),
            F.xxhash64(F.lit(1), "x.line").alias("b"),
            F.regexp_count("x.line", F.lit(r"\S+")).alias("words"),
        )
        .join(numbers.select(key.alias("_key"), "_document"), "_key")
        # Repeated rows give every line twice.
        .dropDuplicates(["_document", "n"])
    )
    rows = cut_lineage(rows.drop("_key"))
    # Places are numbered document * width + line; no run reaches over the gap between two.
    width = (rows.agg(F.max("n")).first()[0] or 0) + 2
    rows = rows.withColumn("place", F.col("_document") * width + F.col("n"))
    found = repeated_runs(rows.select("place", "a", "b", "words"), least_words)
    gone = found.select(
        F.explode(F.sequence("place", F.col("place") + F.col("lines") - 1)).alias("place")
    ).distinct()
    removed = (
        rows.select("place", "_document", "line")
        .join(gone, "place")
        .groupBy("_document")
        .agg(F.collect_list("line").alias("_removed"))
        .join(numbers, "_document")
        .select(key.alias("_key"), "_removed")
    )
    without = F.pandas_udf(_without, "string")
    return (
        documents.withColumn("_key", key)
        .join(removed, "_key", "left")
        .withColumns(
            {
                "n_lines": F.coalesce(F.size(lines), F.lit(0)).cast("bigint"),
                "n_removed": F.coalesce(F.array_size("_removed"), F.lit(0)).cast("bigint"),
                "text": without("text", "_removed"),
            }
        )
        .drop("_key", "_hash", "_removed")
    )
