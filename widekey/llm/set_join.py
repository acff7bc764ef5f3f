"""Joining documents whose shingle sets are alike, with signature trees.

Texts with equal shingle sets are one class, and only classes are compared.

*Blocking.*  A set that links with another has at least ``percent`` of its shingles in
common with it.  So if all shingles are ordered from rare to frequent, linked sets share
one of the first that make up the rest, and one more.  Only these are compared between
tasks.  A text with enough shingles of its own ties with nothing, whatever passages it
shares.  Classes connected by such shingles form a block.

*Joining.*  The classes of a block are the leaves of a signature tree.  A node has
the OR of its sets' bitmaps, and the range of their sizes.  A walk over pairs of
nodes drops a pair if the largest possible overlap cannot reach t, or if all its
classes are linked already.  What is left is compared exactly.  Large blocks are
cut into tiles, and each pair of tiles is a task of its own.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widekey.llm.arrays import pieces, shingles, utf8, word_hashes
from widekey.llm.repeats import PORTION
from widekey.llm.rows import runs
from widekey.llm.shared_hashes import shared_hashes
from widekey.operators.components import connected_components
from widekey.plans.lineage import cut_lineage

#: Bytes of text in one tile of a large block.
TILE = 4 << 20

#: Children of a tree node.
FAN = 16


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted shingle hashes of each text; none for a text without words."""
    hashes, at = word_hashes(*utf8(texts))
    return [shingles(hashes[a:b], n) for a, b in zip(at[:-1], at[1:], strict=True)]


def class_id(own: np.ndarray) -> int:
    """A 63-bit id of a set, equal for equal sets."""
    return int.from_bytes(blake2b(own.tobytes(), digest_size=8).digest(), "little") >> 1


@dataclass
class Levels:
    """The frequency levels of the shingles of one set."""

    own: np.ndarray

    def level(self, hashes: np.ndarray) -> np.ndarray:
        return self.own


def part_keys(own: np.ndarray, percent: int, frequencies: Levels, size: int | None = None) -> np.ndarray:
    """The rarest shingles of a set, as many as can be missing from a linked set and one
    more.  Two linked sets have at least one of them in common.

    Shingles are ordered by frequency level, then by hash, in the same way for all sets.
    Those that no other set has are left out, as they tie nothing.  If ``own`` lacks them
    already, ``size`` is the number of all shingles of the set.
    """
    size = len(own) if size is None else size
    missing = size - -(-percent * size // 100)
    wanted = missing + 1 - (size - len(own))
    if wanted <= 0:
        return own[:0]
    level = frequencies.level(own)
    rarest = np.lexsort((own, level))[:wanted]
    return own[rarest[level[rarest] > 0]]


def _tree(sets: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Levels from the sets up to a single root: bitmaps, least and greatest size,
    and the greatest number of shingles that share a bit with another."""
    sizes = np.array([len(x) for x in sets])
    width = min(1 << 14, max(256, 1 << int(4 * np.median(sizes)).bit_length()))
    bits = np.zeros((len(sets), width), bool)
    for row, own in zip(bits, sets, strict=True):
        row[(own % np.uint64(width)).astype(np.int64)] = True
    levels = [(np.packbits(bits, axis=1).view(np.uint64), sizes, sizes, sizes - bits.sum(axis=1))]
    while len(levels[-1][0]) > 1:
        maps, least, most, excess = levels[-1]
        at = np.arange(0, len(maps), FAN)
        levels.append(
            (
                np.bitwise_or.reduceat(maps, at, axis=0),
                np.minimum.reduceat(least, at),
                np.maximum.reduceat(most, at),
                np.maximum.reduceat(excess, at),
            )
        )
    return levels


def join_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (100 * intersection >= percent * union) that connect the same sets as
    all links do: a pair whose sets are connected already is not compared."""
    order = sorted(range(len(sets)), key=lambda i: (int(sets[i][0]), len(sets[i])))
    sets = [sets[i] for i in order]
    levels = _tree(sets)
    group = np.arange(len(sets))
    links: list[tuple[int, int]] = []
    todo = [(len(levels) - 1, 0, 0)]
    while todo:
        level, left, right = todo.pop()
        if level == 0:
            continue
        span = FAN**level
        here = np.r_[group[left * span : (left + 1) * span], group[right * span : (right + 1) * span]]
        if (here == here[0]).all():
            continue
        maps, least, most, excess = levels[level - 1]
        a = np.arange(left * FAN, min((left + 1) * FAN, len(maps)))[:, None]
        b = np.arange(right * FAN, min((right + 1) * FAN, len(maps)))[None, :]
        common = np.bitwise_count(maps[a] & maps[b]).sum(axis=2, dtype=np.int64) + np.minimum(excess[a], excess[b])
        common = np.minimum(common, np.minimum(most[a], most[b]))
        # With overlap o the union is at least the sum of the sizes less o.
        fits = (100 + percent) * common >= percent * (least[a] + least[b])
        fits &= (100 * most[a] >= percent * least[b]) & (100 * most[b] >= percent * least[a])
        pairs = [(int(a[i, 0]), int(b[0, j])) for i, j in zip(*np.nonzero(fits), strict=True) if a[i, 0] <= b[0, j]]
        if level > 1:
            # Nearest pairs last, so that they are taken first and connect early.
            todo += [(level - 1, i, j) for i, j in sorted(pairs, key=lambda p: p[0] - p[1])]
            continue
        for i, j in pairs:
            if group[i] != group[j]:
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                    links.append((order[i], order[j]))
                    group[group == group[j]] = group[i]
    return links


def _members(documents: DataFrame, n: int) -> DataFrame:
    """``doc_id``, ``hash`` of the text, ``n_shingles``, ``size`` in bytes and ``class``
    (null without words) of each row."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sets = shingle_sets(batch.column("text"), n)
            columns = {
                "doc_id": batch.column("doc_id"),
                "hash": batch.column("hash"),
                "size": pa.array(np.diff(utf8(batch.column("text"))[1])),
                "n_shingles": pa.array([len(x) for x in sets], pa.int64()),
                "class": pa.array([class_id(x) if len(x) else None for x in sets], pa.int64()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    rows = documents.select("doc_id", F.xxhash64("text").alias("hash"), "text")
    return rows.mapInArrow(scan, "doc_id bigint, hash bigint, size bigint, n_shingles bigint, class bigint")


def _parts(documents: DataFrame, n: int, percent: int) -> DataFrame:
    """``part`` and ``class``: the shingles that tie each class to others."""

    def sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        return ((class_id(own), own) for own in shingle_sets(texts, n) if len(own))

    def choose(size: int, names: np.ndarray, levels: np.ndarray) -> np.ndarray:
        return part_keys(names, percent, Levels(levels), size)

    return shared_hashes(documents, sets, choose)


def _tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges from each class to the least one with the same part, for rows dealt by part.

    Portions are reduced to one row a part, so a very common part takes no room.
    """
    parts, classes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    size = 0
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            parts.append(batch.column(0).to_numpy())
            classes.append(batch.column(1).to_numpy())
            size += len(batch)
        if size and (batch is None or size > PORTION):
            part, name = np.concatenate(parts), np.concatenate(classes)
            order = np.lexsort((name, part))
            part, name = part[order], name[order]
            new = np.append(True, part[1:] != part[:-1])
            least = name[new][np.cumsum(new) - 1]
            tied = np.unique(np.stack([name, least], axis=1)[name != least], axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(tied[:, 0]), pa.array(tied[:, 1])], ["class", "least"])
            parts, classes, size = [part[new]], [name[new]], 0


def similar_groups(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``hash`` (of the text), ``n_shingles`` and ``component`` of every row.

    Two documents link when 100 * intersection >= ``percent`` * union of their sets of
    ``n``-word shingles.  ``component`` names the documents connected by links: the
    smallest struct (no_id, doc_id, hash) among them, null ids last.  Texts without
    words, and null texts, link with nothing and have an empty component.
    """
    members = cut_lineage(_members(documents, n))
    tied = _parts(documents, n, percent).repartition("part").mapInArrow(_tie, "class bigint, least bigint")
    blocks = cut_lineage(connected_components(tied, "class", "least").withColumnRenamed("node", "class"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "hash"))
    chosen = members.groupBy("class").agg(first.alias("first"), F.max("size").alias("size")).join(blocks, "class")
    chosen = cut_lineage(chosen.select("class", "size", F.col("component").alias("block"), "first.doc_id", "first.hash"))
    tiles = chosen.groupBy("block").agg(F.ceil(F.sum("size") / TILE).cast("int").alias("tiles"))
    texts = documents.select("doc_id", F.xxhash64("text").alias("hash"), "text").join(
        chosen.join(tiles, "block").withColumnRenamed("doc_id", "_id"), "hash"
    ).where(F.col("doc_id").eqNullSafe(F.col("_id")))
    own = F.pmod("class", F.greatest("tiles", F.lit(1)))
    others = F.filter(F.sequence(F.lit(0), F.greatest("tiles", F.lit(1)) - 1), lambda x: (x != own) | (F.col("tiles") <= 1))
    dealt = texts.select("block", "class", own.alias("own"), F.explode(others).alias("other"), "text").select(
        "block", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "class", "text"
    )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            # Repeated rows bring a class twice.
            sets = dict(zip(rows["class"].to_pylist(), shingle_sets(rows["text"], n), strict=True))
            names = list(sets)
            found = join_sets(list(sets.values()), percent)
            if found:
                yield pa.RecordBatch.from_pydict({"a": [names[i] for i, _ in found], "b": [names[j] for _, j in found]})

        return runs(batches, ["block", "i", "j"], compare)

    sorted_tiles = dealt.repartition("block", "i", "j").sortWithinPartitions("block", "i", "j")
    linked = connected_components(sorted_tiles.mapInArrow(join, "a bigint, b bigint"), "a", "b")
    labels = members.join(linked.withColumnRenamed("node", "class"), "class", "left").withColumn(
        "label", F.coalesce("component", "class")
    )
    names = labels.where("label IS NOT NULL").groupBy("label").agg(first.alias("component"))
    return labels.drop("component").join(names, "label", "left").select("doc_id", "hash", "n_shingles", "component")


def drop_similar(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row left of each group of similar ones: the smallest doc_id.

    Repeated rows are one document.  Documents without words stay.
    """
    groups = similar_groups(documents, n, percent)
    key = F.struct("component.no_id", "component.doc_id", "component.hash")
    own = F.struct(F.col("doc_id").isNull(), "doc_id", "hash")
    # Both the join and the search for repeated rows use these keys, none of which is ever
    # null, so that texts are shuffled once.
    names = ["_no_id", "_id", "_hash"]
    id_keys = [F.col("doc_id").isNull().alias("_no_id"), F.coalesce("doc_id", F.lit(0)).alias("_id")]
    others = groups.where("component IS NOT NULL").where(own != key)
    leave = others.select(*id_keys, F.col("hash").alias("_hash")).distinct()
    rows = documents.select("*", *id_keys, F.xxhash64("text").alias("_hash"))
    return rows.join(leave, names, "left_anti").dropDuplicates(names).select(documents.columns)
