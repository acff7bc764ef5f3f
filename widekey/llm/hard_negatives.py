"""Hard negatives for contrastive training: unlike labels, but nearly alike vectors.

The rows are dealt to tiles, and each tile's task gets all anchors after its rows.
It scores blocks of anchors against blocks of rows as integer matrix products and
keeps the best few of each score window.  The best of all tiles are then merged.
One pass finds the positives of each anchor, whose scores set the windows in which a
second pass looks for negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from widekey.llm.strassen import largest_product, multiply
from widekey.plans.lineage import cut_lineage

#: Vector components become whole numbers after multiplication by this.
SCALE = 256

#: Most vector components in a tile, which a task holds in memory.
TILE_COMPONENTS = 1 << 24

#: Anchors and rows scored at a time.
ANCHOR_BLOCK, ROW_BLOCK = 256, 4096

_LEAST, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


class Best:
    """The ``size`` best rows for each of ``anchors`` anchors with scores from ``low`` to ``high``."""

    def __init__(self, low: np.ndarray, high: np.ndarray, size: int):
        self.low, self.high, self.size = low.copy(), high, size
        self.anchor = self.score = self.row = np.zeros(0, np.int64)

    def add(self, anchor: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        """Merge more candidates; ``low`` rises to the worst score that still counts."""
        fits = (score >= self.low[anchor]) & (score <= self.high[anchor])
        if not fits.any():
            return
        anchor = np.concatenate([self.anchor, anchor[fits]])
        score = np.concatenate([self.score, score[fits]])
        row = np.concatenate([self.row, row[fits]])
        # ~score falls as the score rises, and never overflows.
        order = np.lexsort((row, ~score, anchor))
        anchor, score, row = anchor[order], score[order], row[order]
        rank = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
        last = rank == self.size - 1
        self.low[anchor[last]] = score[last]
        kept = rank < self.size
        self.anchor, self.score, self.row = anchor[kept], score[kept], row[kept]


def _matrix(column: pa.ListArray, width: int = 0) -> np.ndarray:
    """Lists of numbers as rows, filled up with zeros to the longest or to ``width``."""
    length = np.diff(np.asarray(column.offsets))
    out = np.zeros((len(column), max(width, int(length.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < length[:, None]] = np.asarray(column.flatten())
    return out


class _Tile:
    """The rows of one tile: ids, labels and a matrix with a row for each vector."""

    def __init__(self, parts: list[pa.RecordBatch]):
        table = pa.Table.from_batches(parts).combine_chunks()
        ids, labels = (np.asarray(table[c].combine_chunks(), np.int64) for c in ("id", "label"))
        vectors = _matrix(table["vector"].combine_chunks())
        if len(np.unique(ids)) < len(ids):
            order = np.lexsort((*vectors.T[::-1], labels, ids))
            first = order[np.unique(ids[order], return_index=True)[1]]
            ids, labels, vectors = ids[first], labels[first], vectors[first]
        self.ids, self.labels, self.vectors = ids, labels, vectors


def _best_of_tile(tile: _Tile, anchors: pa.RecordBatch, same: bool, size: int) -> pa.RecordBatch:
    ids, labels = (np.asarray(anchors.column(c), np.int64) for c in ("id", "label"))
    vectors = _matrix(anchors.column("vector"), tile.vectors.shape[1])
    rows = np.pad(tile.vectors, ((0, 0), (0, vectors.shape[1] - tile.vectors.shape[1])))
    if largest_product(vectors, rows.T) > _MOST:
        raise OverflowError("the inner product of two vectors may not fit in 64 bits")
    low, high = _matrix(anchors.column("low")), _matrix(anchors.column("high"))
    # An anchor with fewer windows than others has none from 0 down to -1.
    missing = np.arange(low.shape[1]) >= np.diff(np.asarray(anchors.column("low").offsets))[:, None]
    high[missing] = -1
    windows = [Best(low[:, i], high[:, i], size) for i in range(low.shape[1])]
    # A small first block soon gives limits that few later scores reach.
    start, stop = 0, ROW_BLOCK // 8
    while start < len(rows) and windows:
        score = multiply(vectors, rows[start:stop].T)
        least = np.min([w.low for w in windows], axis=0)
        most = np.max([w.high for w in windows], axis=0)
        anchor, row = np.nonzero((score >= least[:, None]) & (score <= most[:, None]))
        row += start
        fits = ((labels[anchor] == tile.labels[row]) == same) & (ids[anchor] != tile.ids[row])
        anchor, row = anchor[fits], row[fits]
        for window in windows:
            window.add(anchor, score[anchor, row - start], tile.ids[row])
        start, stop = stop, stop + ROW_BLOCK
    # A row that is among the best of several windows is sent once.
    found = [np.stack([w.anchor, w.row, w.score]) for w in windows]
    anchor, row, score = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((3, 0), np.int64)
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[anchor], row, score)], ["anchor_id", "id", "score"])


def _search(rows: DataFrame, anchors: DataFrame, tiles: int, same: bool, size: int) -> DataFrame:
    """anchor_id, id and score of the best rows of each tile for each anchor window."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        tile = None
        for batch in batches:
            first = int(np.count_nonzero(~np.asarray(batch.column("anchor"))))
            if first:
                held.append(batch.slice(0, first))
            if first == len(batch) or not held and tile is None:
                continue
            tile = tile or _Tile(held)
            held = []
            for start in range(first, len(batch), ANCHOR_BLOCK):
                # Taking rows, unlike slicing, leaves lists that start at 0.
                block = batch.take(pa.array(range(start, min(start + ANCHOR_BLOCK, len(batch)))))
                yield _best_of_tile(tile, block, same, size)

    none = F.lit(None).cast("array<bigint>")
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("tile")
    dealt = rows.select(
        F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("int").alias("tile"), F.lit(False).alias("anchor"), "id", "label", "vector",
        none.alias("low"), none.alias("high"),
    ).union(anchors.select(everywhere, F.lit(True), "id", "label", "vector", "low", "high"))
    dealt = dealt.repartitionById(tiles, F.col("tile")).sortWithinPartitions("anchor")
    return dealt.mapInArrow(work, "anchor_id bigint, id bigint, score bigint")


def _ranked(found: DataFrame, keys: list[str], size: int) -> DataFrame:
    """The ``size`` best rows of each group; Spark cuts each task's rows before it shuffles."""
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
) -> DataFrame:
    """The best negatives of each anchor for each of its positives.

    ``vectors`` has an integer ``vec_id`` and ``label`` and an ``embedding`` of floats;
    ``is_anchor`` tells which rows to search for.  A score is the inner product of two
    vectors, whose components count as ``floor(SCALE * x)``.  Positives are the best
    other rows with the anchor's label.  Negatives are the best rows of other labels
    that score from ``least_percent`` to ``most_percent`` of the positive's score.
    Higher scores come first, and smaller ids among equal ones.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.  Rows with a null id, label or vector, or with a component that is
    null or not finite, take no part.  Of rows with one id, the one with the least
    label, then vector, counts.  A shorter vector ends in zeros.  An anchor without
    positives, and a positive without negatives, has no rows.  Other columns are
    ignored.  A product that may not fit in 64 bits fails the job.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(x * 0 == 0, F.lit(False)))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.col("label").cast("bigint").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    )
    size = vectors.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.size("embedding")), F.lit(0)).alias("components"),
        F.count_if(is_anchor).alias("anchors"),
    ).first()
    # Each tile gets all anchors.  More tiles than memory asks for give more tasks, while
    # the anchors' copies stay in proportion to the table.
    parallel = min(vectors.sparkSession.sparkContext.defaultParallelism, 2 * size.rows // max(1, size.anchors))
    tiles = max(1, parallel, -(-size.components // TILE_COMPONENTS))

    own = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    everything = [F.array(F.lit(int(x))).alias(name) for x, name in ((_LEAST, "low"), (_MOST, "high"))]
    found = _ranked(_search(rows, own.select("*", *everything), tiles, True, positives), ["anchor_id"], positives)
    score = F.col("score").cast("decimal(20,0)")
    limits = found.select(
        "anchor_id",
        F.col("id").alias("positive_id"),
        F.col("score").alias("positive_score"),
        F.ceil(score * least_percent / 100).cast("bigint").alias("low"),
        F.floor(score * most_percent / 100).cast("bigint").alias("high"),
    )
    limits = cut_lineage(limits.where("low <= high"))
    # At most ``positives`` rows for each anchor.
    windows = limits.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("low", "high")).alias("w"))
    windowed = own.join(windows, "id").select("id", "label", "vector", F.col("w.low").alias("low"), F.col("w.high").alias("high"))
    found = _search(rows, windowed, tiles, False, negatives).join(limits, "anchor_id").where("score BETWEEN low AND high")
    return _ranked(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
