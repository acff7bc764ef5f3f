"""How frequent hashes are, without moving each hash with its row.

Tasks send only the first 44 bits of each hash, dealt by the first 12 of these, so a
hash costs 4 bytes.  What comes back is a table of fixed size.  It only steers later
work, so it does no harm that hashes with the same first bits count as one.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from widekey.llm.arrays import pieces
from widekey.llm.rows import runs

#: Hashes that a task sorts at a time.
PORTION = 2_000_000

#: First bits of a hash that give its place in the table of levels: 32 MiB.
PLACES = 25

#: Gives the hashes of a column of texts, each as often as it should count.
Hashes = Callable[[pa.Array], np.ndarray]


def _names(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(20)


def _counted(documents: DataFrame, hashes: Hashes) -> DataFrame:
    """``span`` (the first 12 bits) and lists of ``names`` and ``times`` of each task's hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in itertools.chain(pieces(batches), [None]):
            if batch is not None:
                held.append(_names(hashes(batch.column("text"))))
                size += len(held[-1])
            if size and (batch is None or size > PORTION):
                found, times = np.unique(np.concatenate(held), return_counts=True)
                span = (found >> np.uint64(32)).astype(np.int32)
                at = np.flatnonzero(np.append(True, span[1:] != span[:-1]))
                ends = pa.array(np.append(at, len(found)).astype(np.int32))
                names = found.astype(np.uint32).view(np.int32)
                lists = [pa.ListArray.from_arrays(ends, x) for x in (names, times.astype(np.int32))]
                yield pa.RecordBatch.from_arrays([pa.array(span[at]), *lists], ["span", "names", "times"])
                held, size = [], 0

    counts = documents.select("text").mapInArrow(count, "span int, names array<int>, times array<int>")
    return counts.repartition("span").sortWithinPartitions("span")


def _totals(rows: pa.Table, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of one span that occur at least ``least`` times, and how often."""
    names = pc.list_flatten(rows["names"]).to_numpy().view(np.uint32)
    found, place = np.unique(names, return_inverse=True)
    times = np.bincount(place, weights=pc.list_flatten(rows["times"]).to_numpy()).astype(np.int64)
    span = np.uint64(rows["span"][0].as_py()) << np.uint64(32)
    return found[times >= least].astype(np.uint64) | span, times[times >= least]


class Frequency:
    """About how many rows have a hash: 0 for one row, else the logarithm to base 2.

    Never too low, but a few hashes take the level of another one.
    """

    def __init__(self, levels: np.ndarray):
        self.levels = levels

    def __getstate__(self) -> bytes:
        # Few places are taken in a small corpus, so what is sent to the tasks shrinks.
        return zstandard.compress(self.levels.tobytes(), 1)

    def __setstate__(self, packed: bytes) -> None:
        self.levels = np.frombuffer(zstandard.decompress(packed), np.uint8)

    def level(self, hashes: np.ndarray) -> np.ndarray:
        return self.levels[(hashes >> np.uint64(64 - PLACES)).astype(np.int64)]


def frequency(documents: DataFrame, hashes: Hashes) -> Frequency:
    """The frequency levels of the hashes of all texts."""
    width = 1 << PLACES - 12

    def mark(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        found, times = _totals(rows, 2)
        levels = np.zeros(width, np.uint8)
        place = ((found >> np.uint64(44 - PLACES)) % np.uint64(width)).astype(np.int64)
        np.maximum.at(levels, place, np.log2(times).astype(np.uint8))
        if len(found):
            yield pa.RecordBatch.from_arrays([rows["span"][:1].combine_chunks(), pa.array([levels.tobytes()])], ["span", "levels"])

    marked = _counted(documents, hashes).mapInArrow(lambda batches: runs(batches, ["span"], mark), "span int, levels binary")
    levels = np.zeros((1 << 12, width), np.uint8)
    for span, own in marked.toLocalIterator():
        levels[span] = np.frombuffer(own, np.uint8)
    return Frequency(levels.reshape(-1))
