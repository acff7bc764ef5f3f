"""Which hashes of a set other sets have too, counted exactly in a corpus of any size.

Tasks deal the hashes of a portion of their texts by the first 12 bits, 6 bytes a hash.
Where they arrive, hashes of a single set are dropped, and only the others go back to
their portion.  No table of all hashes is held anywhere.  Hashes are told apart by their
first 44 bits, the ``names``; two hashes with one name count as shared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from widekey.llm.arrays import pieces, utf8
from widekey.llm.repeats import PORTION
from widekey.llm.rows import runs

#: Rows of hashes have a span of 0 or more, the first bits of their names.  One row of each
#: portion has a span below 0, and the ids and sizes of the sets as names and owners.
PACKED = "span int, portion bigint, names binary, owners binary, levels binary"

#: Gives the id and the distinct hashes of the set of each text that has one.
Sets = Callable[[pa.Array], Iterator[tuple[int, np.ndarray]]]

#: Picks names of a set, given its size and its shared names with their levels.
Choice = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def _binary(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between each two ``ends``."""
    offsets = pa.py_buffer((ends * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(values))])


def _batch(span: np.ndarray, portion: np.ndarray, *packed: pa.Array) -> pa.RecordBatch:
    columns = [pa.array(span, pa.int32()), pa.array(portion, pa.int64()), *packed]
    return pa.RecordBatch.from_arrays(columns, ["span", "portion", "names", "owners", "levels"])


def _portions(batches: Iterator[pa.RecordBatch], sets: Sets) -> Iterator[dict[int, np.ndarray]]:
    """Different sets by id, as many as have about ``PORTION`` hashes."""
    held: dict[int, np.ndarray] = {}
    size = 0
    for batch in pieces(batches):
        for name, own in sets(batch.column("text")):
            if name not in held:
                held[name] = own
                size += len(own)
            if size > PORTION or len(held) == 1 << 16:
                yield held
                held, size = {}, 0
    if held:
        yield held


def _dealt(held: dict[int, np.ndarray], portion: int) -> Iterator[pa.RecordBatch]:
    """The rows of one portion."""
    sizes = np.array([len(x) for x in held.values()], np.uint32)
    owner = np.repeat(np.arange(len(held), dtype=np.uint64), sizes)
    keys = np.sort(np.concatenate(list(held.values())) >> np.uint64(20) << np.uint64(16) | owner)
    span = (keys >> np.uint64(48)).astype(np.int32)
    at = np.flatnonzero(np.append(True, span[1:] != span[:-1]))
    names, owners = (keys >> np.uint64(16)).astype(np.uint32), keys.astype(np.uint16)
    ends = np.append(at, len(keys))
    empty = pa.array([b""] * len(at), pa.binary())
    yield _batch(span[at], np.full(len(at), portion), _binary(names, ends), _binary(owners, ends), empty)
    about = [pa.array([x], pa.binary()) for x in (np.array(list(held), np.int64).tobytes(), sizes.tobytes(), b"")]
    yield _batch([-1 - portion % (1 << 12)], [portion], *about)


def _shared(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """The rows of one span without names that occur once; the level is the logarithm to
    base 2 of how many sets have the name."""
    if rows["span"][0].as_py() < 0:
        yield from rows.to_batches()
        return
    data, ends = utf8(rows["names"])
    names, owners = data.view(np.uint32), utf8(rows["owners"])[0].view(np.uint16)
    keys = np.sort(names.astype(np.uint64) << np.uint64(32) | np.arange(len(names), dtype=np.uint64))
    name, place = keys >> np.uint64(32), keys.astype(np.uint32)
    times = np.diff(np.flatnonzero(np.r_[True, name[1:] != name[:-1], True]))
    levels = np.zeros(len(names), np.uint8)
    levels[place] = np.repeat(np.log2(times).astype(np.uint8), times)
    kept = np.flatnonzero(levels)
    at = np.searchsorted(kept, ends // 4)
    packed = [_binary(x[kept], at) for x in (names, owners, levels)]
    found = _batch(rows["span"].to_numpy(), rows["portion"].to_numpy(), *packed)
    yield found.filter(pa.array(np.diff(at) > 0))


def _chosen(rows: pa.Table, choose: Choice) -> Iterator[pa.RecordBatch]:
    """The names chosen for each set of one portion."""
    about = rows.filter(pc.less(rows["span"], 0))
    ids, sizes = utf8(about["names"])[0].view(np.int64), utf8(about["owners"])[0].view(np.uint32)
    rows = rows.filter(pc.greater_equal(rows["span"], 0))
    data, ends = utf8(rows["names"])
    names = np.repeat(rows["span"].to_numpy().astype(np.uint64) << np.uint64(32), np.diff(ends) // 4) | data.view(np.uint32)
    owners, levels = utf8(rows["owners"])[0].view(np.uint16), utf8(rows["levels"])[0]
    order = np.argsort(owners, kind="stable")
    names, levels = names[order], levels[order]
    at = np.searchsorted(owners[order], np.arange(len(ids) + 1))
    parts = [choose(int(n), names[a:b], levels[a:b]) for n, a, b in zip(sizes, at[:-1], at[1:], strict=True)]
    part = np.concatenate(parts).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(np.repeat(ids, [len(x) for x in parts]))], ["part", "class"])


def shared_hashes(documents: DataFrame, sets: Sets, choose: Choice) -> DataFrame:
    """``part``, a name that ``choose`` picked, and ``class``, the id of the set it is of.

    A set that several portions have counts, and comes out, once for each.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, held in enumerate(_portions(batches, sets)):
            yield from _dealt(held, first + number)

    def pick(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        return _chosen(rows, choose)

    dealt = documents.select("text").mapInArrow(deal, PACKED).repartition("span").sortWithinPartitions("span")
    shared = dealt.mapInArrow(lambda batches: runs(batches, ["span"], _shared), PACKED)
    back = shared.repartition("portion").sortWithinPartitions("portion")
    return back.mapInArrow(lambda batches: runs(batches, ["portion"], pick), "part bigint, class bigint")
