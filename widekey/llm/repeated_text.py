"""Removing passages that already occur earlier in the corpus, byte for byte.

A sorted table of all suffixes would be many times the corpus.  This one is sparse:
it has only suffixes at *anchors*, which the bytes nearby decide.  The anchor of a
``SPAN``-byte string is the least of the hashes of its ``CORE``-byte pieces, so equal
strings have their anchors at the same offset, and comparing what surrounds equal
anchors finds every repeated string.

1.  Anchors are sorted by their hash, then by the hash of everything around them that
    a string through the anchor can reach, then by place.  An anchor whose
    surroundings came earlier is repeated as a whole.  One whose hash is unique is new.
2.  What is left are the ends of repeated passages, where surroundings agree in part.
    There the strings themselves are sorted by prefix hash, one offset after the
    other, and equal hashes are verified byte by byte.

Hashes of any stretch of text come from prefix polynomials in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from widekey.llm.arrays import _BYTE, _tables, mix, pieces, utf8
from widekey.llm.repeats import frequency
from widekey.llm.rows import runs
from widekey.plans.lineage import cut_lineage

#: Length of the repeated strings, and of the pieces that anchors are chosen from.
SPAN, CORE = 100, 32
REACH = SPAN - CORE

#: Bytes of a long text that are searched for anchors at a time.
SEGMENT = 1 << 19

#: Different surroundings of one anchor hash that one task compares.  Strings through
#: more frequent anchors are dealt out by their own hash instead.
GROUP = 20_000

#: Groups that the anchors of one very frequent hash are dealt to.
WAYS = 64

#: Null ids come after all others.
LAST = (1 << 63) - 1

#: A place is tag * PLACES + byte; the tag tells texts with equal ids apart.
PLACES = 1 << 40


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


class PrefixHashes:
    """Hashes of any stretch of some bytes."""

    def __init__(self, data: np.ndarray):
        up, self.down = _tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * up[: len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.down[start])


def anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place, hash and hash of the surroundings of each anchor of a text."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
    for begin in range(0, len(text) if len(text) >= SPAN else 0, SEGMENT):
        low, high = max(0, begin - 2 * SPAN), min(len(text), begin + SEGMENT + 2 * SPAN)
        hashes = PrefixHashes(text[low:high])
        at = np.arange(high - low - CORE + 1)
        core = hashes(at, at + CORE)
        least = _slide(core, REACH + 1, np.minimum)
        edge = np.zeros(REACH, np.uint64)
        # An anchor is the least of at least one string that it lies in.
        at = np.flatnonzero(_slide(np.concatenate([edge, least, edge]), REACH + 1, np.maximum) == core)
        at = at[(at + low >= begin) & (at + low < begin + SEGMENT)]
        left, right = np.maximum(at - REACH, 0), np.minimum(at + SPAN, high - low)
        found.append((at + low, core[at], hashes(left, right) + (at - left).astype(np.uint64)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _tag(text: np.ndarray) -> int:
    """22 bits that tell texts apart."""
    return int.from_bytes(blake2b(text.tobytes(), digest_size=4).digest(), "little") >> 10


def _packed(documents: DataFrame) -> DataFrame:
    """``id`` (nulls as LAST), ``tag`` and the compressed ``text`` of each row."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1)
        for batch in pieces(batches):
            data, at = utf8(batch.column("text"))
            texts = [data[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "id": batch.column("doc_id").fill_null(LAST),
                    "tag": pa.array([_tag(t) for t in texts], pa.int64()),
                    "text": pa.array([squeeze.compress(t.tobytes()) for t in texts], pa.binary()),
                }
            )

    return documents.select("doc_id", "text").mapInArrow(pack, "doc_id bigint, id bigint, tag bigint, text binary")


def _cores(texts: pa.Array) -> np.ndarray:
    """The hashes of all anchors of some texts."""
    data, at = utf8(texts)
    return np.concatenate([np.zeros(0, np.uint64), *[anchors(data[a:b])[1] for a, b in zip(at[:-1], at[1:], strict=True)]])


def _anchor_table(documents: DataFrame, group: int) -> DataFrame:
    """The anchors of all texts, without most of those that occur only once.

    ``way`` is 0, or one of ``WAYS`` groups where more than about ``group`` anchors have the hash.
    """
    frequencies = documents.sparkSession.sparkContext.broadcast(frequency(documents, _cores))
    hot = np.log2(group)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, limit=1 << 20):
            data, at = utf8(batch.column("text"))
            ids = batch.column("doc_id").fill_null(LAST).to_numpy()
            found = []
            for i, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)):
                if b - a >= SPAN:
                    place, core, around = anchors(data[a:b])
                    found.append((core, around, np.full(len(place), ids[i]), place + _tag(data[a:b]) * PLACES))
            if found:
                core, around, owner, place = (np.concatenate(x) for x in zip(*found, strict=True))
                level = frequencies.value.level(core)
                core, around, owner, place, level = (x[level > 0] for x in (core, around, owner, place, level))
                way = 1 + mix(owner.astype(np.uint64) ^ mix(place.astype(np.uint64))) % np.uint64(WAYS)
                way = np.where(level >= hot, way, 0).astype(np.int8)
                columns = [core.view(np.int64), around.view(np.int64), owner, place, way]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["core", "around", "id", "place", "way"])

    schema = "core bigint, around bigint, id bigint, place bigint, way tinyint"
    return documents.select("doc_id", "text").mapInArrow(find, schema)


def repeated_strings(ids: np.ndarray, places: np.ndarray, cores: np.ndarray, around: list[bytes], left: np.ndarray):
    """For each anchor the least and greatest offset before it at which a string through
    it starts that also starts earlier; (-1, -1) if there is none.

    ``around`` holds the surroundings, ``left`` how many of its bytes precede the anchor.
    """
    size = np.array([len(x) for x in around])
    table = np.zeros((len(around), REACH + SPAN), np.uint8)
    inside = np.arange(REACH + SPAN)[None, :]
    # All anchors in one column: shorter left sides are padded.
    inside = (inside >= REACH - left[:, None]) & (inside < REACH - left[:, None] + size[:, None])
    table[inside] = np.frombuffer(b"".join(around), np.uint8)
    up, _ = _tables(REACH + SPAN)
    sums = np.zeros((len(around), REACH + SPAN + 1), np.uint64)
    np.cumsum(_BYTE[table] * up[: REACH + SPAN], axis=1, out=sums[:, 1:])
    order = np.lexsort((places % PLACES, ids))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    low, high = np.full(len(around), -1), np.full(len(around), -1)
    for offset in range(REACH + 1):
        begin = REACH - offset
        rows = order[(left[order] >= offset) & (size[order] - left[order] >= SPAN - offset)]
        if len(rows) < 2:
            continue
        name = mix(sums[rows, begin + SPAN] - sums[rows, begin]) ^ mix(cores[rows])
        by = np.argsort(name, kind="stable")
        rows, name = rows[by], name[by]
        new = np.append(True, name[1:] != name[:-1])
        first = rows[np.flatnonzero(new)[np.cumsum(new) - 1]]
        copy = (ids[rows] != ids[first]) | (places[rows] % PLACES != places[first] % PLACES)
        rows, first = rows[copy], first[copy]
        same = (table[rows, begin : begin + SPAN] == table[first, begin : begin + SPAN]).all(axis=1)
        rows = rows[same]
        low[rows] = np.where(low[rows] < 0, offset, low[rows])
        high[rows] = offset
    return low, high


def _marks(table: DataFrame) -> DataFrame:
    """Of all anchors those repeated with their whole surroundings (``open`` is false),
    and the first with its surroundings if its core has others (``open``)."""
    start = F.col("place") % PLACES
    core, around = Window.partitionBy("core", "way"), Window.partitionBy("core", "way", "around").orderBy("id", start)
    first = F.first(F.struct("id", start.alias("start"))).over(around)
    several = F.min("around").over(core) != F.max("around").over(core)
    # A repeated row brings the first anchor again; it is no copy of itself.
    is_first = (F.col("first.id") == F.col("id")) & (F.col("first.start") == start)
    found = table.withColumn("first", first).withColumn("several", several).withColumn("open", is_first)
    # Where a hash was dealt to several ways, each has a first; these few are compared below.
    claim = F.when(F.col("open") & (F.col("way") > 0), F.col("around")).alias("claim")
    marks = cut_lineage(found.where("several OR way > 0 OR NOT open").select("core", "id", "place", "open", claim))
    claims = marks.where("claim IS NOT NULL")
    place = F.struct("id", start.alias("start"))
    first = claims.groupBy("core", "claim").agg(F.min(place).alias("first"))
    settled = claims.join(first, ["core", "claim"]).select("core", "id", "place", (place == F.col("first")).alias("open"))
    return marks.where("claim IS NULL").drop("claim").union(settled)


def _surroundings(texts: DataFrame, opened: DataFrame) -> DataFrame:
    """The bytes around each open anchor."""
    by_text = opened.groupBy("id", F.floor(F.col("place") / PLACES).alias("tag")).agg(
        F.collect_set(F.struct("place", "core", "hot")).alias("anchors")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor()
        for batch in batches:
            for owner, packed, marks in zip(*(batch.column(c) for c in ("id", "text", "anchors")), strict=True):
                text, marks = expand.decompress(packed.as_py()), pa.RecordBatch.from_struct_array(marks.values)
                at = marks.column("place").to_numpy() % PLACES
                left = np.minimum(at, REACH)
                around = [text[p - n : p + SPAN] for p, n in zip(at.tolist(), left.tolist(), strict=True)]
                columns = {"id": pa.array(np.full(len(at), owner.as_py())), "left": pa.array(left), "around": pa.array(around, pa.binary())}
                yield pa.RecordBatch.from_pydict({n: marks.column(n) for n in ("core", "place", "hot")} | columns)

    schema = "core bigint, place bigint, hot boolean, id bigint, left bigint, around binary"
    return texts.select("id", "tag", "text").join(by_text, ["id", "tag"]).select("id", "text", "anchors").mapInArrow(cut, schema)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches among surroundings sorted by core, many cores at a time."""

    def judge(rows: pa.Table) -> pa.RecordBatch:
        core, owner, place, left = (rows[c].to_numpy() for c in ("core", "id", "place", "left"))
        low, high = repeated_strings(owner, place, core.view(np.uint64), rows["around"].to_pylist(), left)
        hit = low >= 0
        columns = [owner[hit], place[hit] - high[hit], place[hit] - low[hit] + SPAN]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["id", "start", "stop"])

    held: list[pa.Table] = []

    def collect(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        held.append(rows)
        if sum(map(len, held)) >= GROUP:
            yield judge(pa.concat_tables(held))
            held.clear()

    yield from runs(batches, ["core"], collect)
    if held:
        yield judge(pa.concat_tables(held))


def _compare_hot(around: DataFrame) -> DataFrame:
    """The same for the most frequent anchors: every string goes to the task of its own hash."""
    most = F.least(F.col("left"), F.lit(REACH))
    offsets = F.sequence(F.greatest(F.lit(0), F.lit(SPAN) + F.col("left") - F.length("around")), most)
    strings = around.select("id", "place", "left", "around", F.explode(offsets).alias("offset")).select(
        "id",
        (F.col("place") - F.col("offset")).alias("start"),
        F.sha2(F.substring("around", F.col("left") - F.col("offset") + 1, F.lit(SPAN)), 256).alias("string"),
    )
    place = F.struct("id", (F.col("start") % PLACES).alias("start"))
    first = strings.groupBy("string").agg(F.min(place).alias("first"))
    return strings.join(first, "string").where(place != F.col("first")).select(
        "id", "start", (F.col("start") + SPAN).alias("stop")
    )


def repeated_spans(documents: DataFrame, texts: DataFrame, group: int = GROUP) -> DataFrame:
    """``id``, ``start`` and ``stop`` (places) of stretches that cover all repeated strings."""
    marks = _marks(_anchor_table(documents, group))
    reach = marks.where("NOT open").select("id", "place")
    opened = marks.where("open")
    hot = opened.groupBy("core").count().where(F.col("count") > group).select("core", F.lit(True).alias("hot"))
    opened = opened.join(hot, "core", "left").select("core", "id", "place", F.coalesce("hot", F.lit(False)).alias("hot"))
    around = cut_lineage(_surroundings(texts, opened))
    ends = around.where("NOT hot").repartition("core").sortWithinPartitions("core").mapInArrow(
        _compare, "id bigint, start bigint, stop bigint"
    )
    # All strings through an anchor that is repeated as a whole; the text's ends cut them off.
    whole = reach.select("id", (F.col("place") - F.least(F.col("place") % PLACES, F.lit(REACH))).alias("start"), (F.col("place") + SPAN).alias("stop"))
    return whole.union(ends).union(_compare_hot(around.where("hot")))


def remove_repeated_text(documents: DataFrame, group: int = GROUP) -> DataFrame:
    """What is left of each text without the strings of ``SPAN`` bytes that start earlier too.

    Earlier means in a text with a smaller doc_id (null ids last), or earlier in the same
    one.  Strings are judged on the given texts and may overlap.  Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``removed`` (maximal runs as structs of start and stop byte),
    ``kept`` (the remaining bytes, which may break a character) and ``kept_sha256``.  Null
    texts are empty.  Rows with equal ids are one document for this purpose: where both
    have a string at the same byte, neither loses it.
    """
    texts = _packed(documents)
    spans = repeated_spans(documents, texts, group)
    by_text = spans.groupBy("id", F.floor(F.col("start") / PLACES).alias("tag")).agg(
        F.collect_set(F.struct((F.col("start") % PLACES).alias("start"), (F.col("stop") % PLACES).alias("stop"))).alias("spans")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor()
        for batch in batches:
            for i in range(len(batch)):
                text = expand.decompress(batch.column("text")[i].as_py())
                spans = batch.column("spans")[i].values
                edge = np.zeros(len(text) + 1, np.int32)
                if spans is not None:
                    np.add.at(edge, spans.field("start").to_numpy(), 1)
                    np.add.at(edge, np.minimum(spans.field("stop").to_numpy(), len(text)), -1)
                gone = np.cumsum(edge[:-1]) > 0
                turns = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                row = {
                    "doc_id": batch.column("doc_id")[i].as_py(),
                    "n_bytes": len(text),
                    "n_removed": len(text) - len(kept),
                    "removed": [{"start": a, "stop": b} for a, b in turns.tolist()],
                    "kept": kept,
                    "kept_sha256": sha256(kept).hexdigest(),
                }
                yield pa.RecordBatch.from_pylist([row], _RESULT)

    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, removed array<struct<start: bigint, stop: bigint>>, kept binary, kept_sha256 string"
    return texts.join(by_text, ["id", "tag"], "left").select("doc_id", "text", "spans").mapInArrow(cut, schema)


_RESULT = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_bytes", pa.int64()),
        ("n_removed", pa.int64()),
        ("removed", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
        ("kept", pa.binary()),
        ("kept_sha256", pa.string()),
    ]
)
