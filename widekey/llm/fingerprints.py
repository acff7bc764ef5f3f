"""Document fingerprints by locally consistent parsing.

A text's bytes are cut into short phrases at places that only the bytes nearby
decide; each phrase is replaced by its name (a hash of its parts), and the names
are parsed in the same way, level by level.  Deterministic coin tossing finds the
cuts: it shrinks neighbouring distinct names to labels below 6 and cuts at the
labels' local maxima.  Equal passages therefore get equal interior phrases
wherever they stand.  The fingerprint is a fixed-size sketch of the set of phrase
names of one level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from widekey.llm.arrays import mix, pieces, utf8

#: Parsing levels; the names of the last one describe the text.  Phrases grow
#: about threefold a level, to some 25 bytes at level 3.
LEVELS = 3

#: Sketch slots, one byte each.
SLOTS = 128

#: Bytes of text parsed at a time; a longer text is parsed alone.
SLICE = 1 << 18

_BYTE_NAMES = mix(np.arange(1, 257, dtype=np.uint64))
_PLACE = mix(np.arange(1000, 1064, dtype=np.uint64)) | np.uint64(1)
_SLOT_FACTORS = mix(np.arange(5000, 5000 + SLOTS, dtype=np.uint64)) | np.uint64(1)
#: The lowest set bit of each 16-bit number; 15 for zero.
_LOWEST = np.array([15] + [(i & -i).bit_length() - 1 for i in range(1, 1 << 16)], np.uint8)


def _toss(labels: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One round of coin tossing: where each label first differs from its left
    neighbour's bits, and which bit it has there."""
    left = np.empty_like(labels)
    left[1:] = labels[:-1]
    left[first] = ~labels[first]
    place = _LOWEST[labels ^ left]
    return (2 * place + ((labels >> place) & 1)).astype(np.uint8)


def parse(names: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The next level's names, and where each text's begin.

    A run of equal names becomes one name first, so that neighbours differ.
    """
    if not len(names):
        return names, offsets
    first = np.zeros(len(names) + 1, bool)
    first[offsets] = True
    first = first[:-1]
    head = first.copy()
    head[1:] |= names[1:] != names[:-1]
    at = np.flatnonzero(head)
    length = np.diff(at, append=len(names))
    names, first = names[at], first[at]
    names = np.where(length > 1, mix(names + length.astype(np.uint64)), names)
    labels = (names & np.uint64(0xFFFF)).astype(np.uint16)
    starts = np.flatnonzero(first)
    for _ in range(4):
        labels = _toss(labels, starts)
    cut = np.zeros(len(names), bool)
    cut[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] >= labels[2:])
    # A text's last name has no right neighbour; the next text must not decide.
    cut[starts[1:] - 1] = False
    cut[starts] = True
    at = np.flatnonzero(cut)
    length = np.diff(at, append=len(names))
    place = np.arange(len(names)) - np.repeat(at, length)
    phrases = mix(np.add.reduceat(names * _PLACE[place % len(_PLACE)], at) + length.astype(np.uint64))
    return phrases, np.append(np.searchsorted(at, starts), len(at))


def sketches(data: np.ndarray, offsets: np.ndarray, levels: int = LEVELS) -> np.ndarray:
    """One row of ``SLOTS`` bytes for each text; zeros for an empty one."""
    out = np.zeros((len(offsets) - 1, SLOTS), np.uint8)
    filled = np.flatnonzero(np.diff(offsets))
    if not len(filled):
        return out
    names, at = _BYTE_NAMES[data], np.append(offsets[filled], offsets[-1])
    for _ in range(levels):
        names, at = parse(names, at)
    # A least value under each of many hash functions (min-wise hashing).
    for slot, factor in enumerate(_SLOT_FACTORS):
        least = np.minimum.reduceat(names * factor ^ (names >> np.uint64(29)), at[:-1])
        out[filled, slot] = mix(least) >> np.uint64(56)
    return out


def text_sketches(texts: pa.Array) -> np.ndarray:
    """The sketch of each text, parsed ``SLICE`` bytes at a time."""
    data, offsets = utf8(texts)
    out, start = np.zeros((len(texts), SLOTS), np.uint8), 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE, "right")) - 1)
        part = data[offsets[start] : offsets[stop]]
        out[start:stop] = sketches(part, offsets[start : stop + 1] - offsets[start])
        start = stop
    return out


def _digits(rows: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in rows]


def _alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    # One in 256 unlike slots agree by chance.
    return np.clip(((a == b).mean(axis=1) - 1 / 256) / (1 - 1 / 256), 0, 1)


@F.pandas_udf(StringType())
def _fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series(_digits(text_sketches(pa.array(texts, pa.large_binary(), from_pandas=True))), dtype=object)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as hexadecimal digits, two for each slot.

    Equal texts have equal fingerprints.  Null and empty texts have all zeros.
    Long texts are parsed whole.
    """
    return _fingerprint(F.coalesce(text, F.lit("")).cast("binary"))


@F.pandas_udf(DoubleType())
def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(_alike(*(np.frombuffer(bytes.fromhex("".join(x)), np.uint8).reshape(len(x), SLOTS) for x in (a, b))))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity, 0 to 1, of two fingerprints' phrase sets."""
    return _likeness(a, b)


def compare_texts(rows: DataFrame, *others: str) -> DataFrame:
    """Compare the column ``text`` with the text columns ``others`` of the same row.

    Each text column ``c`` is replaced by ``c_fingerprint``, and each of ``others``
    also gives ``c_likeness``, as ``fingerprint`` and ``likeness`` do.  One Python
    pass makes them all.  Null texts count as empty; further columns stay, but for
    those with the new names, which are replaced.
    """
    made = [f"{c}_fingerprint" for c in ("text", *others)] + [f"{c}_likeness" for c in others]
    rows = rows.drop(*made)
    kept = [c for c in rows.columns if c not in ("text", *others)]
    schema = rows.select(*kept).schema
    for name in made:
        schema = schema.add(name, DoubleType() if name.endswith("_likeness") else StringType())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(iter([whole])):
                found = [text_sketches(batch.column(c)) for c in ("text", *others)]
                new = [pa.array(_digits(x), pa.string()) for x in found] + [pa.array(_alike(found[0], x)) for x in found[1:]]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *new], [*kept, *made])

    return rows.mapInArrow(compare, schema)
