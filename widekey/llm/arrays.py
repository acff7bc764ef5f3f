"""Texts as flat numpy arrays: bytes, words, word hashes and shingles.

The functions take a whole batch of texts at once.  Texts are UTF-8 bytes laid
end to end in ``data``; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``.  A
null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time, so that temporary arrays stay small beside the text.
CHUNK = 1 << 19

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)

#: ASCII capitals to small letters; other bytes stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Space and the control characters from tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of an Arrow string or binary column."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text; a longer text
    is a batch of its own."""
    for batch in batches:
        _, offsets = utf8(batch.column(column))
        start = 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int, base: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[:1] = 1
    return np.cumprod(p, dtype=np.uint64)


_UP, _DOWN = _powers(2 * CHUNK, _BASE), _powers(2 * CHUNK, pow(_BASE, -1, 1 << 64))


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n <= len(_UP):
        return _UP, _DOWN
    return _powers(n, _BASE), _powers(n, pow(_BASE, -1, 1 << 64))


def word_hashes(data: np.ndarray, offsets: np.ndarray, gap: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and for each text where its words begin.

    A word is a run of bytes outside ``gap`` with ASCII capitals lowered; it
    ends with its text.  The words of text ``i`` are ``hashes[at[i]:at[i + 1]]``.
    """
    bounds = np.zeros(len(data) + 1, bool)
    bounds[offsets] = True
    hashes, starts = [], []
    begin = 0
    while begin < len(data):
        end = min(begin + CHUNK, len(data))
        while end < len(data) and not (gap[data[end]] or bounds[end]):
            step = gap[data[end : end + CHUNK]] | bounds[end : min(end + CHUNK, len(data))]
            hit = int(step.argmax())
            end += hit if step[hit] else len(step)
        part = LOWER[data[begin:end]]
        inside = ~gap[part]
        first = inside.copy()
        first[1:] &= ~inside[:-1] | bounds[begin + 1 : end]
        at = np.flatnonzero(first)
        if len(at):
            up, down = _tables(len(part))
            value = _BYTE[part]
            value *= up[: len(part)]
            value *= inside
            hashes.append(mix(np.add.reduceat(value, at) * down[at]))
            starts.append(at + begin)
        begin = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    starts = np.concatenate(starts)
    return np.concatenate(hashes), np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``n`` words of one text.

    A text of fewer words, but not none, is one shingle as a whole.
    """
    size = min(n, len(words))
    if not size:
        return words
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = total * _STEP + words[i : len(words) - size + 1 + i]
    return np.unique(mix(total + np.uint64(size)))
