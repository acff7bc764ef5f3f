"""Stretches of words that repeat with one period, found by string synchronising sets.

A *run* is a stretch whose smallest period fits in it at least ``POWER`` times and
that no neighbouring word extends.  All texts of a batch are laid end to end with a
mark of its own after each, so that numpy works on one long row of words and no run
crosses a text.

Periods below ``FIRST_SCALE`` are found by comparing words directly.  For each
power of two ``t`` from there on, hashes select a synchronising set: the places
where the least hash of the next ``t + 1`` stretches of ``t`` words stands at either
end.  Equal surroundings give equal choices, so inside a run the chosen places
repeat with its period.  Neighbours with the same next ``2 t`` words thus propose
their distance as a period, from ``t`` to ``2 t``.  Stretches that lie in a run with
a period of at most ``t / 4`` are left out of the set, which keeps it small in very
repetitive texts; those periods were found at a smaller scale.

Every proposal is checked, and extended, by comparing the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widekey.llm.arrays import mix, utf8

#: How often a run holds its period at least.  The choice of places relies on it.
POWER = 4

#: Words in the shortest run.
LEAST_LENGTH = 6

#: The first scale with a synchronising set; shorter periods are compared directly.
FIRST_SCALE = 4

#: Bytes of text handled at a time; a longer text is handled alone, as a whole.
SLICE = 4 << 20

_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


def _short_runs(words: np.ndarray, period: int) -> list[tuple[int, int, int]]:
    """(start, end, period) of the runs with a period below ``FIRST_SCALE``."""
    same = np.concatenate(([0], words[:-period] == words[period:], [0])).astype(np.int8)
    edges = np.flatnonzero(np.diff(same))
    start, end = edges[::2], edges[1::2] + period
    long = end - start >= POWER * period
    start, end = start[long], end[long]
    if period > 1:
        # 2 and 3 are prime: a smaller period can only be 1.
        smaller = np.logical_and.reduce([words[start] == words[start + k] for k in range(1, period)])
        start, end = start[~smaller], end[~smaller]
    return [(s, e, period) for s, e in zip(start.tolist(), end.tolist(), strict=True)]


def _synchronising(hashes: np.ndarray, left_out: np.ndarray, scale: int) -> np.ndarray:
    """The chosen places: the least hash among the next ``scale`` + 1 is first or last."""
    value = np.where(left_out, _NEVER, hashes)
    least, width = value, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:-1], value[scale:])
    first, last = value[: len(least)], value[scale:]
    return np.flatnonzero(((first == least) | (last == least)) & (least != _NEVER))


def _proposals(chosen: np.ndarray, context: np.ndarray, scale: int) -> Iterator[tuple[int, int, int]]:
    """(start, end, period) of stretches that repeat, by hashes of ``2 * scale`` words."""
    order = np.argsort(context, kind="stable")
    place, context = chosen[order], context[order]
    period = np.diff(place)
    near = (context[1:] == context[:-1]) & (period >= scale) & (period < 2 * scale)
    start, period = place[:-1][near], period[near]
    order = np.lexsort((start, period))
    start, period = start[order], period[order]
    if not len(start):
        return
    # Two proposals of one period that share at least that many words are one run.
    apart = (np.diff(period) != 0) | (np.diff(start) > 2 * scale)
    head = np.flatnonzero(np.concatenate(([True], apart)))
    tail = np.append(head[1:], len(start)) - 1
    end = start[tail] + period[tail] + 2 * scale
    start, period = start[head], period[head]
    # The set may miss up to ``scale`` words on either side of a run.
    long = end - start >= POWER * period - 2 * scale
    yield from zip(start[long].tolist(), end[long].tolist(), period[long].tolist(), strict=True)


def _extend(words: np.ndarray, start: int, end: int, period: int) -> tuple[int, int]:
    """The stretch with all neighbouring words that keep its period."""
    step = 64
    while start:
        size = min(step, start)
        differs = np.flatnonzero(words[start - size : start] != words[start - size + period : start + period])
        if len(differs):
            start += int(differs[-1]) + 1 - size
            break
        start, step = start - size, 2 * step
    step = 64
    while end < len(words):
        size = min(step, len(words) - end)
        differs = np.flatnonzero(words[end : end + size] != words[end - period : end - period + size])
        if len(differs):
            end += int(differs[0])
            break
        end, step = end + size, 2 * step
    return start, end


def find_runs(words: np.ndarray, offsets: np.ndarray, least_length: int = LEAST_LENGTH) -> np.ndarray:
    """Start, end and period of every run, by text, start and period.

    ``words`` holds one number for each distinct word.  The words of text ``i`` are
    ``words[offsets[i]:offsets[i + 1]]``; starts and ends are places in ``words``.
    """
    texts = len(offsets) - 1
    marks = offsets[1:] + np.arange(texts)
    row = np.zeros(len(words) + texts, np.int64)
    inside = np.ones(len(row), bool)
    inside[marks] = False
    row[inside] = words
    row[marks] = np.arange(texts) + (int(words.max()) + 1 if len(words) else 0)
    runs = [run for period in range(1, FIRST_SCALE) if period < len(row) for run in _short_runs(row, period)]

    # Texts too short for a scale leave the row; ``place`` keeps where words stood.
    place, length, hashes, scale = np.arange(len(row)), np.diff(offsets), mix(row.astype(np.uint64) + _LEFT), 1
    part = row
    while True:
        if scale >= FIRST_SCALE:
            stays = length >= POWER * scale
            if not stays.any():
                break
            if not stays.all():
                stay = np.repeat(stays, length + 1)
                hashes = hashes[stay[: len(hashes)]][: int(stay.sum()) - scale + 1]
                part, place, length = part[stay], place[stay], length[stays]
        if len(hashes) <= scale:
            break
        double = mix(hashes[:-scale] * _LEFT + mix(hashes[scale:] + _RIGHT))
        if scale >= FIRST_SCALE:
            depth = np.zeros(len(part) + 1, np.int32)
            known = [(s, e) for s, e, period in runs if 4 * period <= scale <= e - s]
            if known:
                start, end = np.searchsorted(place, np.array(known).T)
                here = (start < len(place)) & (place[np.minimum(start, len(place) - 1)] == [s for s, _ in known])
                np.add.at(depth, start[here], 1)
                np.add.at(depth, end[here] - scale + 1, -1)
            chosen = _synchronising(hashes, np.cumsum(depth)[: len(hashes)] > 0, scale)
            for start, end, period in _proposals(chosen, double[chosen], scale):
                if (part[start : end - period] == part[start + period : end]).all():
                    start, end = _extend(part, start, end, period)
                    if end - start >= POWER * period:
                        runs.append((int(place[start]), int(place[end - 1]) + 1, period))
        hashes, scale = double, 2 * scale
    found = np.array(sorted((s, p, e) for s, e, p in runs if e - s >= least_length), np.int64).reshape(-1, 3)
    found = found[:, [0, 2, 1]]
    # Each earlier text has put one mark into the row.
    found[:, :2] -= np.searchsorted(marks, found[:, 0])[:, None]
    return found


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in order, and where those of each text begin.

    Words are parted by spaces and the control characters from tab to carriage
    return; a null text has none.
    """
    lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    words, offsets = lists.flatten(), np.asarray(lists.offsets, np.int64)
    # A text that begins or ends with white space gives an empty first or last word.
    full = np.asarray(pc.binary_length(words)) > 0
    return words.filter(pa.array(full)), np.concatenate(([0], np.cumsum(full)))[offsets - offsets[0]]


def _join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(offsets), words), pa.scalar(" ", words.type))


def _runs_of(texts: pa.Array, least_length: int) -> pa.StructArray:
    words, offsets = split_words(texts)
    numbers = np.asarray(words.dictionary_encode().indices, np.int64)
    start, end, period = find_runs(numbers, offsets, least_length).T
    depth = np.zeros(len(words) + 1, np.int32)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, end, -1)
    kept = np.cumsum(depth)[:-1] == 0
    text = np.searchsorted(offsets, start, "right") - 1
    runs = pa.StructArray.from_arrays(
        [pa.array(start - offsets[text]), pa.array(end - start), pa.array(period)], ["start", "length", "period"]
    )
    by_text = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32))
    left = _join_words(words.filter(pa.array(kept)), np.concatenate(([0], np.cumsum(kept)))[offsets])
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(by_text, runs), left.cast(pa.string())], ["runs", "collapsed"]
    )


def _finder(least_length: int):
    kind = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"

    @F.arrow_udf(kind)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            _, offsets = utf8(texts)
            found, start = [], 0
            while start < len(texts):
                stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE, "right")) - 1)
                found.append(_runs_of(texts.slice(start, stop - start), least_length))
                start = stop
            yield pa.concat_arrays(found)

    return find


def collapse_runs(documents: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """``documents`` with the ``runs`` of each text and the text without repeats.

    ``runs`` lists start (a word number from 0), length and period in words, by start
    and period.  ``collapsed`` holds the words, parted by one space, that no run
    contains after its first period.  Words compare exactly.  A null text, and one
    without words, has no runs and an empty ``collapsed``.  Every row is judged by
    itself, so repeated rows agree.  Columns of these two names are replaced; others
    stay.
    """
    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in ("runs", "collapsed")]
    found = documents.select(*kept, _finder(least_length)("text").alias("collapsed"))
    return found.withColumns({"runs": F.col("collapsed.runs"), "collapsed": F.col("collapsed.collapsed")})
