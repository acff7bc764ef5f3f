"""Finding benchmark questions and answers inside training documents.

The test items' word windows go into one Aho-Corasick automaton.  Each document
is normalised to its words joined by single spaces and read once, however many
windows there are.  The places found are word positions, which lead back to the
original text.

A word is a run of letters and digits: ASCII letters (capitals lowered), ASCII
digits and every character beyond ASCII.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widekey.plans.lineage import cut_lineage

#: Consecutive words of a test item that count as leaked.
WINDOW = 10

#: Bytes of item text in one automaton.  A larger benchmark is read in several
#: passes, so that the memory of a task does not grow with it.
BLOCK_BYTES = 8 << 20

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)
_CAPITALS = {c: c + 32 for c in range(65, 91)}


def words(text: str | None) -> list[bytes]:
    """The normalised words of a text as UTF-8; a null text has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def automaton(items: list[tuple[str, str | None]], window: int = WINDOW) -> ahocorasick.Automaton:
    """All windows of the items; each knows its word count and its items.

    Bytes are read as Latin-1 characters, so a place in the normalised text is
    a byte position.
    """
    found: dict[str, tuple[int, set[str]]] = {}
    for item, text in items:
        own = words(text)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            pattern = (b" " + b" ".join(own[i : i + size]) + b" ").decode("latin-1")
            found.setdefault(pattern, (size, set()))[1].add(item)
    machine = ahocorasick.Automaton()
    for pattern, (size, ids) in found.items():
        machine.add_word(pattern, (size, sorted(ids)))
    if found:
        machine.make_automaton()
    return machine


def scan(machine: ahocorasick.Automaton, own: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
    """Maximal runs of hit words as (first, end) word positions, and the items found."""
    runs: list[tuple[int, int]] = []
    items: set[str] = set()
    if not len(machine) or not own:
        return runs, items
    text = b" " + b" ".join(own) + b" "
    hits = list(machine.iter(text.decode("latin-1")))
    if not hits:
        return runs, items
    # A pattern ends with the space after its last word.
    spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    ends = np.searchsorted(spaces, [end for end, _ in hits])
    for end, (_, (size, ids)) in zip(ends.tolist(), hits, strict=True):
        runs.append((end - size, end))
        items.update(ids)
    return merged(runs), items


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching runs joined, in order."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(runs):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def original_spans(text: str, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The character spans of word runs in the text as it was given."""
    places = [m.span() for m in WORD.finditer(text.translate(_CAPITALS))]
    return [(places[first][0], places[end - 1][1]) for first, end in runs]


def _blocks(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[str, str | None]]]:
    """The items in lists of about ``limit`` bytes, read one partition at a time."""
    block: list[tuple[str, str | None]] = []
    size = 0
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text IS NOT NULL")
    for row in rows.toLocalIterator():
        if block and size + len(row.text) > limit:
            yield block
            block, size = [], 0
        block.append((row.item_id or "", row.text))
        size += len(row.text)
    yield block


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``documents`` with what each shares with the benchmark.

    Adds ``n_words``; ``leaks``, the maximal hit runs as structs of first and
    end word position and start and stop character in ``text``; and ``leaked_items``,
    the sorted ids of items with a window that occurs.  An item of fewer words
    than the window, but not none, is one window.  Null and empty texts, and an
    empty benchmark, give no leaks; a null item id counts as empty text.
    Repeated rows are judged alike.  Columns of these names in ``documents``
    are replaced.
    """
    documents = documents.drop("n_words", "leaks", "leaked_items")
    none = F.lit(None).cast("array<int>")
    found = documents.withColumn("_found", F.struct(none.alias("first_word"), none.alias("end_word"), none.alias("leaked_items")))
    for number, block in enumerate(_blocks(benchmark, block_bytes)):
        found = cut_lineage(found) if number else found
        judge = _judge(block, window)
        found = found.withColumn("_found", judge("text", "_found.first_word", "_found.end_word", "_found.leaked_items"))
    return found.select(
        *documents.columns,
        "_found.n_words",
        F.arrays_zip("_found.first_word", "_found.end_word", "_found.start", "_found.stop").alias("leaks"),
        "_found.leaked_items",
    )


def _judge(block: list[tuple[str, str | None]], window: int):
    """A pandas UDF that adds the leaks of one block of items to those found before."""

    def judge(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        machine = automaton(block, window)
        for batch in batches:
            rows = []
            for text, firsts, ends, known in zip(*batch, strict=True):
                own = words(text)
                runs, items = scan(machine, own)
                if firsts is not None and len(firsts):
                    runs = merged(runs + list(zip(firsts.tolist(), ends.tolist(), strict=True)))
                    items.update(known)
                spans = original_spans(text, runs) if runs else []
                rows.append(
                    (len(own), [r[0] for r in runs], [r[1] for r in runs], [s[0] for s in spans], [s[1] for s in spans], sorted(items))
                )
            yield pd.DataFrame(rows, columns=["n_words", "first_word", "end_word", "start", "stop", "leaked_items"])

    places = ", ".join(f"{name}: array<int>" for name in ("first_word", "end_word", "start", "stop"))
    return F.pandas_udf(judge, f"struct<n_words: bigint, {places}, leaked_items: array<string>>")
