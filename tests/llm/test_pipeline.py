"""The corpus pipeline and each of its stages, on small made-up tables with odd rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

# Names that the operators behind the stages use for themselves.
CLASHING = ["copies", "copy", "_hash", "_key", "n_lines", "severity", "n_words", "leaked_items", "rest", "size", "hash"]
SCHEMA = "doc_id bigint, text string, source string, n_chars int, " + ", ".join(f"`{c}` string" for c in CLASHING)


def _row(doc_id, text, source="web"):
    return (doc_id, text, source, None if text is None else len(text), *[f"{c} of {doc_id}" for c in CLASHING])


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of tables, and the documents that each stage should let go."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghijk", k=7)) for _ in range(3000)]

    def text(n):
        return " ".join(rng.choices(words, k=n))

    rows = [_row(i, "\n".join(text(12) for _ in range(4)), rng.choice(["web", "book", None])) for i in range(300)]
    insults = ["zork", "blarg", "fnord"]  # invented
    for i in range(1, 300, 6):
        rows[i] = _row(i, f"{rows[i][1]} {' '.join(insults)} {text(3)}")
    item = text(14)
    shared = text(20)
    rows += [
        _row(400, f"{text(30)} {item} {text(9)}"),
        _row(401, f"{text(9)}\n{shared}\n{text(9)}"),
        _row(402, f"{text(8)}\n{shared}\n{text(8)}"),
        _row(403, rows[0][1].replace("\n", " ")),
        _row(500, None),
        _row(501, ""),
        _row(502, " \r\n "),
        _row(None, text(20)),
    ]
    rows += [rows[2], rows[2], rows[304]]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, i % 2, int(i % 6 == 1)) for i in range(300)] + [(None, 1, 1), (3, None, None)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, rows, shared


def _ids(df):
    return Counter(r.doc_id for r in df.collect())


def test_stages_take_effect_and_keep_all_columns(spark, corpus):
    folder, rows, shared = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    everything = Counter(r[0] for r in rows)

    clean = corpus_pipeline.reject_toxic(spark, docs, folder)
    assert clean.schema == docs.schema
    assert everything - _ids(clean) == Counter(range(1, 300, 6))
    assert Counter(map(tuple, clean.collect())) == Counter(r for r in rows if r[0] is None or r[0] >= 300 or r[0] % 6 != 1)

    cut = corpus_pipeline.cut_repeated_lines(spark, docs, folder)
    assert cut.schema == docs.schema and _ids(cut) == everything
    found = {r.doc_id: r for r in cut.collect()}
    assert shared in found[401].text and shared not in found[402].text
    assert found[402].n_chars == len(found[402].text) and found[402]["_hash"] == "_hash of 402"
    assert found[500].text is None and found[2].text == rows[2][1]

    one = corpus_pipeline.keep_one_of_similar(spark, docs, folder)
    assert one.schema == docs.schema
    assert everything - _ids(one) == Counter({403: 1, 2: 2, 500: 1})

    safe = corpus_pipeline.reject_leaked(spark, docs, folder)
    assert safe.schema == docs.schema and everything - _ids(safe) == Counter([400])

    mixed = corpus_pipeline.mix_by_source(spark, docs, folder)
    assert set(mixed.columns) == set(docs.columns) and mixed.columns[-1] == "copy"
    assert {r.copies for r in mixed.collect()} <= {f"copies of {i}" for i in everything}


def test_the_pipeline_applies_its_stages_in_order(spark, corpus):
    folder, rows, _ = corpus
    result = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in result}
    assert not ids & {400, 403, *range(1, 300, 6)}
    assert len({(r.doc_id, r.copy) for r in result}) == len(result) > 100


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=lambda s: s.__name__)
def test_stages_accept_an_empty_table(spark, corpus, stage):
    folder, _, _ = corpus
    none = spark.createDataFrame([], SCHEMA)
    assert stage(spark, none, folder).collect() == []
