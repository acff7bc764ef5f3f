"""Corpus operators against brute force on small made-up texts, odd rows included."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from widekey.llm import (
    decontamination,
    fingerprints,
    language,
    language_model,
    line_dedup,
    mixing,
    repeated_text,
    set_join,
    toxicity,
    warc,
)
from widekey.llm.arrays import utf8, word_hashes
from widekey.llm.repeats import frequency

SCHEMA = "doc_id bigint, text string, source string, hash int"


def _texts(seed: int, n: int = 60) -> list[tuple]:
    """Random made-up sentences: copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(300)]
    passage = " ".join(rng.choices(words, k=40))
    rows = []
    for i in range(n):
        own = rng.choices(words, k=rng.choice([3, 20, 80, 150]))
        kind = rng.random()
        if kind < 0.2 and rows and rows[-1][1]:
            own = rows[rng.randrange(len(rows))][1].split(" ")
            if kind < 0.12 and len(own) > 10:
                own[rng.randrange(len(own))] = "edited"
        elif kind < 0.4:
            own[2:2] = ["\n", passage, "\n"]
        rows.append((rng.randrange(10**6), " ".join(own), rng.choice(["a", "b", None]), 1))
    odd = [(None, "no id", "a", 1), (7, None, None, 1), (8, "", "a", 1), (9, "  \n \n", "b", 1), (11, "x" * 700, "b", 1)]
    return [*rows, *odd, rows[0], rows[0], odd[1]]


@pytest.fixture(scope="module")
def rows():
    return _texts(3)


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _id(value):
    return (1 << 63) - 1 if value is None else value


@pytest.mark.parametrize("group", [repeated_text.GROUP, 1])
def test_repeated_strings_are_cut_as_by_comparing_all_of_them(documents, rows, group):
    size = repeated_text.SPAN
    first: dict[bytes, tuple] = {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        for start in range(len(data) - size + 1):
            key = data[start : start + size]
            first[key] = min(first.get(key, (1 << 64, 0)), (_id(i), start))
    expected = []
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - size + 1):
            if first[data[start : start + size]] < (_id(i), start):
                gone[start : start + size] = True
        expected.append((_id(i), bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    found = repeated_text.remove_repeated_text(documents, group).collect()
    assert sorted((_id(r.doc_id), bytes(r.kept)) for r in found) == sorted(expected)
    assert all(r.n_removed == sum(x.stop - x.start for x in r.removed) for r in found)


def test_long_texts_have_the_same_anchors_in_segments(monkeypatch):
    text = np.random.default_rng(1).integers(97, 101, 3000, dtype=np.uint8)
    whole = repeated_text.anchors(text)
    monkeypatch.setattr(repeated_text, "SEGMENT", 700)
    assert all((a == b).all() for a, b in zip(whole, repeated_text.anchors(text), strict=True))


@pytest.mark.parametrize("tile", [set_join.TILE, 2000])
def test_similar_groups_match_all_pairs(documents, rows, tile, monkeypatch):
    monkeypatch.setattr(set_join, "TILE", tile)
    texts = sorted({(_id(i), t) for i, t, *_ in rows}, key=str)
    sets = []
    for _, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        n = min(5, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                group = [group[a] if g == group[b] else g for g in group]
    least = {g: min(i for (i, _), h in zip(texts, group, strict=True) if h == g) for g in group}
    expected = {(i, len(s), least[g]) for (i, _), s, g in zip(texts, sets, group, strict=True)}
    found = set_join.similar_groups(documents).collect()
    assert len(found) == len(rows)
    assert {(_id(r.doc_id), r.n_shingles, _id(r.component.doc_id if r.component else r.doc_id)) for r in found} == expected
    left = set_join.drop_similar(documents)
    assert left.columns == documents.columns
    wordless = {i for (i, _), s in zip(texts, sets, strict=True) if not s}
    assert sorted(_id(r.doc_id) for r in left.collect()) == sorted({l for i, _, l in expected if i not in wordless} | wordless)


def test_similar_documents_are_dropped_in_one_shuffle_of_texts(documents, spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = set_join.drop_similar(documents)
        plan = spark._jvm.PythonSQLUtils.explainString(left._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert len(shuffled) > 1
    # An aggregate passes texts on under the name of its function.
    assert sum(bool(re.search(r"\b(text|first)#", columns)) for columns in shuffled) == 1


class Levels:
    """Made-up frequency levels of hashes."""

    def level(self, hashes):
        return (hashes % np.uint64(5) + np.uint64(1)).astype(np.uint8)


def test_linked_sets_share_a_rare_shingle():
    rng = np.random.default_rng(4)
    for size in (1, 2, 4, 7, 13, 40, 200, 900):
        for _ in range(60):
            a = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
            b = np.unique(np.append(a[rng.random(len(a)) > 0.08], rng.integers(0, 1 << 63, size // 25, dtype=np.uint64)))
            both = len(np.intersect1d(a, b))
            if len(b) and 100 * both >= 85 * (len(a) + len(b) - both):
                keys = [set_join.part_keys(x, 85, Levels()) for x in (a, b)]
                assert len(np.intersect1d(*keys))


def test_shingles_are_counted_in_all_documents(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(words[: i + 1])) for i in range(60)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(7)
    every = word_hashes(*utf8(pa.array([" ".join(words)])))[0]

    def hashes(texts):
        return word_hashes(*utf8(texts))[0]

    expected = [int(np.log2(60 - i)) for i in range(60)]
    assert frequency(documents, hashes).level(every).tolist() == expected
    assert not frequency(documents.where("false"), hashes).level(every).any()


def test_later_copies_of_line_runs_go(spark):
    long = "one two three four five six seven eight nine ten"
    rows = [
        (1, f"{long}\nfirst", "extra"),
        (2, f"second\n{long}\n\nshort", "extra"),
        (3, "a b c d e f\ng h i j k", "extra"),
        (4, "new\na b c d e f\n\ng h i j k\nshort", "extra"),
        (5, None, None),
        (6, "", None),
        (None, long, None),
        (1, f"{long}\nfirst", "extra"),
    ]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string, n_lines string"))
    result = sorted(((_id(r.doc_id), r.text, r.n_removed) for r in found.collect()), key=lambda r: r[0])
    assert result == [
        (1, f"{long}\nfirst", 0),
        (1, f"{long}\nfirst", 0),
        (2, "second\nshort", 1),
        (3, "a b c d e f\ng h i j k", 0),
        (4, "new\nshort", 2),
        (5, None, 0),
        (6, "", 0),
        (_id(None), "", 1),
    ]


def test_windows_line_ends_leave_blank_lines_blank(spark):
    blank = "\r\n".join(["x y", *[""] * 14, "z"])
    run = "\r\n".join(["one two three four five six", "", "seven eight nine ten"])
    rows = [(1, blank), (2, blank.replace("x", "w")), (3, f"{run}\r\nend"), (4, f"start\r\n{run}\r\n\v\r\nstop")]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    got = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in found.collect()}
    assert got == {
        1: (2, 0, blank), 2: (2, 0, blank.replace("x", "w")), 3: (3, 0, f"{run}\r\nend"), 4: (4, 2, "start\r\nstop"),
    }


def test_repeated_line_runs_of_every_length_go(spark):
    rng = random.Random(9)
    lines = [" ".join(rng.choices("abcdefgh", k=k)) for k in (1, 1, 2, 3, 4, 4, 5, 9, 11)]
    three = ["one two three four", "five six seven eight", "nine ten eleven twelve"]
    texts = [[*three, "first"], ["second", *three]]
    for _ in range(60):
        own = rng.choices(lines, k=rng.randint(1, 14))
        if rng.random() < 0.5:
            other = rng.choice(texts)
            own[1:1] = other[rng.randrange(len(other)) :]
        texts.append([*own, f"only {len(texts)}"])
    seen, expected = set(), []
    for text in texts:
        gone = set()
        for start in range(len(text)):
            for stop in range(start + 1, len(text) + 1):
                run = tuple(text[start:stop])
                if len(" ".join(run).split()) >= line_dedup.LEAST_WORDS:
                    if run in seen:
                        gone.update(range(start, stop))
                    seen.add(run)
        expected.append("\n".join(line for i, line in enumerate(text) if i not in gone))
    assert expected[1] == "second"
    rows = [(i, "\n".join(text)) for i, text in enumerate(texts)]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert [r.text for r in found.orderBy("doc_id").collect()] == expected


def test_leaks_are_found_at_their_place_also_in_several_passes(spark, documents):
    item = "What IS the answer, to question-number 4 of this (made up) test?"
    items = spark.createDataFrame([("q1", item), ("q2", "Tiny one"), ("q3", None), ("q4", "...")], "item_id string, text string")
    rows = [(1, f"Before. {item.upper()} After"), (2, "a tiny, ONE b"), (3, None), (4, ""), (5, "what is the answer to")]
    texts = spark.createDataFrame(rows, "doc_id bigint, text string")
    for limit in (1 << 20, 1):
        found = {r.doc_id: r for r in decontamination.find_leaks(texts, items, block_bytes=limit).collect()}
        assert [rows[0][1][x.start : x.stop] for x in found[1].leaks] == [item.upper()[:-1]]
        assert found[1].leaked_items == ["q1"] and found[2].leaked_items == ["q2"]
        assert [(x.first_word, x.end_word) for x in found[2].leaks] == [(1, 3)]
        assert not found[3].leaks and not found[4].leaks and not found[5].leaks and found[5].n_words == 5
    assert decontamination.find_leaks(documents, items.limit(0)).where("size(leaks) > 0").isEmpty()


def test_archives_round_trip_and_look_up_by_key(spark, tmp_path):
    rng = random.Random(2)
    pages = [(i, f"https://www.Site{i % 7}.example/p?q={i}#x", rng.choice(["<p>é</p>", "", f"{i}\r\n\r\nbody"])) for i in range(500)]
    pages += [(500, None, "no url"), (501, "http://site3.example/new\nline", None), (3, pages[3][1], pages[3][2])]
    store = f"file://{tmp_path}/store"
    manifest = warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), store)
    found = warc.read_archives(manifest, store).collect()
    first = {}
    for i, _, html in sorted(pages, key=lambda p: p[0]):
        first.setdefault(html or "", i)
    expected = Counter((i, url, len((html or "").encode()), warc.digest((html or "").encode()), first[html or ""]) for i, url, html in pages)
    assert Counter((r.page_id, r.url, r.payload_bytes, r.payload_digest, r.refers_to if r.record_type == "revisit" else r.page_id) for r in found) == expected
    html = {i: h or "" for i, _, h in pages}
    assert all(bytes(r.payload).decode() == html[r.page_id] for r in found if r.record_type == "response")
    assert {r.page_id for r in warc.lookup(spark, store, "http://site5.example/p?q=5").collect()} == {5}
    assert warc.lookup(spark, store, "http://site5.example/none").isEmpty()


def test_mix_reaches_its_targets_and_repeats_itself(spark):
    rng = random.Random(8)
    rows = [(i, "big" if i % 3 else rng.choice(["a", "c", None]), rng.randint(0, 50), rng.choice([None, 2.0, 0.5])) for i in range(6000)]
    table = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint, weight double")
    found = mixing.mix_sources(table, buckets=64).toPandas()
    by = found.groupby("source", dropna=False)
    taken = (found["copies"] * found["size"]).groupby(found["source"], dropna=False).sum()
    assert (abs(taken - by["target"].first()) <= 50).all()
    assert abs(by["target"].first().sum() - found["size"].sum()) < 1
    assert found["copies"].max() <= 3 and (by["copies"].agg(lambda c: c.max() - c[c >= 0].min()) <= 1).all()
    again = mixing.mix_sources(table.repartition(5), buckets=64).toPandas()
    assert found.set_index("doc_id")["copies"].sort_index().equals(again.set_index("doc_id")["copies"].sort_index())
    assert mixing.mix_sources(table.limit(0)).isEmpty()


def test_revisits_match_a_plain_count(spark, tmp_path):
    # Made up: a payload that every third page shares, repeated ids and rows, nulls.
    pages = [(i % 90, f"http://h{i % 7}.example/{i % 11}", "shared" if i % 3 == 0 else f"page {i % 40}") for i in range(300)]
    pages += [(None, None, "shared"), (None, None, "only without id"), (4, None, None), (900, "http://a.example/", "")]
    pages += pages[:5]
    first = {}
    for page, _, html in pages:
        known = first.get(html or "")
        first[html or ""] = page if known is None else min(known, known if page is None else page)
    expected = []
    for page, url, html in pages:
        size, least = len(html or ""), first[html or ""]
        revisit = size >= 6 and page != least
        expected.append((page, url, size, "revisit" if revisit else "response", least if revisit else None))
    store = f"file://{tmp_path}/store"
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    found = warc.read_archives(warc.write_archives(table, store, least_bytes=6), store)
    found = found.select("page_id", "url", "payload_bytes", "record_type", "refers_to").collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_archives_of_an_empty_table_are_empty(spark, tmp_path):
    store = f"file://{tmp_path}/store"
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert warc.read_archives(warc.write_archives(pages, store), store).count() == 0


def test_texts_are_compared_as_their_fingerprints_are(spark, rows):
    texts = [row[1] for row in rows] + ["", None, "x" * (5 << 20)]
    pairs = spark.createDataFrame(list(zip(range(99), texts, texts[1:] + texts[:1])), "id int, text string, b string")
    # A column with a name that the result uses is replaced.
    found = fingerprints.compare_texts(pairs.withColumn("b_likeness", F.lit("old")), "b")
    assert found.columns == ["id", "text_fingerprint", "b_fingerprint", "b_likeness"]
    a, b = fingerprints.fingerprint(F.col("text")), fingerprints.fingerprint(F.col("b"))
    expected = pairs.select("id", a.alias("a"), b.alias("b")).withColumn("alike", fingerprints.likeness(F.col("a"), F.col("b")))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))
    assert fingerprints.compare_texts(pairs.limit(0), "b").count() == 0


def test_fingerprints_do_not_depend_on_the_texts_beside(rows):
    texts = [(row[1] or "").encode() for row in rows] + [b"abcdef", b"x", b"abcdef"]
    together = fingerprints.text_sketches(pa.array(texts))
    alone = [fingerprints.text_sketches(pa.array([text]))[0] for text in texts]
    assert (together == np.array(alone)).all()


def test_fingerprints_follow_shared_text(spark, documents):
    rng = random.Random(5)
    text = "".join(rng.choices("abcdefgh ", k=6000))
    other = "".join(rng.choices("abcdefgh ", k=6000))
    rows = [(text, "shifted " + text), (text, text[:4000] + other[:2000]), (text, other), ("", None), (text, text)]
    pairs = spark.createDataFrame(rows, "a string, b string")
    likeness = fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")))
    moved, edited, unlike, empty, equal = [r[0] for r in pairs.select(likeness).collect()]
    assert moved > 0.9 and 0.3 < edited < 0.7 and unlike < 0.1 and empty == equal == 1


def test_languages_and_toxicity_learn_from_labels(spark):
    # Made-up languages and a made-up insult.
    rng = random.Random(6)
    syllables = {"xx": ["ka", "to", "mi"], "yy": ["bre", "dul", "gor"]}
    rows = []
    for i in range(400):
        lang = rng.choice(["xx", "yy"])
        words = ["".join(rng.choices(syllables[lang], k=4)) for _ in range(30)]
        toxic = int(i % 4 == 0)
        rows.append((i, " ".join(words + ["grumblor"] * toxic), lang, toxic))
    rows += [(900, None, "xx", 0), (901, "123 !", "yy", None), (902, "kato", None, 0)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int")
    model = language.fit(table.where("doc_id < 200"))
    found = {r.doc_id: r for r in language.identify(table.select("doc_id", "text"), model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, _ in rows[:400])
    assert found[900].lang_pred == found[901].lang_pred == "und" and found[902].lang_pred == "xx"
    severity = toxicity.fit(table.where("doc_id < 200"), table.select("doc_id", "toxic"))
    scored = toxicity.score_severity(table, severity).collect()
    assert all((r.severity >= toxicity.REJECT) == bool(r.toxic) for r in scored)
    untaught = toxicity.fit(table, table.select("doc_id", "toxic").limit(0))
    assert {r.severity for r in toxicity.score_severity(table, untaught).collect()} == {0.0}


def test_thresholds_stay_in_order_and_grades_rise():
    marks = [np.array([1], np.uint64), np.array([2], np.uint64), np.array([1, 2], np.uint64), np.array([9], np.uint64)]
    model = toxicity.fit_severity(marks * 20 + marks[3:] * 400, np.array([1, 2, 3, 0] * 20 + [0] * 400))
    mild, grave, both, clean = model.expected(marks)
    assert (np.diff(model.thresholds) > 0).all() and clean < mild < grave < both


def test_base_scores_match_plain_counting_and_the_model_prefers_its_language(documents, rows):
    found = language_model.score_texts(documents, F.col("source") == "a", language_model.default_tokenizer()).toPandas()
    split = [(i, source == "a", re.findall(r"[^\x20\x09-\x0D]+", text or "") + [0]) for i, text, source, _ in rows]
    counts = Counter(w for _, training, words in split if training for w in words)
    total = sum(counts.values())
    expected = defaultdict(list)
    for i, _, words in split:
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        expected[_id(i)].append((len(words), sum(w in counts for w in words), total, base))
    for r in found.itertuples():
        own = (r.n_tokens, r.n_known, r.train_tokens, r.base_score)
        assert any(own == pytest.approx(e) for e in expected[(1 << 63) - 1 if r.doc_id != r.doc_id else int(r.doc_id)])
    assert (found["score"] < 0).all()


def test_texts_are_split_into_subwords_once(documents, spark):
    read = spark.sparkContext.accumulator(0)

    def watched(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    texts = documents.select("doc_id", "text")
    seen = texts.mapInArrow(watched, texts.schema)
    found = language_model.score_texts(seen, F.lit(True), language_model.default_tokenizer()).count()
    # Once to count words, once for everything else.
    assert read.value == 2 * found


def test_the_model_learns_from_every_text(documents, rows, monkeypatch):
    monkeypatch.setattr(language_model, "LEAST", 0)
    tokenizer = language_model.default_tokenizer()
    ids, _ = language_model.subwords([text for _, text, *_ in rows], tokenizer)
    model = language_model.fit_attention(documents, tokenizer)
    assert model.explained.sum() == pytest.approx(len(ids), rel=1e-4)
    assert len(model.topics) == len(np.unique(ids)) + 1


def test_empty_tables_give_empty_results(none):
    assert repeated_text.remove_repeated_text(none).isEmpty()
    assert set_join.similar_groups(none).isEmpty()
    assert line_dedup.remove_repeated_lines(none).isEmpty()
    assert language_model.score_texts(none, F.lit(True), language_model.default_tokenizer()).isEmpty()


def test_hashes_are_those_of_sha256_for_kept_bytes(documents):
    for r in repeated_text.remove_repeated_text(documents.limit(5)).collect():
        assert r.kept_sha256 == hashlib.sha256(r.kept).hexdigest()


def test_small_languages_keep_their_words(spark):
    large = [(i, " ".join(f"{a}{b}" for b in "abcdefghijklmnop"), "big") for i, a in enumerate("qrstuvwxyz" * 20)]
    small = [(1000 + i, "öl öde über", "small") for i in range(3)]
    model = language.fit(spark.createDataFrame(large + small, "doc_id bigint, text string, lang string"), vocabulary=5)
    texts = ["über öl", "qa qb", "½ ² Ⅷ _ 12", "x² ÖL", "", None]
    found = language.identify(spark.createDataFrame([(t,) for t in texts], "text string"), model).collect()
    assert [r.lang_pred for r in found] == ["small", "big", "und", "small", "und", "und"]


def test_chosen_features_give_the_model_that_all_features_give(spark):
    # Made-up texts; the marked ones hold some of four invented insults.
    rng = random.Random(2)
    words = [f"word{i}" for i in range(200)]
    rows = []
    for i in range(600):
        toxic = int(i % 5 == 0)
        own = rng.choices(words, k=30) + (rng.sample(["zork", "blarg", "fnord", "quux"], rng.randint(1, 3)) if toxic else [])
        rows.append((i, " ".join(own), toxic))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit(table.drop("toxic"), table.select("doc_id", "toxic"))
    every = toxicity.features(pd.Series([r[1] for r in rows]))
    marked = np.array([r[2] for r in rows])
    expected = toxicity.fit_severity(every, toxicity.graded(every, marked))
    assert model.words.tolist() == expected.words.tolist() and len(model.words) >= 4
    assert np.allclose(model.weights, expected.weights, atol=1e-6)
    assert np.allclose(model.thresholds, expected.thresholds, atol=1e-6)
