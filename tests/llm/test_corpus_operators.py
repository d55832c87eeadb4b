"""Operators that compare rows with one another, against plain versions. All texts are made up."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import random
from itertools import combinations

import numpy as np

import corpus_pipeline
from splitlens.llm import decontamination, mixing, near_duplicates, quality_model, url_lists, warc

RNG = random.Random(11)
WORDS = ["".join(RNG.choices("abcdefghij", k=RNG.randint(2, 9))) for _ in range(900)]


def text(n):
    return " ".join(RNG.choices(WORDS, k=n))


def edited(source, edits):
    words = source.split()
    for at in RNG.sample(range(len(words)), edits):
        words[at] = RNG.choice(WORDS)
    return " ".join(words)


def test_near_duplicates_match_all_pairs(spark):
    bases = [text(n) for n in (5, 12, 60, 60, 150, 400)]
    texts = [edited(b, e) for b in bases for e in (0, 0, 1, 1, 2, 3) for _ in range(3)] + [None, "", " ", "one", "ONE", "one two"]
    sets = []
    for x in texts:
        words = (x or "").lower().split()
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    part = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and part[a] != part[b]:
            low, high = sorted((part[a], part[b]))
            part = [low if p == high else p for p in part]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = near_duplicates.near_duplicate_components(docs, words=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(s), part[k]) for k, s in enumerate(sets)}
    assert near_duplicates.near_duplicate_components(docs.limit(0)).count() == 0


def test_large_ids_link_beside_a_missing_one(spark):
    base, low = text(200), 2**60 + 1
    rows = [(low, base), (None, text(50)), (low + 2, base + " more")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_components(docs).collect()}
    assert found == {low: low, low + 2: low, None: None}


def test_archives_round_trip(spark, tmp_path):
    pages = [(5, "http://a/", "<p>x</p>"), (2, None, "<p>x</p>"), (9, "http://b/\n", None), (7, "u", ""), (None, "u", "y"), (1, "u", text(30_000))]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    warc.write_archives(table, str(tmp_path / "warc"))
    found = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "warc")).collect()}
    first = {5: 2, 9: 7}
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), found[page_id]
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == (("revisit", first[page_id]) if page_id in first else ("response", None))
        assert bytes(row.payload) == (b"" if page_id in first else payload)


def test_quality_model_on_held_out_texts():
    def graded(grade):
        words = text(40).split()
        return " ".join(words + [["vileword", "junk!!", "fine"][grade]]), grade

    rows = [graded(RNG.randrange(3)) for _ in range(900)]
    slots = [quality_model.features(np.frombuffer(x.encode(), np.uint8)) for x, _ in rows]
    grades = np.array([g for _, g in rows])
    model = quality_model.fit(slots[:600], grades[:600])
    chances = model.chances(slots[600:])
    assert (np.diff(model.thresholds) >= 0).all() and (chances[:, 0] >= chances[:, 1]).all()
    assert (np.round(chances.sum(1)) == grades[600:]).mean() > 0.95
    assert quality_model.fit([], np.zeros(0, int)).chances(slots[:1])[0, -1] > 0.99


def test_mix_meets_budget_and_repeat_limit(spark):
    rows = [(k, "big" if k % 10 else "small", text(20)) for k in range(2000)] + [(9000, None, None), (9001, "big", "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    mixed = mixing.mixed(docs, evenness=1.0, max_repeats=3.0).toPandas()
    assert abs(20 * mixed.text.str.len().gt(0).sum() - 40_000) <= 60
    assert mixed[mixed.source == "small"].groupby("doc_id").size().max() == 3
    assert not mixed.duplicated(["doc_id", "mix_pass"]).any() and mixed.mix_position.between(0, 1).all()
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_mix_keeps_sources_without_words(spark):
    rows = [(k, "big", text(20)) for k in range(50)] + [(90, "blank", " "), (91, "blank", None), (92, None, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    for table in (docs, docs.where("doc_id >= 90")):
        mixed = mixing.mixed(table).where("doc_id >= 90").collect()
        assert sorted((r.doc_id, r.mix_pass) for r in mixed) == [(90, 0), (91, 0), (92, 0)]
        assert all(0 <= r.mix_position < 1 for r in mixed)


def test_verdict_is_that_at_fetch_time(spark):
    day = lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(days=n)
    entries = [("example.com", day(10), "block"), ("example.com", day(50), "allow"), ("a.example.com", day(20), "spam"), (None, day(1), "block")]
    urls = ["http://example.com/x", "https://u@A.example.com:8/", "http://other.org", "no url", None]
    rows = [(k, u, day(t)) for k, (u, t) in enumerate((u, t) for u in urls for t in (5, 10, 30, 60))] + [(99, urls[0], None)]
    found = url_lists.judged(
        spark.createDataFrame(rows, "page_id bigint, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "domain string, listed_at timestamp, verdict string"),
    )
    verdicts = [r.verdict for r in found.orderBy("page_id").collect()]
    assert verdicts == [None, "block", "block", "allow", None, "block", "spam", "spam", *[None] * 13]


def test_benchmark_passages_are_found(spark):
    items = [text(30) + ". " + text(6) for _ in range(20)]
    reworded = edited(items[1], 5)
    texts = [text(200) for _ in range(150)] + [f"{text(90)} {items[0].upper()} {text(50)}", f"{text(40)}\n{reworded}", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, "")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark).collect()}
    assert found == {(150, 0), (151, 1)}
    assert decontamination.contaminated(docs.limit(0), benchmark).count() == 0
    assert decontamination.contaminated(docs, benchmark.limit(0)).count() == 0


def test_pipeline_stages_keep_columns_and_take_empty_tables(spark, tmp_path):
    kind = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame([(k, k % 2, 0) for k in range(40)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, text(30))], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(k, text(30) + (" ok" if k % 2 else " bad!!"), "en", "s", 1) for k in range(40)], kind)
    for rows in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, rows, str(tmp_path)).columns == docs.columns
    assert {r.doc_id % 2 for r in corpus_pipeline.keep_good(spark, docs, str(tmp_path)).collect()} == {1}


def test_pipeline_tells_rows_apart_by_id_and_text(spark, tmp_path):
    copied, clean = text(60), text(60)
    rows = [(1, copied), (1, copied), (2, copied), (2, clean), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'en' as lang", "'s' as source", "1L as n_chars")
    docs = docs.selectExpr("*", "7 as key", "8 as row")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == sorted([(1, copied), (2, clean), (3, ""), (3, "")])
    # The whole pipeline on the same rows, none of which is labelled.
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, clean)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mixed = corpus_pipeline.run(spark, str(tmp_path)).where("mix_pass = 0").collect()
    assert sorted((r.doc_id, r.text or "") for r in mixed) == sorted([(1, copied), (3, ""), (3, "")])


def test_groups_of_near_duplicates_are_computed_once(spark, monkeypatch):
    read, components = spark.sparkContext.accumulator(0), near_duplicates.near_duplicate_components

    def counted(docs):
        def count(batches):
            for batch in batches:
                read.add(len(batch))
                yield batch

        found = components(docs)
        return found.mapInArrow(count, found.schema)

    monkeypatch.setattr(near_duplicates, "near_duplicate_components", counted)
    copied = text(60)
    rows = [(5, copied), (3, copied + " more"), (4, copied), (8, text(60)), (9, None), (10, None)]
    for more, kept in ([], [3, 8, 9, 10]), ([(3, copied + " more"), (8, text(60))], [3, 8, 8, 9, 10]):
        docs = spark.createDataFrame(rows + more, "doc_id bigint, text string")
        before = read.value
        assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()) == kept
        assert read.value - before == len(rows + more)


def test_reworded_passages_are_found_in_any_order(spark):
    items = [text(pick) for pick in (20, 30, 45, 60) for _ in range(10)]
    # Every tenth word differs; two of the passages consist of words that most texts hold.
    common = " ".join(WORDS[:12])
    items += [" ".join(RNG.choices(WORDS[:12], k=40)) for _ in range(2)]
    rows = [(k, f"{text(100)} {common} {text(60)}") for k in range(200)]
    rows += [(1000 + k, f"{text(80)} {edited(item, len(item.split()) // 10)} {text(50)}") for k, item in enumerate(items)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    asked = lambda ids: spark.createDataFrame([(k, items[k]) for k in ids], "item_id bigint, text string")
    pairs = lambda ids: {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, asked(ids)).collect()}
    found = pairs(range(len(items)))
    assert {doc - 1000 == item for doc, item in found} == {True} and len(found) >= 0.9 * len(items)
    assert pairs(reversed(range(len(items)))) == found


def test_verdicts_equal_those_of_plain_lookups(spark):
    day = lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(days=n)
    names = ["com", "a.com", "b.a.com", "c.b.a.com", "org", "x.org"]
    entries = sorted({(RNG.choice(names), day(RNG.randrange(300))): RNG.choice("bas") for _ in range(40)}.items())
    hosts = [*names, "www.a.com", "n.et"]
    rows = [(k, f"http://{RNG.choice(hosts)}/{RNG.randrange(9)}", day(RNG.randrange(-40, 400))) for k in range(300)]
    rows += [(300, "http://a.com/", dt.datetime(1971, 5, 1)), (301, "http://a.com/", dt.datetime(9000, 1, 1))]
    want = {}
    for k, url, time in rows:
        name = url.split("/")[2]
        holds = [(len(d), at, v) for (d, at), v in entries if (name == d or name.endswith("." + d)) and at <= time]
        want[k] = max(holds)[2] if holds else None
    captures = spark.createDataFrame(rows, "page_id bigint, url string, fetched_at timestamp")
    captures = captures.selectExpr("*", "'mine' as host", "1 as month", "2 as hit", "3 as domain")
    listed = spark.createDataFrame([(d, at, v) for (d, at), v in entries], "domain string, listed_at timestamp, verdict string")
    found = url_lists.judged(captures, listed)
    assert len(set(found.columns)) == len(found.columns) == 10
    assert {r.page_id: r.verdict for r in found.collect()} == want
    assert url_lists.judged(captures.limit(0), listed).count() == 0
    assert url_lists.judged(captures, listed.limit(0)).where("verdict is null").count() == len(rows)


def test_mix_replaces_columns_of_its_own_names(spark):
    rows = [(k, "ab"[k % 2], text(9)) for k in range(30)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    more = docs.selectExpr("*", "1 as stop", "2 as repeats", "3 as passes", "4 as mix_pass", "5 as row", "6 as tokens")
    mixed = mixing.mixed(more)
    assert mixed.columns == [*docs.columns, "stop", "repeats", "passes", "row", "tokens", "mix_pass", "mix_position", "mix_block"]
    drop = ["stop", "repeats", "passes", "row", "tokens"]
    assert sorted(map(tuple, mixed.drop(*drop).collect())) == sorted(map(tuple, mixing.mixed(docs).collect()))
    assert {(r.stop, r.repeats, r.passes) for r in mixed.collect()} == {(1, 2, 3)}
