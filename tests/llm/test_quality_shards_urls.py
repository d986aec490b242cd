"""Quality statistics, shards and URL verdicts against row-by-row statements."""

from __future__ import annotations

import zlib

import pytest
from plain_text import statistics, url_verdict

from tvpulse.llm import line_frequency, queries, sharding, url_rules

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Texts made up for the test.
ODD_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "a b c d e",
    "a b c d e a b c d e",
    "a a a a a a",
    "x y z w v x y z w v q " * 3,
    "line one here\nline one here\n\n \nline two\r\nline one here",
    "päß ***$$ ü|ö <b>",
    "word " * 5000,
]


def test_statistics_follow_the_rules(spark):
    docs = spark.createDataFrame([(i, t, "en", None, 0) for i, t in enumerate(ODD_TEXTS)], SCHEMA)
    for row in line_frequency.judge(docs).collect():
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert got == statistics(ODD_TEXTS[row.doc_id]), ODD_TEXTS[row.doc_id]
        assert row.base_failed == (got[0] < 10 or 100 * got[4] > 20 * got[0])


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_statistics_of_whole_table(spark, folder, request):
    base = request.getfixturevalue(folder)
    texts = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()
    rows = queries.document_quality(spark, base).collect()
    assert sorted((r[0], *r[1:6]) for r in rows) == sorted((d, *statistics(t)) for d, t in texts)


def test_boilerplate_rejects_only_depleted_documents(spark):
    footer = "all content of this site is provided by the example press office"
    rows = [(i, f"{footer}\n{footer} {i % 2}\n", "en", "a", 0) for i in range(8)]  # nothing else
    rows += [(100 + i, f"{' '.join(f'own{i}x{k}' for k in range(60))}\n{footer}", "en", "a", 0) for i in range(8)]
    copy = " ".join(f"copied{k}" for k in range(40))
    rows += [(200 + i, copy, "en", "a", 0) for i in range(30)]
    docs = spark.createDataFrame(rows, SCHEMA)
    common = line_frequency.boilerplate_lines(line_frequency.text_statistics(docs), limit=5)
    assert common.count() == 1
    kept = {r.doc_id for r in line_frequency.keep_good(docs, limit=5, depleted=0.8).collect()}
    assert kept >= set(range(100, 108)) | set(range(200, 230))


def test_pages_of_common_lines_are_rejected(spark):
    common = [" ".join(f"notice{k}x{n}" for n in range(6)) for k in range(20)]
    rows = [(i, "\n".join([*common, f"page {i}"]), "en", "a", 0) for i in range(60)]
    rows += [(100 + i, " ".join(f"own{i}x{k}" for k in range(60)), "en", "a", 0) for i in range(5)]
    docs = spark.createDataFrame(rows, SCHEMA)
    lines = line_frequency.boilerplate_lines(line_frequency.text_statistics(docs), limit=50)
    assert lines.count() == len(common)
    judged = line_frequency.judge(docs, limit=50)
    assert judged.where("base_failed").count() == 0
    assert {r.doc_id for r in judged.where("kept").collect()} == set(range(100, 105))


def test_common_lines_leave_the_kept_documents(spark):
    footer = "All content of this site is provided by the example press office"
    own = [f"{' '.join(f'own{i}x{k}' for k in range(60))}" for i in range(8)]
    rows = [(i, f"{text}\n\n{footer}\nlast {i}", "en", "a", 0) for i, text in enumerate(own)]
    rows += [(100, f"{own[0]}\n{footer}", "en", "b", 7)]  # another host, where the line is rare
    kept = {r.doc_id: (r.text, r.n_chars) for r in line_frequency.keep_good(spark.createDataFrame(rows, SCHEMA), limit=5).collect()}
    want = {i: f"{text}\n\nlast {i}" for i, text in enumerate(own)}
    assert kept == {i: (text, len(text)) for i, text in want.items()} | {100: (rows[-1][1], 7)}


@pytest.mark.parametrize("rows", [0, 1, 2, 3, 17, 250, 1000])
def test_shards_are_even_and_gapless(spark, rows):
    df = spark.range(rows).withColumnRenamed("id", "doc_id")
    places = [(r.shard, r.slot) for r in sharding.shard(df, "doc_id", [], 16).collect()]
    assert sorted(places) == sorted((i % 16, i // 16) for i in range(rows))


def test_shards_shuffle_and_repeat(spark, small):
    rows = queries.document_shards(spark, small).collect()
    again = {r.doc_id: (r.shard, r.slot) for r in queries.document_shards(spark, small).repartition(3).collect()}
    assert again == {r.doc_id: (r.shard, r.slot) for r in rows}
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    for r in rows:
        raw = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32, r.law) == (len(raw) + 1, zlib.crc32(raw), "rows")
    same_order = sum(r.shard == r.doc_id % 16 for r in rows)
    assert same_order < len(rows) / 4


def test_null_and_repeated_keys_get_places(spark):
    df = spark.createDataFrame([(None,), (None,), (5,), (5,), (5,)], "doc_id long")
    rows = sharding.shard(df, "doc_id", [], 2).collect()
    assert sorted((r.shard, r.slot) for r in rows) == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1)]


URLS = [
    None,
    "",
    "no scheme",
    "http://",
    "http://example.com",
    "http://EXAMPLE.com/EN/x",
    "https://m.example.com/en/25#top",
    "https://www.example.com/en/25?x=/fr/",
    "https://a.www.example.com/en/",
    "https://notexample.com/en/1",
    "ftp://a.net/es/1",
    "ftp://a.net/ess",
    "x://net/fr/",
    "http://a.org?b://c.net/fr/",
    "http://a.com:80/en/",
    "http://" + "a." * 300 + "com/" + "p/" * 2000,
]


def test_url_verdicts(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    rules = spark.createDataFrame(queries.URL_RULES, "host string, path string, verdict string")
    rows = url_rules.judge_urls(pages.union(pages), rules).collect()
    assert len(rows) == 2 * len(URLS)
    for r in rows:
        assert tuple(r[1:]) == url_verdict(URLS[r.page_id], queries.URL_RULES), URLS[r.page_id]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_url_verdicts_of_whole_table(spark, folder, request):
    base = request.getfixturevalue(folder)
    pages = spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url").collect()
    want = [(p, *url_verdict(u, queries.URL_RULES)) for p, u in pages]
    order = lambda rows: sorted(rows, key=repr)
    assert order(tuple(r) for r in queries.page_url_verdicts(spark, base).collect()) == order(want)
