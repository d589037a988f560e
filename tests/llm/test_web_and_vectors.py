"""Vector search, URL lists and web archives on small made-up rows."""

import base64
import hashlib
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from civicflow.llm import url_lists, vector_search, web_archive


def test_search_recall_against_brute_force(spark):
    vectors = np.random.default_rng(1).standard_normal((600, 16)) * np.random.default_rng(2).uniform(0.5, 2, (600, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(700, None), (701, [0.0] * 16), (702, [float("nan")] * 16), (None, [1.0] * 16), (3, vectors[3].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest(table, F.col("vec_id") % 20 == 0, k=10).toPandas()
    hits = 0
    for query, mine in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:10]) & set(mine["vec_id"]))
        assert mine.sort_values("rank")["score"].is_monotonic_decreasing and len(mine) == 10
        assert np.allclose(scores[mine["vec_id"]], mine["score"])
    assert found["query_id"].nunique() == 30 and hits / 300 >= 0.9
    assert vector_search.nearest(table.limit(0), F.lit(True), k=10).count() == 0
    assert vector_search.nearest(table.where("vec_id < 5"), F.col("vec_id") == 0, k=10).count() == 4


def test_lists_apply_as_of_the_fetch(spark):
    day = lambda d: datetime(2024, 1 + d // 28, 1 + d % 28)
    entries = [("spam", "example.com", day(10), True), ("spam", "example.com", day(60), False),
               ("adult", "a.example.com", day(5), True), ("adult", None, day(5), True), ("spam", "example.com", day(10), True)]
    captures = [(n, url, None if d is None else day(d), "x") for n, (url, d) in enumerate([
        ("http://A.example.com:80/p", 3), ("http://a.example.com/p", 7), ("http://a.example.com", 30), ("http://b.example.com", 60),
        ("http://b.example.com", 59), (None, 30), ("no url", 30), ("http://example.com", None), ("http://b.example.com", 59)])]
    out = url_lists.with_active_lists(
        spark.createDataFrame(captures, "id long, url string, fetched_at timestamp, active_lists string"),
        spark.createDataFrame(entries, "list string, domain string, changed_at timestamp, added boolean"))
    lists = {r["id"]: r["active_lists"] for r in out.collect()}
    assert lists == {0: [], 1: ["adult"], 2: ["adult", "spam"], 3: [], 4: ["spam"], 5: [], 6: [], 7: [], 8: ["spam"]}


def test_archive_round_trip(spark):
    pages = [(5, "http://a.example.com/x?q=1", "<p>é</p>"), (2, "http://b.example.com/", "<p>é</p>"), (3, None, None),
             (4, "not a url\r\nX: y", ""), (6, "http://a.example.com/" + "long" * 500, "z" * 100_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    archive = web_archive.write_archive(table)
    wanted = table.select(web_archive.index_keys(F.col("url"), F.col("page_id")).alias("index_key"))
    rows = {int(r["record_key"]): r for r in web_archive.read_captures(archive, wanted).collect()}
    assert len(rows) == len(pages)
    for key, _, html in pages:
        payload = (html or "").encode()
        assert rows[key]["payload_bytes"] == len(payload)
        assert rows[key]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert {k: r["refers_to"] for k, r in rows.items()} == {2: None, 3: None, 4: "3", 5: "2", 6: None}
    assert web_archive.read_captures(archive, wanted.limit(0)).count() == 0
