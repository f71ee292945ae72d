"""Operators on vectors, URLs and pages against brute force, on made-up rows."""

import base64
import hashlib
import re

import numpy as np
import pytest

from aerolith.llm.near_vectors import link_vectors
from aerolith.llm.nearest import search_nearest
from aerolith.llm.url_filter import judge_urls
from aerolith.llm.warc import read_records, write_bundles

VECTORS = "vec_id long, embedding array<double>, label int"


@pytest.fixture(scope="module")
def vectors(spark):
    pick = np.random.default_rng(3)
    rows = pick.standard_normal((400, 16))
    rows[100:160] = rows[0] + 0.02 * pick.standard_normal((60, 16))
    rows[160:200] = rows[1]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], [float("inf")] * 16]
    made = [(i, v.tolist(), i % 2 if i < 390 else None) for i, v in enumerate(rows)]
    return spark.createDataFrame(made + [(1000 + i, v, 0) for i, v in enumerate(odd)], VECTORS), rows


def test_near_vectors(vectors):
    table, rows = vectors
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    labels = np.array([i % 2 if i < 390 else -i for i in range(400)])
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    least = np.arange(400)
    for _ in range(400):
        least = np.minimum(least, np.where(near, least, 999).min(axis=1))
    got = {r["vec_id"]: r for r in link_vectors(table, target_recall=1).collect()}
    assert len(got) == 405
    for i, r in got.items():
        links, first = (near[i].sum(), least[i]) if i < 400 else (0, i)
        assert (r["n_links"], r["component_id"], r["kept"]) == (links, first, first == i)


def test_nearest_vectors(vectors):
    table, rows = vectors
    got = search_nearest(table, table["vec_id"] % 20 == 0, k=5).toPandas()
    hits = 0
    for q, own in got.groupby("query_id"):
        far = np.sqrt(((rows - rows[q])**2).sum(axis=1))
        far[q] = np.inf
        hits += len(set(own.vec_id) & set(np.lexsort((np.arange(400), far))[:5]))
        assert np.allclose(own.sort_values("rank").score, far[own.sort_values("rank").vec_id])
    assert got.query_id.nunique() == 20 and hits >= 90


def test_empty_vectors(spark):
    none = spark.createDataFrame([], VECTORS)
    assert link_vectors(none).count() == search_nearest(none, none["vec_id"] == 0).count() == 0


def test_url_rules(spark):
    rules = [("org", "/", "allow"), ("a.org", "/x/", "block"), ("a.org", "/x/y", "allow"), ("b.a.org", "", "block"),
             ("com", "/d/", "block")]
    hosts = ["a.org", "www.a.org", "c.b.a.org", "aa.org", "org", "x.com", "net", "A.ORG:80", "a..org"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/x/", "/x/yz?q=/d/", "/d/#a", "/xx", "?a://b")]
    urls += [None, "", "a.org/x/", "http://a.org/x/"]
    table = spark.createDataFrame([(u, "old") for u in urls], "url string, verdict string")
    for r in judge_urls(table, spark.createDataFrame(rules, "host string, path string, verdict string")).collect():
        rest = (r["url"] or "").partition("://")[2]
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules
                if rest and (host.lower() == h or host.lower().endswith("." + h)) and path.startswith(p)]
        assert (r["rule"], r["verdict"]) == (max(fits)[2:] if fits else (None, "allow")), r
    assert judge_urls(table.limit(0), spark.createDataFrame(rules, "host string, path string, verdict string")).count() == 0


def test_archive_round_trip(spark, tmp_path):
    pages = [(5, "http://a", "same"), (3, "http://b\r\nX: y", "same"), (3, "http://c", "same"), (7, None, None),
             (8, "u", ""), (None, "u", "é" * 5000), (9, "u", "x" * 3_000_000)]
    spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1).write.parquet(f"{tmp_path}/pages")
    write_bundles(spark.read.parquet(f"{tmp_path}/pages")).write.parquet(f"{tmp_path}/bundles")
    bundles = spark.read.parquet(f"{tmp_path}/bundles")
    got = read_records(bundles).collect()
    assert len(got) == len(pages) and sum(r["record_type"] == "revisit" for r in got) == 3
    for r in got:
        body = next((h or "").encode() for i, _, h in pages if str(i or "") == r["record_id"].split(":")[2])
        assert r["payload_bytes"] == len(body)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert r["payload"] is None if r["record_type"] == "revisit" else bytes(r["payload"]) == body
        assert (r["refers_to"] or ":::").split(":")[2] == {"5": "3", "8": "7"}.get(
            r["record_id"].split(":")[2], "3" if r["refers_to"] else "")
    one = read_records(bundles, spark.createDataFrame([(got[-1]["record_id"],)], "record_id string")).collect()
    assert [tuple(x) for x in one] == [tuple(got[-1])]
