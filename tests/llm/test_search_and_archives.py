"""Vector search against brute force, and archives as an exact round trip."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from stormgrid.llm import search, warc


def test_search_equals_brute_force_with_ties(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERY_BLOCK", 10)
    monkeypatch.setattr(search, "SHARD", 20)  # many tiles and more than one level of merges
    rng = np.random.default_rng(0)
    vectors = {i: rng.integers(-3, 4, 4).tolist() for i in range(300)}
    rows = [(i, [v / 64 + 0.001 for v in x], 1) for i, x in vectors.items()]
    rows += [(400, None, 1), (401, [0.1, None, 0.1, 0.1], 1), (402, [float("nan")] * 4, 1), (403, [float("inf")] * 4, 1), (404, [], 1), rows[5]]
    table = spark.createDataFrame(rows, "id long, raw array<double>, score int").withColumn("vector", search.quantised("raw", 64))
    found = search.top_k(table.filter("id % 20 = 0").select("id", "vector"), table.select("id", "vector"), 7)
    expected = set()
    for q in range(0, 300, 20):
        scores = sorted((-int(np.dot(vectors[q], x)), i) for i, x in vectors.items() if i != q)[:7]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert set(map(tuple, found.collect())) == expected
    few = table.filter("id < 3").select("id", "vector")
    assert search.top_k(few, few, 7).count() == 6
    assert search.top_k(few.limit(0), few, 7).count() == 0


def test_archives_round_trip_with_records_inside_payloads(spark, scratch):
    # Payloads made up to look like records, so that they must be told apart from true ones.
    fake = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    rng = random.Random(2)
    pages = {i: "<p>é " + "".join(rng.choices("abc\r\n ", k=rng.randint(0, 3000))) for i in range(300)}
    pages |= {500: None, 501: "", 502: "short", 503: "short", 504: fake, 505: fake * 50, 506: f"x{fake}y", 507: "WARC/1.1\r\n", 508: fake + "WARC/1.1\r\n" * 3}
    pages |= {-1: pages[7] + "z" * 200, 600: pages[7] + "z" * 200, 601: pages[7] + "z" * 200}
    rows = [(i, None if i % 7 == 0 else f"http://x/\r\n{i}", h, "x") for i, h in pages.items()]
    path = f"{scratch}/archives"
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")  # files are read in many splits
        warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, size string").repartition(3), path)
        found = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert found.keys() == pages.keys()
    for i, h in pages.items():
        payload = (h or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest()), i
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {600: -1, 601: -1}


def test_archives_are_read_whole_if_the_cluster_changes_between_two_reads(spark, scratch, monkeypatch):
    """Files are split elsewhere when the number of cores changes, and records with version lines are read twice."""
    path = f"{scratch}/resized-archives"
    pages = {i: f"<p>{i}</p>" + "WARC/1.1\r\nno record " * (i % 3) + "x" * (i % 700) for i in range(3000)}
    warc.write_archives(spark.createDataFrame([(i, None, h) for i, h in pages.items()], "page_id long, url string, html string").repartition(2), path)
    pieces, sizes, split = warc._pieces, iter(("60000", "7000")), spark.conf.get("spark.sql.files.maxPartitionBytes")

    def resized(*args):
        spark.conf.set("spark.sql.files.maxPartitionBytes", next(sizes))
        return pieces(*args)

    monkeypatch.setattr(warc, "_pieces", resized)
    try:
        found = {r.page_id: r.payload_digest for r in warc.read_archives(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert found == {i: hashlib.sha256(h.encode()).hexdigest() for i, h in pages.items()}


def test_large_scores_are_exact(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-500_000, 500_000, (200, 256))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<long>")
    found = {(r.query_id, r.vec_id): r.score for r in search.top_k(table.filter("id < 50"), table, 20).collect()}
    assert found == {(a, b): int(vectors[a] @ vectors[b]) for a, b in found} and len(found) == 1000


def test_no_pages_make_readable_archives(spark, scratch):
    path = f"{scratch}/no-archives"
    warc.write_archives(spark.range(0).select(F.col("id").alias("page_id"), F.lit("").alias("url"), F.lit("").alias("html")), path)
    assert warc.read_archives(spark, path).count() == 0


def test_a_broken_chain_ends_where_it_breaks():
    offsets = np.array([0, 10, 15, 20, 30, 50])
    assert warc.reachable(offsets, np.array([10, 20, 30, 30, 41, -1])).tolist() == [True, True, False, True, True, False]
    assert warc.reachable(np.array([5]), np.array([9])).tolist() == [False]
