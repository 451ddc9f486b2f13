"""WARC archives of web pages, written and read back as Spark text files.

A record ends with two line breaks, so the text writer with that separator writes archives as
they are. To read, files are split at every occurrence of the version line. That also splits
records whose payload contains such a line, so each piece is only a candidate: its header
says where the next record would begin. Following these links from the start of a file by
pointer jumping leaves exactly the true records, and what lies between two of them is payload.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgrid.operators.lookup import bounded_broadcast
from stormgrid.session import materialize

VERSION = "WARC/1.1\r\n"
BREAK = "\r\n\r\n"
HTTP_HEAD = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8{BREAK}"
LEAST_SHARED = 100  # bytes from which an equal payload is stored once
MOST_BROADCAST = 1_000_000  # rows of digests or pieces up to which a lookup is broadcast


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page, F.lit(">"))


def write_archives(pages: DataFrame, path: str, records_per_file: int = 50_000) -> None:
    """Write a record for every row of `pages` (`page_id`, `url`, `html`) to new archives in `path`.

    Of rows with equal payloads of at least LEAST_SHARED bytes the smallest `page_id` is a
    response and the others are revisits that refer to it and store no payload. A null page
    has an empty payload, and a null address is left out.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("size", F.octet_length("html")).withColumn("digest", F.sha2("html", 256))
    shared = pages.filter(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    shared = materialize(shared.filter("n > 1").drop("n"), "warc")
    marked = pages.join(bounded_broadcast(shared, MOST_BROADCAST), "digest", "left")
    revisit = F.coalesce(F.col("first") != F.col("page_id"), F.lit(False))

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    body = F.concat(F.lit(HTTP_HEAD), F.when(revisit, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit(VERSION),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _record_id(F.col("page_id"))),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", " ")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        line("WARC-Refers-To", F.when(revisit, _record_id(F.col("first")))),
        line("Payload-Length", F.col("size").cast("string")),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length(body).cast("string")),
        F.lit("\r\n"),
        body,
    )
    marked.select(record.alias("value")).write.option("lineSep", BREAK).option("maxRecordsPerFile", records_per_file).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """What follows each version line: file, place within it, raw bytes."""
    text = spark.read.option("lineSep", VERSION).text(path)
    return text.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("piece"), "value"
    )


def _field(head: Column, name: str, value: str) -> Column:
    """A header field's value, or null."""
    found = F.regexp_extract(head, rf"(?i)(?:^|\n){name}: *{value}", 1)
    return F.when(found != "", found)


def _parsed(pieces: DataFrame) -> DataFrame:
    """Header fields, sizes and the payload's digest of each piece, as if it were a record."""
    head = F.substring_index("value", BREAK, 1)
    read = pieces.withColumn("head", head).withColumn("head_size", F.octet_length("head") + len(BREAK))
    read = read.withColumn("length", _field(F.col("head"), "Content-Length", r"(\d{1,15})").cast("long"))
    block = F.substring(F.col("value").cast("binary"), F.col("head_size") + 1, F.coalesce("length", F.lit(0)).cast("int"))
    payload = F.substring(block, F.lit(len(HTTP_HEAD) + 1), F.greatest(F.coalesce("length", F.lit(0)) - len(HTTP_HEAD), F.lit(0)).cast("int"))
    return read.select(
        "file",
        "start",
        "piece",
        F.octet_length("value").cast("long").alias("size"),
        F.col("head_size").cast("long").alias("head_size"),
        "length",
        F.xxhash64("value").alias("mark"),
        _field(F.col("head"), "WARC-Record-ID", r"<urn:page:(-?\d+)>").cast("long").alias("page_id"),
        _field(F.col("head"), "WARC-Type", r"(\w+)").alias("record_type"),
        _field(F.col("head"), "WARC-Refers-To", r"<urn:page:(-?\d+)>").cast("long").alias("refers_to"),
        _field(F.col("head"), "Payload-Length", r"(\d{1,15})").cast("long").alias("stated_bytes"),
        _field(F.col("head"), "WARC-Payload-Digest", r"sha256:(\w+)").alias("stated_digest"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.sha2(payload, 256).alias("payload_digest"),
    )


def reachable(offsets: np.ndarray, nexts: np.ndarray) -> np.ndarray:
    """Which candidates a chain from offset 0 passes, by pointer jumping.

    `offsets` ascend, and `nexts` says where each candidate's successor would begin. Every
    round doubles the length of the jumps, so the rounds grow with the logarithm of the chain.
    """
    n = len(offsets)
    at = np.searchsorted(offsets, nexts)
    jump = np.append(np.where((at < n) & (offsets[np.minimum(at, n - 1)] == nexts), at, n), n)
    passed = np.zeros(n + 1, bool)
    passed[0] = n > 0 and offsets[0] == 0
    while (jump[:-1] < n).any():
        passed[jump[passed]] = True
        jump = jump[jump]
    return passed[:-1]


def _owners(table: pa.Table) -> pa.Table:
    """For the pieces of one file, the true record that each belongs to (null: none)."""
    start, piece, size, head, length = (table.column(c).to_numpy(zero_copy_only=False) for c in ("start", "piece", "size", "head_size", "length"))
    order = np.lexsort((piece, start))
    body = np.cumsum(size[order] + len(VERSION)) - size[order]  # where each piece begins, after its version line
    body -= len(VERSION)
    order, body = order[1:], body[1:]  # what precedes the first version line is no record
    length = length[order].astype(float)
    nexts = np.where(np.isnan(length), -1, body + head[order] + np.nan_to_num(length) + len(BREAK)).astype(np.int64)
    passed = reachable(body - len(VERSION), nexts)
    owner = np.maximum.accumulate(np.where(passed, np.arange(len(order)), -1)) if len(order) else np.zeros(0, np.int64)
    kept = owner >= 0
    return pa.table({"piece": piece[order][kept], "record": piece[order][owner[kept]]})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row for each record in the archives below `path`.

    `page_id`, `record_type`, `refers_to`, `payload_bytes` and `payload_digest` (SHA-256). Of a
    response the last two are taken from the bytes read; a revisit states those of the payload it
    refers to. Version lines inside payloads are payload. A record is lost only if a record before
    it in its file is damaged.
    """
    parsed = materialize(_parsed(_pieces(spark, path)), "warc")
    owners = parsed.select("file", "start", "piece", "size", "head_size", "length").groupBy("file").applyInArrow(_owners, "piece long, record long")
    owners = materialize(owners, "warc")
    records = parsed.join(owners.filter("piece = record").select("piece"), "piece", "left_semi")
    split = owners.groupBy("record").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    spread = parsed.select("piece", "start", "file", "size", "mark").join(owners.join(split, "record").select("piece", "record"), "piece")
    needed = materialize(spread, "warc")
    if not needed.isEmpty():
        # Payloads with version lines: put their pieces together and read them again. A second read may
        # split the files elsewhere, so pieces are found by their bytes and ordered as in the first.
        key = ["file", "size", "mark"]
        again = _pieces(spark, path).select("file", F.octet_length("value").cast("long").alias("size"), F.xxhash64("value").alias("mark"), "value")
        again = again.join(bounded_broadcast(needed.select(key).distinct(), MOST_BROADCAST), key, "left_semi").dropDuplicates(key)
        parts = needed.join(again, key)
        whole = parts.groupBy("record").agg(F.array_sort(F.collect_list(F.struct("start", "piece", "value"))).alias("parts"), F.first("file").alias("file"))
        whole = whole.select("file", F.lit(0).alias("start"), F.col("record").alias("piece"), F.array_join("parts.value", VERSION).alias("value"))
        records = records.join(needed.select("piece"), "piece", "left_anti").union(_parsed(whole))
    stated = F.col("record_type") == "revisit"
    return records.select(
        "page_id",
        F.when(stated, F.col("stated_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(stated, F.col("stated_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )
