"""Exact top-k search by inner product, as tiled matrix products.

Queries and vectors are packed into blocks, and each pair of a query block and a vector shard
is one tile: a matrix product and the k best of each query. A tree of merges joins the lists of
the shards. No task holds more than a tile, or a few lists of one query block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUERY_BLOCK, SHARD = 8192, 4096  # rows of a block and of a shard, on average
FAN_IN = 8  # lists that one merge joins
ROWS_AT_ONCE = 512  # queries of a tile whose scores are in memory together
NONE = -(1 << 62)  # below every score times the rows of a shard
BLOCK = "width int, part int, ids binary, kind string, matrix binary"
LISTS = "width int, block int, shard int, ids binary, found binary, scores binary"


def quantised(vector: str, scale: int) -> Column:
    """floor(scale * x) of every component; null if the vector or a component is null or not finite."""
    x = F.transform(vector, lambda v: v.cast("double"))
    usable = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v))
    return F.when(usable, F.transform(x, lambda v: F.floor(v * scale)))


def _blocks(vectors: DataFrame, rows: int) -> tuple[DataFrame, int]:
    """The vectors dealt to blocks by the hash of their id, one row for each block and vector length; and how many blocks."""
    parts = max(1, -(-vectors.count() // rows))

    def pack(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        matrix = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        order = np.lexsort((*matrix.T[::-1], ids))  # of repeated ids the smallest vector stays
        order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
        ids, matrix = ids[order], matrix[order]
        kind = next(k for k in ("i1", "i2", "i4", "i8") if np.iinfo(k).min <= matrix.min() and matrix.max() <= np.iinfo(k).max)
        row = [table.column(c)[0].as_py() for c in ("width", "part")] + [ids.tobytes(), kind, matrix.astype(kind).tobytes()]
        kinds = (pa.int32(), pa.int32(), pa.binary(), pa.string(), pa.binary())
        return pa.table([pa.array([x], k) for x, k in zip(row, kinds)], ["width", "part", "ids", "kind", "matrix"])

    dealt = vectors.withColumn("width", F.size("vector")).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    return dealt.groupBy("width", "part").applyInArrow(pack, BLOCK), parts


def _matrix(batch: pa.RecordBatch, side: str, row: int) -> tuple[np.ndarray, np.ndarray]:
    ids, kind, data = (batch.column(f"{side}_{c}")[row].as_py() for c in ("ids", "kind", "matrix"))
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(data, kind).reshape(len(ids), -1).astype(np.float64)  # sums stay exact below 2**53


def _lists(ids: np.ndarray, found: np.ndarray, scores: np.ndarray, key: list[int]) -> list:
    return [*key, ids.tobytes(), found.tobytes(), scores.tobytes()]


def top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """`query_id`, `rank` (from 1), `vec_id` and `score` of the k vectors with the highest inner products.

    Both tables have `id` (long) and `vector` (array of long). Ties go to the smaller id. A query
    isn't its own candidate, and it meets only vectors of its own length. Null and empty vectors
    take no part; of rows that repeat an id, the one with the smallest vector counts. With fewer
    than k candidates all are returned, and with none the query has no row.
    """
    asked, blocks = _blocks(queries.filter(F.size("vector") > 0), QUERY_BLOCK)
    stored, shards = _blocks(vectors.filter(F.size("vector") > 0), SHARD)
    # Every block meets every shard once: both sides are dealt to the tiles by an equal key.
    asked = asked.select("width", F.col("part").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), *(F.col(c).alias(f"q_{c}") for c in ("ids", "kind", "matrix")))
    stored = stored.select("width", F.col("part").alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), *(F.col(c).alias(f"v_{c}") for c in ("ids", "kind", "matrix")))

    def product(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                (ids, q), (others, v) = _matrix(batch, "q", row), _matrix(batch, "v", row)
                n, found, scores = len(others), [], []
                for at in range(0, len(ids), ROWS_AT_ONCE):
                    # Ids ascend, so score and place together order the candidates as asked; whole numbers keep both exact.
                    order = (q[at : at + ROWS_AT_ONCE] @ v.T).astype(np.int64) * n + np.arange(n - 1, -1, -1)
                    order[ids[at : at + ROWS_AT_ONCE, None] == others] = NONE
                    best = np.argpartition(-order, min(k, n) - 1, axis=1)[:, :k]
                    value = np.take_along_axis(order, best, 1)
                    fine = value > NONE
                    found.append(np.where(fine, others[best], -1))
                    scores.append(np.where(fine, value // n, -np.inf))
                key = [batch.column(c)[row].as_py() for c in ("width", "block", "shard")]
                yield pa.RecordBatch.from_pylist([dict(zip(names, _lists(ids, np.concatenate(found), np.concatenate(scores), key)))], schema)

    def merge(table: pa.Table) -> pa.Table:
        ids = np.frombuffer(table.column("ids")[0].as_py(), np.int64)
        found, scores = (np.hstack([np.frombuffer(x.as_py(), kind).reshape(len(ids), -1) for x in table.column(c)]) for c, kind in (("found", np.int64), ("scores", np.float64)))
        best = np.lexsort((found, -scores), axis=1)[:, :k]
        key = [table.column(c)[0].as_py() for c in ("width", "block", "shard")]
        key[2] //= FAN_IN
        return pa.Table.from_pylist([dict(zip(names, _lists(ids, np.take_along_axis(found, best, 1), np.take_along_axis(scores, best, 1), key)))], schema)

    def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], np.int64)
                found, scores = np.frombuffer(row["found"], np.int64), np.frombuffer(row["scores"], np.float64)
                rank = np.tile(np.arange(1, len(found) // len(ids) + 1, dtype=np.int32), len(ids))
                fine = np.isfinite(scores)
                columns = (np.repeat(ids, len(found) // len(ids))[fine], rank[fine], found[fine], scores[fine].astype(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "rank", "vec_id", "score"])

    names = ["width", "block", "shard", "ids", "found", "scores"]
    schema = pa.schema(list(zip(names, (pa.int32(),) * 3 + (pa.binary(),) * 3)))
    lists = asked.join(stored, ["width", "block", "shard"]).mapInArrow(product, LISTS)
    while True:
        lists = lists.groupBy("width", "block", F.floor(F.col("shard") / FAN_IN).alias("group")).applyInArrow(merge, LISTS)
        shards = -(-shards // FAN_IN)
        if shards == 1:
            return lists.mapInArrow(spell_out, "query_id long, rank int, vec_id long, score long")
