"""Find nearest vectors by randomly rotated one-bit codes.

Every vector is centred, rotated at random and kept as the signs of its
coordinates, one bit each, with two correction scalars: its distance from the
centre and how well its code points its way.  From these, the inner product with a
query is estimated within a known error.  Vectors whose smallest possible distance
is below the best ones found so far are compared exactly.

Queries go to the tasks in blocks of ``BLOCK``; each block reads the whole index,
each task returns its own best, and the best of these are the result.

Vectors that are null or zero, or hold null or non-finite components, take no part,
nor do rows without an id or of another length than most.  Of rows that share an id
the one with the smallest vector counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyrates.sources.sinks import materialize, run_dir

BLOCK = 1024  # queries compared in one pass
ROWS = 2048  # vectors compared at a time
SURE = 3.0  # standard errors allowed to the estimate
INDEX_SCHEMA = "vec_id long, embedding array<double>, code binary, length double, aim double"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """One row per id, vectors of the commonest length only."""
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.where(F.col("vec_id").isNotNull() & fine).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size("embedding") == (common.n if common else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield pa.record_batch([pa.array([_matrix(batch.column("embedding")).sum(axis=0)]), pa.array([batch.num_rows])], names=["total", "n"])


def rotation(size: int, seed: int = 5) -> np.ndarray:
    """A random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]


def _encode(centre: np.ndarray, turn: np.ndarray):
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            turned = (_matrix(batch.column("embedding")) - centre) @ turn
            length = np.linalg.norm(turned, axis=1)
            aim = np.abs(turned).sum(axis=1) / np.sqrt(len(centre)) / np.maximum(length, 1e-300)
            codes = pa.array([row.tobytes() for row in np.packbits(turned > 0, axis=1)], pa.binary())
            yield pa.record_batch([batch.column("vec_id"), batch.column("embedding"), codes, pa.array(length), pa.array(np.maximum(aim, 1e-9))], names=["vec_id", "embedding", "code", "length", "aim"])

    return encoded


def _best(query: np.ndarray, ids: np.ndarray, distance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest of each query, ties to the smaller id."""
    order = np.lexsort((ids, distance, query))
    query, ids, distance = query[order], ids[order], distance[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], ids[rank < k], distance[rank < k]


def _search(query_ids: np.ndarray, queries: np.ndarray, centre: np.ndarray, turn: np.ndarray, k: int):
    size = len(centre)
    turned = (queries - centre) @ turn
    reach = np.linalg.norm(turned, axis=1)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        limit = np.full(len(queries), np.inf)

        def compare(rows: np.ndarray, columns: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
            nonlocal best
            for part in np.array_split(np.arange(len(rows)), len(rows) // 100_000 + 1):
                r, q = rows[part], columns[part]
                distance = np.sqrt(((vectors[r] - queries[q]) ** 2).sum(axis=1))
                best = _best(*[np.concatenate(pair) for pair in zip(best, (q, ids[r], distance))], k)
            held = np.bincount(best[0], minlength=len(queries))
            last = np.cumsum(held) - 1
            limit[held >= k] = best[2][last[held >= k]]

        for whole in batches:
            for begin in range(0, whole.num_rows, ROWS):
                batch = whole.slice(begin, ROWS)
                ids, vectors = batch.column("vec_id").to_numpy(), _matrix(batch.column("embedding"))
                bits = np.unpackbits(np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(len(ids), -1), axis=1, count=size)
                length, aim = batch.column("length").to_numpy()[:, None], batch.column("aim").to_numpy()[:, None]
                inner = (bits.astype(np.float32) * 2 - 1) @ turned.T.astype(np.float32) / np.sqrt(size) / aim
                slack = SURE * reach * np.sqrt(np.maximum(0, 1 - aim**2)) / aim / np.sqrt(max(1, size - 1))
                nearest = length**2 + reach**2 - 2 * length * (inner + slack)
                nearest[ids[:, None] == query_ids] = np.inf  # a query is not its own neighbour
                if np.isinf(limit).any():
                    likely = np.argpartition(nearest, min(k, len(ids)) - 1, axis=0)[:k]
                    columns = np.broadcast_to(np.arange(len(queries)), likely.shape)
                    real = np.isfinite(nearest[likely, columns])
                    compare(likely[real], columns[real], ids, vectors)
                    nearest[likely, columns] = np.inf
                rows, columns = np.nonzero((nearest <= limit**2 * (1 + 1e-5) + 1e-9) & np.isfinite(nearest))
                compare(rows, columns, ids, vectors)
        yield pa.record_batch([pa.array(query_ids[best[0]]), pa.array(best[1]), pa.array(best[2])], names=["query_id", "vec_id", "score"])

    return found


def nearest_vectors(spark: SparkSession, vectors: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """The ``k`` nearest other vectors, by Euclidean distance, of each vector that ``is_query`` selects.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact distance.
    """
    work, schema = run_dir(spark, "vector-search"), "query_id long, vec_id long, score double"
    rows = materialize(spark, usable_vectors(vectors), f"{work}/vectors")
    sums = rows.select("embedding").mapInArrow(_sum_vectors, "total array<double>, n long")
    total = sums.select(F.posexplode("total"), "n").groupBy("pos").agg((F.sum("col") / F.sum("n")).alias("mean")).orderBy("pos").collect()
    found = spark.createDataFrame([], schema)
    if total:
        centre = np.array([r["mean"] for r in total])
        turn = rotation(len(centre))
        index = materialize(spark, rows.mapInArrow(_encode(centre, turn), INDEX_SCHEMA), f"{work}/index")
        block: list = []
        blocks = 0
        for row in rows.where(is_query).toLocalIterator():
            block.append(row)
            if len(block) == BLOCK:
                found, block, blocks = found.unionByName(_searched(index, block, centre, turn, k, f"{work}/found-{blocks}")), [], blocks + 1
        if block:
            found = found.unionByName(_searched(index, block, centre, turn, k, f"{work}/found-{blocks}"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _searched(index: DataFrame, block: list, centre: np.ndarray, turn: np.ndarray, k: int, path: str) -> DataFrame:
    ids, queries = np.array([r.vec_id for r in block]), np.array([r.embedding for r in block])
    return materialize(index.sparkSession, index.mapInArrow(_search(ids, queries, centre, turn, k), "query_id long, vec_id long, score double"), path)
