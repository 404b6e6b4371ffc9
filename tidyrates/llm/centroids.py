"""Cluster vectors around centroids, comparing most of them by short codes (a VA-file).

Components are turned into whole numbers, so that every sum and distance is exact and a
repeated run gives the same clusters.  Each vector has a code of four bits a component,
two components a byte: the cell of the number line that the component lies in.  For each
centroid, a table gives what every code byte adds to the distance; together with the
vector's distance from its cells' middles this bounds the distance to each centroid.
Only where the bounds of several centroids overlap is the full vector compared, and with
those centroids alone.

A round is one scan: codes and vectors lie side by side, since the new centroids are exact
means, for which every vector is read anyway.  Tasks return sums per cluster, not vectors.
The start is the vectors whose ids have the smallest digests.  A cluster that loses all its
vectors keeps its centroid.

Vectors that are null, of another length or with null or non-finite components take no part.
Components count as at most ``LARGEST`` whole numbers from zero.  Repeated ids are clustered
row by row.  With fewer vectors than clusters, each starts one.  Without any, the result is empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyrates.sources.sinks import materialize, run_dir

CELLS = 16
LARGEST = 1 << 27  # keeps squared distances of up to 64 components within 64 bits
CODED = "vec_id long, vector binary, code binary, error double"


class _Cells:
    """Cells of equal width around the mean of all components; the outermost are open."""

    def __init__(self, mean: float, deviation: float):
        self.width = max(6 * deviation / CELLS, 1e-9)
        self.lowest = mean - self.width * (CELLS / 2)
        self.middles = self.lowest + self.width * (np.arange(CELLS) + 0.5)

    def code(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cells of all components, and each vector's distance from the middles of its cells."""
        cells = np.clip((vectors - self.lowest) // self.width, 0, CELLS - 1).astype(np.uint8)
        return cells, np.sqrt(((vectors - self.middles[cells]) ** 2).sum(axis=1))


def _matrix(column: pa.Array, kind: type, width: int) -> np.ndarray:
    """Binary values of equal length as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), width)


class Assigner:
    """Finds each vector's nearest centroid; ties go to the smaller number."""

    def __init__(self, centroids: np.ndarray, cells: _Cells):
        self.centroids = centroids
        # Moving all centroids by one vector changes the distances, not their order, and tightens the bounds.
        centre = centroids.mean(axis=0)
        self.reach = np.sqrt(((centroids - centre) ** 2).sum(axis=1))
        self.squares = (centroids.astype(float) ** 2).sum(axis=1)
        one = -2 * centroids.T[:, None, :] * cells.middles[None, :, None]  # component, cell, centroid
        one = np.concatenate([one, np.zeros((len(one) % 2, CELLS, len(centroids)))])
        self.tables = (one[0::2, :, None] + one[1::2, None, :]).reshape(-1, CELLS * CELLS, len(centroids))

    def overlapping(self, codes: np.ndarray, errors: np.ndarray) -> np.ndarray:
        """For each vector, the centroids that its code can't rule out."""
        middle = np.repeat(self.squares[None], len(codes), axis=0)
        for place, table in enumerate(self.tables):
            middle += table[codes[:, place]]
        spread = 2 * errors[:, None] * self.reach + 1e-9 * (np.abs(middle) + self.squares + 1)
        return middle - spread <= (middle + spread).min(axis=1)[:, None]

    def assign(self, vectors: np.ndarray, codes: np.ndarray, errors: np.ndarray) -> np.ndarray:
        possible = self.overlapping(codes, errors)
        nearest = possible.argmax(axis=1)
        open_ = np.flatnonzero(possible.sum(axis=1) > 1)
        best = np.full(len(open_), np.iinfo(np.int64).max)
        for number in range(len(self.centroids)):
            rows = np.flatnonzero(possible[open_, number])
            distance = self.distances(vectors[open_[rows]], np.full(len(rows), number))
            closer = distance < best[rows]
            best[rows[closer]] = distance[closer]
            nearest[open_[rows[closer]]] = number
        return nearest

    def distances(self, vectors: np.ndarray, clusters: np.ndarray) -> np.ndarray:
        """Exact squared distances from the given centroids."""
        return ((vectors - self.centroids[clusters]) ** 2).sum(axis=1)


def _whole_numbers(embeddings: DataFrame, size: int, scale: int) -> DataFrame:
    """Usable vectors with their components as whole numbers."""
    numbers = F.transform("embedding", lambda x: F.floor(F.least(F.greatest(x.cast("double") * scale, F.lit(-float(LARGEST))), F.lit(float(LARGEST)))))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return embeddings.where((F.size("embedding") == size) & finite).select(F.col("vec_id").cast("long").alias("vec_id"), numbers.alias("vector"))


def cluster_vectors(spark: SparkSession, embeddings: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64) -> tuple[DataFrame, list[list[int]]]:
    """Each vector's ``vec_id``, ``cluster`` and squared ``distance``, and the final centroids.

    Vectors have ``size`` components; a component ``x`` counts as ``floor(scale * x)``.
    """
    work = run_dir(spark, "centroids")
    vectors = materialize(spark, _whole_numbers(embeddings, size, scale), f"{work}/vectors")
    total = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x)
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    mean, square = vectors.agg(F.avg(total) / size, F.avg(squares) / size).first()
    first = vectors.orderBy(F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256), "vector").limit(clusters)
    centroids = [row.vector for row in first.collect()]
    if not centroids:
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    cells = _Cells(mean, max(0.0, square - mean * mean) ** 0.5)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            places, errors = cells.code(numbers)
            places = np.concatenate([places, np.zeros((len(places), size % 2), np.uint8)], axis=1)
            packed = places[:, 0::2] * CELLS + places[:, 1::2]
            binary = [pa.array([row.tobytes() for row in rows], pa.binary()) for rows in (numbers.astype(np.int32), packed)]
            yield pa.record_batch([batch.column("vec_id"), *binary, pa.array(errors)], names=["vec_id", "vector", "code", "error"])

    coded = materialize(spark, vectors.mapInArrow(code, CODED), f"{work}/coded")

    def assigned(batches: Iterator[pa.RecordBatch], assigner: Assigner) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column("vector"), np.int32, size).astype(np.int64)
                codes = _matrix(batch.column("code"), np.uint8, (size + 1) // 2)
                yield batch, rows, assigner.assign(rows, codes, batch.column("error").to_numpy())

    for _ in range(rounds):
        assigner = Assigner(np.array(centroids, np.int64), cells)

        def add_up(batches: Iterator[pa.RecordBatch], assigner: Assigner = assigner) -> Iterator[pa.RecordBatch]:
            """One row per cluster and component: the sum over the task's vectors, and their number."""
            sums, counts = np.zeros((len(assigner.centroids), size), np.int64), np.zeros(len(assigner.centroids), np.int64)
            for _, rows, nearest in assigned(batches, assigner):
                np.add.at(sums, nearest, rows)
                counts += np.bincount(nearest, minlength=len(counts))
            cluster, place = np.indices(sums.shape)
            yield pa.record_batch([pa.array(x.ravel()) for x in (cluster, place, sums, np.repeat(counts, size))], names=["cluster", "place", "total", "n"])

        sums = coded.mapInArrow(add_up, "cluster long, place long, total long, n long").groupBy("cluster", "place")
        for row in sums.agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).where("n > 0").collect():
            centroids[row.cluster][row.place] = int(row.total) // row.n

    last = Assigner(np.array(centroids, np.int64), cells)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows, nearest in assigned(batches, last):
            columns = [batch.column("vec_id"), pa.array(nearest.astype(np.int32)), pa.array(last.distances(rows, nearest))]
            yield pa.record_batch(columns, names=["vec_id", "cluster", "distance"])

    return materialize(spark, coded.mapInArrow(finish, "vec_id long, cluster int, distance long"), f"{work}/clusters"), centroids


def centroid_digest(centroid: list[int]) -> str:
    """A digest of a centroid's components."""
    return hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
