"""Nearest neighbours by inner product: inverted lists, scanned a few dimensions at a time.

Every vector gets one more component that makes all of them equally long, so
the largest inner product is the smallest distance. Vectors are rotated at
random, which spreads their length over all dimensions; a distance over the
first columns then estimates the whole one. Within each probed list, candidates
are tested after every block of columns and abandoned once their distance is
significantly above that of the nearest ones so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendpulse.llm.common import stored, table

#: Dimensions added between two tests, and the width of the tests in standard errors.
COLUMNS, ERRORS = 16, 2.1
#: Vectors and queries of a list that meet in one task.
BLOCK = 4096


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float32)


def usable(vector: str) -> Column:
    """Whether a vector has components, all finite, and not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


class Index:
    """Centres of the lists, the common length and the rotation, fitted on a sample."""

    def __init__(self, sample: np.ndarray, longest: float, lists: int, rounds: int = 8):
        chance = np.random.default_rng(7)
        self.longest = longest
        self.rotation = np.linalg.qr(chance.standard_normal((sample.shape[1] + 1,) * 2))[0].astype(np.float32)
        points = self.placed(sample)
        self.centres = points[chance.permutation(len(points))[:lists]]
        for _ in range(rounds):
            own = self.nearest(points, 1)[:, 0]
            total = np.zeros_like(self.centres)
            np.add.at(total, own, points)
            count = np.bincount(own, minlength=len(self.centres))[:, None]
            self.centres = np.where(count > 0, total / np.maximum(count, 1), self.centres).astype(np.float32)

    def placed(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Rotated vectors, all of the common length; queries get no further component."""
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.longest**2 - (vectors.astype(np.float64) ** 2).sum(axis=1), 0))
        return np.hstack([vectors, rest[:, None]]).astype(np.float32) @ self.rotation

    def nearest(self, points: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` nearest lists of each point."""
        distance = (self.centres**2).sum(axis=1) - 2 * points @ self.centres.T
        return np.argpartition(distance, min(count, len(self.centres)) - 1, axis=1)[:, :count]


def _listed(shared, probes: int, query: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            lists = index.nearest(index.placed(_matrix(batch.column("vector")), query), probes)
            rows = pa.array(np.repeat(np.arange(batch.num_rows), lists.shape[1]))
            yield pa.RecordBatch.from_arrays([pa.array(lists.reshape(-1).astype(np.int32)), *batch.take(rows).columns], names=["list", "id", "vector"])

    return run


def scan(queries: np.ndarray, points: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, point) that may be among the ``count`` nearest of a query, as two index arrays."""
    size, places = points.shape[1], np.arange(len(points))
    if len(points) <= count:
        return tuple(np.divmod(np.arange(len(queries) * len(points)), len(points)))

    def distance(lo: int, places: np.ndarray) -> np.ndarray:
        """Squared distances over one block of columns, between all queries and the points at ``places``."""
        asked, given = queries[:, lo : lo + COLUMNS], points[places, lo : lo + COLUMNS]
        return (asked**2).sum(axis=1)[:, None] + (given**2).sum(axis=1) - 2 * asked @ given.T

    partial = distance(0, places)
    first = np.argpartition(partial, count - 1, axis=1)[:, :count]
    limit = ((points[first] - queries[:, None]) ** 2).sum(axis=2).max(axis=1)
    wider = lambda seen: limit * (1 + ERRORS / np.sqrt(seen)) ** 2 * seen / size if seen < size else limit * (1 + 1e-4) + 1e-6
    for lo in range(0, size, COLUMNS):
        if lo:
            partial += distance(lo, places)
        # An abandoned pair stays so; a point that all queries abandoned is not looked at again.
        partial[partial > wider(min(lo + COLUMNS, size))[:, None]] = np.inf
        wanted = np.isfinite(partial).any(axis=0)
        places, partial = places[wanted], partial[:, wanted]
    # All distances are whole now, so the nearest ones themselves set the limit, with room for rounding.
    limit = np.minimum(limit, np.partition(partial, count - 1, axis=1)[:, count - 1])
    q, p = np.nonzero(partial <= wider(size)[:, None])
    return q, places[p]


def _searched(shared, count: int):
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def run(queries: pa.Table, points: pa.Table) -> pa.Table:
        index, found = shared.value, []
        if queries.num_rows and points.num_rows:
            asked, given = _matrix(queries["vector"]), _matrix(points["vector"])
            query_ids, ids = queries["id"].to_numpy(), points["id"].to_numpy()
            placed = index.placed(given)
            for lo in range(0, len(asked), 256):
                q, p = scan(index.placed(asked[lo : lo + 256], query=True), placed, count + 1)
                q = q + lo
                other = query_ids[q] != ids[p]
                q, p = q[other], p[other]
                score = np.einsum("ij,ij->i", asked[q].astype(np.float64), given[p].astype(np.float64))
                order = np.lexsort((ids[p], -score, q))
                q, p, score = q[order], p[order], score[order]
                rank = np.arange(len(q)) - np.searchsorted(q, q)
                best = rank < count
                found.append(pa.table([query_ids[q[best]], ids[p[best]], score[best]], schema=schema))
        return pa.concat_tables(found) if found else schema.empty_table()

    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 20, lists: int = 64, probes: int = 48, sample_rows: int = 20_000) -> DataFrame:
    """The ``count`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both tables have ``id`` and ``vector``; a query's own id is no candidate.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner
    product in double precision; ties go to the smaller id. Unusable vectors
    (null, zero, or with null or non-finite components) and those of another
    length than most take no part.

    The lists are fitted on at most ``sample_rows`` vectors and hold all of
    them. Each query probes ``probes`` of the ``lists``. Of equal vectors only the
    ``count`` + 1 smallest ids can ever be an answer, so only they are scanned.
    """
    spark = vectors.sparkSession
    vectors, queries = (t.select("id", "vector").where(usable("vector") & F.col("id").isNotNull()) for t in (vectors, queries))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    common = vectors.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max(length).alias("longest")).orderBy(F.desc("n"), "size").first()
    out = "query_id long, vec_id long, score double"
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors, queries = (t.where(F.size("vector") == common["size"]) for t in (vectors, queries))
    copies = Window.partitionBy("vector").orderBy("id")
    vectors = vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= count + 1).drop("copy")
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").toArrow()
    shared = spark.sparkContext.broadcast(Index(_matrix(sample["vector"]), common["longest"], min(lists, sample.num_rows)))

    schema = "list int, id long, vector array<float>"
    points = stored(vectors.mapInArrow(_listed(shared, 1, False), schema), "vector_lists")
    asked = stored(queries.mapInArrow(_listed(shared, min(probes, lists, sample.num_rows), True), schema), "vector_queries")
    parts = lambda t, name: t.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).alias(name))
    sizes = parts(points, "x_parts").join(parts(asked, "y_parts"), "list")

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one part of its side of the list, once for every part of the other side."""
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_parts") - 1)).alias(other)
        return table.join(F.broadcast(sizes), "list").select("list", "id", "vector", F.pmod(F.xxhash64("id"), f"{own}_parts").alias(own), every)

    keys = ["list", "x", "y"]
    left, right = dealt(asked, "y", "x").groupBy(*keys), dealt(points, "x", "y").groupBy(*keys)
    found = left.cogroup(right).applyInArrow(_searched(shared, count), out)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all others."""
    vectors = table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, vectors.where("id % 20 = 0"))
