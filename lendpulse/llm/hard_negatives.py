"""Hard negatives by inner product: anchors of a cluster share one sorted list of candidates.

The angle between an anchor and the centre of its cluster is at most the widest
one in the cluster. With a candidate's angle to the centre, that bounds the
candidate's score with every member. Candidates are sorted by this bound once
per cluster. Each member walks the list until the bound of all that follows
falls below what it still needs; no later candidate can then be an answer, so
the results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendpulse.llm.common import stored

#: Anchors and candidates that meet in one task.
MEMBERS, CANDIDATES = 1024, 16384
#: Candidates that a member looks at first; each further step is twice as long.
FIRST_STEP = 1024

_FOUND = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _units(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.linalg.norm(vectors, axis=1)
    return vectors / np.maximum(lengths, 1e-300)[:, None], lengths


def cluster_centres(sample: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Centres of ``clusters`` groups of directions, fitted on a sample."""
    points = _units(sample)[0]
    centres = points[np.random.default_rng(7).permutation(len(points))[:clusters]]
    for _ in range(rounds):
        total = np.zeros_like(centres)
        np.add.at(total, (points @ centres.T).argmax(axis=1), points)
        centres = np.where(total.any(axis=1)[:, None], _units(total)[0], centres)
    return centres


def _clustered(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = (_matrix(batch.column("vector")) @ shared.value.T).argmax(axis=1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own)], names=[*batch.schema.names, "cluster"])

    return run


class Answers:
    """The ``count`` best candidates so far with a score from ``least`` to ``most``."""

    def __init__(self, least: float, most: float, count: int):
        self.least, self.most, self.count = least, most, count
        self.scores, self.ids = np.empty(0), np.empty(0, np.int64)

    def needed(self) -> float:
        """A score below this one changes nothing."""
        if self.least > self.most:
            return np.inf
        return self.scores[-1] if len(self.scores) == self.count else self.least

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.needed()) & (scores <= self.most)
        scores, ids = scores[fits], ids[fits]
        if len(scores) > self.count:
            near = scores >= np.partition(scores, -self.count)[-self.count]
            scores, ids = scores[near], ids[near]
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        best = np.lexsort((ids, -scores))[: self.count]
        self.scores, self.ids = scores[best], ids[best]


def walk(members: np.ndarray, wanted: list[list[Answers]], allowed, candidates: np.ndarray, ids: np.ndarray) -> None:
    """Offer ``candidates`` to the answers of each member, in the order of their bound for all members together.

    ``allowed(member, places)`` tells which of the candidates at ``places`` may be answers at all.
    """
    units, lengths = _units(members)
    centre = _units(units.sum(axis=0)[None])[0][0]
    angles = lambda directions: np.arccos(np.clip(directions @ centre, -1, 1))
    directions, sizes = _units(candidates)
    bound = sizes * np.cos(np.maximum(angles(directions) - angles(units).max(), 0)) + 1e-6 * (1 + sizes)
    order = np.argsort(-bound, kind="stable")
    lo, step = 0, FIRST_STEP
    while lo < len(order):
        needs = np.array([min(a.needed() for a in own) for own in wanted])
        alive = np.flatnonzero(bound[order[lo]] * lengths >= needs)
        if not len(alive):
            return
        places = order[lo : lo + step]
        scores = candidates[places] @ members[alive].T
        for k, column in zip(alive, scores.T, strict=True):
            fits = allowed(k, places)
            for answers in wanted[k]:
                answers.offer(column[fits], ids[places[fits]])
        lo, step = lo + step, 2 * step


def _walked(count: int, same: bool):
    """Walk the candidates of one block for the members of one cluster, among those with the same label or another one."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        if left.num_rows and right.num_rows:
            anchors, ids = left["id"].to_pylist(), right["id"].to_numpy()
            own, labels = left["label"].to_numpy(), right["label"].to_numpy()
            ranges = left["ranges"].to_pylist()
            wanted = [[Answers(r["least"], r["most"], count) for r in each] for each in ranges]
            allowed = lambda k, places: ((labels[places] == own[k]) == same) & (ids[places] != anchors[k])
            walk(_matrix(left["vector"]), wanted, allowed, _matrix(right["vector"]), ids)
            for anchor, each, found in zip(anchors, ranges, wanted, strict=True):
                for asked, answers in zip(each, found, strict=True):
                    rows += [(anchor, asked["positive_id"], int(i), int(s)) for i, s in zip(answers.ids, answers.scores, strict=True)]
        columns = zip(*rows, strict=True) if rows else [[]] * len(_FOUND)
        return pa.table([pa.array(values, field.type) for values, field in zip(columns, _FOUND, strict=True)], schema=_FOUND)

    return run


def fixed_point(vector: str | Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down to a whole number."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def finite(vector: str) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def hard_negatives(
    rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, scale: int = 256, clusters: int = 8, sample_rows: int = 10_000
) -> DataFrame:
    """For each anchor and each of its nearest positives, the nearest rows of other labels that are not too near.

    ``rows`` has ``id``, ``label`` and ``vector``; ``anchors`` is a condition on
    them. The score of a row is its inner product with the anchor, after each
    component became a whole number, ``scale`` times as large (products must
    stay below 2^53). An anchor's positives are the ``positives`` other rows of
    its label with the highest scores. A negative has another label and a score
    from ``least`` to ``most`` percent of the positive's. Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; a positive without negatives has
    no row. Rows with a null id or label, without a finite vector, or with a
    vector of another length than most take no part. Of rows that share an id,
    the least label and vector count.

    The cluster centres are fitted on at most ``sample_rows`` anchors; the
    search covers all rows and is exact. Of equal vectors of one label only the
    smallest ids can be answers, so only they are searched.
    """
    spark = rows.sparkSession
    usable = rows.select("id", F.col("label").cast("long").alias("label"), "vector", F.coalesce(anchors, F.lit(False)).alias("anchor")).where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite("vector"))
    common = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if common is None:
        return spark.createDataFrame([], result)
    scaled = usable.where(F.size("vector") == common["size"]).select("id", "anchor", F.struct("label", fixed_point("vector", scale).alias("vector")).alias("row"))
    usable = stored(scaled.groupBy("id").agg(F.min("row").alias("row"), F.bool_or("anchor").alias("anchor")).select("id", "row.*", "anchor"), "whole_vectors")
    members, usable = usable.where("anchor").drop("anchor"), usable.drop("anchor")
    sample = members.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], result)
    shared = spark.sparkContext.broadcast(cluster_centres(_matrix(sample["vector"]), clusters))
    members = stored(members.mapInArrow(_clustered(shared), "id long, label long, vector array<double>, cluster int"), "anchors")

    copies = Window.partitionBy("label", "vector").orderBy("id")
    listed = usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= max(positives + 1, negatives)).drop("copy")
    listed = stored(listed, "candidates")
    blocks = -(-listed.count() // CANDIDATES)
    # Each cluster is dealt into groups of bounded size, numbered through all clusters.
    groups, first = 0, []
    for row in members.groupBy("cluster").count().orderBy("cluster").collect():
        count = -(-row["count"] // MEMBERS)
        first += [F.lit(row["cluster"]), F.struct(F.lit(groups).alias("first"), F.lit(count).alias("count"))]
        groups += count
    place = F.create_map(*first)[F.col("cluster")]
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    members = members.withColumn("x", (place["first"] + F.pmod(F.xxhash64("id"), place["count"])).cast("int")).drop("cluster")
    right = listed.withColumn("y", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).select("*", every(groups).alias("x")).groupBy("x", "y")

    def search(asking: DataFrame, count: int, same: bool) -> DataFrame:
        """The best ``count`` rows for each range of each anchor, over all blocks."""
        left = asking.select("*", every(blocks).alias("y")).groupBy("x", "y")
        found = left.cogroup(right).applyInArrow(_walked(count, same), "anchor_id long, positive_id long, id long, score long")
        best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)

    unbounded = F.struct(F.lit(None).cast("long").alias("positive_id"), F.lit(float("-inf")).alias("least"), F.lit(float("inf")).alias("most"))
    nearest = stored(search(members.withColumn("ranges", F.array(unbounded)), positives, same=True).select("anchor_id", F.col("id").alias("positive_id"), "score"), "positives")
    bounds = F.struct("positive_id", F.ceil(F.col("score") * least / 100).cast("double").alias("least"), F.floor(F.col("score") * most / 100).cast("double").alias("most"))
    ranges = nearest.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(bounds).alias("ranges"))
    found = search(members.join(ranges, "id"), negatives, same=False)
    return found.join(nearest.withColumnRenamed("score", "positive_score"), ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
