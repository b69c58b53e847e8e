"""Connected components of a link table, computed with joins and small aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendpulse.llm.common import stored


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every linked id.

    ``links`` has the columns ``a`` and ``b`` of one integer type; direction,
    repeats, nulls and links from an id to itself do not matter. Returns one
    row (``node``, ``root``) for each id that is linked to a smaller one; any
    other id is its own root.

    Each round hangs all neighbours of an id below the smallest of them
    (larger ones first, then smaller ones), which ends in stars after a
    number of rounds that grows with the logarithm of the component size.
    Rounds are stored, and minima are taken before any row is shuffled, so an
    id with very many links costs no more than its links.
    """
    edges = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "links",
    )
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        larger = (
            both.join(lowest, "node")
            .where("root > node")
            .select(F.col("root").alias("node"), F.least("low", "node").alias("root"))
            .distinct()
        )
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(lowest, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = stored(smaller.unionByName(lowest.withColumnRenamed("low", "root")).distinct(), "links")
    return edges
