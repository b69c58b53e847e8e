"""Parallel reads from a relational database.

The source systems are SQL databases. A table (or a query in parentheses
with an alias) is read over JDBC in ``num_partitions`` ranges of a numeric,
date or timestamp column, so every executor pulls its own slice instead of
one connection fetching everything. Rows outside [lower, upper) are not
lost: the first and last ranges are open-ended, as Spark's JDBC source
defines them. Without a partition column the read is a single task, which
is only acceptable for small lookup tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    partition_column: str | None = None,
    lower: int | str | None = None,
    upper: int | str | None = None,
    num_partitions: int | None = None,
    properties: Mapping[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table_or_query`` from ``url``, range-partitioned on ``partition_column``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query)
    reader = reader.option("fetchsize", str(fetch_size))
    if partition_column is not None:
        if lower is None or upper is None or not num_partitions:
            raise ValueError("a partitioned read needs lower, upper and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(num_partitions))
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
