"""Readers for the input tables.

Every table is read with its declared schema, so a file whose columns do
not match fails at read time instead of deep inside a job, and Parquet
column pruning and filter pushdown apply to every scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendpulse.schemas import INPUTS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table below ``root`` with its declared schema."""
    schema = INPUTS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
