"""File sources and sinks: CSV reports, Parquet tables, raw result sets.

Writers never delete anything they did not create: overwrites target a
folder the caller names, partitioned writes replace only the partitions
they touch (dynamic partition overwrite).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def check_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Compare a stored table's schema (file footers only) with the declared one."""
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name}: stored {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever store the path names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, date_columns: tuple[str, ...] = ()) -> DataFrame:
    """Header CSV with a declared schema; a missing path gives an empty table.

    Rows whose listed date columns do not parse are dropped.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(path)
    for name in date_columns:
        df = df.filter(F.col(name).isNotNull())
    return df


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Overwrite a report table; an empty result still stores its columns."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.format(fmt).save(path)
    return path


def write_partitioned(df: DataFrame, path: str, column: str) -> str:
    """Write partitioned by ``column``, replacing only the partitions present in ``df``.

    Rows are sorted within their partitions instead of shuffled, so a large
    partition value is written by many tasks in parallel rather than one.
    """
    (
        df.sortWithinPartitions(column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )
    return path


def write_result_sets(named: Mapping[str, DataFrame], folder: str) -> dict[str, str]:
    """Store every named result set as its own table below ``folder``.

    A run that produced no result set at all is an error, not an empty audit.
    """
    if not named:
        raise ValueError("no result sets to store")
    paths = {}
    for name, df in named.items():
        paths[name] = write_table(df, f"{folder.rstrip('/')}/{name}")
    return paths
