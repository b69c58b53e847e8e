"""Replace stored tables or partitions so that an interrupted run loses no row.

Overwriting a table removes the old files before all new ones are in place. A
replacement therefore stores its rows in a copy beside the table first and marks
the copy as complete. If the run stops while the table is overwritten, the next
run finds the marked copy and overwrites the table from it again. Every job that
replaces a table must call ``finish_replacement`` before it reads that table, and
one job at a time may write to it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lendpulse.sources.files import write_partitioned, write_table

_COMPLETE, _USED = "_COMPLETE", "_USED"


def _file_system(spark: SparkSession, path: str):
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), location


def _mark(spark: SparkSession, folder: str, name: str) -> None:
    files, location = _file_system(spark, f"{folder}/{name}")
    files.create(location, True).close()


def _overwrite(spark: SparkSession, copy: str, path: str, schema: T.StructType, partition: str | None) -> None:
    rows = spark.read.schema(schema).parquet(copy)
    if partition:
        write_partitioned(rows, path, partition)
    else:
        write_table(rows, path)


def replace_stored(rows: DataFrame, path: str, partition: str | None = None) -> None:
    """Overwrite the table at ``path``, or only those values of the column ``partition`` that ``rows`` holds.

    ``rows`` may be computed from the table itself.
    """
    spark = rows.sparkSession
    copy = f"{path.rstrip('/')}_replacement/{uuid.uuid4().hex}"
    if partition:
        write_partitioned(rows, copy, partition)
    else:
        write_table(rows, copy)
    _mark(spark, copy, _COMPLETE)
    _overwrite(spark, copy, path, rows.schema, partition)
    files, location = _file_system(spark, copy)
    files.delete(location, True)


def finish_replacement(spark: SparkSession, path: str, schema: T.StructType, partition: str | None = None) -> None:
    """Overwrite the table at ``path`` from a complete copy that an interrupted run left, if there is one.

    The copy stays where it is, marked as used. Copies that are not complete
    are left alone: their run never touched the table.
    """
    files, location = _file_system(spark, f"{path.rstrip('/')}_replacement")
    if not files.exists(location):
        return
    for folder in files.listStatus(location):
        copy = folder.getPath().toString()
        there = {entry.getPath().getName() for entry in files.listStatus(folder.getPath())}
        if _COMPLETE in there and _USED not in there:
            _overwrite(spark, copy, path, schema, partition)
            _mark(spark, copy, _USED)
