"""Sources and sinks: CSV reports, empty tables, result-set archives, JDBC arguments.

The CSV rows are made up for the test.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import types as T

from lendpulse.sources.files import SchemaMismatch, check_schema, read_csv, write_result_sets, write_table
from lendpulse.sources.jdbc import read_jdbc
from lendpulse.sources.tables import Tables, read_table
from tests.conftest import data_root

REPORT = T.StructType(
    [T.StructField("day", T.DateType()), T.StructField("metric", T.StringType()), T.StructField("value", T.DoubleType())]
)


def test_read_csv_drops_bad_dates_and_tolerates_a_missing_file(spark):
    folder = tempfile.mkdtemp(prefix="run-csv-")
    path = os.path.join(folder, "report.csv")
    with open(path, "w") as fh:
        fh.write("day,metric,value\n2025-09-01,A,1.5\nnot a date,B,2\n2025-09-02,C,\n")
    rows = read_csv(spark, path, REPORT, date_columns=("day",)).collect()
    assert [(str(r["day"]), r["metric"], r["value"]) for r in rows] == [
        ("2025-09-01", "A", 1.5), ("2025-09-02", "C", None),
    ]
    missing = read_csv(spark, os.path.join(folder, "absent.csv"), REPORT)
    assert missing.count() == 0 and missing.schema == REPORT


def test_empty_table_keeps_its_columns(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="run-empty-"), "t")
    write_table(spark.createDataFrame([], REPORT), target)
    assert spark.read.parquet(target).schema.names == ["day", "metric", "value"]


def test_result_sets_need_at_least_one(spark):
    with pytest.raises(ValueError):
        write_result_sets({}, tempfile.mkdtemp(prefix="run-sets-"))
    paths = write_result_sets({"a": spark.range(3)}, tempfile.mkdtemp(prefix="run-sets-"))
    assert spark.read.parquet(paths["a"]).count() == 3


def test_declared_schemas_match_the_stored_tables(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    tables = Tables(spark, data_dir)
    assert tables.applications.count() == read_table(spark, data_dir, "applications").count()
    check_schema(spark, os.path.join(data_dir, "metric_history.parquet"), read_table(spark, data_dir, "metric_history").schema)
    with pytest.raises(SchemaMismatch):
        check_schema(spark, os.path.join(data_dir, "metric_history.parquet"), REPORT)


def test_partitioned_jdbc_read_needs_its_bounds(spark):
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:unused", "applications", partition_column="application_id")


def test_history_ingest_counts_dropped_rows(spark):
    from pyspark.sql import Observation

    from lendpulse.plans.history import history_ingest

    data_dir = os.path.join(data_root(), "sf0.01")
    seen = Observation("ingest")
    kept = history_ingest(spark, data_dir, seen).count()
    figures = seen.get
    total = spark.read.parquet(os.path.join(data_dir, "metric_history.parquet")).count()
    assert figures["read_rows"] == total
    assert figures["read_rows"] - figures["dropped_rows"] == kept
    assert history_ingest(spark, data_dir).count() == kept
