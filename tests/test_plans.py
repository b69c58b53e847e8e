"""Plan checks: filters reach the scan, work stays in the JVM, results ignore partitioning."""

from __future__ import annotations

import importlib
import os
import pkgutil

import pytest

import lendpulse.plans as plans
from lendpulse.plans import conversion, history, sales
from tests.conftest import data_root
from tests.duck_compare import rows_of

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    """The physical plan as text, scan metadata (filters, schema) in full."""
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def _sf(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


@pytest.mark.parametrize(
    "job,pushed",
    [
        (sales.daily_accept_count, "GreaterThanOrEqual(application_ts,2025-07-03T00:00)"),
        (sales.accepts_by_provider, "GreaterThanOrEqual(application_ts,2025-09-29T20:00)"),
        (conversion.conversion_daily, "GreaterThanOrEqual(application_ts,2025-08-02T00:00)"),
    ],
)
def test_time_windows_reach_the_parquet_scan(spark, job, pushed):
    assert pushed in _plan(job(spark, _sf())).replace(" ", "")


def test_scans_read_only_used_columns(spark):
    text = _plan(sales.daily_accept_count(spark, _sf()))
    schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schema and all("offer_price" not in line and "lead_source" not in line for line in schema)


@pytest.mark.parametrize(
    "job", [conversion.conversion_totals, conversion.conversion_daily, conversion.conversion_rates, conversion.daily_originated_count]
)
def test_applications_are_read_once(spark, job):
    scans = [line for line in _plan(job(spark, _sf())).splitlines() if "FileScan" in line and "applications.parquet" in line]
    assert len(scans) == 1


def _all_jobs():
    for info in pkgutil.iter_modules(plans.__path__):
        if info.name.startswith("_") or info.name in ("refresh", "segments"):
            continue
        module = importlib.import_module(f"lendpulse.plans.{info.name}")
        for name in dir(module):
            if name.endswith("_SQL") and callable(getattr(module, name[:-4].lower(), None)):
                yield f"{info.name}.{name[:-4].lower()}", getattr(module, name[:-4].lower())


@pytest.mark.parametrize("label,job", list(_all_jobs()))
def test_no_python_evaluation_in_plans(spark, label, job):
    text = _plan(job(spark, _sf("sf0.001")))
    assert not any(op in text for op in PYTHON_OPERATORS), label


@pytest.mark.parametrize(
    "job", [history.upsert_history, sales.canonical_source]
)
def test_results_do_not_depend_on_partition_count(spark, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(rows_of(job(spark, _sf()).toPandas()), key=str)
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        many = sorted(rows_of(job(spark, _sf()).toPandas()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
