"""Alert episodes against grading the history of each single day, and reports against their statements."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from lendpulse.operators.signals import serving_snapshot
from lendpulse.plans import performance, profiling
from tests.conftest import data_folder
from tests.duck_compare import assert_same, duck_connection

DAY = dt.timedelta(days=1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_performance_ratios_match_their_statement(spark, folder):
    data_dir = data_folder(folder)
    rows = performance.performance_history_rows(spark, data_dir)
    assert rows.select("metric_key").distinct().count() == 3
    assert_same(rows.select("as_of_date", "section", "metric_key", "value"), duck_connection(data_dir), performance.PERFORMANCE_VALUES_SQL)


def test_sample_of_incomplete_rows_ignores_partitioning(spark):
    data_dir = data_folder("odd")
    table = spark.read.parquet(f"{data_dir}/scored_applications.parquet")
    few, many = (profiling.P.incomplete_rows(table.repartition(n), sample=25).collect() for n in (1, 200))
    assert few == many and len(few) == 25
