"""Values at the edges of the cleaning rules, and a stored history that must not be lost."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lendpulse.functions.text import canonical_source, clean_number
from lendpulse.operators.activity import alert_key_values
from lendpulse.operators.scorecard import scorecard
from lendpulse.streaming.history import MONTH, read_history


def test_source_between_two_leading_delimiters_may_be_empty(spark):
    rows = spark.createDataFrame([("--x", 37), ("__x", 37), ("-x", 37), ("-", 37), ("ab-x", 37), ("--x", 5)], "s string, p int")
    assert [r[0] for r in rows.select(canonical_source("s", "p")).collect()] == ["", "", "-x", "-", "ab", "--x"]


def test_numbers_beyond_double_are_null(spark):
    rows = spark.createDataFrame([("1e999",), ("-1e999%",), ("1,200",)], "s string")
    assert [r[0] for r in rows.select(clean_number("s")).collect()] == [None, None, 1200.0]


def test_unreadable_history_is_an_error(spark, tmp_path):
    path = f"{tmp_path}/history"
    assert read_history(spark, path).count() == 0
    spark.range(3).withColumn(MONTH, F.lit("2025_09")).write.partitionBy(MONTH).parquet(path)
    with pytest.raises(AnalysisException):
        read_history(spark, path).count()
    assert spark.read.parquet(path).count() == 3


def test_scorecard_shows_value_and_delta_of_one_section(spark):
    catalog = spark.createDataFrame(
        [("m", "M", "d", "hero", 1, "count", 7, "all", None, False)],
        "metric_key string, metric_label string, domain string, placement string, priority int, value_type string, "
        "window_days_default int, cust_type_mode string, drilldown_url string, placeholder boolean",
    )
    served = spark.createDataFrame(
        [("m", "2025-09-30", "a", 7, 5.0), ("m", "2025-09-29", "b", 7, 9.0)],
        "metric_key string, as_of_date string, section string, window_days int, value double",
    ).withColumns({"status": F.lit("Green"), "signals": F.lit(""), "signal_count": F.lit(0)})
    bounds = {c: F.lit(None).cast("double") for c in ("lower_threshold", "upper_threshold", "pct_change", "seasonal_zscore")}
    deltas = spark.createDataFrame([("m", "a", -1.5, 2), ("m", "b", 8.0, 2)], "metric_key string, section string, delta_pct double, points int")
    row = scorecard(catalog, served.withColumns(bounds), deltas).first()
    assert (row.value, row.delta_pct) == (5.0, -1.5)


def test_alert_numbers_stay_as_written(spark):
    # Payloads made up for the test.
    payloads = [
        r'{"a": 10.50, "b": 12.0, "c": -1e3, "d": "say \"7.0\", 8.0 \\\\", "e": true, "f": [1.0], "1.0": null}',
        "[12345678901234567890.10, \"x\", {\"a\": 1}]",
        '{"a": 1.0',
        "5.0",
    ]
    alerts = spark.createDataFrame([(n, "AcceRate", text) for n, text in enumerate(payloads)], "alert_id long, alert_type string, alert_json string")
    assert sorted(map(tuple, alert_key_values(alerts).collect())) == [
        (0, "a", "10.50"), (0, "b", "12.0"), (0, "c", "-1e3"), (0, "d", 'say "7.0", 8.0 \\\\'), (0, "e", "true"),
        (1, "0", "12345678901234567890.10"), (1, "1", "x"),
    ]
