"""Scorecard, latest daily values and served feed rows of made-up metrics, worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from lendpulse.operators import scorecard as SC
from lendpulse.plans import wallboard
from lendpulse.schemas import METRIC_CATALOG, METRIC_HISTORY

STAMP = dt.datetime(2025, 10, 1, 6, 0, 0)


@pytest.fixture(scope="module")
def metrics(spark, tmp_path_factory) -> str:
    """Three metrics: ``High`` doubles and exceeds its bound, ``Calm`` stays within its bounds, ``Silent`` has no history."""
    shared = {"rule_mode": "static", "cust_type_mode": "total", "value_type": "count", "window_days_default": 7, "placeholder": False, "priority": 1}
    catalog = [
        {"metric_key": "High", "metric_label": "High count", "domain": "Sales", "placement": "hero", "static_upper": 100.0},
        {"metric_key": "Calm", "metric_label": "Calm count", "domain": "Sales", "placement": "domain", "static_lower": 1.0, "static_upper": 100.0},
        {"metric_key": "Silent", "metric_label": "Silent count", "domain": "Risk", "placement": "domain"},
    ]
    values = [("High", day, 10.0 if day <= 7 else 20.0) for day in range(1, 15)] + [("Calm", day, 5.0) for day in range(12, 15)]
    history = [(f"2025-09-{day:02d}", 1, "Desk", key, f"{key} count", value, "count", "test", STAMP) for key, day, value in values]
    folder = str(tmp_path_factory.mktemp("metrics"))
    rows = [tuple((shared | row).get(f.name) for f in METRIC_CATALOG.fields) for row in catalog]
    spark.createDataFrame(rows, METRIC_CATALOG).write.parquet(f"{folder}/metric_catalog.parquet")
    spark.createDataFrame(history, METRIC_HISTORY).write.parquet(f"{folder}/metric_history.parquet")
    return folder


def test_scorecard_shows_value_status_and_weekly_change(spark, metrics):
    card = {r.metric_key: r for r in wallboard.scorecard(spark, metrics).collect()}
    shown = {key: (r.value, r.display_value, r.status, r.signals, r.delta_text) for key, r in card.items()}
    assert shown["High"] == (140.0, "140", "Red", "U", "vs 7D: ▲ 100.0%")
    assert shown["Calm"][:4] == (15.0, "15", "Green", "") and shown["Calm"][4] == "vs 7D: n/a"
    assert (card["Silent"].value, card["Silent"].status, card["Silent"].delta_text) == (None, "Grey", "vs 7D: n/a")


def test_latest_daily_values_take_the_weekly_status(spark, metrics):
    found = {r.metric_key: (r.as_of_date, r.value, r.display, r.status) for r in wallboard.latest_daily_with_status(spark, metrics).collect()}
    day = dt.date(2025, 9, 14)
    assert found == {"High": (day, 20.0, "20", "Red"), "Calm": (day, 5.0, "5", "Green")}


def test_latest_daily_values_without_a_weekly_status_are_yellow(spark):
    series = spark.createDataFrame(
        [("Desk", "A", dt.date(2025, 9, day), "A", value, "count") for day, value in ((1, 1.0), (2, 2.0), (3, None))],
        "section string, metric_key string, as_of_date date, metric_label string, value double, value_type string",
    )
    serving = spark.createDataFrame([("Desk", "A", 30, "Red"), ("Other", "A", 7, "Red")], "section string, metric_key string, window_days int, status string")
    row = SC.latest_daily_with_status(series, serving).first()
    assert (row.as_of_date, row.value, row.status) == (dt.date(2025, 9, 2), 2.0, "Yellow")


def test_serving_rows_replace_base_rows(spark, metrics):
    found = {r.metric_key: (r.value, r.status, bool(r.from_serving)) for r in wallboard.overlay_serving(spark, metrics).collect()}
    assert found["High"] == ("140", "Red", True) and found["Calm"] == ("15", "Green", True)
    assert found["Silent"][1:] == ("Yellow", False)
