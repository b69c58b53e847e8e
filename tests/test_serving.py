"""The serving snapshot equals hand-made rows, and its row-by-row version on real and odd data."""

from __future__ import annotations

import datetime as dt

import pytest

from lendpulse.operators import history as H
from lendpulse.operators import rules as R
from lendpulse.operators.signals import SERVING_COLUMNS, serving_snapshot
from lendpulse.schemas import METRIC_CATALOG, METRIC_HISTORY
from lendpulse.sources.tables import read_table
from tests.conftest import data_folder
from tests.duck_compare import rows_of
from tests.row_by_row_serving import serving_by_frames

STAMP = dt.datetime(2025, 10, 1, 6, 0, 0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_serving_matches_row_by_row_version(spark, folder):
    data_dir = data_folder(folder)
    series = H.daily_series(H.canonical_history(read_table(spark, data_dir, "metric_history")))
    rules = R.effective_rules(read_table(spark, data_dir, "metric_catalog"))
    got = serving_snapshot(series, rules, refreshed_at=STAMP).select(*SERVING_COLUMNS)
    want = serving_by_frames(series, rules, refreshed_at=STAMP).select(*SERVING_COLUMNS)
    g, w = sorted(rows_of(got.toPandas()), key=str), sorted(rows_of(want.toPandas()), key=str)
    assert len(g) == len(w) > 0
    assert g == w


def test_serving_rows_worked_out_by_hand(spark):
    """A made-up count with a three-day control band, and a made-up rate with fixed bounds."""
    count = {
        "metric_key": "A", "rule_mode": "dynamic", "rule_window": 3, "min_history": 3, "k": 1.0,
        "z_limit": 2.0, "change_limit": 0.5, "signals": ["L", "U", "Z", "P"],
    }
    rate = {"metric_key": "B", "rule_mode": "static", "static_lower": 0.5, "static_upper": 0.9}
    catalog = spark.createDataFrame([tuple(rule.get(f.name) for f in METRIC_CATALOG.fields) for rule in (count, rate)], METRIC_CATALOG)
    days = [("A", "count", 1 + k, v) for k, v in enumerate([10.0, 10.0, 10.0, 10.0, 40.0])] + [("B", "rate", 1, 0.8), ("B", "rate", 2, 0.4)]
    rows = [(f"2025-09-{day:02d}", 1, "Sales", key, key, value, kind, "test", STAMP) for key, kind, day, value in days]
    series = H.daily_series(H.canonical_history(spark.createDataFrame(rows, METRIC_HISTORY)))
    found = serving_snapshot(series, R.effective_rules(catalog), windows=(1, 2), refreshed_at=STAMP).collect()
    columns = ["value", "lower_threshold", "upper_threshold", "pct_change", "signals", "status"]
    spread = 200**0.5
    want = {
        ("A", 1): (40.0, 20 - spread, 20 + spread, 3.0, "U|P", "Red"),
        ("A", 2): (50.0, 30 - spread, 30 + spread, 1.5, "U|P", "Red"),
        ("B", 1): (0.4, 0.5, 0.9, -0.5, "L", "Red"),
        ("B", 2): (0.6, 0.5, 0.9, -0.25, "", "Green"),
    }
    assert {(r.metric_key, r.window_days) for r in found} == want.keys()
    for r in found:
        expected = want[r.metric_key, r.window_days]
        assert [r[c] for c in columns[:4]] == pytest.approx(expected[:4])
        assert (r.signals, r.status) == expected[4:]


def test_plan_does_not_grow_with_the_number_of_windows(spark):
    data_dir = data_folder("sf0.001")
    series = H.daily_series(H.canonical_history(read_table(spark, data_dir, "metric_history")))
    rules = R.effective_rules(read_table(spark, data_dir, "metric_catalog"))
    scans = [serving_snapshot(series, rules, windows)._jdf.queryExecution().executedPlan().toString().count("FileScan") for windows in ((7,), (1, 7, 30, 60))]
    assert scans[0] == scans[1]
