"""Hand-made cases for the rules that are easy to get wrong.

Every input here is made up for the test: tiny frames with the odd rows
(NULLs, padded or lower-case codes, ties, flat series) that the rules must
survive.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendpulse.functions.dates import parse_history_date, us_week, weekday_set
from lendpulse.functions.text import canonical_source, clean_number, strip_source_prefix
from lendpulse.operators import activity as V
from lendpulse.operators import alert_log as L
from lendpulse.operators import history as H
from lendpulse.operators import rules as R
from lendpulse.operators import sales as A
from lendpulse.operators import series as S
from lendpulse.operators import signals as G
from lendpulse.schemas import ALERTS, HISTORY, METRIC_CATALOG

D = dt.date


def _catalog(spark, **overrides):
    row = {f.name: None for f in METRIC_CATALOG.fields}
    row.update(
        metric_key="M", metric_label="Metric", domain="Sales", placement="hero", priority=1,
        value_type="count", window_days_default=7, cust_type_mode="total", placeholder=False,
    )
    row.update(overrides)
    return spark.createDataFrame([tuple(row[f.name] for f in METRIC_CATALOG.fields)], METRIC_CATALOG)


def _series(spark, values, start=D(2025, 1, 1), metric="M"):
    rows = [("S", metric, start + dt.timedelta(days=i), float(v) if v is not None else None, "count")
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "section string, metric_key string, as_of_date date, value double, value_type string")


def test_history_dates_parse_every_stored_form(spark):
    texts = ["2025-01-02", " 2025-01-02 ", "2025-01-02 00:00:00", "1/2/25", "12/31/24", "2025-02-30", "junk", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_history_date("t")).collect()]
    assert got == [D(2025, 1, 2), D(2025, 1, 2), D(2025, 1, 2), D(2025, 1, 2), D(2024, 12, 31), None, None, None]


def test_us_week_starts_on_sunday(spark):
    days = [D(2025, 1, 1), D(2025, 1, 4), D(2025, 1, 5), D(2025, 12, 31), D(2022, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert [r[0] for r in df.select(us_week("d")).collect()] == [1, 1, 2, 53, 53]


def test_weekday_lists_ignore_unknown_entries(spark):
    df = spark.createDataFrame([(["sun", " Monday ", "Funday", "6", "9"],), (None,)], "w array<string>")
    got = [sorted(r[0]) for r in df.select(weekday_set("w")).collect()]
    assert got == [[0, 6], []]


def test_clean_numbers_handles_grouping_percent_and_junk(spark):
    cells = ["12,345", " 123.45 ", "12.5%", "0.1234", "n/a", "-", "#DIV/0!", "", None]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(clean_number("c")).collect()]
    assert got == [12345.0, 123.45, 0.125, 0.1234, None, None, None, None, None]


@pytest.mark.parametrize(
    "provider,source,want",
    [
        (81, "a_b_rest_of", "rest_of"),
        (81, "only_one", "only_one"),
        (16, "keep-me_x", "keep-me_x"),
        (30, "XpartABCX1", "XpartABCX"),
        (30, "xinterQX12", "xinterQX"),
        (30, "Xpart-nox", "Xpart"),
        (37, "-mid-tail", "mid"),
        (37, "_mid-tail", "mid"),
        (37, "-mid_tail", "mid"),
        (37, "_mid_tail", "mid"),
        (37, "head-tail", "head"),
        (37, "-lonely", "-lonely"),
        (37, "head_tail", "head"),
        (99, "a-b", "a-b"),
        (37, None, None),
    ],
)
def test_canonical_source_rules(spark, provider, source, want):
    df = spark.createDataFrame([(provider, source)], "p int, s string")
    assert df.select(canonical_source("s", "p")).first()[0] == want


def test_strip_prefix_only_for_the_prefixed_provider(spark):
    df = spark.createDataFrame([(81, "x_y_z"), (82, "x_y_z")], "p int, s string")
    assert [r[0] for r in df.select(strip_source_prefix("s", "p")).collect()] == ["z", "x_y_z"]


def test_rules_fill_defaults_and_drop_bad_bounds(spark):
    cat = _catalog(
        spark, rule_mode=" Dynamic ", static_lower=float("nan"), static_upper=float("inf"), k=0.0,
        z_limit=None, change_limit=0.0, signals=["l", "X", "z"], direction="down",
    )
    r = R.effective_rules(cat).first()
    assert (r["mode"], r["lower"], r["upper"], r["k"], r["z_limit"], r["change_limit"]) == (
        "dynamic", None, None, 1.0, 2.0, 0.5,
    )
    assert (r["signals"], r["direction"], r["window"], r["yellow_at"], r["red_at"]) == (["L", "Z"], "both", 30, 1, 2)


def test_flat_series_fires_both_bands(spark):
    rules = R.effective_rules(_catalog(spark, rule_mode="dynamic", rule_window=30))
    out = G.latest_signals(_series(spark, [0.1] * 40), rules).first()
    assert out["lower"] == out["upper"] == 0.1
    assert out["signals"] == "L|U" and out["signal_count"] == 2


def test_static_rules_never_signal_change(spark):
    rules = R.effective_rules(_catalog(spark, rule_mode="static", static_lower=5.0, static_upper=None))
    out = G.latest_signals(_series(spark, [100, 1]), rules).first()
    assert out["signals"] == "L" and out["change"] == pytest.approx(-0.99)
    assert out["z"] is None


def test_status_policy_tests_red_first(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (None,)], "c int")
    got = [r[0] for r in df.select(G.status_of(F.col("c"), F.lit(1), F.lit(1))).collect()]
    assert got == ["Green", "Red", "Red", "Yellow"]


def _history(spark, rows):
    return spark.createDataFrame(rows, HISTORY)


def test_upsert_keeps_last_write_and_is_idempotent(spark):
    t1, t2 = dt.datetime(2025, 1, 1, 1), dt.datetime(2025, 1, 2, 1)
    old = _history(spark, [(D(2025, 1, 1), 1, "S", "M", "m", 1.0, "count", "x", t1)])
    new = _history(spark, [(D(2025, 1, 1), 1, "S", "M", "m", 2.0, "count", "x", t2),
                           (D(2025, 1, 2), 1, "S", "M", "m", 3.0, "count", "x", t1)])
    once = H.upsert_history(old, new)
    twice = H.upsert_history(once, new)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted(r["value"] for r in once.collect()) == [2.0, 3.0]
    assert H.upsert_history(old, None) is old


def test_new_rows_win_even_with_older_write_times(spark):
    late = dt.datetime(2030, 1, 1)
    old = _history(spark, [(D(2025, 1, 1), 1, "S", "M", "m", 1.0, "count", "x", late)])
    new = _history(spark, [(D(2025, 1, 1), 1, "S", "M", "m", 9.0, "count", "y", dt.datetime(2025, 1, 2))])
    assert [r["value"] for r in H.fold_new_rows(old, new).collect()] == [9.0]


def test_retention_split_covers_every_row(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [(D(2025, 1, 1) + dt.timedelta(days=i), 1, "S", "M", "m", 1.0, "count", "x", t) for i in range(10)]
    rows.append(rows[0])
    flagged = H.split_retention(_history(spark, rows), days=3)
    kept = flagged.filter("kept").count()
    assert kept == 3 and flagged.count() == 11
    assert H.split_retention(_history(spark, rows), days=0).filter("kept").count() == 11


def test_accept_snapshot_fails_without_providers(spark):
    empty = spark.createDataFrame([], "provider_name string, accept_count bigint")
    with pytest.raises(Exception, match="no per-provider"):
        A.accept_snapshot(empty, "2025-10-01").collect()


def test_parse_alerts_reads_quoted_numbers_and_skips_bad_payloads(spark):
    rows = [
        (1, "ConvRate", dt.datetime(2025, 1, 1), '[{"OriginatedCountNEW": "2", "NEWConversionRate": 10.5}]'),
        (2, "ConvRate", dt.datetime(2025, 1, 1), '[{"OriginatedCountNEW": 3'),
        (3, "ConvRate", dt.datetime(2025, 1, 1), None),
        (4, "AcceRate", dt.datetime(2025, 1, 1), '{"a": 1}'),
    ]
    alerts = spark.createDataFrame(rows, ALERTS)
    got = V.parse_alerts(alerts).collect()
    assert [(r["alert_id"], r["originated_new"], r["rate_new"], r["accepted_new"]) for r in got] == [(1, 2, 10.5, None)]


def test_new_alert_ids_follow_the_log_and_round_trip(spark):
    log = spark.createDataFrame([(7, "X", dt.datetime(2025, 1, 1), "[]")], ALERTS)
    counts = spark.createDataFrame(
        [(5, 50, 6, 10, 1, 4, 10.0, 60.0, 25.0, 0, 1, 0)],
        "originated_new long, accepted_new long, originated_rtg long, accepted_rtg long, "
        "originated_rto long, accepted_rto long, rate_new double, rate_rtg double, rate_rto double, "
        "status_new int, status_rtg int, status_rto int",
    )
    created = dt.datetime(2025, 7, 2, 16, 3, 55)
    alert = L.with_new_ids(log, L.conversion_alert(counts, created))
    row = alert.first()
    assert row["alert_id"] == 8 and row["alert_type"] == "ConvRate"
    parsed = V.parse_alerts(alert).first()
    assert (parsed["originated_new"], parsed["accepted_rto"], parsed["rate_rtg"], parsed["status_rtg"]) == (5, 4, 60.0, 1)
    assert parsed["time_of_alert"] == "16:03:55 (02/07/25)"


def test_normalize_feed_renames_group_and_raw_labels(spark):
    from lendpulse.operators.feeds import normalize_feed

    feed = spark.createDataFrame(
        [("Sales", "Seen", 10.0), ("Sales", "Accepted", 4.0), ("Sales", "Bid Rate", 0.5)],
        "section string, metric_label string, value double",
    )
    got = sorted(tuple(r) for r in normalize_feed(feed).collect())
    assert got == [
        ("Sales", "Accept Count", 4.0, None),
        ("Sales", "Apps through the door", 10.0, None),
        ("Sales", "Bid Rate", 0.5, None),
    ]


def test_latest_rows_tell_ties_apart_and_keep_missing_values(spark):
    """Rows made up for the test: ties, a NaN, missing values and keys, and a row that comes twice."""
    early, late = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    rows = [("a", 1.0, "x", late), ("a", 9.0, "z", early), ("a", None, "z", late), ("b", float("nan"), None, early), ("b", 5.0, None, early), (None, 2.0, "y", late), (None, 2.0, "y", late), ("c", None, None, None)]
    df = spark.createDataFrame(rows, "key string, value double, label string, written timestamp")
    latest = H.latest_rows(df, ["key"], ["written"])
    assert latest.columns == df.columns
    assert {(r.key, str(r.value), r.label, r.written) for r in latest.collect()} == {
        ("a", "1.0", "x", late), ("b", "nan", None, early), (None, "2.0", "y", late), ("c", "None", None, None),
    }


def test_latest_rows_shuffle_each_column_once(spark):
    df = spark.createDataFrame([("a", "x", 1)], "key string, label string, written int")
    plan = H.latest_rows(df, ["key"], ["written"])._jdf.queryExecution().optimizedPlan().toString()
    aggregate = next(line for line in plan.splitlines() if "Aggregate" in line)
    assert aggregate.count("label#") == 1


def test_control_bands_compute_each_statistic_once(spark):
    bands = S.control_bands(_series(spark, [1, 2, None, 3] * 5), window=3)
    plan = bands._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("stddev_pop(") == plan.count("row_number()") == 1
    got = [(r.value, r.mean, r.points_used) for r in bands.orderBy("as_of_date").collect()]
    assert len(got) == 15 and got[8] == (3.0, None, 0) and got[9] == (1.0, 2.0, 3)


def test_retention_months_are_those_with_expired_rows(spark):
    dates = [D(2025, 1, 31), D(2025, 2, 1), D(2025, 2, 10), D(2025, 3, 1)]
    history = _history(spark, [(day, 1, "S", "M", "m", 1.0, "count", "x", dt.datetime(2025, 3, 2)) for day in dates])
    for days in (0, 1, 20, 21, 29, 30, 31, 90):
        horizon, months = H.retention_months(history, days)
        expired = {f"{r.as_of_date:%Y_%m}" for r in H.expired_rows(history, days).collect()}
        assert set(months) == expired
        assert H.split_retention(history, days, horizon).collect() == H.split_retention(history, days).collect()
    assert H.retention_months(history.limit(0), 30) == (None, [])
