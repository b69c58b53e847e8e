"""The daily history refresh: values against its statement, and its stored outputs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lendpulse.plans import backfill, history, refresh
from tests.conftest import data_folder, data_root
from tests.duck_compare import assert_same, duck_connection, rows_of

KEY_AND_VALUE = ["as_of_date", "window_days", "section", "metric_key", "value"]


def test_refresh_keys_and_values_match_statement(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    got = refresh.kpi_history_refresh(spark, data_dir).select(*KEY_AND_VALUE)
    assert_same(got, duck_connection(data_dir), refresh.KPI_HISTORY_REFRESH_VALUES_SQL)


def test_refresh_stores_extracts_archive_and_serving(spark):
    data_dir = data_folder("odd")
    active = refresh.kpi_history_refresh(spark, data_dir)
    base = active.inputFiles()[0].split("/history/")[0]
    for part in ("raw/accept_count", "raw/originated_count", "merged", "archive", "serving"):
        assert spark.read.parquet(f"{base}/{part}").count() > 0
    merged = spark.read.parquet(f"{base}/merged").count()
    archived = spark.read.parquet(f"{base}/archive").count()
    assert active.count() + archived == merged


def test_refresh_can_fold_funnel_rows(spark):
    data_dir = data_folder("odd")
    active = refresh.kpi_history_refresh(spark, data_dir, include_funnel=True)
    funnel = refresh.funnel_history_rows(spark, data_dir).select("as_of_date", "section", "metric_key", "value")
    folded = active.filter("source = 'funnel_extract'").select("as_of_date", "section", "metric_key", "value")
    assert sorted(map(tuple, folded.collect()), key=str) == sorted(map(tuple, funnel.collect()), key=str)


def test_refresh_without_new_rows_keeps_the_latest_write_of_each_key(spark):
    data_dir = data_folder("sf0.01")
    active = refresh.kpi_history_refresh(spark, data_dir, as_of="2018-01-01 00:00:00")
    keys = ["as_of_date", "window_days", "section", "metric_key"]
    assert active.filter("source IN ('accept_count_extract', 'originated_count_extract')").count() == 0
    assert active.count() == active.select(*keys).distinct().count() > 0


def test_refresh_starts_from_the_previous_run(spark, tmp_path):
    data_dir, archive = data_folder("odd"), f"{tmp_path}/archive"
    first = refresh.kpi_history_refresh(spark, data_dir, output_dir=f"{tmp_path}/first", archive_dir=archive).count()
    archived = history.read_archive(spark, archive).count()
    spark.read.parquet(f"{tmp_path}/first/history").withColumn("section", F.lit("kept")).write.mode("append").parquet(f"{tmp_path}/first/history")
    second = refresh.kpi_history_refresh(
        spark, data_dir, output_dir=f"{tmp_path}/second", previous_dir=f"{tmp_path}/first", archive_dir=archive
    )
    assert second.filter("section = 'kept'").count() > 0
    assert second.filter("section != 'kept' or section is null").count() == first
    assert history.read_archive(spark, archive).count() == archived > 0
    with pytest.raises(ValueError):
        refresh.kpi_history_refresh(spark, data_dir, output_dir=archive, previous_dir=archive)


def test_archive_keeps_rows_of_earlier_runs(spark, tmp_path):
    columns = "as_of_date date, window_days int, section string, metric_key string, metric_label string, value double, value_type string, source string, refreshed_at timestamp"
    rows = spark.sql(
        "SELECT DATE'2020-01-05', 1, 's', 'a', 'A', 1D, 'count', 'x', TIMESTAMP'2020-01-06 00:00:00' UNION ALL "
        "SELECT DATE'2020-01-07', 1, 's', 'a', 'A', double('NaN'), 'count', 'x', TIMESTAMP'2020-01-08 00:00:00' UNION ALL "
        "SELECT DATE'2020-01-05', 1, 's', 'a', 'A', 3D, 'count', 'x', TIMESTAMP'2020-01-09 00:00:00'"
    ).toDF(*[c.split()[0] for c in columns.split(", ")])
    for part in (rows.filter("value = 1"), rows.filter("isnan(value)"), rows.filter("value = 3"), rows.filter("value = 9")):
        history.merge_into_archive(part, f"{tmp_path}/archive")
    got = history.read_archive(spark, f"{tmp_path}/archive").orderBy("as_of_date").collect()
    assert [(str(r.as_of_date), str(r.value), r.archive_month) for r in got] == [("2020-01-05", "3.0", "2020_01"), ("2020-01-07", "nan", "2020_01")]


SERVED = ["section", "metric_key", "window_days", "value", "status", "seasonal_zscore", "seasonal_points_used", "signals"]


def served(spark, folder):
    return sorted(rows_of(spark.read.parquet(f"{folder}/serving").select(*SERVED).toPandas()), key=str)


def test_later_runs_grade_metrics_on_archived_years_too(spark, tmp_path):
    data_dir, archive = data_folder("sf0.01"), f"{tmp_path}/archive"
    for name, previous in (("first", None), ("second", f"{tmp_path}/first"), ("third", f"{tmp_path}/second")):
        refresh.kpi_history_refresh(spark, data_dir, output_dir=f"{tmp_path}/{name}", previous_dir=previous, archive_dir=archive)
    first = served(spark, f"{tmp_path}/first")
    assert any(row[5] is not None for row in first)
    assert served(spark, f"{tmp_path}/second") == first == served(spark, f"{tmp_path}/third")


def test_replayed_runs_take_every_row_once(spark, tmp_path):
    data_dir = data_folder("odd")
    rows = backfill.refresh_replay(spark, data_dir, output_dir=str(tmp_path))
    keys = ["as_of_date", "window_days", "section", "metric_key"]
    assert rows.count() == rows.select(*keys).distinct().count()
    for day in backfill.REPLAYED:
        assert spark.read.parquet(f"{tmp_path}/{day}/history").filter(f"refreshed_at < '{day}'").count() > 0
    stored = spark.read.parquet(f"{tmp_path}/2025-07-01/merged")
    assert stored.filter("refreshed_at > '2025-07-01'").count() == 0
    assert rows.filter("source = 'accept_count_proc'").count() <= 4


def test_backfill_publishes_four_windows_of_each_metric(spark, tmp_path):
    data_dir = data_folder("odd")
    rows = backfill.registry_backfill(spark, data_dir, output_dir=f"{tmp_path}/run")
    found = {(r["section"], r["metric_key"], r["window_days"]) for r in rows.collect()}
    keys = [("sales", k) for k in ("AcceptCount", "OriginatedCount", "AppsThroughDoor", "AcceptRate", "ScoringRate")]
    keys += [("performance", k) for k in ("ACHReturnRate", "Payin", "FPDFA")]
    assert found == {(*key, n) for key in keys for n in (1, 7, 30, 60)} and rows.count() == len(found)
    assert rows.filter("seasonal_zscore IS NOT NULL").count() > 0
    daily = spark.read.parquet(f"{tmp_path}/run/daily")
    assert daily.count() == history.read_archive(spark, f"{tmp_path}/run/archive").count() + spark.read.parquet(f"{tmp_path}/run/history").count()
    funnel = {r["day"]: r["seen"] for r in refresh.U.daily_funnel(refresh.enriched_new_applications(spark, data_dir)).collect()}
    seen = daily.filter("metric_key = 'AppsThroughDoor'").collect()
    assert {r["as_of_date"]: r["value"] for r in seen} == {day: n for day, n in funnel.items() if str(day) < "2025-10-01"}
