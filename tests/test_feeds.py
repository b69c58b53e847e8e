"""Display feeds: the latest funnel day and the development sales feed."""

from __future__ import annotations

from pyspark.sql import functions as F

from lendpulse.plans import wallboard
from tests.conftest import data_folder


def test_latest_day_feed_grades_counts_and_keeps_rates_green(spark):
    rows = wallboard.latest_day_feed(spark, data_folder("sf0.01")).orderBy("position").collect()
    assert [r["metric"] for r in rows] == [label for label, _, _ in wallboard.FEED_MEASURES]
    assert len({r["as_of_date"] for r in rows}) == 1
    for r in rows:
        if r["metric"].endswith("Rate"):
            assert r["status"] == "Green"
        elif r["value"] is None:
            assert r["status"] == "Yellow"
        elif r["value"] <= 0:
            assert r["status"] == "Red"


def test_sales_feed_lists_ten_kpis_with_held_statuses(spark):
    rows = wallboard.sales_feed_build(spark, data_folder("sf0.01")).orderBy("position").collect()
    assert [r["metric"] for r in rows] == [label for label, _, _, _ in wallboard.SALES_KPIS]
    for r in rows:
        if r["metric"] in wallboard.HELD_YELLOW and r["source"] == "summary":
            assert r["status"] == "Yellow"
        if r["source"] == "serving":
            assert r["metric"] in wallboard.SERVED_KPIS
        assert r["status"] in ("Red", "Yellow", "Green")


def _feed(spark, data_dir, **options):
    return {r["metric"]: r for r in wallboard.sales_feed_build(spark, data_dir, **options).collect()}


def _made_up_tables(spark, data_dir, folder, days):
    """A copy of the small tables whose applications are one accepted new customer on each of ``days``."""
    for name in ("loans", "kpi_targets", "metric_history", "metric_catalog"):
        spark.read.parquet(f"{data_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    apps = spark.read.parquet(f"{data_dir}/applications.parquet")
    one = apps.limit(1).withColumns({"steps": F.lit("S"), "application_id": F.lit(-1).cast(apps.schema["application_id"].dataType)})
    at = F.explode(F.array(*[F.lit(day) for day in days]).cast("array<timestamp_ntz>"))
    one.withColumn("application_ts", at).write.parquet(f"{folder}/applications.parquet")
    return str(folder)


def test_sales_feed_summarises_eight_days_only(spark, tmp_path):
    data_dir = _made_up_tables(spark, data_folder("sf0.001"), tmp_path, ["2025-09-24 00:00:00", "2025-10-01 23:59:00", "2025-09-23 23:59:00", "2025-10-02 00:00:00"])
    row = _feed(spark, data_dir)["Apps through the door"]
    assert (row["value"], row["source"]) == ("2", "summary")


def test_sales_feed_falls_back_to_the_latest_day(spark, tmp_path):
    data_dir = _made_up_tables(spark, data_folder("sf0.001"), tmp_path, ["2025-01-01 10:00:00", "2025-01-02 00:00:00", "2025-01-02 11:00:00"])
    feed = _feed(spark, data_dir)
    assert tuple(feed["Apps through the door"])[3:5] == ("2", "Green") and feed["Apps through the door"]["source"] == "latest day"
    assert feed["Loans Funded"]["status"] == "Yellow"


def test_sales_feed_falls_back_to_an_existing_feed(spark, tmp_path):
    data_dir = _made_up_tables(spark, data_folder("sf0.001"), tmp_path, [])
    existing = spark.createDataFrame([("Scoring Count", "12", "Red"), ("Accept Rate", "5.00%", "Red")], "metric string, value string, status string")
    feed = _feed(spark, data_dir, existing=existing)
    assert [(feed[m]["value"], feed[m]["status"]) for m in ("Scoring Count", "Accept Rate", "Bid Count")] == [("12", "Red"), ("5.00%", "Yellow"), ("-", "Yellow")]
    assert _feed(spark, data_dir)["Scoring Count"]["value"] == "-"
