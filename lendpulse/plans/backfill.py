"""Rebuild or replay the metric history: chained monthly refreshes, and a backfill of all years from the raw tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendpulse.functions.dates import DEFAULT_AS_OF, as_datetime
from lendpulse.operators import conversion as C
from lendpulse.operators import funnel as U
from lendpulse.operators import history as H
from lendpulse.operators import rules as R
from lendpulse.operators import sales as A
from lendpulse.operators.signals import SERVING_COLUMNS
from lendpulse.plans._sql import LATEST_WRITE_ORDER, STORED_HISTORY_CTE
from lendpulse.plans.funnel import enriched_new_applications
from lendpulse.plans.history import read_archive, store_history, stored_rows
from lendpulse.plans.performance import performance_history_rows
from lendpulse.plans.refresh import publish_serving
from lendpulse.plans.sales import accepts_by_provider
from lendpulse.schemas import HISTORY, HISTORY_COLUMNS
from lendpulse.session import run_dir
from lendpulse.sources.files import write_table
from lendpulse.sources.tables import read_table

SECTION = "sales"
#: Midnights at which the replayed refreshes run.
REPLAYED = ("2025-07-01", "2025-08-01", "2025-09-01", "2025-10-01")


def _snapshot_sql(day: str) -> str:
    return f"""
SELECT DATE '{day}' - 1 AS as_of_date, 1 AS window_days, 'sales' AS section, 'AcceptCount' AS metric_key, 'Accept Count' AS metric_label,
  CAST(sum(n) AS DOUBLE) AS value, 'count' AS value_type, 'accept_count_proc' AS source, TIMESTAMPTZ '{day} 00:00:00+00' AS refreshed_at
FROM (
  SELECT provider_name, count(DISTINCT app_guid) AS n FROM applications JOIN providers USING (provider_id)
  WHERE denial_code = 0 AND application_ts BETWEEN TIMESTAMP '{day}' - INTERVAL 28 HOUR AND TIMESTAMP '{day}' - INTERVAL 24 HOUR
  GROUP BY 1
) HAVING count(*) > 0"""


# After any number of chained refreshes each key has its latest write, and rows
# older than the newest date's retention horizon lie in the archive.
REFRESH_REPLAY_SQL = (
    "WITH "
    + STORED_HISTORY_CTE.strip()
    + ",\nwritten AS (SELECT * FROM history UNION ALL "
    + " UNION ALL ".join(_snapshot_sql(day) for day in REPLAYED)
    + f"""),
latest AS (
  SELECT * FROM written
  QUALIFY row_number() OVER (PARTITION BY as_of_date, window_days, section, metric_key ORDER BY {LATEST_WRITE_ORDER}) = 1
)
SELECT *, CASE WHEN as_of_date < (SELECT max(as_of_date) FROM latest) - 729 THEN strftime(as_of_date, '%Y_%m') END AS archive_month
FROM latest
"""
)


def replay_step(
    spark: SparkSession, arrived: DataFrame, base: str, archive_dir: str, previous_dir: str | None = None, days: int = 730
) -> DataFrame:
    """Fold newly written rows into the history of the run before, archive what expired, and store the rest below ``base``."""
    previous = spark.read.parquet(f"{previous_dir}/history") if previous_dir else spark.createDataFrame([], HISTORY)
    write_table(H.upsert_history(previous, arrived), f"{base}/merged")
    return store_history(spark.read.parquet(f"{base}/merged").select(*HISTORY_COLUMNS), base, archive_dir, days)


def refresh_replay(spark: SparkSession, data_dir: str, runs: Sequence[str] = REPLAYED, output_dir: str | None = None) -> DataFrame:
    """Replay refreshes at the midnights ``runs``, each starting from what the run before stored.

    A run takes the history rows written before its midnight that no earlier
    run took; the last one takes all that are left. Each also adds the accept
    snapshot of its time. All runs share one archive. Returns the active and
    the archived rows after the last run, with ``archive_month`` NULL while
    active.
    """
    base = output_dir or run_dir(spark, "refresh_replay")
    archive, written = f"{base}/archive", stored_rows(spark, data_dir)
    since = previous = active = None
    for run in runs:
        midnight = as_datetime(run).replace(tzinfo=dt.timezone.utc)
        taken = F.lit(True) if since is None else F.col("refreshed_at") >= F.lit(since)
        if run != runs[-1]:
            taken = taken & (F.col("refreshed_at") < F.lit(midnight))
        snapshot = A.accept_snapshot_value(accepts_by_provider(spark, data_dir, run), run)
        row = H.metric_rows(snapshot, "AcceptCount", "Accept Count", SECTION, "count", "accept_count_proc", midnight)
        folder = f"{base}/{as_datetime(run):%Y-%m-%d}"
        active = replay_step(spark, written.filter(taken).unionByName(row), folder, archive, previous)
        since, previous = midnight, folder
    return active.withColumn("archive_month", F.lit(None).cast("string")).unionByName(read_archive(spark, archive))


def daily_registry_rows(spark: SparkSession, data_dir: str, as_of: str, refreshed_at: dt.datetime) -> DataFrame:
    """Every registry metric that the raw tables yield, for all dates before today."""
    now = as_datetime(as_of)
    today, yesterday = now.date(), now.date() - dt.timedelta(days=1)
    apps, loans = read_table(spark, data_dir, "applications"), read_table(spark, data_dir, "loans")
    # One funnel for three metrics: stored, because each of them reads it.
    columns = ["seen", "accept_rate", "scoring_rate"]
    funnel = U.daily_funnel(enriched_new_applications(spark, data_dir, None, yesterday)).select("day", *columns)
    funnel = spark.read.parquet(write_table(funnel, f"{run_dir(spark, 'registry_funnel')}/daily"))
    daily = {
        ("AcceptCount", "Accept Count", "count"): A.daily_accept_count(apps, None, yesterday).withColumnRenamed("accept_count", "value"),
        ("OriginatedCount", "Originated Count", "count"): C.daily_originated_new(apps, loans, None, now, today).withColumnRenamed("originated_count", "value"),
        ("AppsThroughDoor", "Apps through the door", "count"): funnel.withColumnRenamed("seen", "value"),
        ("AcceptRate", "Accept Rate", "ratio"): funnel.withColumnRenamed("accept_rate", "value"),
        ("ScoringRate", "Scoring Rate", "ratio"): funnel.withColumnRenamed("scoring_rate", "value"),
    }
    rows = [H.metric_rows(values, key, label, SECTION, kind, "registry_backfill", refreshed_at) for (key, label, kind), values in daily.items()]
    return reduce(DataFrame.unionByName, [*rows, performance_history_rows(spark, data_dir, as_of, refreshed_at)])


def registry_backfill(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, output_dir: str | None = None) -> DataFrame:
    """Rebuild the daily history of all metrics with a source over all years, then archive, grade and publish it.

    The stored metric history is not read. Below ``output_dir`` (a fresh folder
    when not given) the run stores the rebuilt rows (``daily``), the archive,
    the active history and the serving rows, which it returns.
    """
    base = output_dir.rstrip("/") if output_dir else run_dir(spark, "registry_backfill")
    refreshed_at = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    write_table(daily_registry_rows(spark, data_dir, as_of, refreshed_at), f"{base}/daily")
    active = store_history(spark.read.parquet(f"{base}/daily").select(*HISTORY_COLUMNS), base, f"{base}/archive")
    rules = R.effective_rules(read_table(spark, data_dir, "metric_catalog"))
    return publish_serving(active, f"{base}/archive", rules, f"{base}/serving", refreshed_at).select(*SERVING_COLUMNS)
