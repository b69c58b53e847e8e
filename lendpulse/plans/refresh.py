"""The daily KPI history refresh.

One run derives daily accept and originated counts for the backfill days,
keeps the raw extracts for audit, folds the new rows into the stored metric
history (a new row replaces its key), archives rows past the retention
horizon by month, trims the active history and publishes the serving rows.

Everything is written below one run folder of the session's shared folder:

* ``raw/<extract>``            the daily extracts as computed;
* ``archive/archive_month=..`` expired rows, one partition per month;
* ``history``                  the active history after the refresh;
* ``serving``                  serving rows per (section, metric, window).

The archive is written before the active history is trimmed, so a failure
between the two steps loses no row. Serving rows are graded on the active
history and the whole archive, those of earlier runs included, so the
seasonal z-score sees every year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendpulse.functions.dates import DEFAULT_AS_OF, as_datetime, midnight
from lendpulse.operators import conversion as C
from lendpulse.operators import funnel as U
from lendpulse.operators import history as H
from lendpulse.operators import rules as R
from lendpulse.operators import sales as A
from lendpulse.operators.signals import serving_snapshot
from lendpulse.plans._sql import LATEST_WRITE_ORDER, STORED_HISTORY_CTE
from lendpulse.plans.funnel import DAILY_FUNNEL_SQL, enriched_new_applications
from lendpulse.plans.history import read_archive, store_history, stored_rows
from lendpulse.schemas import HISTORY_COLUMNS
from lendpulse.session import run_dir
from lendpulse.sources.files import write_result_sets, write_table
from lendpulse.sources.tables import read_table

SALES_SECTION = "Sales"
SERVING_ORDER = ["section", "metric_key", "window_days"]
# Metrics the refresh derives: extract name -> (metric_key, metric_label, source).
DERIVED_METRICS = {
    "accept_count": ("AcceptCount", "Accept Count", "accept_count_extract"),
    "originated_count": ("OriginatedCount", "Originated Count", "originated_count_extract"),
}


# Daily funnel measures kept as history rows: metric_key -> daily funnel column.
# Labels, sections (the catalog domain) and value types come from the catalog.
FUNNEL_METRICS = {
    "AppsThroughDoor": "seen",
    "BidRate": "bid_rate",
    "WinRate": "win_rate",
    "AcceptRate": "accept_rate",
    "ConvRate": "conversion_rate",
    "FundedAmount": "funded",
    "CostPerAccepted": "cost_per_accepted",
}
FUNNEL_SOURCE = "funnel_extract"


# The daily funnel of the 90 days before the default as-of date, unpivoted
# into history rows of the catalog's funnel metrics.
FUNNEL_HISTORY_ROWS_SQL = (
    "WITH daily AS ("
    + DAILY_FUNNEL_SQL.replace(
        "application_ts >= DATE '2025-09-24' AND application_ts < DATE '2025-10-02'",
        "application_ts >= DATE '2025-07-03' AND application_ts < DATE '2025-10-01'",
    )
    + """),
long AS (
  SELECT day, 'AppsThroughDoor' AS metric_key, CAST(seen AS DOUBLE) AS value FROM daily
  UNION ALL SELECT day, 'BidRate', bid_rate FROM daily
  UNION ALL SELECT day, 'WinRate', win_rate FROM daily
  UNION ALL SELECT day, 'AcceptRate', accept_rate FROM daily
  UNION ALL SELECT day, 'ConvRate', conversion_rate FROM daily
  UNION ALL SELECT day, 'FundedAmount', CAST(funded AS DOUBLE) FROM daily
  UNION ALL SELECT day, 'CostPerAccepted', cost_per_accepted FROM daily
)
SELECT l.day AS as_of_date, 1 AS window_days, c.domain AS section, l.metric_key, c.metric_label,
       l.value, c.value_type, 'funnel_extract' AS source
FROM long l JOIN metric_catalog c USING (metric_key)
"""
)


def funnel_history_rows(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, backfill_days: int = 90
) -> DataFrame:
    """Daily new-customer funnel measures of [today-backfill_days, today) as history rows.

    One row per (day, catalog funnel metric) in the history layout without
    the write time, which the fold into the history stamps. The funnel is
    one aggregate per day over the enriched applications; the measures are
    unpivoted into rows and labelled from the (broadcast) catalog.
    """
    today = as_datetime(as_of).date()
    first, last = today - dt.timedelta(days=backfill_days), today - dt.timedelta(days=1)
    daily = U.daily_funnel(enriched_new_applications(spark, data_dir, first, last))
    long = daily.select(
        "day",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(key).alias("metric_key"), F.col(col).cast("double").alias("value"))
                    for key, col in FUNNEL_METRICS.items()
                ]
            )
        ),
    )
    catalog = read_table(spark, data_dir, "metric_catalog").select(
        "metric_key", "metric_label", "domain", "value_type"
    )
    return long.join(catalog, on="metric_key", how="inner").select(
        F.col("day").alias("as_of_date"),
        F.lit(1).alias("window_days"),
        F.col("domain").alias("section"),
        "metric_key",
        "metric_label",
        "value",
        "value_type",
        F.lit(FUNNEL_SOURCE).alias("source"),
    )


def daily_extracts(apps: DataFrame, loans: DataFrame, today: dt.date, days: int) -> dict[str, DataFrame]:
    """Per-day accept and NEW originated counts for the days [today-days, today)."""
    first = today - dt.timedelta(days=days)
    accepts = A.daily_accept_count(apps, first, today - dt.timedelta(days=1)).select(
        "day", F.col("accept_count").alias("value")
    )
    originated = C.daily_originated_new(
        apps, loans, midnight(first), midnight(today), today
    ).select("day", F.col("originated_count").alias("value"))
    return {"accept_count": accepts, "originated_count": originated}


def to_history_rows(extract: DataFrame, name: str, refreshed_at: dt.datetime) -> DataFrame:
    """Daily (window 1) count rows of one derived metric in the history layout."""
    key, label, source = DERIVED_METRICS[name]
    return H.metric_rows(extract, key, label, SALES_SECTION, "count", source, refreshed_at)


def publish_serving(
    history: DataFrame, archive_dir: str, rules: DataFrame, path: str, refreshed_at: dt.datetime, windows: tuple[int, ...] = (1, 7, 30, 60)
) -> DataFrame:
    """Store the serving rows of a history together with all its archived years, and return them."""
    everything = history.unionByName(read_archive(history.sparkSession, archive_dir).select(*HISTORY_COLUMNS))
    serving = serving_snapshot(H.daily_series(everything), rules, windows, refreshed_at)
    write_table(serving.sortWithinPartitions(*SERVING_ORDER), path)
    return history.sparkSession.read.parquet(path)


# Keys and values of the refreshed active history for the default as-of time:
# new daily counts replace their keys, the rest keep their latest write, and
# rows older than 730 days before the newest date are trimmed. Write times,
# labels and sources of the new rows depend on the run and are left out.
KPI_HISTORY_REFRESH_VALUES_SQL = (
    "WITH "
    + STORED_HISTORY_CTE.strip()
    + f""",
old AS (
  SELECT * FROM history
  QUALIFY row_number() OVER (PARTITION BY as_of_date, window_days, section, metric_key
                             ORDER BY {LATEST_WRITE_ORDER}) = 1
),
acc AS (
  SELECT CAST(application_ts AS DATE) AS as_of_date, CAST(count(DISTINCT app_guid) AS DOUBLE) AS value
  FROM applications
  WHERE upper(rtrim(status)) IN ('A', 'P')
    AND application_ts >= DATE '2025-10-01' - INTERVAL 90 DAY AND application_ts < DATE '2025-10-01'
  GROUP BY 1
),
org AS (
  SELECT CAST(a.application_ts AS DATE) AS as_of_date, CAST(count(*) AS DOUBLE) AS value
  FROM applications a JOIN loans l ON l.application_id = a.application_id AND l.portfolio_id = a.portfolio_id
  WHERE a.denial_code = 0 AND upper(rtrim(l.loan_status)) NOT IN ('V', 'W', 'G', 'K')
    AND NOT contains(upper(a.steps), 'R') AND NOT contains(upper(a.steps), 'O')
    AND a.application_ts >= DATE '2025-10-01' - INTERVAL 90 DAY AND a.application_ts < DATE '2025-10-01'
  GROUP BY 1
),
new AS (
  SELECT as_of_date, 1 AS window_days, 'Sales' AS section, 'AcceptCount' AS metric_key, value FROM acc
  UNION ALL
  SELECT as_of_date, 1, 'Sales', 'OriginatedCount', value FROM org
),
merged AS (
  SELECT * FROM new
  UNION ALL
  SELECT o.as_of_date, o.window_days, o.section, o.metric_key, o.value FROM old o
  WHERE NOT EXISTS (
    SELECT 1 FROM new n
    WHERE n.as_of_date = o.as_of_date AND n.window_days = o.window_days
      AND n.section = o.section AND n.metric_key = o.metric_key
  )
)
SELECT * FROM merged WHERE as_of_date >= (SELECT max(as_of_date) FROM merged) - 729
"""
)


def kpi_history_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: str = DEFAULT_AS_OF,
    backfill_days: int = 90,
    retention_days: int = 730,
    windows: tuple[int, ...] = (1, 7, 30, 60),
    include_funnel: bool = False,
    output_dir: str | None = None,
    previous_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Run one refresh and return the active history it stored.

    The run writes to ``output_dir`` (a fresh folder below the shared one
    when not given). It starts from the history that an earlier run stored
    in its output folder ``previous_dir``, or else from the
    ``metric_history`` table, and never writes there, so a failed run can
    be repeated. Runs that share an ``archive_dir`` add to one archive, and
    grade their metrics on all of it.

    With no new rows at all the history keeps its rows (the latest write
    of each key, so an already clean history comes back unchanged);
    retention and serving still run. With
    ``include_funnel`` the daily funnel measures of the same days are
    folded in as well (see ``funnel_history_rows``).
    """
    today = as_datetime(as_of).date()
    refreshed_at = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    base = output_dir.rstrip("/") if output_dir else run_dir(spark, "kpi_history_refresh")
    if previous_dir and previous_dir.rstrip("/") == base:
        raise ValueError("a refresh cannot write to the folder it starts from")
    apps, loans = read_table(spark, data_dir, "applications"), read_table(spark, data_dir, "loans")

    stored = write_result_sets(daily_extracts(apps, loans, today, backfill_days), f"{base}/raw")
    new_parts = [to_history_rows(spark.read.parquet(path), name, refreshed_at) for name, path in stored.items()]
    if include_funnel:
        funnel_rows = funnel_history_rows(spark, data_dir, as_of, backfill_days)
        write_table(funnel_rows, f"{base}/raw/funnel")
        stamped = spark.read.parquet(f"{base}/raw/funnel").withColumn(
            "refreshed_at", F.lit(refreshed_at).cast("timestamp")
        )
        new_parts.append(stamped.select(*HISTORY_COLUMNS))
    new = new_parts[0]
    for part in new_parts[1:]:
        new = new.unionByName(part)

    old = spark.read.parquet(f"{previous_dir.rstrip('/')}/history") if previous_dir else stored_rows(spark, data_dir)
    merged = H.fold_new_rows(old, new)
    write_table(merged, f"{base}/merged")
    merged = spark.read.parquet(f"{base}/merged").select(*HISTORY_COLUMNS)

    archive = archive_dir or f"{base}/archive"
    active = store_history(merged, base, archive, retention_days)
    rules = R.effective_rules(read_table(spark, data_dir, "metric_catalog"))
    publish_serving(active, archive, rules, f"{base}/serving", refreshed_at, windows)
    return active
