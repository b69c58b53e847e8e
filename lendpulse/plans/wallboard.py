"""Wallboard jobs: scorecard, hero row, domain panels, display feeds and their overlays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendpulse.functions import codes
from lendpulse.functions.dates import DEFAULT_AS_OF, as_datetime, ntz
from lendpulse.functions.text import format_value
from lendpulse.operators import feeds as FD
from lendpulse.operators import funnel as U
from lendpulse.operators import scorecard as SC
from lendpulse.operators import series as S
from lendpulse.operators import signals as G
from lendpulse.operators import targets as T
from lendpulse.operators.history import latest_snapshot
from lendpulse.operators.rules import finite
from lendpulse.plans.alerting import catalog_rules
from lendpulse.plans.history import daily_rows, history_rows
from lendpulse.session import run_dir
from lendpulse.sources.files import write_table
from lendpulse.sources.tables import read_table

# Serving windows always published, besides every registry default window.
SERVING_WINDOWS = (1, 7, 30, 60)


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_catalog")


HERO_METRICS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY priority, metric_label) AS INTEGER) AS rank, metric_key, metric_label, priority
FROM metric_catalog
WHERE lower(trim(placement)) = 'hero' AND lower(trim(cust_type_mode)) = 'total'
ORDER BY priority, metric_label LIMIT 10
"""


def hero_metrics(spark: SparkSession, data_dir: str, view: str = "ALL") -> DataFrame:
    """Headline metrics for a wallboard view, in display order."""
    return SC.hero_metrics(_catalog(spark, data_dir), view)


DOMAIN_PANELS_SQL = """
WITH d AS (SELECT DISTINCT domain FROM metric_catalog),
r AS (
  SELECT domain, CAST(row_number() OVER (PARTITION BY domain ORDER BY priority, metric_key) AS INTEGER) AS rank,
         metric_key, priority
  FROM metric_catalog WHERE lower(trim(placement)) <> 'hero'
)
SELECT d.domain, coalesce(r.rank, 1) AS rank, r.metric_key, r.priority,
       CASE WHEN r.rank IS NULL THEN 'Grey' END AS status
FROM d LEFT JOIN (SELECT * FROM r WHERE rank <= 6) r USING (domain)
"""


def domain_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to six non-headline metrics per domain, a Grey placeholder for an empty one."""
    return SC.domain_panels(_catalog(spark, data_dir))


def serving_windows(catalog: DataFrame) -> list[int]:
    """Published windows plus every registry default window (a few values)."""
    defaults = {int(r[0]) for r in catalog.select("window_days_default").distinct().collect() if r[0]}
    return sorted(set(SERVING_WINDOWS) | defaults)


def default_windows(catalog: DataFrame) -> list[int]:
    """The registry's default windows (a few values from the small catalog)."""
    return sorted({int(r[0]) for r in catalog.select("window_days_default").distinct().collect() if r[0]})


def _serving(spark: SparkSession, data_dir: str, windows: list[int] | tuple[int, ...] | None = None) -> DataFrame:
    """Serving rows for ``windows`` only (default: published plus registry windows).

    Each window length is its own pass over the series, so a view that
    shows one window computes only that one.
    """
    if windows is None:
        windows = serving_windows(_catalog(spark, data_dir))
    return G.serving_snapshot(daily_rows(spark, data_dir), catalog_rules(spark, data_dir), windows)


def scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registry metric with its latest serving row, explanation and weekly delta."""
    deltas = S.period_delta(daily_rows(spark, data_dir))
    catalog = _catalog(spark, data_dir)
    return SC.scorecard(catalog, _serving(spark, data_dir, default_windows(catalog)), deltas)


def scorecard_build(spark: SparkSession, data_dir: str, view: str = "ALL") -> DataFrame:
    """Build and store the wallboard tables; report each stored table's row count.

    Tables: the scorecard, its status counts, the hero row (headline
    metrics of ``view`` with their scorecard values) and the domain panels.
    The scorecard is stored first and the other tables are derived from the
    stored copy.
    """
    base = run_dir(spark, "wallboard")
    write_table(scorecard(spark, data_dir), f"{base}/scorecard")
    card = spark.read.parquet(f"{base}/scorecard")
    catalog = _catalog(spark, data_dir)
    tables = {
        "status_counts": SC.scorecard_counts(card),
        "hero": SC.hero_metrics(catalog, view).join(
            card.select("metric_key", "display_value", "status", "delta_text"), on="metric_key", how="left"
        ),
        "domain_panels": SC.domain_panels(catalog).alias("p").join(
            card.select("metric_key", F.col("status").alias("card_status"), "display_value"),
            on="metric_key", how="left",
        ).withColumn("status", F.coalesce("status", "card_status")).drop("card_status"),
    }
    for name, df in tables.items():
        write_table(df, f"{base}/{name}")
    counts = [
        spark.read.parquet(f"{base}/{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in ("scorecard", *tables)
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def latest_daily_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest daily value per series with its seven-day serving status (Yellow if none)."""
    return SC.latest_daily_with_status(daily_rows(spark, data_dir), _serving(spark, data_dir, (7,)), 7)


def overlay_serving(spark: SparkSession, data_dir: str, window_days: int = 7) -> DataFrame:
    """Latest-day display rows of every catalog metric, replaced by serving rows where usable.

    The base row carries the metric's latest daily value and a Yellow
    status; a serving row with a numeric value and a valid status wins.
    """
    latest = SC.latest_daily_values(daily_rows(spark, data_dir))
    per_metric = latest.groupBy("metric_key").agg(
        F.max_by(F.struct("value", "display"), F.struct("as_of_date", "section")).alias("_v")
    )
    base = _catalog(spark, data_dir).select("metric_key", "metric_label", "value_type").join(
        per_metric, on="metric_key", how="left"
    ).select(
        "metric_key", "metric_label", "value_type",
        F.col("_v.display").alias("value"), F.lit("Yellow").alias("status"),
    )
    serving = latest_rows_per_metric(_serving(spark, data_dir, (window_days,)), window_days)
    out = FD.overlay_serving(base, serving, window_days)
    return out.select(
        "metric_key", "metric_label",
        F.when(F.col("from_serving"), format_value(F.col("value").cast("double"), "value_type"))
        .otherwise(F.col("value"))
        .alias("value"),
        "status", "from_serving",
    )


def latest_rows_per_metric(serving: DataFrame, window_days: int) -> DataFrame:
    """The most recent serving row per metric at one window (across sections)."""
    from lendpulse.operators.history import latest_rows

    rows = serving.filter(F.col("window_days") == window_days).select(
        "metric_key", "window_days", "as_of_date", "section", "value", "status"
    )
    return latest_rows(rows, ["metric_key", "window_days"], ["as_of_date", "section"])


def normalize_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest stored history snapshot in the (group, metric, value, status) feed shape."""
    snap = latest_snapshot(history_rows(spark, data_dir)).withColumn("status", F.lit(None).cast("string"))
    return FD.normalize_feed(snap.select("section", "metric_label", "value", "status"))


# Rows of the latest-day feed, in display order: (label, daily column, kind).
# Counts keep the raw funnel labels, which ``normalize_feed`` turns into
# display labels; rates carry their display labels.
FEED_MEASURES = [
    ("Seen", "seen", "count"),
    ("Scored", "scored", "count"),
    ("Accepted", "accepted", "accepted"),
    ("Scoring Rate", "scoring_rate", "rate"),
    ("Accept Rate", "accept_rate", "rate"),
    ("Conversion Rate", "conversion_rate", "rate"),
    ("Bid Rate", "bid_rate", "rate"),
    ("Win Rate", "win_rate", "rate"),
]
ACCEPT_COUNT_KEY = "AcceptCount"


def _new_customer_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "applications").filter(codes.is_new_customer("steps"))


def _daily(spark: SparkSession, data_dir: str, apps: DataFrame) -> DataFrame:
    """Daily funnel of the given applications, from them and the loans alone."""
    loans = read_table(spark, data_dir, "loans").select(
        "application_id", "portfolio_id", "loan_id", "loan_status", "originated_amount"
    )
    return U.daily_funnel(apps.join(loans, on=["application_id", "portfolio_id"], how="left"))


def latest_funnel_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel of the latest day with new-customer applications; only that day is joined to loans."""
    apps = _new_customer_apps(spark, data_dir)
    midnight = apps.agg(F.max("application_ts").cast("date").cast("timestamp_ntz").alias("midnight")).scalar()
    return _daily(spark, data_dir, apps.filter(F.col("application_ts") >= midnight))


def latest_day_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest new-customer funnel day as display rows with simple statuses.

    Counts are Red when not positive, Yellow when missing and Green
    otherwise; the accepted count is also Red at or under the accept-count
    metric's lower bound in the catalog. Rates are Green.
    """
    rows = latest_funnel_day(spark, data_dir).select(
        "day",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(position).alias("position"),
                        F.lit(label).alias("metric"),
                        F.col(col).cast("double").alias("value"),
                        F.lit(kind).alias("_kind"),
                    )
                    for position, (label, col, kind) in enumerate(FEED_MEASURES, start=1)
                ]
            )
        ),
    )
    lower = (
        _catalog(spark, data_dir)
        .filter(F.col("metric_key") == ACCEPT_COUNT_KEY)
        .select(finite("static_lower").alias("_lower"))
    )
    # The bound (at most one catalog row) attaches to the accepted row only.
    joined = rows.join(lower.withColumn("_kind", F.lit("accepted")), on="_kind", how="left")
    v = F.col("value")
    is_rate = F.col("_kind") == "rate"
    status = (
        F.when(is_rate, F.lit("Green"))
        .when(v.isNull(), F.lit("Yellow"))
        .when(v <= 0, F.lit("Red"))
        .when(F.col("_lower").isNotNull() & (v <= F.col("_lower")), F.lit("Red"))
        .otherwise(F.lit("Green"))
    )
    value_type = F.when(is_rate, F.lit("rate")).otherwise(F.lit("count"))
    return joined.select(
        F.lit("Sales").alias("group_name"), "position", "metric", "value",
        format_value(v, value_type).alias("display"),
        status.alias("status"), F.lit(None).cast("string").alias("link"), F.col("day").alias("as_of_date"),
    )


# The ten KPIs of the development sales feed, in display order:
# (label, period-summary column, value type, targets-sheet row benchmarking it).
SALES_KPIS = [
    ("Apps through the door", "seen", "count", "Total Leads (all)"),
    ("Scoring Count", "scored", "count", None),
    ("Scoring Rate", "scoring_rate", "rate", "Scoring Rate"),
    ("Bid Count", "bids", "count", None),
    ("Bidding Rate", "bid_rate", "rate", "Bid Rate"),
    ("Accept Count", "accepted", "count", None),
    ("Accept Rate", "accept_rate", "rate", None),
    ("Originated Count", "originated", "count", "Originated Count"),
    ("Originated Rate (Conversion Rate)", "conversion_rate", "rate", None),
    ("Loans Funded", "funded", "count", None),
]
# KPIs whose status is held at Yellow until a serving row replaces it.
HELD_YELLOW = ("Accept Count", "Accept Rate", "Originated Rate (Conversion Rate)", "Loans Funded")
# KPIs that serving rows may replace: label -> catalog metric key.
SERVED_KPIS = {"Accept Count": "AcceptCount", "Originated Count": "OriginatedCount"}


# Application days summarised in the feed: the as-of date and the seven before it.
SUMMARY_DAYS = 7


def _kpi_rows(measures: DataFrame) -> DataFrame:
    """One row of funnel measures as the ten KPIs of the feed."""
    return measures.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(label).alias("metric"), F.col(col).cast("double").alias("_value"))
                    for label, col, _, _ in SALES_KPIS
                ]
            )
        )
    )


def existing_kpis(feed: DataFrame | None, spark: SparkSession) -> DataFrame:
    """The feed's KPIs as an earlier feed shows them (one row per ``metric``, any one if it repeats)."""
    if feed is None:
        return spark.createDataFrame([], "metric string, value string, graded string")
    picked = feed.groupBy("metric").agg(F.max(F.struct("value", "status")).alias("_row"))
    return picked.select("metric", "_row.value", F.col("_row.status").alias("graded"))


def sales_feed_build(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, existing: DataFrame | None = None
) -> DataFrame:
    """Development feed of ten sales KPIs, from the first source that has rows.

    1. The summary of the new-customer funnel over the eight days up to the
       as-of date. A KPI with a row in the weekly targets sheet is Green when
       the mean of its week cells is at least the value and Red when below.
    2. The latest day with applications before that. A KPI is Green when its
       value is positive and Red otherwise.
    3. ``existing``, an earlier feed (``metric``, ``value``, ``status``).

    Missing values and benchmarks give Yellow, and four KPIs are held at
    Yellow. Then the seven-day serving rows of the accept and originated
    counts replace value and status where they are usable.
    """
    first, last = U.funnel_window(as_datetime(as_of), SUMMARY_DAYS)
    apps = _new_customer_apps(spark, data_dir)
    recent = apps.filter((F.col("application_ts") >= ntz(first)) & (F.col("application_ts") < ntz(last + dt.timedelta(days=1))))
    bench = T.benchmarks(read_table(spark, data_dir, "kpi_targets")).select(
        F.col("metric").alias("_target"), F.col("week_mean").alias("benchmark")
    )
    labels = spark.createDataFrame(
        [(n, label, kind, target, SERVED_KPIS.get(label)) for n, (label, _, kind, target) in enumerate(SALES_KPIS, start=1)],
        "position int, metric string, value_type string, _target string, metric_key string",
    ).join(bench, on="_target", how="left")
    shown = format_value("_value", "value_type").alias("value")
    if not recent.isEmpty():
        daily = _daily(spark, data_dir, recent)
        summary = U.period_summary(daily.select("day", "seen", "scored", "accepted", "originated", "bids", "bid_cost", "funded"))
        source, found = "summary", labels.join(_kpi_rows(summary), on="metric", how="left")
        found = found.select("*", shown, T.benchmark_status("benchmark", "_value").alias("graded"))
    elif not apps.filter("application_ts is not null").isEmpty():
        source, found = "latest day", labels.join(_kpi_rows(latest_funnel_day(spark, data_dir)), on="metric", how="left")
        positive = F.when(F.col("_value") > 0, "Green").when(F.col("_value") <= 0, "Red")
        found = found.select("*", shown, positive.alias("graded"))
    else:
        source, found = "existing feed", labels.join(existing_kpis(existing, spark), on="metric", how="left")
    held = F.when(F.col("metric").isin(*HELD_YELLOW), F.lit("Yellow"))
    base = found.select(
        "position", "metric_key", "metric", "value_type", "benchmark",
        F.coalesce("value", F.lit("-")).alias("value"),
        held.otherwise(F.coalesce("graded", F.lit("Yellow"))).alias("status"),
    )
    serving = latest_rows_per_metric(_serving(spark, data_dir, (7,)), 7)
    out = FD.overlay_serving(base, serving, 7)
    return out.select(
        "position", "metric_key", "metric",
        F.when(F.col("from_serving"), format_value(F.col("value").cast("double"), "value_type"))
        .otherwise(F.col("value"))
        .alias("value"),
        "status", "benchmark",
        F.when(F.col("from_serving"), F.lit("serving")).otherwise(F.lit(source)).alias("source"),
    )
