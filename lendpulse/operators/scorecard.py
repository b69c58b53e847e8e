"""Wallboard tables: scorecard, hero row, domain panels and display feeds.

The registry (metric catalog) is a small fixed table, so ranking within it
uses ordinary windows; everything that touches the history goes through
the serving snapshot and the series operators, which are partitioned by
series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendpulse.functions.text import format_value
from lendpulse.operators.history import latest_rows

WALLBOARD_STATUSES = ("Red", "Yellow", "Green")
UNKNOWN_STATUS = "Grey"


def wallboard_status(status: str | Column = "status") -> Column:
    """Red, Yellow or Green (case and blanks ignored); anything else Grey."""
    s = F.initcap(F.trim(F.col(status) if isinstance(status, str) else status))
    return F.when(s.isin(*WALLBOARD_STATUSES), s).otherwise(F.lit(UNKNOWN_STATUS))


def delta_text(delta_pct: str | Column = "delta_pct") -> Column:
    """``vs 7D: <arrow> <abs pct>%`` with one decimal, or ``vs 7D: n/a``."""
    d = F.col(delta_pct) if isinstance(delta_pct, str) else delta_pct
    arrow = F.when(d >= 0, F.lit("▲")).otherwise(F.lit("▼"))
    return F.when(d.isNull(), F.lit("vs 7D: n/a")).otherwise(
        F.concat(F.lit("vs 7D: "), arrow, F.lit(" "), F.format_number(F.abs(d), 1), F.lit("%"))
    )


def hero_metrics(catalog: DataFrame, view: str = "ALL", k: int = 10) -> DataFrame:
    """Headline registry rows for a view, ordered by priority then label, ranked from 1.

    A row shows when its segment mode is ``total`` or equals the view; the
    ``ALL`` view shows totals only.
    """
    mode = F.lower(F.trim("cust_type_mode"))
    wanted = mode == "total"
    if view.strip().upper() != "ALL":
        wanted = wanted | (mode == view.strip().lower())
    heroes = catalog.filter((F.lower(F.trim("placement")) == "hero") & wanted)
    # The registry holds one row per metric, so an unpartitioned rank is small.
    order = Window.orderBy("priority", "metric_label")
    ranked = heroes.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("rank", "metric_key", "metric_label", "priority")


def domain_panels(catalog: DataFrame, k: int = 6) -> DataFrame:
    """Up to ``k`` non-headline metrics per domain; an empty domain gets one Grey row."""
    domains = catalog.select("domain").distinct()
    rows = catalog.filter(F.lower(F.trim("placement")) != "hero")
    order = Window.partitionBy("domain").orderBy("priority", "metric_key")
    ranked = rows.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k)
    filled = domains.join(ranked.select("domain", "rank", "metric_key", "priority"), on="domain", how="left")
    empty = F.col("rank").isNull()
    return filled.select(
        "domain",
        F.coalesce(F.col("rank"), F.lit(1)).alias("rank"),
        "metric_key",
        "priority",
        F.when(empty, F.lit(UNKNOWN_STATUS)).alias("status"),
    )


def scorecard(catalog: DataFrame, serving: DataFrame, deltas: DataFrame) -> DataFrame:
    """Each registry metric with its latest serving row at its default window.

    ``serving`` is the serving snapshot and ``deltas`` the per-series
    period delta. When a metric is served under several sections the most
    recent row is shown, with the delta of the same section. A missing or unknown status is Grey.
    """
    served = serving.join(
        catalog.select("metric_key", F.col("window_days_default").alias("window_days")),
        on=["metric_key", "window_days"],
        how="inner",
    )
    latest = latest_rows(
        served.select(
            "metric_key", "as_of_date", "section", "window_days", "value", "status", "signals",
            "signal_count", "lower_threshold", "upper_threshold", "pct_change", "seasonal_zscore",
        ),
        ["metric_key"],
        ["as_of_date", "section"],
    )
    card = catalog.select(
        "metric_key", "metric_label", "domain", "placement", "priority", "value_type",
        "window_days_default", "cust_type_mode", "drilldown_url", "placeholder",
    ).join(latest, on="metric_key", how="left").join(
        deltas.select("metric_key", "section", "delta_pct"), on=["metric_key", "section"], how="left"
    )
    return card.select(
        "metric_key", "metric_label", "domain", "placement", "priority",
        F.col("window_days_default").alias("window_days"), "as_of_date", "value",
        format_value("value", "value_type").alias("display_value"),
        wallboard_status("status").alias("status"),
        "signals", "signal_count", "lower_threshold", "upper_threshold", "pct_change",
        "seasonal_zscore", "delta_pct", delta_text("delta_pct").alias("delta_text"),
        "cust_type_mode", "drilldown_url", "placeholder",
    )


def scorecard_counts(card: DataFrame) -> DataFrame:
    """Tracked metrics and Red / Yellow / Green counts of a scorecard."""
    return card.agg(
        F.count(F.lit(1)).alias("tracked"),
        F.count_if(F.col("status") == "Red").alias("red"),
        F.count_if(F.col("status") == "Yellow").alias("yellow"),
        F.count_if(F.col("status") == "Green").alias("green"),
    )


def latest_daily_values(series: DataFrame) -> DataFrame:
    """Latest non-null daily value of every series, with its display text."""
    latest = latest_rows(
        series.filter(F.col("value").isNotNull()).select(
            "section", "metric_key", "as_of_date", "metric_label", "value", "value_type"
        ),
        ["section", "metric_key"],
        ["as_of_date"],
    )
    return latest.withColumn("display", format_value("value", "value_type"))


def latest_daily_with_status(series: DataFrame, serving: DataFrame, window_days: int = 7) -> DataFrame:
    """Latest daily value per series with the status of its ``window_days`` serving row.

    Without such a serving row the status is Yellow.
    """
    latest = latest_daily_values(series)
    status = serving.filter(F.col("window_days") == window_days).select("section", "metric_key", "status")
    joined = latest.join(status, on=["section", "metric_key"], how="left")
    return joined.select(
        "section", "metric_key", "metric_label", "as_of_date", "value", "display",
        F.coalesce(F.col("status"), F.lit("Yellow")).alias("status"),
    )
