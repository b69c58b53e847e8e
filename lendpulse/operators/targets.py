"""Weekly business targets sheet: cleaned numbers, benchmarks and benchmark grades."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendpulse.functions.text import clean_number
from lendpulse.operators.history import latest_rows


def target_columns(targets: DataFrame) -> list[str]:
    """The sheet's value columns: every week column plus ``totals``."""
    return [c for c in targets.columns if c != "metric"]


def week_columns(targets: DataFrame) -> list[str]:
    return [c for c in targets.columns if c.startswith("wk_")]


def clean_numbers(targets: DataFrame) -> DataFrame:
    """Long form: one row per (sheet row, value column) with the raw text and its number."""
    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in target_columns(targets)]
    )
    long = targets.select("metric", F.inline(cells))
    return long.select("metric", "column_name", "raw", clean_number("raw").alias("number"))


def benchmarks(targets: DataFrame, weeks: Sequence[str] | None = None) -> DataFrame:
    """Per sheet row: cleaned totals, mean of the cleaned week cells and how many were usable.

    Cells are cleaned in one projection and averaged in the next, so each
    cleaning expression is evaluated once per cell.
    """
    weeks = list(weeks) if weeks is not None else week_columns(targets)
    cleaned = targets.select(
        "metric",
        clean_number("totals").alias("totals"),
        F.array(*[clean_number(c) for c in weeks]).alias("_cells"),
    )
    usable = F.filter("_cells", lambda v: v.isNotNull())
    total = F.aggregate(usable, F.lit(0.0), lambda acc, v: acc + v)
    return cleaned.select(
        "metric",
        "totals",
        F.when(F.size(usable) > 0, total / F.size(usable)).alias("week_mean"),
        F.size(usable).cast("int").alias("weeks_used"),
    )


def latest_daily_by_label(history: DataFrame) -> DataFrame:
    """Latest daily (window 1) value per metric label: latest date, then latest write."""
    daily = history.filter(F.col("window_days") == 1).select(
        "metric_label", "as_of_date", "refreshed_at", "value"
    )
    return latest_rows(daily, ["metric_label"], ["as_of_date", "refreshed_at"])


def benchmark_status(benchmark: str = "benchmark", current: str = "current", higher_is_red: bool = True):
    b, c = F.col(benchmark), F.col(current)
    good, bad = ("Green", "Red") if higher_is_red else ("Red", "Green")
    return F.when(b.isNull() | c.isNull(), F.lit("Yellow")).when(b >= c, F.lit(good)).otherwise(F.lit(bad))


def benchmark_alert(targets: DataFrame, history: DataFrame, higher_is_red: bool = True) -> DataFrame:
    """Each target row's week-mean benchmark against the metric's latest daily value.

    By default a current value above the benchmark is Red and one at or
    below it Green; either side missing is Yellow.
    """
    bench = benchmarks(targets).select("metric", F.col("week_mean").alias("benchmark"))
    latest = latest_daily_by_label(history).select(
        F.col("metric_label").alias("metric"), F.col("value").alias("current")
    )
    joined = bench.join(latest, on="metric", how="left")
    return joined.select("metric", "benchmark", "current", benchmark_status(higher_is_red=higher_is_red).alias("status"))
