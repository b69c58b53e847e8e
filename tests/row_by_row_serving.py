"""Row-by-row version of the serving snapshot, used as the brute-force check.

It computes every statistic with sliding window frames on every row of
every series, then keeps each key's latest row: slow, but a direct reading
of the rules. The library computes the same numbers at the latest point
only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendpulse.operators.rules import rule_windows, with_rules
from lendpulse.operators.series import SERIES_KEY, frame_stats, is_count, non_null, seasonal_stats, trailing, window_rollup, zscore
from lendpulse.operators.signals import SERVING_SOURCE, signal_count, signal_flags, signal_text, status_of


def _by_rule_window(windows: Sequence[int], value: Column, keys: Sequence[str]) -> dict[str, Column]:
    out: dict[str, Column] = {}
    for name in ("count", "mean", "stddev"):
        expr = None
        for n in windows:
            stat = frame_stats(value, n, keys)[name]
            hit = F.col("window") == n
            expr = F.when(hit, stat) if expr is None else expr.when(hit, stat)
        out[name] = expr
    return out


def serving_by_frames(
    series: DataFrame,
    rules: DataFrame,
    windows: Iterable[int] = (1, 7, 30, 60),
    refreshed_at: dt.datetime | None = None,
) -> DataFrame:
    """Serving rows per (section, metric, window): rolled value plus alert diagnostics.

    The value is the calendar-day rollup. The alert is evaluated on the
    series ``x``: the trailing sum (counts) or mean over ``window`` usable
    points, after dropping NULL values and the rule's excluded weekdays.
    Bands need ``min_history`` points (default max(rule window, 10)) and a
    full rule window; the seasonal z uses earlier same month-day ``x``.
    """
    windows = [int(n) for n in windows]
    rollup = window_rollup(series, windows)
    keys = [*SERIES_KEY, "window_days"]
    whole = Window.partitionBy(*SERIES_KEY)
    typed = series.withColumn("_type", F.max_by("value_type", "as_of_date").over(whole))
    usable = with_rules(non_null(typed), rules)
    usable = usable.filter(~F.array_contains(F.col("weekdays"), F.weekday("as_of_date")))
    exploded = usable.withColumn(
        "window_days", F.explode(F.array(*[F.lit(n) for n in windows]))
    )
    count_type = is_count("_type")
    x = None
    for n in windows:
        roll = trailing(F.col("value"), n, count_type, keys)
        x = F.when(F.col("window_days") == n, roll) if x is None else x.when(F.col("window_days") == n, roll)
    with_x = exploded.withColumn("x", x)

    rule_lengths = rule_windows(rules)
    band = _by_rule_window(rule_lengths, F.col("x"), keys)
    ordered = Window.partitionBy(*keys).orderBy("as_of_date")
    min_history = F.coalesce(F.col("min_history"), F.greatest(F.col("window"), F.lit(10)))
    ready = (F.row_number().over(ordered) >= min_history) & (band["count"] == F.col("window"))
    season = seasonal_stats(F.col("x"), keys)
    prev = F.lag("x").over(ordered)
    staged = with_x.select(
        *keys, "as_of_date", "x", "mode", "direction", "signals", "z_limit", "change_limit",
        "yellow_at", "red_at", "k", "window", "weekdays",
        F.col("lower").alias("_static_lower"), F.col("upper").alias("_static_upper"),
        F.when(ready, band["mean"]).alias("_mean"),
        F.when(ready, band["stddev"]).alias("_std"),
        season["count"].alias("_season_points"),
        zscore(F.col("x"), season, F.col("min_seasonal")).alias("_z"),
        F.when(prev != 0, (F.col("x") - prev) / prev).alias("change"),
        F.max("as_of_date").over(Window.partitionBy(*keys)).alias("_latest"),
    ).filter(F.col("as_of_date") == F.col("_latest"))

    dynamic = F.col("mode") == "dynamic"
    lower = F.when(dynamic, F.col("_mean") - F.col("k") * F.col("_std")).otherwise(F.col("_static_lower"))
    upper = F.when(dynamic, F.col("_mean") + F.col("k") * F.col("_std")).otherwise(F.col("_static_upper"))
    ev = staged.withColumns(
        {"lower": lower, "upper": upper, "z": F.when(dynamic, F.col("_z"))}
    )
    flags = signal_flags(F.col("x"), F.col("lower"), F.col("upper"), F.col("z"), F.col("change"))
    count = signal_count(flags)
    evaluated = ev.select(
        *keys,
        status_of(count, F.col("yellow_at"), F.col("red_at")).alias("status"),
        F.col("lower").alias("lower_threshold"),
        F.col("upper").alias("upper_threshold"),
        F.col("change").alias("pct_change"),
        F.col("z").alias("seasonal_zscore"),
        count.alias("signal_count"),
        signal_text(flags).alias("signals"),
        F.when(dynamic & F.col("_mean").isNotNull(), F.col("window")).otherwise(0).cast("int").alias("rolling_points_used"),
        F.when(dynamic, F.col("_season_points")).otherwise(0).cast("int").alias("seasonal_points_used"),
        F.lit(True).alias("_evaluated"),
    )

    presence = series.groupBy(*SERIES_KEY).agg(F.count("value").alias("_values"))
    filters = with_rules(presence, rules).select(
        *SERIES_KEY, ((F.size("weekdays") > 0) & (F.col("_values") > 0)).alias("weekday_filter_applied")
    )
    stamp = F.lit(refreshed_at) if refreshed_at is not None else F.date_trunc("second", F.current_timestamp())
    out = rollup.join(evaluated, on=keys, how="left").join(filters, on=SERIES_KEY, how="left")
    missing = F.col("_evaluated").isNull()
    return out.select(
        "as_of_date", "window_days", "section", "metric_key", "metric_label", "value",
        "value_type", F.lit(SERVING_SOURCE).alias("source"),
        F.when(missing, F.lit("Yellow")).otherwise(F.col("status")).alias("status"),
        "lower_threshold", "upper_threshold", "pct_change", "seasonal_zscore",
        F.coalesce(F.col("signal_count"), F.lit(0)).alias("signal_count"),
        F.coalesce(F.col("signals"), F.lit("")).alias("signals"),
        F.coalesce(F.col("rolling_points_used"), F.lit(0)).alias("rolling_points_used"),
        F.coalesce(F.col("seasonal_points_used"), F.lit(0)).alias("seasonal_points_used"),
        F.coalesce(F.col("weekday_filter_applied"), F.lit(False)).alias("weekday_filter_applied"),
        stamp.alias("refreshed_at"),
    )
