"""Alert evaluation: signals, statuses and the serving snapshot.

Signals at a series' latest point:

* ``L`` value at or below the lower bound, ``U`` at or above the upper bound;
* ``Z`` absolute seasonal z-score at or above the z limit;
* ``P`` absolute relative change at or above the change limit.

Dynamic rules take their bounds from a control band (mean +/- k population
stddevs over the rule window) and may fire all four letters, gated by the
rule's direction and enabled letters; static rules compare with fixed
bounds and fire only ``L`` and ``U``. The signal count maps to a status by
the rule's policy, Red tested first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendpulse.operators.rules import SIGNAL_LETTERS, with_rules
from lendpulse.operators.series import SERIES_KEY, is_count, non_null, trailing, window_rollup

SERVING_SOURCE = "window_rollup_from_history"
SERVING_COLUMNS = [
    "as_of_date", "window_days", "section", "metric_key", "metric_label", "value", "value_type",
    "source", "status", "lower_threshold", "upper_threshold", "pct_change", "seasonal_zscore",
    "signal_count", "signals", "rolling_points_used", "seasonal_points_used",
    "weekday_filter_applied", "refreshed_at",
]


def fired(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def signal_flags(
    x: Column, lower: Column, upper: Column, z: Column, change: Column
) -> dict[str, Column]:
    """Fired letters for a row carrying rule columns (mode, direction, signals, limits)."""
    dynamic = F.col("mode") == "dynamic"
    enabled = {s: F.array_contains(F.col("signals"), s) for s in SIGNAL_LETTERS}
    lower_ok = dynamic & enabled["L"] & (F.col("direction") != "upper_only")
    upper_ok = dynamic & enabled["U"] & (F.col("direction") != "lower_only")
    return {
        "L": fired((lower_ok | ~dynamic) & lower.isNotNull() & (x <= lower)),
        "U": fired((upper_ok | ~dynamic) & upper.isNotNull() & (x >= upper)),
        "Z": fired(dynamic & enabled["Z"] & (F.abs(z) >= F.col("z_limit"))),
        "P": fired(dynamic & enabled["P"] & (F.abs(change) >= F.col("change_limit"))),
    }


def signal_text(flags: dict[str, Column]) -> Column:
    return F.concat_ws("|", *[F.when(flags[s], F.lit(s)) for s in SIGNAL_LETTERS])


def signal_count(flags: dict[str, Column]) -> Column:
    total = F.lit(0)
    for s in SIGNAL_LETTERS:
        total = total + F.when(flags[s], 1).otherwise(0)
    return total.cast("int")


def status_of(count: Column, yellow_at: Column, red_at: Column) -> Column:
    """Red when count >= red_at, else Yellow when >= yellow_at, else Green; no data is Yellow."""
    return (
        F.when(count.isNull(), F.lit("Yellow"))
        .when(count >= red_at, F.lit("Red"))
        .when(count >= yellow_at, F.lit("Yellow"))
        .otherwise(F.lit("Green"))
    )


def latest_point_stats(rows: DataFrame, keys: Sequence[str], x: str = "x") -> DataFrame:
    """Statistics of every series at its latest row, as one window pass and one aggregate.

    ``rows`` holds the usable points of each series (``keys`` plus
    ``as_of_date``, ``x`` and the rule's band length ``window``). Per key:

    * ``as_of_date`` and ``x`` of the latest row, ``_prev`` the x before it;
    * ``_points`` the number of usable rows;
    * ``_band_*`` count, mean and population stddev of the last ``window``
      x values, the latest included (mean = x and stddev 0 when they are
      all equal, so a flat series gives lower = upper = x exactly);
    * ``_season_*`` the same over strictly earlier rows of the latest
      row's month and day.

    Only the latest point of a series is ever graded, so there is no need
    for sliding frames over every row: each row is ranked once from the
    newest and the grouped aggregate (combined map-side) reads only the
    rows that matter.
    """
    newest_first = Window.partitionBy(*keys).orderBy(F.col("as_of_date").desc())
    whole = Window.partitionBy(*keys)
    ranked = rows.select(
        *keys, "as_of_date", F.col(x).alias("_x"), "window",
        F.row_number().over(newest_first).alias("_rn"),
        F.max("as_of_date").over(whole).alias("_latest"),
    )
    xv = F.col("_x")
    in_band = F.col("_rn") <= F.col("window")
    in_season = (
        (F.month("as_of_date") == F.month("_latest"))
        & (F.dayofmonth("as_of_date") == F.dayofmonth("_latest"))
        & (F.col("as_of_date") < F.col("_latest"))
    )
    band_x = F.when(in_band, xv)
    season_x = F.when(in_season, xv)
    stats = ranked.groupBy(*keys).agg(
        F.max("_latest").alias("as_of_date"),
        F.max(F.when(F.col("_rn") == 1, xv)).alias(x),
        F.max(F.when(F.col("_rn") == 2, xv)).alias("_prev"),
        F.count(F.lit(1)).alias("_points"),
        F.count(band_x).alias("_band_count"),
        F.avg(band_x).alias("_band_avg"),
        F.stddev_pop(band_x).alias("_band_std"),
        F.min(band_x).alias("_band_min"),
        F.max(band_x).alias("_band_max"),
        F.count(season_x).alias("_season_count"),
        F.avg(season_x).alias("_season_mean"),
        F.stddev_pop(season_x).alias("_season_std"),
    )
    flat = F.col("_band_min") == F.col("_band_max")
    return stats.withColumns(
        {
            "_band_mean": F.when(flat, F.col("_band_min")).otherwise(F.col("_band_avg")),
            "_band_std": F.when(flat, F.lit(0.0)).otherwise(F.col("_band_std")),
        }
    ).drop("_band_avg", "_band_min", "_band_max")


def _seasonal_z(min_points: Column) -> Column:
    usable = (
        (F.col("_season_count") >= min_points)
        & F.col("_season_std").isNotNull()
        & (F.col("_season_std") != 0)
    )
    return F.when(usable, (F.col("x") - F.col("_season_mean")) / F.col("_season_std"))


def latest_signals(series: DataFrame, rules: DataFrame, min_seasonal: int = 5) -> DataFrame:
    """Signals of every series at its latest non-null point, dynamic and static alike.

    Output: section, metric_key, mode, as_of_date, x, lower, upper, z,
    change, signals, signal_count, yellow_at, red_at.
    """
    s = with_rules(non_null(series), rules)
    stats = with_rules(latest_point_stats(s.withColumnRenamed("value", "x"), SERIES_KEY), rules)
    full = F.col("_band_count") == F.col("window")
    staged = stats.select(
        *SERIES_KEY, "as_of_date", "x", "mode", "direction", "signals", "z_limit",
        "change_limit", "yellow_at", "red_at", "k", "lower", "upper",
        F.when(full, F.col("_band_mean")).alias("_mean"),
        F.when(full, F.col("_band_std")).alias("_std"),
        _seasonal_z(F.lit(min_seasonal)).alias("_z"),
        F.when(F.col("_prev") != 0, F.col("x") / F.col("_prev") - 1).alias("change"),
    )
    dynamic = F.col("mode") == "dynamic"
    lower = F.when(dynamic, F.col("_mean") - F.col("k") * F.col("_std")).otherwise(F.col("lower"))
    upper = F.when(dynamic, F.col("_mean") + F.col("k") * F.col("_std")).otherwise(F.col("upper"))
    z = F.when(dynamic, F.col("_z"))
    evaluated = staged.withColumns({"lower": lower, "upper": upper, "z": z})
    flags = signal_flags(F.col("x"), F.col("lower"), F.col("upper"), F.col("z"), F.col("change"))
    return evaluated.select(
        *SERIES_KEY, "mode", "as_of_date", "x", "lower", "upper", "z", "change",
        signal_text(flags).alias("signals"), signal_count(flags).alias("signal_count"),
        "yellow_at", "red_at",
    )


def series_status(series: DataFrame, rules: DataFrame, min_seasonal: int = 5) -> DataFrame:
    """Status of every series; a series without any usable point is Yellow."""
    everyone = series.select(*SERIES_KEY).distinct()
    evaluated = latest_signals(series, rules, min_seasonal)
    joined = everyone.join(evaluated, on=SERIES_KEY, how="left")
    return joined.select(
        *SERIES_KEY, "signal_count",
        status_of(F.col("signal_count"), F.col("yellow_at"), F.col("red_at")).alias("status"),
    )


def severity_rank(status: str | Column = "status") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return F.when(s == "Red", 1).when(s == "Yellow", 2).when(s == "Green", 3).otherwise(4)


def by_severity(statuses: DataFrame, level: str | None = None) -> DataFrame:
    """Statuses, optionally of one level (case ignored), with a severity rank."""
    out = statuses
    if level is not None:
        out = out.filter(F.lower(F.col("status")) == level.strip().lower())
    return out.select(*SERIES_KEY, "status", severity_rank().cast("int").alias("severity"))


def status_counts(statuses: DataFrame) -> DataFrame:
    return statuses.agg(
        F.count(F.lit(1)).alias("tracked"),
        F.count_if(F.col("status") == "Red").alias("red"),
        F.count_if(F.col("status") == "Yellow").alias("yellow"),
        F.count_if(F.col("status") == "Green").alias("green"),
    )


def serving_snapshot(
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
    count_type = is_count("_type")
    # All window lengths share one pass over the series; its columns then become rows.
    rolled = usable.select(
        *SERIES_KEY, "as_of_date", "window",
        *[trailing(F.col("value"), n, count_type).alias(f"_x_{n}") for n in windows],
    )
    per_window = [F.struct(F.lit(n).alias("window_days"), F.col(f"_x_{n}").alias("x")) for n in windows]
    with_x = rolled.select(*SERIES_KEY, "as_of_date", "window", F.inline(F.array(*per_window)))

    stats = with_rules(latest_point_stats(with_x, keys), rules)
    min_history = F.coalesce(F.col("min_history"), F.greatest(F.col("window"), F.lit(10)))
    ready = (F.col("_points") >= min_history) & (F.col("_band_count") == F.col("window"))
    dynamic = F.col("mode") == "dynamic"
    mean, std = F.when(ready, F.col("_band_mean")), F.when(ready, F.col("_band_std"))
    lower = F.when(dynamic, mean - F.col("k") * std).otherwise(F.col("lower"))
    upper = F.when(dynamic, mean + F.col("k") * std).otherwise(F.col("upper"))
    ev = stats.withColumns(
        {
            "lower": lower,
            "upper": upper,
            "z": F.when(dynamic, _seasonal_z(F.col("min_seasonal"))),
            "change": F.when(F.col("_prev") != 0, (F.col("x") - F.col("_prev")) / F.col("_prev")),
            "_mean": mean,
        }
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
        F.when(dynamic, F.col("_season_count")).otherwise(0).cast("int").alias("seasonal_points_used"),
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


def dynamic_signals(series: DataFrame, rules: DataFrame, min_seasonal: int = 5) -> DataFrame:
    return latest_signals(series, rules, min_seasonal).filter(F.col("mode") == "dynamic").select(
        *SERIES_KEY, "as_of_date", "x", "lower", "upper", "z", "change", "signals", "signal_count"
    )


def static_signals(series: DataFrame, rules: DataFrame) -> DataFrame:
    return latest_signals(series, rules).filter(F.col("mode") == "static").select(
        *SERIES_KEY, "as_of_date", "x", "lower", "upper", "change", "signals", "signal_count"
    )
