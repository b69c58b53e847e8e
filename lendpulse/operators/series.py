"""Per-series window operators over daily metric rows.

A series is one (section, metric_key) of daily history rows. Its length is
bounded by the number of calendar days, so windows partitioned by the
series key stay small per task however large the history grows; the
expressions below are all built-in window functions inside whole-stage
codegen.

Input frames carry at least ``section, metric_key, as_of_date, value`` and
``value_type``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendpulse.functions.dates import quarter_label, year_month

SERIES_KEY = ["section", "metric_key"]


def by_date(keys: Sequence[str] = SERIES_KEY) -> Window:
    return Window.partitionBy(*keys).orderBy("as_of_date")


def is_count(value_type: str | Column = "value_type") -> Column:
    vt = F.col(value_type) if isinstance(value_type, str) else value_type
    return F.lower(F.trim(vt)) == "count"


def non_null(series: DataFrame) -> DataFrame:
    return series.filter(F.col("value").isNotNull())


def pct_change(series: DataFrame) -> DataFrame:
    """Relative change of each non-null point against the previous one."""
    s = non_null(series)
    prev = F.lag("value").over(by_date())
    change = F.when(prev != 0, (F.col("value") - prev) / prev)
    return s.select(*SERIES_KEY, "as_of_date", "value", change.alias("change"))


def frame_stats(value: Column, window: int, keys: Sequence[str] = SERIES_KEY) -> dict[str, Column]:
    """Mean and population stddev over this and the ``window - 1`` previous rows.

    When every value of the frame is equal the mean is that value and the
    stddev exactly 0, so a flat series gives lower = upper = value.
    """
    frame = by_date(keys).rowsBetween(-(window - 1), 0)
    lo, hi = F.min(value).over(frame), F.max(value).over(frame)
    flat = lo == hi
    return {
        "count": F.count(value).over(frame),
        "mean": F.when(flat, lo).otherwise(F.avg(value).over(frame)),
        "stddev": F.when(flat, F.lit(0.0)).otherwise(F.stddev_pop(value).over(frame)),
    }


def with_band(rows: DataFrame, value: str, lengths: Sequence[int], keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Add the statistics of ``frame_stats`` over the length that each row's column ``window`` names, one of ``lengths``.

    They become ``_band_count``, ``_band_mean`` and ``_band_std``. Every
    statistic of a frame is computed once, as a column of its own.
    """
    v, frames = F.col(value), {}
    for n in lengths:
        frame = by_date(keys).rowsBetween(-(n - 1), 0)
        for name, stat in (("count", F.count), ("min", F.min), ("max", F.max), ("avg", F.avg), ("std", F.stddev_pop)):
            frames[f"_{name}_{n}"] = stat(v).over(frame)
    own = lambda name: F.coalesce(*[F.when(F.col("window") == n, F.col(f"_{name}_{n}")) for n in lengths])
    picked = rows.withColumns(frames).withColumns({f"_{name}": own(name) for name in ("count", "min", "max", "avg", "std")})
    flat = F.col("_min") == F.col("_max")
    band = {
        "_band_count": F.col("_count"),
        "_band_mean": F.when(flat, F.col("_min")).otherwise(F.col("_avg")),
        "_band_std": F.when(flat, F.lit(0.0)).otherwise(F.col("_std")),
    }
    return picked.withColumns(band).drop("_count", "_min", "_max", "_avg", "_std", *frames)


def control_bands(
    series: DataFrame, window: int = 30, k: float = 1.0, min_points: int | None = None
) -> DataFrame:
    """Mean +/- k population stddevs over a trailing frame, current point included.

    Bands exist only when the frame is full and the series has at least
    ``min_points`` (default max(window, 10)) points up to the row.
    """
    if min_points is None:
        min_points = max(window, 10)
    stats = frame_stats(F.col("value"), window) | {"position": F.row_number().over(by_date())}
    # Columns of their own: Spark evaluates a window expression again wherever it is repeated.
    s = non_null(series).withColumns({f"_{name}": stat for name, stat in stats.items()})
    ready = (F.col("_count") == window) & (F.col("_position") >= min_points)
    mean = F.when(ready, F.col("_mean"))
    std = F.when(ready, F.col("_stddev"))
    return s.select(
        *SERIES_KEY, "as_of_date", "value",
        mean.alias("mean"), std.alias("stddev"),
        (mean - F.lit(k) * std).alias("lower"), (mean + F.lit(k) * std).alias("upper"),
        F.when(ready, F.lit(window)).otherwise(F.lit(0)).alias("points_used"),
    )


def seasonal_stats(value: Column, keys: Sequence[str] = SERIES_KEY) -> dict[str, Column]:
    """Count, mean and population stddev of strictly earlier same month-day values."""
    w = (
        Window.partitionBy(*keys, F.month("as_of_date"), F.dayofmonth("as_of_date"))
        .orderBy("as_of_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {
        "count": F.count(value).over(w),
        "mean": F.avg(value).over(w),
        "stddev": F.stddev_pop(value).over(w),
    }


def zscore(value: Column, stats: dict[str, Column], min_points: Column | int) -> Column:
    points = stats["count"]
    usable = (points >= min_points) & stats["stddev"].isNotNull() & (stats["stddev"] != 0)
    return F.when(usable, (value - stats["mean"]) / stats["stddev"])


def seasonal_zscore(series: DataFrame, min_points: int = 5) -> DataFrame:
    """z of each point against earlier points of the same month and day."""
    s = non_null(series)
    stats = seasonal_stats(F.col("value"))
    return s.select(
        *SERIES_KEY, "as_of_date", "value",
        stats["count"].cast("int").alias("points"),
        zscore(F.col("value"), stats, min_points).alias("z"),
    )


def trailing(value: Column, n: int, count_type: Column, keys: Sequence[str] = SERIES_KEY) -> Column:
    """Sum (count metrics) or mean of this and up to ``n - 1`` previous rows."""
    frame = by_date(keys).rowsBetween(-(n - 1), 0)
    return F.when(count_type, F.sum(value).over(frame)).otherwise(F.avg(value).over(frame))


def rolling_series(
    series: DataFrame, n: int = 7, excluded_weekdays: Iterable[int] = (6,)
) -> DataFrame:
    """Trailing sum or mean over the last ``n`` usable points.

    NULL values and the excluded weekdays (Monday 0) drop out first, so a
    gap never counts as a point; early rows use fewer points.
    """
    days = list(excluded_weekdays)
    s = non_null(series)
    if days:
        s = s.filter(~F.weekday("as_of_date").isin(*days))
    x = trailing(F.col("value"), n, is_count())
    return s.select(*SERIES_KEY, "as_of_date", "value", x.alias("x"))


def window_rollup(series: DataFrame, windows: Iterable[int] = (1, 7, 30, 60)) -> DataFrame:
    """Value over the last N calendar days ending at each series' latest date.

    Counts sum (NULL as 0); other types average their non-null values.
    Label and type come from the latest row. The exploded (series, N)
    grouping reuses the series partitioning of the window, so the rollup
    costs a single shuffle.
    """
    whole = Window.partitionBy(*SERIES_KEY)
    latest = F.max("as_of_date").over(whole)
    s = series.select(
        *SERIES_KEY, "as_of_date", "value",
        latest.alias("_latest"),
        F.max_by("metric_label", "as_of_date").over(whole).alias("_label"),
        F.max_by("value_type", "as_of_date").over(whole).alias("_type"),
        F.explode(F.array(*[F.lit(int(n)) for n in windows])).alias("window_days"),
    ).filter(F.col("as_of_date") >= F.date_sub("_latest", F.col("window_days") - 1))
    g = s.groupBy(*SERIES_KEY, "window_days").agg(
        F.first("_latest").alias("as_of_date"),
        F.first("_label").alias("metric_label"),
        F.first("_type").alias("value_type"),
        F.sum(F.coalesce(F.col("value"), F.lit(0.0))).alias("_sum"),
        F.avg("value").alias("_mean"),
    )
    value = F.when(is_count(), F.col("_sum")).otherwise(F.col("_mean"))
    return g.select(
        *SERIES_KEY, F.col("window_days").cast("int").alias("window_days"), "as_of_date",
        "metric_label", "value_type", value.alias("value"),
    )


def period_delta(series: DataFrame, n: int = 7) -> DataFrame:
    """Percent change of the latest ``n`` points against the ``n`` before.

    Uses the 2n latest non-null points; counts sum, other types average
    (type of the latest row). NULL with fewer than 2n points or a zero base.
    """
    s = non_null(series)
    newest_first = Window.partitionBy(*SERIES_KEY).orderBy(F.col("as_of_date").desc())
    ranked = s.withColumn("_rn", F.row_number().over(newest_first)).filter(F.col("_rn") <= 2 * n)
    recent, prior = F.col("_rn") <= n, F.col("_rn") > n
    g = ranked.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("points"),
        F.max_by("value_type", "as_of_date").alias("_type"),
        F.sum(F.when(recent, F.col("value"))).alias("_rs"),
        F.sum(F.when(prior, F.col("value"))).alias("_ps"),
        F.avg(F.when(recent, F.col("value"))).alias("_ra"),
        F.avg(F.when(prior, F.col("value"))).alias("_pa"),
    )
    count_type = is_count("_type")
    r = F.when(count_type, F.col("_rs")).otherwise(F.col("_ra"))
    p = F.when(count_type, F.col("_ps")).otherwise(F.col("_pa"))
    delta = F.when((F.col("points") >= 2 * n) & (p != 0), F.lit(100.0) * (r - p) / p)
    return g.select(*SERIES_KEY, delta.alias("delta_pct"), F.col("points").cast("int").alias("points"))


def _quarter_means(rows: DataFrame) -> DataFrame:
    quarters = F.explode(F.array(quarter_label("as_of_date"), F.lit("All")))
    return (
        rows.select(*SERIES_KEY, "value", quarters.alias("quarter"))
        .groupBy(*SERIES_KEY, "quarter")
        .agg(F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("points"))
    )


def quarterly_trend(series: DataFrame) -> DataFrame:
    """Mean per calendar quarter with data, plus an all-time ``All`` row per series."""
    return _quarter_means(non_null(series))


def recent_quarterly_trend(series: DataFrame, months: int = 24) -> DataFrame:
    """Quarterly means over each series' latest ``months`` months that have data."""
    s = non_null(series).withColumn("_ym", year_month("as_of_date"))
    newest_month_first = Window.partitionBy(*SERIES_KEY).orderBy(F.col("_ym").desc())
    kept = s.withColumn("_mr", F.dense_rank().over(newest_month_first)).filter(
        F.col("_mr") <= months
    )
    return _quarter_means(kept)
