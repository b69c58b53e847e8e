"""Back-test of alert rules: every past point of a metric series graded as it would have been on its day.

The serving snapshot grades each series at its last usable point. Here every
usable point is graded from itself and the points before it, and runs of
abnormal points become episodes. A series has one row per day, so the sliding
frames below stay small per task however many series there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendpulse.operators.rules import rule_windows, with_rules
from lendpulse.operators.series import SERIES_KEY, by_date, is_count, non_null, seasonal_stats, trailing, with_band, zscore
from lendpulse.operators.signals import SIGNAL_LETTERS, signal_count, signal_flags, status_of


def graded_points(series: DataFrame, rules: DataFrame, days: int = 7) -> DataFrame:
    """Status and fired signals of every usable point, on the trailing value over ``days`` usable points.

    Usable points have a value and do not fall on a weekday that the metric's
    rule excludes. Returns the series key, ``as_of_date``, ``status`` and one
    boolean column per signal letter.
    """
    kind = F.max_by("value_type", "as_of_date").over(Window.partitionBy(*SERIES_KEY))
    typed = series.select(*SERIES_KEY, "as_of_date", "value", kind.alias("_type"))
    usable = with_rules(non_null(typed), rules).filter(~F.array_contains(F.col("weekdays"), F.weekday("as_of_date")))
    points = with_band(usable.withColumn("x", trailing(F.col("value"), days, is_count("_type"))), "x", rule_windows(rules))
    x, previous = F.col("x"), F.col("_previous")
    season = {name: F.col(f"_season_{name}") for name in ("count", "mean", "stddev")}
    points = points.withColumns(
        {
            "_position": F.row_number().over(by_date()),
            "_previous": F.lag("x").over(by_date()),
            **{f"_season_{name}": stat for name, stat in seasonal_stats(x).items()},
        }
    )
    min_history = F.coalesce(F.col("min_history"), F.greatest(F.col("window"), F.lit(10)))
    ready = (F.col("_position") >= min_history) & (F.col("_band_count") == F.col("window"))
    dynamic = F.col("mode") == "dynamic"
    spread = F.col("k") * F.col("_band_std")
    evaluated = points.withColumns(
        {
            "lower": F.when(dynamic, F.when(ready, F.col("_band_mean") - spread)).otherwise(F.col("lower")),
            "upper": F.when(dynamic, F.when(ready, F.col("_band_mean") + spread)).otherwise(F.col("upper")),
            "z": F.when(dynamic, zscore(x, season, F.col("min_seasonal"))),
            "change": F.when(previous != 0, (x - previous) / previous),
        }
    )
    flags = signal_flags(x, F.col("lower"), F.col("upper"), F.col("z"), F.col("change"))
    return evaluated.select(
        *SERIES_KEY, "as_of_date", status_of(signal_count(flags), F.col("yellow_at"), F.col("red_at")).alias("status"),
        *[flag.alias(letter) for letter, flag in flags.items()],
    )


def alert_episodes(points: DataFrame) -> DataFrame:
    """Longest runs of points with status Yellow or Red, one row each.

    Missing days do not end a run, a Green point does. ``is_open`` marks the
    run that reaches the last point of its series.
    """
    numbered = points.withColumns(
        {
            "_greens": F.count_if(F.col("status") == "Green").over(by_date()),
            "_last": F.max("as_of_date").over(Window.partitionBy(*SERIES_KEY)),
        }
    )
    runs = numbered.filter(F.col("status") != "Green").groupBy(*SERIES_KEY, "_greens").agg(
        F.min("as_of_date").alias("start_date"),
        F.max("as_of_date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("points"),
        F.count_if(F.col("status") == "Red").cast("int").alias("red_points"),
        F.concat_ws("|", *[F.when(F.bool_or(letter), F.lit(letter)) for letter in SIGNAL_LETTERS]).alias("signals"),
        (F.max("as_of_date") == F.max("_last")).alias("is_open"),
    )
    return runs.drop("_greens")
