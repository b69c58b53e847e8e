"""Alert rules from the metric catalog, with defaults filled.

The catalog is a small, fixed-size table (one row per metric). Joins
against it are left to Spark's size-based planner, which broadcasts it
from its file statistics; the only thing ever collected to the driver is
the handful of distinct rule window lengths, because window frame bounds
must be literals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendpulse.functions.dates import weekday_set

# Defaults used when a rule leaves a parameter empty or zero.
DEFAULT_K = 1.0
DEFAULT_Z_LIMIT = 2.0
DEFAULT_CHANGE_LIMIT = 0.5
DEFAULT_RULE_WINDOW = 30
DEFAULT_MIN_SEASONAL = 5
# Status policy defaults (yellow at, red at) per mode.
DYNAMIC_POLICY = (1, 2)
STATIC_POLICY = (1, 1)
# Signal letters in output order: lower band, upper band, seasonal z, percent change.
SIGNAL_LETTERS = ("L", "U", "Z", "P")

RULE_COLUMNS = [
    "metric_key", "mode", "lower", "upper", "direction", "window", "k", "z_limit",
    "change_limit", "signals", "yellow_at", "red_at",
]


def finite(c: str | Column) -> Column:
    """The value when it is a finite number, else NULL."""
    v = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def _or_default(c: str, default: float) -> Column:
    v = finite(c)
    return F.when(v.isNull() | (v == 0), F.lit(default)).otherwise(v)


def effective_rules(catalog: DataFrame) -> DataFrame:
    """One rule per catalog metric, parameters normalised and defaults filled.

    Besides the rule columns it carries the weekday exclusion set
    (``weekdays``, Monday 0), ``min_history`` and ``min_seasonal``.
    """
    mode = F.when(F.lower(F.trim("rule_mode")) == "dynamic", F.lit("dynamic")).otherwise(
        F.lit("static")
    )
    direction = F.lower(F.trim("direction"))
    signals = F.when(F.col("signals").isNull(), F.array(*[F.lit(s) for s in SIGNAL_LETTERS])).otherwise(
        F.filter(
            F.transform("signals", lambda s: F.upper(F.trim(s))),
            lambda s: s.isin(*SIGNAL_LETTERS),
        )
    )
    dynamic = F.col("mode") == "dynamic"
    return catalog.select(
        "metric_key",
        mode.alias("mode"),
        finite("static_lower").alias("lower"),
        finite("static_upper").alias("upper"),
        F.when(direction.isin("lower_only", "upper_only"), direction)
        .otherwise(F.lit("both"))
        .alias("direction"),
        F.coalesce(F.col("rule_window"), F.lit(DEFAULT_RULE_WINDOW)).alias("window"),
        _or_default("k", DEFAULT_K).alias("k"),
        _or_default("z_limit", DEFAULT_Z_LIMIT).alias("z_limit"),
        _or_default("change_limit", DEFAULT_CHANGE_LIMIT).alias("change_limit"),
        signals.alias("signals"),
        "yellow_at",
        "red_at",
        weekday_set("exclude_weekdays").alias("weekdays"),
        "min_history",
        F.coalesce(F.col("min_seasonal"), F.lit(DEFAULT_MIN_SEASONAL)).alias("min_seasonal"),
    ).withColumns(
        {
            "yellow_at": F.coalesce(
                F.col("yellow_at"), F.when(dynamic, DYNAMIC_POLICY[0]).otherwise(STATIC_POLICY[0])
            ),
            "red_at": F.coalesce(
                F.col("red_at"), F.when(dynamic, DYNAMIC_POLICY[1]).otherwise(STATIC_POLICY[1])
            ),
        }
    )


def no_rule_defaults() -> dict[str, Column]:
    """Column values of a metric without a catalog row: static, no bounds."""
    return {
        "mode": F.lit("static"),
        "direction": F.lit("both"),
        "window": F.lit(DEFAULT_RULE_WINDOW),
        "k": F.lit(DEFAULT_K),
        "z_limit": F.lit(DEFAULT_Z_LIMIT),
        "change_limit": F.lit(DEFAULT_CHANGE_LIMIT),
        "signals": F.array(*[F.lit(s) for s in SIGNAL_LETTERS]),
        "yellow_at": F.lit(STATIC_POLICY[0]),
        "red_at": F.lit(STATIC_POLICY[1]),
        "weekdays": F.array().cast("array<int>"),
        "min_seasonal": F.lit(DEFAULT_MIN_SEASONAL),
    }


def with_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Left-join each row's rule by exact ``metric_key``; defaults where none."""
    joined = df.join(rules, on="metric_key", how="left")
    matched = F.col("mode").isNotNull()
    fills = {name: F.when(matched, F.col(name)).otherwise(default) for name, default in no_rule_defaults().items()}
    return joined.withColumns(fills)


def attach_rules(metric_keys: DataFrame, catalog: DataFrame) -> DataFrame:
    """Effective rule of every distinct metric key."""
    keys = metric_keys.select("metric_key").distinct()
    return with_rules(keys, effective_rules(catalog)).select(*RULE_COLUMNS)


def rule_windows(rules: DataFrame) -> list[int]:
    """Distinct rule window lengths (a few values from the small rules table)."""
    values = {int(r[0]) for r in rules.select("window").distinct().collect() if r[0] is not None}
    return sorted(values | {DEFAULT_RULE_WINDOW})
