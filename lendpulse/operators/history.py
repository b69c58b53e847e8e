"""Metric history: canonical rows, last-write-wins upserts, retention and archives.

The history is a long table keyed by (as_of_date, window_days, section,
metric_key). Every refresh appends rows; the latest ``refreshed_at`` of a
key wins. "Latest per key" is written as the ``max`` of a struct that starts
with the write time. Spark combines it map-side before the shuffle, so a key
written very often (or a hot section) never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendpulse.functions.dates import parse_history_date, year_month
from lendpulse.schemas import HISTORY_COLUMNS, HISTORY_KEY

SERIES_KEY = ["section", "metric_key"]


def nan_to_null(c: str | Column) -> Column:
    v = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(v), v)


def latest_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order``.

    Rows tied on ``order`` are told apart by their remaining columns (in
    column order, NULL lowest), so the pick is deterministic and a replay
    of the same input gives the same rows.
    """
    others = [c for c in df.columns if c not in keys]
    ordered = F.struct(*order, *[c for c in others if c not in order])
    return (
        df.groupBy(*keys)
        .agg(F.max(ordered).alias("_latest"))
        .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in others])
    )


def canonical_history(raw: DataFrame, keep_nan: bool = False) -> DataFrame:
    """Stored history text rows to typed rows; rows whose date does not parse drop.

    ``as_of_date`` becomes a real date (``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss``
    or ``M/d/yy`` as 20yy); NaN values become NULL unless ``keep_nan``.
    """
    value = F.col("value") if keep_nan else nan_to_null("value")
    return (
        raw.withColumn("as_of_date", parse_history_date("as_of_date"))
        .filter(F.col("as_of_date").isNotNull())
        .withColumn("value", value)
        .select(*HISTORY_COLUMNS)
    )


def upsert_history(old: DataFrame, new: DataFrame | None) -> DataFrame:
    """Fold ``new`` rows into ``old``; per key the latest write wins.

    Both inputs are canonical history rows. With no new rows the old history
    is returned as it is (no re-deduplication), so an empty refresh never
    rewrites history. Applying the result again changes nothing.
    """
    if new is None:
        return old
    merged = old.select(*HISTORY_COLUMNS).unionByName(new.select(*HISTORY_COLUMNS))
    return latest_rows(merged, HISTORY_KEY, ["refreshed_at"])


def fold_new_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Fold freshly computed rows into the history; a new row always wins its key.

    Old rows compete among themselves by ``refreshed_at``; any new row for
    a key replaces them, whatever the stored write times say.
    """
    merged = old.select(*HISTORY_COLUMNS, F.lit(0).alias("_batch")).unionByName(
        new.select(*HISTORY_COLUMNS, F.lit(1).alias("_batch"))
    )
    return latest_rows(merged, HISTORY_KEY, ["_batch", "refreshed_at"]).select(*HISTORY_COLUMNS)


def daily_series(history: DataFrame) -> DataFrame:
    """Daily (window 1) rows, one per (section, metric_key, date), last write winning; NaN reads as NULL."""
    daily = history.filter(F.col("window_days") == 1).withColumn("value", nan_to_null("value"))
    return latest_rows(daily, [*SERIES_KEY, "as_of_date"], ["refreshed_at"])


def retention_horizon(history: DataFrame, days: int) -> DataFrame:
    """One-row frame with the first kept date: global max date - (days - 1)."""
    return history.agg(F.date_sub(F.max("as_of_date"), days - 1).alias("_horizon"))


def retention_months(history: DataFrame, days: int) -> tuple[dt.date | None, list[str]]:
    """The first kept date and the ``yyyy_MM`` months that hold older rows, from one pass over the dates.

    The driver gets one row per calendar month.
    """
    months = history.groupBy(year_month("as_of_date").alias("month")).agg(
        F.min("as_of_date").alias("first"), F.max("as_of_date").alias("last")
    )
    found = [row for row in months.collect() if row["month"] is not None]
    if not found or days <= 0:
        return None, []
    horizon = max(row["last"] for row in found) - dt.timedelta(days=days - 1)
    return horizon, [row["month"] for row in found if row["first"] < horizon]


def split_retention(history: DataFrame, days: int = 730, horizon: dt.date | None = None) -> DataFrame:
    """Every row once, flagged ``kept`` when it is inside the retention horizon.

    Unless the caller knows the ``horizon``, it is a scalar subquery (one
    global aggregate, partial per partition), so flagging the rows needs no
    shuffle of the history itself. ``days <= 0`` keeps everything.
    """
    if days <= 0:
        return history.withColumn("kept", F.lit(True))
    first_kept = retention_horizon(history, days).scalar() if horizon is None else F.lit(horizon)
    return history.withColumn("kept", F.col("as_of_date") >= first_kept)


def expired_rows(history: DataFrame, days: int = 730) -> DataFrame:
    return split_retention(history, days).filter(~F.col("kept")).drop("kept")


def kept_rows(history: DataFrame, days: int = 730) -> DataFrame:
    return split_retention(history, days).filter(F.col("kept")).drop("kept")


def archive_content(expired: DataFrame, previous_archive: DataFrame | None = None) -> DataFrame:
    """Merged archive rows: per key the latest write, with its ``yyyy_MM`` month."""
    rows = expired.select(*HISTORY_COLUMNS)
    if previous_archive is not None:
        rows = rows.unionByName(previous_archive.select(*HISTORY_COLUMNS))
    return latest_rows(rows, HISTORY_KEY, ["refreshed_at"]).withColumn(
        "archive_month", year_month("as_of_date")
    )


def latest_snapshot(history: DataFrame) -> DataFrame:
    """Latest stored row per (window_days, section, metric_key): latest date, then write."""
    latest = latest_rows(
        history, ["window_days", *SERIES_KEY], ["as_of_date", "refreshed_at"]
    )
    return latest.select(
        "section", "metric_key", "window_days", "as_of_date", "metric_label", "value",
        "value_type", "refreshed_at",
    )


def month_partitions(history: DataFrame) -> DataFrame:
    """Rows and distinct keys per ``yyyy_MM`` month of the history."""
    return (
        history.withColumn("year_month", year_month("as_of_date"))
        .groupBy("year_month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(*HISTORY_KEY).alias("keys"),
        )
    )


def metric_rows(
    daily: DataFrame, key: str, label: str, section: str, value_type: str, source: str, refreshed_at: dt.datetime
) -> DataFrame:
    """Daily values (``day``, ``value``) of one metric in the history layout; days without a value are left out."""
    return daily.filter(F.col("value").isNotNull()).select(
        F.col("day").alias("as_of_date"),
        F.lit(1).alias("window_days"),
        F.lit(section).alias("section"),
        F.lit(key).alias("metric_key"),
        F.lit(label).alias("metric_label"),
        F.col("value").cast("double").alias("value"),
        F.lit(value_type).alias("value_type"),
        F.lit(source).alias("source"),
        F.lit(refreshed_at).cast("timestamp").alias("refreshed_at"),
    )
