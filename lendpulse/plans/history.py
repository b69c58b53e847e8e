"""Jobs over the stored metric history: ingest, upsert, retention, archives and series.

Every job reads the ``metric_history`` table below ``data_dir`` and returns
a DataFrame; jobs whose work includes storing a table write it below the
session's shared folder and return the stored rows read back, so what a
caller sees is exactly what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendpulse.functions.dates import (
    month_day,
    parse_history_date,
    quarter_label,
    us_week,
    year_month,
)
from lendpulse.functions.text import format_value
from lendpulse.operators import history as H
from lendpulse.operators import series as S
from lendpulse.plans._sql import HISTORY_CTE, LATEST_WRITE_ORDER, SERIES_CTE, STORED_HISTORY_CTE, history_date
from lendpulse.schemas import HISTORY, HISTORY_COLUMNS, METRIC_HISTORY
from lendpulse.session import run_dir
from lendpulse.sources.files import check_schema, path_exists, write_partitioned, write_table
from lendpulse.sources.replace import finish_replacement, replace_stored
from lendpulse.sources.tables import read_table, table_path

ARCHIVE = T.StructType([*HISTORY.fields, T.StructField("archive_month", T.StringType())])
# Stored row order: files sorted this way compress well and keep tight
# min/max statistics, so date and metric filters skip most row groups.
HISTORY_ORDER = ["as_of_date", "section", "metric_key", "window_days"]


def stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_history")


def history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical history rows (parsed dates, NaN as NULL)."""
    return H.canonical_history(stored_history(spark, data_dir))


def stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows with parsed dates and their values as stored (NaN stays NaN)."""
    return H.canonical_history(stored_history(spark, data_dir), keep_nan=True)


def daily_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily series rows: one per (section, metric_key, date), last write winning."""
    return H.daily_series(history_rows(spark, data_dir))


# --------------------------------------------------------------------------- ingest

HISTORY_INGEST_SQL = HISTORY_CTE.replace("hist AS", "WITH hist AS", 1) + "SELECT * FROM history"


def history_ingest(spark: SparkSession, data_dir: str, observation: Observation | None = None) -> DataFrame:
    """Read the stored history with its declared schema and keep rows whose date parses.

    The stored schema is checked against the declared one first. The number
    of rows read and dropped is recorded on an observation while the result
    is computed (no extra pass over the data): pass ``observation`` to read
    ``read_rows`` and ``dropped_rows`` after an action; without one the job
    attaches its own, named ``history_ingest``, whose figures Spark reports
    to its query listeners.
    """
    check_schema(spark, table_path(data_dir, "metric_history"), METRIC_HISTORY)
    raw = stored_history(spark, data_dir).observe(
        observation if observation is not None else "history_ingest",
        F.count(F.lit(1)).alias("read_rows"),
        F.count_if(parse_history_date("as_of_date").isNull()).alias("dropped_rows"),
    )
    return H.canonical_history(raw)


CLEAN_DATES_SQL = f"SELECT as_of_date AS raw, {history_date()} AS day FROM metric_history"


def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored date text with the date it stands for (NULL when it is not one)."""
    raw = stored_history(spark, data_dir)
    return raw.select(F.col("as_of_date").alias("raw"), parse_history_date("as_of_date").alias("day"))


CALENDAR_KEYS_SQL = f"""
WITH days AS (SELECT DISTINCT {history_date()} AS day FROM metric_history)
SELECT day, CAST(year(day) AS INTEGER) AS year,
  CAST((dayofyear(day) + dayofweek(date_trunc('year', day)) - 1) // 7 + 1 AS INTEGER) AS us_week,
  strftime(day, '%m-%d') AS month_day, strftime(day, '%Y_%m') AS year_month,
  CAST(year(day) AS VARCHAR) || 'Q' || CAST(quarter(day) AS VARCHAR) AS quarter
FROM days WHERE day IS NOT NULL
"""


def calendar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar keys of every distinct history date."""
    days = history_rows(spark, data_dir).select(F.col("as_of_date").alias("day")).distinct()
    return days.select(
        "day",
        F.year("day").alias("year"),
        us_week("day").alias("us_week"),
        month_day("day").alias("month_day"),
        year_month("day").alias("year_month"),
        quarter_label("day").alias("quarter"),
    )


# --------------------------------------------------------------------------- upsert and retention

UPSERT_HISTORY_SQL = (
    "WITH "
    + STORED_HISTORY_CTE.strip()
    + f"""
SELECT * FROM history
QUALIFY row_number() OVER (PARTITION BY as_of_date, window_days, section, metric_key
                           ORDER BY {LATEST_WRITE_ORDER}) = 1
"""
)


def upsert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the stored rows into the history (the table is its own write log) and store it."""
    rows = stored_rows(spark, data_dir)
    merged = H.upsert_history(rows, rows)
    target = run_dir(spark, "history")
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(*HISTORY_COLUMNS)


SPLIT_RETENTION_SQL = (
    "WITH "
    + STORED_HISTORY_CTE.strip()
    + """
SELECT *, as_of_date >= (SELECT max(as_of_date) FROM history) - 729 AS kept
FROM history
"""
)


def split_retention(spark: SparkSession, data_dir: str, days: int = 730) -> DataFrame:
    """Every history row flagged ``kept`` (inside the retention horizon) or not."""
    return H.split_retention(stored_rows(spark, data_dir), days)


ARCHIVE_MONTHLY_SQL = (
    "WITH "
    + STORED_HISTORY_CTE.strip()
    + f""",
expired AS (
  SELECT * FROM history WHERE as_of_date < (SELECT max(as_of_date) FROM history) - 729
)
SELECT *, strftime(as_of_date, '%Y_%m') AS archive_month FROM expired
QUALIFY row_number() OVER (PARTITION BY as_of_date, window_days, section, metric_key
                           ORDER BY {LATEST_WRITE_ORDER}) = 1
"""
)


def merge_into_archive(expired: DataFrame, archive_dir: str, months: list[str] | None = None) -> None:
    """Fold expired rows into the monthly archive; per key the latest write wins.

    Only the months of ``expired`` are read and replaced; a caller that knows
    them saves a pass over the rows. A replacement that an earlier run left
    unfinished is finished first, so no row is lost.
    """
    spark = expired.sparkSession
    finish_replacement(spark, archive_dir, ARCHIVE, "archive_month")
    if months is None:
        months = [row[0] for row in expired.select(year_month("as_of_date")).distinct().collect()]
    previous = None
    if path_exists(spark, archive_dir):
        previous = read_archive(spark, archive_dir).filter(F.col("archive_month").isin(months))
    replace_stored(H.archive_content(expired, previous), archive_dir, "archive_month")


def store_history(history: DataFrame, base: str, archive_dir: str, days: int = 730) -> DataFrame:
    """Archive the rows past the retention horizon, then store the others at ``base``/history and return them.

    ``history`` is evaluated several times, so it should be a stored table.
    """
    horizon, months = H.retention_months(history, days)
    flagged = H.split_retention(history, days, horizon)
    merge_into_archive(flagged.filter(~F.col("kept")).drop("kept"), archive_dir, months)
    write_table(flagged.filter(F.col("kept")).drop("kept").sortWithinPartitions(*HISTORY_ORDER), f"{base}/history")
    return history.sparkSession.read.parquet(f"{base}/history").select(*HISTORY_COLUMNS)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The archived rows with their month; an archive without rows is empty."""
    return spark.read.schema(ARCHIVE).parquet(archive_dir)


def archive_monthly(spark: SparkSession, data_dir: str, days: int = 730, archive_dir: str | None = None) -> DataFrame:
    """Archive expired rows into monthly partitions, then trim the active table.

    The archive at ``archive_dir`` (a fresh one below the shared folder when
    not given) keeps what earlier runs stored there. It is written first;
    only then is the active table written with the kept rows, so a failure
    in between loses nothing. Returns the archive's content.
    """
    rows = stored_rows(spark, data_dir)
    base = run_dir(spark, "history_archive")
    target = archive_dir or f"{base}/archive"
    merge_into_archive(H.expired_rows(rows, days), target)
    H.kept_rows(rows, days).write.mode("overwrite").parquet(f"{base}/active")
    return read_archive(spark, target)


HISTORY_MONTH_PARTITIONS_SQL = (
    "WITH "
    + STORED_HISTORY_CTE.strip()
    + """
SELECT strftime(as_of_date, '%Y_%m') AS year_month, count(*) AS "rows",
       count(DISTINCT (as_of_date, window_days, section, metric_key)) AS keys
FROM history GROUP BY 1
"""
)


def history_month_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history partitioned by month and report rows and keys per stored month."""
    rows = stored_rows(spark, data_dir).withColumn("year_month", year_month("as_of_date"))
    target = run_dir(spark, "history_by_month")
    write_partitioned(rows, target, "year_month")
    stored = spark.read.parquet(target)
    return H.month_partitions(stored.drop("year_month")).select("year_month", "rows", "keys")


LATEST_SNAPSHOT_SQL = (
    "WITH "
    + STORED_HISTORY_CTE.strip()
    + f"""
SELECT section, metric_key, window_days, as_of_date, metric_label, value, value_type, refreshed_at
FROM history
QUALIFY row_number() OVER (PARTITION BY window_days, section, metric_key
                           ORDER BY as_of_date DESC, {LATEST_WRITE_ORDER}) = 1
"""
)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest stored row of every (window, section, metric)."""
    return H.latest_snapshot(stored_rows(spark, data_dir))


FORMAT_VALUES_SQL = """
SELECT metric_key, value, value_type,
  CASE WHEN value IS NULL OR isnan(value) THEN '-'
       WHEN lower(trim(value_type)) = 'count' THEN format('{:,}', CAST(trunc(value) AS BIGINT))
       WHEN lower(trim(value_type)) IN ('ratio', 'rate', 'percent') THEN printf('%.2f', value * 100) || '%'
       ELSE printf('%.2f', value) END AS display
FROM metric_history
"""


def format_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display text of every stored value by its type."""
    raw = stored_history(spark, data_dir)
    return raw.select("metric_key", "value", "value_type", format_value("value", "value_type").alias("display"))


COMBINE_FEEDS_SQL = """
SELECT section, metric_key, metric_label, value, NULL::VARCHAR AS drilldown_url FROM metric_history
UNION ALL
SELECT domain, metric_key, metric_label, NULL::DOUBLE, drilldown_url FROM metric_catalog
"""


def combine_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack the history feed and the catalog feed; columns a feed lacks are NULL."""
    from lendpulse.operators.feeds import combine_feeds as stack

    history_feed = stored_history(spark, data_dir).select("section", "metric_key", "metric_label", "value")
    catalog_feed = read_table(spark, data_dir, "metric_catalog").select(
        F.col("domain").alias("section"), "metric_key", "metric_label", "drilldown_url"
    )
    return stack(history_feed, catalog_feed).select(
        "section", "metric_key", "metric_label", "value", "drilldown_url"
    )


# --------------------------------------------------------------------------- series windows

WINDOW_ROLLUP_SQL = (
    "WITH "
    + SERIES_CTE.strip()
    + """,
latest AS (
  SELECT section, metric_key, max(as_of_date) AS latest,
         arg_max(metric_label, as_of_date) AS metric_label, arg_max(value_type, as_of_date) AS value_type
  FROM series GROUP BY 1, 2
),
w AS (SELECT unnest([1, 7, 30, 60]) AS window_days)
SELECT s.section, s.metric_key, w.window_days, l.latest AS as_of_date, l.metric_label, l.value_type,
  CASE WHEN lower(trim(l.value_type)) = 'count' THEN sum(coalesce(s.value, 0)) ELSE avg(s.value) END AS value
FROM series s JOIN latest l USING (section, metric_key) CROSS JOIN w
WHERE s.as_of_date >= l.latest - (w.window_days - 1)
GROUP BY s.section, s.metric_key, w.window_days, l.latest, l.metric_label, l.value_type
"""
)


def window_rollup(spark: SparkSession, data_dir: str, windows: tuple[int, ...] = (1, 7, 30, 60)) -> DataFrame:
    """Per series and window length N, the value over the latest N calendar days."""
    return S.window_rollup(daily_rows(spark, data_dir), windows)


ROLLING_SERIES_SQL = (
    "WITH "
    + SERIES_CTE.strip()
    + """,
usable AS (SELECT * FROM series WHERE value IS NOT NULL AND isodow(as_of_date) <> 7)
SELECT section, metric_key, as_of_date, value,
  CASE WHEN lower(trim(value_type)) = 'count'
       THEN sum(value) OVER (PARTITION BY section, metric_key ORDER BY as_of_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
       ELSE avg(value) OVER (PARTITION BY section, metric_key ORDER BY as_of_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
  END AS x
FROM usable
"""
)


def rolling_series(
    spark: SparkSession, data_dir: str, n: int = 7, excluded_weekdays: tuple[int, ...] = (6,)
) -> DataFrame:
    """Trailing sum or mean over the latest ``n`` usable points (Sundays skipped by default)."""
    return S.rolling_series(daily_rows(spark, data_dir), n, excluded_weekdays)


PCT_CHANGE_SQL = (
    "WITH "
    + SERIES_CTE.strip()
    + """,
usable AS (SELECT * FROM series WHERE value IS NOT NULL),
lagged AS (
  SELECT section, metric_key, as_of_date, value,
         lag(value) OVER (PARTITION BY section, metric_key ORDER BY as_of_date) AS prev
  FROM usable
)
SELECT section, metric_key, as_of_date, value,
       CASE WHEN prev <> 0 THEN (value - prev) / prev END AS change
FROM lagged
"""
)


def pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative change of each point against the previous one."""
    return S.pct_change(daily_rows(spark, data_dir))


CONTROL_BANDS_SQL = (
    "WITH "
    + SERIES_CTE.strip()
    + """,
usable AS (SELECT * FROM series WHERE value IS NOT NULL),
framed AS (
  SELECT section, metric_key, as_of_date, value,
    count(value) OVER f AS n, min(value) OVER f AS lo, max(value) OVER f AS hi,
    avg(value) OVER f AS m, stddev_pop(value) OVER f AS sd,
    row_number() OVER (PARTITION BY section, metric_key ORDER BY as_of_date) AS pos
  FROM usable
  WINDOW f AS (PARTITION BY section, metric_key ORDER BY as_of_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
),
ready AS (
  SELECT *, n = 30 AND pos >= 30 AS ok FROM framed
)
SELECT section, metric_key, as_of_date, value,
  CASE WHEN ok THEN CASE WHEN lo = hi THEN lo ELSE m END END AS mean,
  CASE WHEN ok THEN CASE WHEN lo = hi THEN 0.0 ELSE sd END END AS stddev,
  CASE WHEN ok THEN CASE WHEN lo = hi THEN lo ELSE m END - 1.0 * CASE WHEN lo = hi THEN 0.0 ELSE sd END END AS lower,
  CASE WHEN ok THEN CASE WHEN lo = hi THEN lo ELSE m END + 1.0 * CASE WHEN lo = hi THEN 0.0 ELSE sd END END AS upper,
  CASE WHEN ok THEN 30 ELSE 0 END AS points_used
FROM ready
"""
)


def control_bands(
    spark: SparkSession, data_dir: str, window: int = 30, k: float = 1.0, min_points: int | None = None
) -> DataFrame:
    """Trailing control band of every series point, the point itself included."""
    return S.control_bands(daily_rows(spark, data_dir), window, k, min_points)


SEASONAL_ZSCORE_SQL = (
    "WITH "
    + SERIES_CTE.strip()
    + """,
usable AS (SELECT * FROM series WHERE value IS NOT NULL),
framed AS (
  SELECT section, metric_key, as_of_date, value,
    count(value) OVER f AS points, avg(value) OVER f AS m, stddev_pop(value) OVER f AS sd
  FROM usable
  WINDOW f AS (PARTITION BY section, metric_key, month(as_of_date), day(as_of_date)
               ORDER BY as_of_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT section, metric_key, as_of_date, value, CAST(points AS INTEGER) AS points,
  CASE WHEN points >= 5 AND sd <> 0 THEN (value - m) / sd END AS z
FROM framed
"""
)


def seasonal_zscore(spark: SparkSession, data_dir: str, min_points: int = 5) -> DataFrame:
    """z-score of every point against earlier points of the same month and day."""
    return S.seasonal_zscore(daily_rows(spark, data_dir), min_points)


PERIOD_DELTA_SQL = (
    "WITH "
    + SERIES_CTE.strip()
    + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY section, metric_key ORDER BY as_of_date DESC) AS rn
  FROM series WHERE value IS NOT NULL
),
agg AS (
  SELECT section, metric_key, count(*) AS points, arg_max(value_type, as_of_date) AS vt,
    sum(value) FILTER (WHERE rn <= 7) AS rs, sum(value) FILTER (WHERE rn > 7) AS ps,
    avg(value) FILTER (WHERE rn <= 7) AS ra, avg(value) FILTER (WHERE rn > 7) AS pa
  FROM ranked WHERE rn <= 14 GROUP BY 1, 2
),
picked AS (
  SELECT section, metric_key, points,
    CASE WHEN lower(trim(vt)) = 'count' THEN rs ELSE ra END AS r,
    CASE WHEN lower(trim(vt)) = 'count' THEN ps ELSE pa END AS p
  FROM agg
)
SELECT section, metric_key, CASE WHEN points >= 14 AND p <> 0 THEN 100.0 * (r - p) / p END AS delta_pct,
       CAST(points AS INTEGER) AS points
FROM picked
"""
)


def period_delta(spark: SparkSession, data_dir: str, n: int = 7) -> DataFrame:
    """Percent change of the latest ``n`` points against the ``n`` before, per series."""
    return S.period_delta(daily_rows(spark, data_dir), n)


QUARTERLY_TREND_SQL = (
    "WITH "
    + SERIES_CTE.strip()
    + """,
usable AS (SELECT * FROM series WHERE value IS NOT NULL)
SELECT section, metric_key, CAST(year(as_of_date) AS VARCHAR) || 'Q' || CAST(quarter(as_of_date) AS VARCHAR) AS quarter,
       avg(value) AS mean_value, count(*) AS points
FROM usable GROUP BY 1, 2, 3
UNION ALL
SELECT section, metric_key, 'All', avg(value), count(*) FROM usable GROUP BY 1, 2
"""
)


def quarterly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per calendar quarter with data plus an all-time row, per series."""
    return S.quarterly_trend(daily_rows(spark, data_dir))


RECENT_QUARTERLY_TREND_SQL = (
    "WITH "
    + SERIES_CTE.strip()
    + """,
usable AS (
  SELECT *, dense_rank() OVER (PARTITION BY section, metric_key ORDER BY strftime(as_of_date, '%Y_%m') DESC) AS mr
  FROM series WHERE value IS NOT NULL
),
kept AS (SELECT * FROM usable WHERE mr <= 24)
SELECT section, metric_key, CAST(year(as_of_date) AS VARCHAR) || 'Q' || CAST(quarter(as_of_date) AS VARCHAR) AS quarter,
       avg(value) AS mean_value, count(*) AS points
FROM kept GROUP BY 1, 2, 3
UNION ALL
SELECT section, metric_key, 'All', avg(value), count(*) FROM kept GROUP BY 1, 2
"""
)


def recent_quarterly_trend(spark: SparkSession, data_dir: str, months: int = 24) -> DataFrame:
    """Quarterly means over each series' latest ``months`` months with data."""
    return S.recent_quarterly_trend(daily_rows(spark, data_dir), months)
