"""Conversion alert jobs: per-segment thresholds, segment grades and the alert log.

The conversion rate of NEW, RTG and RTO customers is followed as three
daily series built from every application day before today. Each segment is
graded by its own rule in the ``segment_rules`` table. The alert job
publishes the counts of a day range as one JSON alert, with a 0/1 flag per
segment that is 1 when the segment's grade is not Green.

Grading needs counts per day and segment only. A job that runs often can
take them from the table that ``streaming.segments`` keeps up to date
(``counts_path``), so that it need not count all applications again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendpulse.functions.dates import DEFAULT_AS_OF, as_datetime
from lendpulse.operators import alert_log as L
from lendpulse.operators import conversion as C
from lendpulse.operators import rules as R
from lendpulse.operators import segments as G
from lendpulse.plans._sql import RULES_CTE
from lendpulse.session import run_dir
from lendpulse.sources.files import path_exists, write_table
from lendpulse.sources.tables import read_table


def _thresholds(
    spark: SparkSession, data_dir: str, as_of: str, counts_path: str | None = None
) -> tuple[DataFrame, DataFrame]:
    today = as_datetime(as_of).date()
    if counts_path:
        stored = spark.read.parquet(counts_path).filter(F.col("day") < F.lit(today))
        rates = stored.select("day", "segment", "originated", "accepted", (F.col("originated") / F.col("accepted")).alias("rate"))
    else:
        apps, loans = read_table(spark, data_dir, "applications"), read_table(spark, data_dir, "loans")
        rates = G.daily_segment_rates(apps, loans, before=today)
    rules = G.segment_rules(read_table(spark, data_dir, "segment_rules"))
    return G.segment_thresholds(rates, rules, R.rule_windows(rules)), rules


# Effective rule of each segment.
_SEGMENT_RULES_CTE = RULES_CTE.strip().replace(
    "FROM metric_catalog",
    "FROM (SELECT *, segment AS metric_key, CAST(NULL AS VARCHAR[]) AS exclude_weekdays FROM segment_rules)",
)

# Per-segment thresholds for the default as-of date.
SEGMENT_THRESHOLDS_SQL = (
    "WITH "
    + _SEGMENT_RULES_CTE
    + """,
a AS (SELECT * FROM applications WHERE application_ts < DATE '2025-10-01'),
acc AS (
  SELECT CAST(application_ts AS DATE) AS day,
    sum(CASE WHEN NOT contains(upper(steps), 'R') AND NOT contains(upper(steps), 'O') THEN 1 ELSE 0 END) AS acc_new,
    sum(CASE WHEN contains(upper(steps), 'R') THEN 1 ELSE 0 END) AS acc_rtg,
    sum(CASE WHEN contains(upper(steps), 'O') AND NOT contains(upper(steps), 'R') THEN 1 ELSE 0 END) AS acc_rto
  FROM a WHERE denial_code = 0 GROUP BY 1
),
org AS (
  SELECT CAST(a.application_ts AS DATE) AS day,
    sum(CASE WHEN NOT contains(upper(steps), 'R') AND NOT contains(upper(steps), 'O') THEN 1 ELSE 0 END) AS org_new,
    sum(CASE WHEN contains(upper(steps), 'R') AND NOT contains(upper(steps), 'O') THEN 1 ELSE 0 END) AS org_rtg,
    sum(CASE WHEN contains(upper(steps), 'O') AND NOT contains(upper(steps), 'R') THEN 1 ELSE 0 END) AS org_rto
  FROM a JOIN loans l ON l.application_id = a.application_id AND l.portfolio_id = a.portfolio_id
  WHERE a.denial_code = 0 AND upper(rtrim(l.loan_status)) NOT IN ('V', 'W', 'G', 'K') GROUP BY 1
),
daily AS (SELECT * FROM acc FULL OUTER JOIN org USING (day)),
rates AS (
  SELECT day, 'NEW' AS segment, coalesce(org_new, 0) AS originated, acc_new AS accepted FROM daily
  UNION ALL SELECT day, 'RTG', coalesce(org_rtg, 0), acc_rtg FROM daily
  UNION ALL SELECT day, 'RTO', coalesce(org_rto, 0), acc_rto FROM daily
),
r AS (
  SELECT d.*, originated / accepted AS rate, rules."window" AS win, rules.k, rules.min_seasonal,
    coalesce(rules.min_history, greatest(rules."window", 10)) AS min_history, rules.lower AS lo, rules.upper AS hi
  FROM rates d JOIN rules ON rules.metric_key = d.segment WHERE accepted > 0
),
w AS (
  SELECT r.*,
    count(rate) OVER f AS n, avg(rate) OVER f AS m, stddev_pop(rate) OVER f AS sd,
    min(rate) OVER f AS mn, max(rate) OVER f AS mx,
    row_number() OVER (PARTITION BY segment ORDER BY day) AS pos,
    lag(rate) OVER (PARTITION BY segment ORDER BY day) AS prev,
    count(rate) OVER s AS s_n, avg(rate) OVER s AS s_m, stddev_pop(rate) OVER s AS s_sd
  FROM r
  WINDOW f AS (PARTITION BY segment ORDER BY day ROWS BETWEEN (win - 1) PRECEDING AND CURRENT ROW),
         s AS (PARTITION BY segment, month(day), dayofmonth(day) ORDER BY day
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
banded AS (
  SELECT *, n = win AND pos >= min_history AS ready,
    CASE WHEN mn = mx THEN mn ELSE m END AS band_mean, CASE WHEN mn = mx THEN 0.0 ELSE sd END AS band_sd
  FROM w
)
SELECT b.segment, b.day, CAST(b.originated AS BIGINT) AS originated, CAST(b.accepted AS BIGINT) AS accepted, b.rate,
  CASE WHEN ready THEN band_mean END AS rolling_mean, CASE WHEN ready THEN band_sd END AS rolling_std,
  CASE WHEN ready THEN band_mean - k * band_sd END AS lower_threshold,
  CASE WHEN ready THEN band_mean + k * band_sd END AS upper_threshold,
  lo AS static_lower, hi AS static_upper, strftime(b.day, '%m-%d') AS month_day,
  s_m AS seasonal_mean, s_sd AS seasonal_std, CAST(s_n AS INTEGER) AS seasonal_points,
  CASE WHEN s_n >= min_seasonal AND s_sd IS NOT NULL AND s_sd <> 0 THEN (rate - s_m) / s_sd END AS seasonal_zscore,
  CASE WHEN prev <> 0 THEN rate / prev - 1 END AS pct_change
FROM banded b
"""
)


def segment_thresholds(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per (segment, day before today): conversion rate, control band, seasonal z and change."""
    thresholds, _ = _thresholds(spark, data_dir, as_of)
    return thresholds


# Each segment graded at its latest day by its own rule: dynamic mode tests
# the band, the seasonal z and the change; static mode the fixed bounds.
SEGMENT_CONVERSION_ALERTS_SQL = (
    "WITH t AS ("
    + SEGMENT_THRESHOLDS_SQL
    + "),\n"
    + _SEGMENT_RULES_CTE
    + """,
latest AS (SELECT * FROM t QUALIFY day = max(day) OVER (PARTITION BY segment)),
g AS (
  SELECT l.*, r.mode, r.direction, r.signals AS letters, r.z_limit, r.change_limit, r.yellow_at, r.red_at,
    CASE WHEN r.mode = 'dynamic' THEN l.lower_threshold ELSE l.static_lower END AS lo,
    CASE WHEN r.mode = 'dynamic' THEN l.upper_threshold ELSE l.static_upper END AS hi
  FROM latest l JOIN rules r ON r.metric_key = l.segment
),
f AS (
  SELECT *,
    coalesce((mode <> 'dynamic' OR (list_contains(letters, 'L') AND direction <> 'upper_only'))
             AND lo IS NOT NULL AND rate <= lo, false) AS fl,
    coalesce((mode <> 'dynamic' OR (list_contains(letters, 'U') AND direction <> 'lower_only'))
             AND hi IS NOT NULL AND rate >= hi, false) AS fu,
    coalesce(mode = 'dynamic' AND list_contains(letters, 'Z') AND abs(seasonal_zscore) >= z_limit, false) AS fz,
    coalesce(mode = 'dynamic' AND list_contains(letters, 'P') AND abs(pct_change) >= change_limit, false) AS fp
  FROM g
)
SELECT segment, day, originated, accepted, rate, mode, lo AS lower, hi AS upper, seasonal_zscore, pct_change,
  concat_ws('|', CASE WHEN fl THEN 'L' END, CASE WHEN fu THEN 'U' END, CASE WHEN fz THEN 'Z' END,
            CASE WHEN fp THEN 'P' END) AS signals,
  CAST(fl::INT + fu::INT + fz::INT + fp::INT AS INTEGER) AS signal_count,
  CASE WHEN fl::INT + fu::INT + fz::INT + fp::INT >= red_at THEN 'Red'
       WHEN fl::INT + fu::INT + fz::INT + fp::INT >= yellow_at THEN 'Yellow' ELSE 'Green' END AS status
FROM f
"""
)


def segment_conversion_alerts(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, counts_path: str | None = None
) -> DataFrame:
    """Each segment's conversion rate at its latest day, with signals and status.

    With ``counts_path`` the counts come from that stored table (``day``,
    ``segment``, ``originated``, ``accepted``) instead of the applications.
    """
    thresholds, rules = _thresholds(spark, data_dir, as_of, counts_path)
    return G.segment_alerts(thresholds, rules)


def alert_restatements(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each day's published segment grades beside those that the same day gets from all rows known now.

    Applications arrive late, so a published rate and its band can change
    afterwards. Counts per day, segment and load day are computed once and
    stored; all grading works on them.
    """
    apps, loans = read_table(spark, data_dir, "applications"), read_table(spark, data_dir, "loans")
    counts = write_table(G.loaded_counts(apps, loans, as_datetime(as_of).date()), run_dir(spark, "loaded_counts"))
    return G.alert_restatements(spark.read.parquet(counts), G.segment_rules(read_table(spark, data_dir, "segment_rules")))


CONVERSION_ALERT_JOB_SQL = """
WITH a AS (
  SELECT * FROM applications
  WHERE application_ts >= DATE '2025-09-30' AND application_ts < DATE '2025-10-01'
),
acc AS (
  SELECT
    sum(CASE WHEN NOT contains(upper(steps), 'R') AND NOT contains(upper(steps), 'O') THEN 1 ELSE 0 END) AS accepted_new,
    sum(CASE WHEN contains(upper(steps), 'R') THEN 1 ELSE 0 END) AS accepted_rtg,
    sum(CASE WHEN contains(upper(steps), 'O') AND NOT contains(upper(steps), 'R') THEN 1 ELSE 0 END) AS accepted_rto
  FROM a WHERE denial_code = 0
),
org AS (
  SELECT
    sum(CASE WHEN NOT contains(upper(steps), 'R') AND NOT contains(upper(steps), 'O') THEN 1 ELSE 0 END) AS originated_new,
    sum(CASE WHEN contains(upper(steps), 'R') AND NOT contains(upper(steps), 'O') THEN 1 ELSE 0 END) AS originated_rtg,
    sum(CASE WHEN contains(upper(steps), 'O') AND NOT contains(upper(steps), 'R') THEN 1 ELSE 0 END) AS originated_rto
  FROM a JOIN loans l ON l.application_id = a.application_id AND l.portfolio_id = a.portfolio_id
  WHERE a.denial_code = 0 AND upper(rtrim(l.loan_status)) NOT IN ('V', 'W', 'G', 'K')
)
SELECT DATE '2025-09-30' AS start_date, DATE '2025-09-30' AS end_date,
  CAST(originated_new AS BIGINT) AS originated_new, CAST(accepted_new AS BIGINT) AS accepted_new,
  CAST(originated_rtg AS BIGINT) AS originated_rtg, CAST(accepted_rtg AS BIGINT) AS accepted_rtg,
  CAST(originated_rto AS BIGINT) AS originated_rto, CAST(accepted_rto AS BIGINT) AS accepted_rto,
  CASE WHEN accepted_new > 0 THEN 100.0 * originated_new / accepted_new END AS rate_new,
  CASE WHEN accepted_rtg > 0 THEN 100.0 * originated_rtg / accepted_rtg END AS rate_rtg,
  CASE WHEN accepted_rto > 0 THEN 100.0 * originated_rto / accepted_rto END AS rate_rto
FROM acc, org
"""

_COUNT_COLUMNS = [
    "start_date", "end_date", "originated_new", "accepted_new", "originated_rtg", "accepted_rtg",
    "originated_rto", "accepted_rto", "rate_new", "rate_rtg", "rate_rto",
]


def range_counts(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, start_days: int = 1, end_days: int = 1
) -> DataFrame:
    """Segment counts for application days [today-start_days, today-end_days] with percent rates."""
    today = as_datetime(as_of).date()
    first, last = today - dt.timedelta(days=start_days), today - dt.timedelta(days=end_days)
    apps, loans = read_table(spark, data_dir, "applications"), read_table(spark, data_dir, "loans")
    return C.percent_rates(C.conversion_totals(apps, loans, first, last)).select(*_COUNT_COLUMNS)


def conversion_alert_row(
    spark: SparkSession, data_dir: str, counts: DataFrame, as_of: str, created: dt.datetime, counts_path: str | None = None
) -> DataFrame:
    """The counts as one conversion alert; a segment's flag is 1 unless its grade is Green.

    The grades are one row per segment (three rows), read on the driver.
    """
    grades = segment_conversion_alerts(spark, data_dir, as_of, counts_path).select("segment", "status").collect()
    flagged = {row["segment"]: int(row["status"] != "Green") for row in grades}
    payload = counts.withColumns(
        {f"status_{seg.lower()}": F.lit(flagged.get(seg)).cast("int") for seg in C.SEGMENTS}
    )
    return L.conversion_alert(payload, created)


def append_to_log(alert_rows: DataFrame, log: DataFrame, log_path: str) -> DataFrame:
    """Number the new alerts above the log's ids and append them at ``log_path``."""
    numbered = L.with_new_ids(log, alert_rows)
    numbered.select(*L.ALERT_COLUMNS).write.mode("append").parquet(log_path)
    return numbered


def _read_log(spark: SparkSession, log_path: str) -> DataFrame:
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], L.ALERTS_SCHEMA)
    return spark.read.schema(L.ALERTS_SCHEMA).parquet(log_path)


def clear_log(spark: SparkSession, log_path: str) -> None:
    """Empty the alert log at ``log_path`` (its columns stay)."""
    from lendpulse.schemas import ALERTS

    spark.createDataFrame([], ALERTS).write.mode("overwrite").parquet(log_path)


def conversion_alert_job(
    spark: SparkSession,
    data_dir: str,
    as_of: str = DEFAULT_AS_OF,
    start_days: int = 1,
    end_days: int = 1,
    log_path: str | None = None,
    counts_path: str | None = None,
) -> DataFrame:
    """Count conversions per segment for a day range and append them as one alert.

    The alert goes to the log at ``log_path`` (a fresh log below the shared
    folder when not given). With ``counts_path`` the segments are graded from
    stored daily counts. Returns the counts and percent rates.
    """
    counts = range_counts(spark, data_dir, as_of, start_days, end_days).cache()
    created = dt.datetime.now().replace(microsecond=0)
    alert = conversion_alert_row(spark, data_dir, counts, as_of, created, counts_path)
    target = log_path or run_dir(spark, "alert_log")
    log = _read_log(spark, target) if log_path else spark.createDataFrame([], L.ALERTS_SCHEMA)
    append_to_log(alert, log, target)
    return counts


def append_alerts(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, clear: bool = False
) -> DataFrame:
    """The alert log after appending one conversion alert for yesterday's applications.

    The stored alert log is copied once into a writable log below the shared
    folder; the new alert is appended there with an id above every existing
    one. ``clear`` empties the writable log first, as the alert job may.
    """
    target = run_dir(spark, "alert_log")
    old = read_table(spark, data_dir, "alerts")
    if clear:
        clear_log(spark, target)
    else:
        old.write.mode("overwrite").parquet(target)
    log = spark.read.schema(L.ALERTS_SCHEMA).parquet(target)
    counts = range_counts(spark, data_dir, as_of)
    alert = conversion_alert_row(spark, data_dir, counts, as_of, dt.datetime.now().replace(microsecond=0))
    append_to_log(alert, log, target)
    return spark.read.schema(L.ALERTS_SCHEMA).parquet(target)
