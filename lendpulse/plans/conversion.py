"""Jobs over applications and loans: originated loans and conversion by segment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lendpulse.functions.dates import DEFAULT_AS_OF, as_datetime, midnight
from lendpulse.operators import conversion as C
from lendpulse.sources.tables import read_table


def _apps_loans(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "applications"), read_table(spark, data_dir, "loans")


ORIGINATED_LOANS_SQL = """
SELECT l.loan_id, a.application_id, a.portfolio_id, l.loan_status, l.originated_amount, a.application_ts, a.steps
FROM applications a JOIN loans l ON l.application_id = a.application_id AND l.portfolio_id = a.portfolio_id
WHERE a.denial_code = 0 AND upper(rtrim(l.loan_status)) NOT IN ('V', 'W', 'G', 'K')
"""


def originated_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans that count as originated, with their application fields."""
    return C.originated_loans(*_apps_loans(spark, data_dir))


def _segment_counts_sql(where: str, group: str | None) -> str:
    """DuckDB statement of segment counts for a time filter, optionally per day."""
    day = "CAST(application_ts AS DATE) AS day, " if group else ""
    by = "GROUP BY 1" if group else ""
    return f"""
WITH a AS (SELECT * FROM applications WHERE {where}),
acc AS (
  SELECT {day}
    sum(CASE WHEN NOT contains(upper(steps), 'R') AND NOT contains(upper(steps), 'O') THEN 1 ELSE 0 END) AS accepted_new,
    sum(CASE WHEN contains(upper(steps), 'R') THEN 1 ELSE 0 END) AS accepted_rtg,
    sum(CASE WHEN contains(upper(steps), 'O') AND NOT contains(upper(steps), 'R') THEN 1 ELSE 0 END) AS accepted_rto
  FROM a WHERE denial_code = 0 {by}
),
org AS (
  SELECT {day}
    sum(CASE WHEN NOT contains(upper(steps), 'R') AND NOT contains(upper(steps), 'O') THEN 1 ELSE 0 END) AS originated_new,
    sum(CASE WHEN contains(upper(steps), 'R') AND NOT contains(upper(steps), 'O') THEN 1 ELSE 0 END) AS originated_rtg,
    sum(CASE WHEN contains(upper(steps), 'O') AND NOT contains(upper(steps), 'R') THEN 1 ELSE 0 END) AS originated_rto
  FROM a JOIN loans l ON l.application_id = a.application_id AND l.portfolio_id = a.portfolio_id
  WHERE a.denial_code = 0 AND upper(rtrim(l.loan_status)) NOT IN ('V', 'W', 'G', 'K') {by}
)"""


CONVERSION_TOTALS_SQL = (
    _segment_counts_sql(
        "application_ts >= DATE '2025-09-01' AND application_ts < DATE '2025-10-01'", None
    )
    + """
SELECT DATE '2025-09-01' AS start_date, DATE '2025-09-30' AS end_date,
  CAST(originated_new AS BIGINT) AS originated_new, CAST(originated_rtg AS BIGINT) AS originated_rtg,
  CAST(originated_rto AS BIGINT) AS originated_rto, CAST(accepted_new AS BIGINT) AS accepted_new,
  CAST(accepted_rtg AS BIGINT) AS accepted_rtg, CAST(accepted_rto AS BIGINT) AS accepted_rto
FROM acc, org
"""
)


def conversion_totals(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, start_days: int = 30, end_days: int = 1
) -> DataFrame:
    """Originated and accepted counts per segment for application days in a closed range."""
    today = as_datetime(as_of).date()
    first, last = today - dt.timedelta(days=start_days), today - dt.timedelta(days=end_days)
    return C.conversion_totals(*_apps_loans(spark, data_dir), first, last)


_DAILY_WHERE = "application_ts >= DATE '2025-10-01' - INTERVAL 60 DAY AND application_ts <= TIMESTAMP '2025-10-01 00:00:00'"

CONVERSION_DAILY_SQL = (
    _segment_counts_sql(_DAILY_WHERE, "day")
    + """
SELECT day,
  CAST(originated_new AS BIGINT) AS originated_new, CAST(originated_rtg AS BIGINT) AS originated_rtg,
  CAST(originated_rto AS BIGINT) AS originated_rto, CAST(accepted_new AS BIGINT) AS accepted_new,
  CAST(accepted_rtg AS BIGINT) AS accepted_rtg, CAST(accepted_rto AS BIGINT) AS accepted_rto
FROM acc FULL OUTER JOIN org USING (day)
"""
)


def conversion_daily(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 60
) -> DataFrame:
    """Originated and accepted counts per segment for each application day of a trailing range."""
    end = as_datetime(as_of)
    start = midnight(end.date() - dt.timedelta(days=days))
    return C.conversion_daily(*_apps_loans(spark, data_dir), start, end)


CONVERSION_RATES_SQL = (
    "WITH daily AS ("
    + CONVERSION_DAILY_SQL
    + """),
long AS (
  SELECT day, 'NEW' AS segment, coalesce(originated_new, 0) AS originated, accepted_new AS accepted FROM daily
  UNION ALL SELECT day, 'RTG', coalesce(originated_rtg, 0), accepted_rtg FROM daily
  UNION ALL SELECT day, 'RTO', coalesce(originated_rto, 0), accepted_rto FROM daily
)
SELECT day, segment, CAST(originated AS BIGINT) AS originated, CAST(accepted AS BIGINT) AS accepted,
       originated / accepted AS rate
FROM long WHERE accepted > 0
"""
)


def conversion_rates(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 60) -> DataFrame:
    """Daily conversion rate per segment in long form."""
    return C.conversion_rates(conversion_daily(spark, data_dir, as_of, days))


DAILY_ORIGINATED_COUNT_SQL = """
WITH o AS (
  SELECT CAST(a.application_ts AS DATE) AS day, count(*) AS originated_count
  FROM applications a JOIN loans l ON l.application_id = a.application_id AND l.portfolio_id = a.portfolio_id
  WHERE a.denial_code = 0 AND upper(rtrim(l.loan_status)) NOT IN ('V', 'W', 'G', 'K')
    AND NOT contains(upper(a.steps), 'R') AND NOT contains(upper(a.steps), 'O')
    AND a.application_ts >= DATE '2025-10-01' - INTERVAL 90 DAY AND a.application_ts < DATE '2025-10-01'
  GROUP BY 1
)
SELECT day, originated_count, day = (SELECT max(day) FROM o) AS is_snapshot FROM o
"""


def daily_originated_count(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """New-customer originated loans per application day before today; latest day flagged."""
    end = as_datetime(as_of)
    start = midnight(end.date() - dt.timedelta(days=days))
    return C.daily_originated_new(*_apps_loans(spark, data_dir), start, end, end.date())
