"""Jobs over lead providers and their sources: what each source brings, and when a provider fell silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendpulse.functions.dates import DEFAULT_AS_OF, as_datetime
from lendpulse.operators import lead_sources as L
from lendpulse.plans.sales import CANONICAL_SOURCE_SQL
from lendpulse.sources.tables import read_table

LEAD_SOURCE_REPORT_SQL = (
    "WITH sourced AS (SELECT DISTINCT application_id, portfolio_id, canonical_source FROM ("
    + CANONICAL_SOURCE_SQL
    + """)),
a AS (
  SELECT application_id, portfolio_id, min(provider_id) AS provider_id, bool_or(coalesce(denial_code = 0, false)) AS acc,
    min(CASE WHEN upper(rtrim(campaign)) <> 'RETURN' THEN offer_price END) AS offer
  FROM applications WHERE NOT contains(upper(steps), 'R') AND NOT contains(upper(steps), 'O') GROUP BY ALL
),
l AS (
  SELECT application_id, portfolio_id, sum(coalesce(originated_amount, 0)) AS amount FROM loans
  WHERE upper(rtrim(loan_status)) NOT IN ('V', 'W', 'G', 'K') GROUP BY ALL
),
f AS (SELECT DISTINCT application_id, portfolio_id, true AS fpd FROM scored_applications WHERE fpd = 1),
r AS (
  SELECT p.provider_name, s.canonical_source, a.*, a.acc AND l.amount IS NOT NULL AS orig, l.amount, f.fpd
  FROM a JOIN sourced s USING (application_id, portfolio_id) LEFT JOIN l USING (application_id, portfolio_id)
  LEFT JOIN f USING (application_id, portfolio_id) LEFT JOIN providers p USING (provider_id)
),
g AS (
  SELECT provider_name, canonical_source, count(*) AS seen, count(*) FILTER (WHERE acc) AS accepted,
    count(*) FILTER (WHERE orig) AS originated,
    CAST(coalesce(sum(amount) FILTER (WHERE orig), 0) AS DECIMAL(28,2)) AS funded,
    CAST(coalesce(sum(offer) FILTER (WHERE acc), 0) AS DECIMAL(28,2)) AS bid_cost,
    count(*) FILTER (WHERE orig AND fpd) AS defaulted
  FROM r GROUP BY ALL
)
SELECT *, CASE WHEN accepted > 0 THEN originated / accepted END AS conversion_rate,
  CASE WHEN originated > 0 THEN CAST(bid_cost AS DOUBLE) / originated END AS bid_cost_per_orig,
  CASE WHEN originated > 0 THEN defaulted / originated END AS default_rate
FROM g
"""
)


def lead_source_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """New-customer applications, accepts, loans, costs and first-payment defaults per provider and lead source."""
    names = ("applications", "providers", "loans", "scored_applications")
    return L.lead_source_report(*[read_table(spark, data_dir, name) for name in names])


PROVIDER_OUTAGES_SQL = """
WITH active AS (
  SELECT DISTINCT p.provider_name, CAST(a.application_ts AS DATE) AS day
  FROM applications a JOIN providers p USING (provider_id)
  WHERE p.provider_name IS NOT NULL AND a.application_ts < DATE '2025-10-01' AND CAST(a.application_ts AS DATE) <> DATE '1900-01-01'
),
gaps AS (SELECT *, lead(day) OVER (PARTITION BY provider_name ORDER BY day) AS following FROM active)
SELECT provider_name, day + 1 AS start_date, coalesce(following, DATE '2025-10-01') - 1 AS end_date,
  CAST(coalesce(following, DATE '2025-10-01') - day - 1 AS INTEGER) AS days, following IS NULL AS is_open
FROM gaps WHERE coalesce(following, DATE '2025-10-01') - day - 1 >= 3
"""


def provider_outages(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 3) -> DataFrame:
    """Every stretch of at least ``days`` days in which a lead provider sent nothing, up to yesterday."""
    apps, providers = read_table(spark, data_dir, "applications"), read_table(spark, data_dir, "providers")
    return L.provider_outages(apps, providers, as_datetime(as_of).date(), days)
