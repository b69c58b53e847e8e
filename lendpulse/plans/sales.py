"""Jobs over applications and providers: accept counts, accept-rate parts, providers, sources."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendpulse.functions import codes
from lendpulse.functions.dates import DEFAULT_AS_OF, as_datetime, ntz
from lendpulse.functions.text import canonical_source as canonical_source_expr
from lendpulse.functions.text import strip_source_prefix as strip_prefix_expr
from lendpulse.operators import sales as A
from lendpulse.session import run_dir
from lendpulse.sources.files import write_result_sets
from lendpulse.sources.tables import read_table

DAY = dt.timedelta(days=1)


def _apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "applications")


def _providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "providers")


DAILY_ACCEPT_COUNT_SQL = """
SELECT CAST(application_ts AS DATE) AS day, count(DISTINCT app_guid) AS accept_count
FROM applications
WHERE upper(rtrim(status)) IN ('A', 'P')
  AND application_ts >= DATE '2025-10-01' - INTERVAL 90 DAY AND application_ts < DATE '2025-10-01'
GROUP BY 1
"""


def daily_accept_count(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Distinct accepted applicants per complete day in [today - days, today)."""
    today = as_datetime(as_of).date()
    return A.daily_accept_count(_apps(spark, data_dir), today - dt.timedelta(days=days), today - DAY)


# Distinct accepted applicants per day over the whole table: what the
# streaming accept count converges to once every row has arrived.
ACCEPT_COUNT_STREAM_SQL = """
SELECT CAST(application_ts AS DATE) AS day, count(DISTINCT app_guid) AS accept_count
FROM applications
WHERE upper(rtrim(status)) IN ('A', 'P')
GROUP BY 1
"""


def approx_daily_accept_count(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct accepted applicants per day over the whole table."""
    return A.approx_daily_accept_count(_apps(spark, data_dir), rsd)


ACCEPT_RATE_DAY_SQL = """
SELECT DATE '2025-09-30' AS day,
  count(DISTINCT CASE WHEN denial_code <> 100 THEN application_id END) AS net_apps,
  count(DISTINCT CASE WHEN upper(rtrim(status)) IN ('A', 'P') THEN app_guid END) AS accepted
FROM applications
WHERE application_ts >= DATE '2025-09-30' AND application_ts < DATE '2025-10-01'
"""


def accept_rate_day(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, offset: int = 1) -> DataFrame:
    """Net and accepted counts of the day ``offset`` days before today."""
    day = as_datetime(as_of).date() - dt.timedelta(days=offset)
    return A.accept_rate_day(_apps(spark, data_dir), day)


ACCEPT_RATE_SERIES_SQL = """
SELECT CAST(application_ts AS DATE) AS day,
  count(DISTINCT CASE WHEN denial_code <> 100 THEN application_id END) AS net_apps,
  count(DISTINCT CASE WHEN upper(rtrim(status)) IN ('A', 'P') THEN app_guid END) AS accepted
FROM applications
WHERE application_ts >= DATE '2025-10-01' - INTERVAL 30 DAY AND application_ts < DATE '2025-10-02'
GROUP BY 1
"""


def accept_rate_series(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Net and accepted counts per day from today - days through today."""
    today = as_datetime(as_of).date()
    return A.accept_rate_parts(_apps(spark, data_dir), today - dt.timedelta(days=days), today)


ACCEPTS_BY_PROVIDER_SQL = """
SELECT p.provider_name, count(DISTINCT a.app_guid) AS accept_count
FROM applications a JOIN providers p USING (provider_id)
WHERE a.denial_code = 0
  AND a.application_ts BETWEEN TIMESTAMP '2025-09-29 20:00:00' AND TIMESTAMP '2025-09-30 00:00:00'
GROUP BY 1
"""


def accepts_by_provider(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, hours: int = 4) -> DataFrame:
    """Distinct accepted applicants per provider name in [as_of - 24h - hours, as_of - 24h]."""
    return A.accepts_by_provider(_apps(spark, data_dir), _providers(spark, data_dir), as_of, hours)


ACCEPT_SNAPSHOT_SQL = (
    "WITH per_provider AS ("
    + ACCEPTS_BY_PROVIDER_SQL
    + ")\nSELECT DATE '2025-09-30' AS as_of_date, CAST(sum(accept_count) AS BIGINT) AS accept_count FROM per_provider"
)


def accept_snapshot(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, hours: int = 4) -> DataFrame:
    """One row: the sum of per-provider accept counts, stamped yesterday."""
    by_provider = accepts_by_provider(spark, data_dir, as_of, hours)
    return A.accept_snapshot(by_provider, as_of)


ACTIVE_PROVIDERS_SQL = """
SELECT DISTINCT p.provider_name
FROM applications a JOIN providers p USING (provider_id)
WHERE a.application_ts > DATE '2025-09-28' AND p.provider_name IS NOT NULL
"""


def active_providers(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 3) -> DataFrame:
    """Provider names with an application after midnight ``days`` days before today."""
    return A.active_providers(_apps(spark, data_dir), _providers(spark, data_dir), as_of, days)


TOP_PROVIDERS_SQL = (
    "WITH per_provider AS ("
    + ACCEPTS_BY_PROVIDER_SQL
    + """)
SELECT CAST(row_number() OVER (ORDER BY accept_count DESC, provider_name) AS INTEGER) AS rank,
       provider_name, accept_count
FROM per_provider WHERE provider_name IS NOT NULL
ORDER BY accept_count DESC, provider_name LIMIT 20
"""
)


def top_providers(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    """The ``k`` providers with most accepted applicants in the recent window."""
    return A.top_providers(accepts_by_provider(spark, data_dir, as_of), k)


RAW_EXTRACT_ARCHIVE_SQL = (
    "WITH active AS ("
    + ACTIVE_PROVIDERS_SQL
    + "), per_provider AS ("
    + ACCEPTS_BY_PROVIDER_SQL
    + """)
SELECT 'accepts_by_provider' AS result_name, count(*) AS row_count FROM per_provider
UNION ALL
SELECT 'active_providers', count(*) FROM active
"""
)


def raw_extract_archive(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Store every raw result set of an accept-count run and report their row counts.

    Each result set becomes its own table below the run folder; the report
    is read back from the stored tables. A run without result sets fails.
    """
    named = {
        "active_providers": active_providers(spark, data_dir, as_of),
        "accepts_by_provider": accepts_by_provider(spark, data_dir, as_of),
    }
    paths = write_result_sets(named, run_dir(spark, "raw_extracts"))
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("result_name"), "row_count"
        )
        for name, path in paths.items()
    ]
    out = counts[0]
    for extra in counts[1:]:
        out = out.unionByName(extra)
    return out


STRIP_SOURCE_PREFIX_SQL = """
SELECT application_id, portfolio_id,
  CASE WHEN provider_id = 81 THEN regexp_replace(lead_source, '^[^_]*_[^_]*_', '') ELSE lead_source END AS lead_source
FROM applications
"""


def strip_source_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead sources with the hot provider's two-part routing prefix removed."""
    apps = _apps(spark, data_dir)
    return apps.select(
        "application_id", "portfolio_id", strip_prefix_expr("lead_source", "provider_id").alias("lead_source")
    )


CANONICAL_SOURCE_SQL = """
WITH s AS (
  SELECT application_id, portfolio_id, provider_id, lead_source,
    CASE WHEN provider_id = 81 THEN regexp_replace(lead_source, '^[^_]*_[^_]*_', '') ELSE lead_source END AS s
  FROM applications
),
parts AS (
  SELECT *, left(s, 1) AS first, substr(s, 2) AS rest, length(s) AS n,
    (lower(s) LIKE 'xpart%' OR lower(s) LIKE 'xinter%') AS xp
  FROM s
)
SELECT application_id, portfolio_id, provider_id, lead_source,
  CASE
    WHEN s IS NULL THEN NULL
    WHEN provider_id IN (16, 23) THEN s
    WHEN provider_id = 30 AND xp AND n - 1 >= 1 AND substr(s, n - 1, 1) = 'X' THEN left(s, n - 1)
    WHEN provider_id = 30 AND xp AND n - 2 >= 1 AND substr(s, n - 2, 1) = 'X' THEN left(s, n - 2)
    WHEN provider_id = 30 AND xp AND n - 3 >= 1 AND substr(s, n - 3, 1) = 'X' THEN left(s, n - 3)
    WHEN provider_id IN (30, 37, 44, 51, 58, 65, 72, 79) THEN
      CASE
        WHEN first IN ('-', '_') AND strpos(rest, '-') > 0 THEN left(rest, strpos(rest, '-') - 1)
        WHEN first IN ('-', '_') AND strpos(rest, '_') > 0 THEN left(rest, strpos(rest, '_') - 1)
        WHEN strpos(s, '-') = 1 THEN s
        WHEN strpos(s, '-') > 1 THEN left(s, strpos(s, '-') - 1)
        WHEN strpos(s, '_') = 1 THEN s
        WHEN strpos(s, '_') > 1 THEN left(s, strpos(s, '_') - 1)
        ELSE s
      END
    ELSE s
  END AS canonical_source
FROM parts
"""


def canonical_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical lead source of every application by provider-specific rules."""
    apps = _apps(spark, data_dir)
    return apps.select(
        "application_id", "portfolio_id", "provider_id", "lead_source",
        canonical_source_expr("lead_source", "provider_id").alias("canonical_source"),
    )


CUSTOMER_SEGMENT_SQL = """
SELECT application_id, portfolio_id,
  CASE WHEN steps IS NULL THEN NULL WHEN contains(upper(steps), 'R') THEN 'RTG'
       WHEN contains(upper(steps), 'O') THEN 'RTO' ELSE 'NEW' END AS accepted_segment,
  CASE WHEN steps IS NULL THEN NULL
       WHEN contains(upper(steps), 'R') AND contains(upper(steps), 'O') THEN NULL
       WHEN contains(upper(steps), 'R') THEN 'RTG' WHEN contains(upper(steps), 'O') THEN 'RTO'
       ELSE 'NEW' END AS originated_segment,
  CASE WHEN steps IS NULL THEN NULL
       WHEN contains(upper(steps), 'R') OR contains(upper(steps), 'O') THEN 'RETURN'
       ELSE 'NEW' END AS default_segment
FROM applications
"""


def customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment of every application under the accepted, originated and default schemes."""
    apps = _apps(spark, data_dir)
    return apps.select(
        "application_id", "portfolio_id",
        codes.accepted_segment("steps").alias("accepted_segment"),
        codes.originated_segment("steps").alias("originated_segment"),
        codes.default_segment("steps").alias("default_segment"),
    )


APPLICATIONS_EXTRACT_SQL = "SELECT * FROM applications"


def applications_extract(
    spark: SparkSession,
    data_dir: str,
    lower: str | dt.datetime | None = None,
    upper: str | dt.datetime | None = None,
) -> DataFrame:
    """Bulk copy of the applications in [lower, upper) into the warehouse, by application date.

    Without bounds every row is copied, including placeholder dates far in
    the past. Rows are range-partitioned on (date, id) before the write, so
    each task writes a contiguous run of dates (few files) and a very busy
    date is split over several tasks. The extract is returned as stored.
    """
    apps = _apps(spark, data_dir)
    if lower is not None:
        apps = apps.filter(F.col("application_ts") >= ntz(as_datetime(lower)))
    if upper is not None:
        apps = apps.filter(F.col("application_ts") < ntz(as_datetime(upper)))
    target = run_dir(spark, "applications_extract")
    columns = apps.columns
    staged = apps.withColumn("application_date", F.to_date("application_ts"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        staged.repartitionByRange(parts, "application_date", "application_id")
        .write.mode("overwrite")
        .partitionBy("application_date")
        .parquet(target)
    )
    return spark.read.parquet(target).select(*columns)
