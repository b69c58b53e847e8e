"""Daily return rate, pay-in and first-payment default rate as metric-history rows."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lendpulse.functions.dates import DEFAULT_AS_OF, as_datetime
from lendpulse.operators import defaults as D
from lendpulse.operators import performance as P
from lendpulse.operators.history import metric_rows
from lendpulse.plans.defaults import FIRST_PAYMENT_FLAGS_SQL
from lendpulse.sources.tables import read_table

SECTION = "performance"

# Keys and values for the default as-of time; write times depend on the run.
PERFORMANCE_VALUES_SQL = (
    "WITH flags AS ("
    + FIRST_PAYMENT_FLAGS_SQL.replace(
        "a.application_ts >= TIMESTAMP '2024-08-01' AND a.application_ts < TIMESTAMP '2025-08-01'", "a.application_ts < TIMESTAMP '2025-10-01'"
    )
    + """),
paid AS (
  SELECT DISTINCT payment_id, CAST(transaction_ts AS DATE) AS day, upper(rtrim(status)) AS status FROM payments
  WHERE transaction_ts < DATE '2025-10-01' AND upper(rtrim(mode)) IN ('A', 'B', 'D')
),
apps AS (
  SELECT DISTINCT application_id, portfolio_id, CAST(application_ts AS DATE) AS day FROM applications
  WHERE application_ts < DATE '2025-10-01'
),
ratios AS (
  SELECT day, 'ACHReturnRate' AS metric_key, count(*) FILTER (WHERE status = 'R') / count(*) AS value
  FROM paid WHERE status IN ('R', 'D') GROUP BY 1
  UNION ALL
  SELECT day, 'Payin', avg(payin) FROM apps JOIN scored_applications USING (application_id, portfolio_id) WHERE payin IS NOT NULL GROUP BY 1
  UNION ALL
  SELECT CAST(application_ts AS DATE), 'FPDFA', count(DISTINCT CASE WHEN is_default = 1 THEN loan_id END)
    / nullif(count(DISTINCT CASE WHEN is_eligible = 1 THEN loan_id END), 0) FROM flags GROUP BY 1
)
SELECT day AS as_of_date, 'performance' AS section, metric_key, value FROM ratios WHERE value IS NOT NULL
"""
)


def performance_history_rows(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, refreshed_at: dt.datetime | None = None
) -> DataFrame:
    """Daily performance ratios of all dates before today, ready to fold into the metric history.

    ``ACHReturnRate`` by transaction date, ``Payin`` and ``FPDFA`` by
    application date. A date on which a ratio has no divisor has no row.
    """
    today = as_datetime(as_of).date()
    stamp = refreshed_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    names = ("payments", "loans", "installments", "applications")
    payments, loans, installments, apps = (read_table(spark, data_dir, name) for name in names)
    flags = D.first_payment_flags(D.first_installment_rows(payments, loans, installments, apps, None, today), today)
    ratios = {
        ("ACHReturnRate", "ACH Return Rate"): P.return_rate(payments, today),
        ("Payin", "Payin"): P.pay_in(apps, read_table(spark, data_dir, "scored_applications"), today),
        ("FPDFA", "FPDFA / AA%"): P.default_rate(flags),
    }
    rows = [metric_rows(daily, key, label, SECTION, "ratio", "loan_performance", stamp) for (key, label), daily in ratios.items()]
    return reduce(DataFrame.unionByName, rows)
