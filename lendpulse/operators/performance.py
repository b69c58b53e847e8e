"""Daily loan performance: payment returns, pay-in and first-payment defaults.

Each ratio has its own date and its own unit: payments by transaction date,
scores by application date, and loans by application date. Repeated rows are
reduced to one per unit before anything is summed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendpulse.functions import codes
from lendpulse.functions.dates import ntz
from lendpulse.operators.defaults import PAYMENT_MODES

APP_KEY = ["application_id", "portfolio_id"]


def _daily_ratio(rows: DataFrame, part: Column, whole: Column) -> DataFrame:
    """Per ``day`` the sum of ``part`` over that of ``whole``; days on which the latter is 0 are absent."""
    sums = rows.groupBy("day").agg(F.sum(part).cast("double").alias("_part"), F.sum(whole).cast("double").alias("_whole"))
    return sums.filter(F.col("_whole") != 0).select("day", (F.col("_part") / F.col("_whole")).alias("value"))


def _any(condition: Column) -> Column:
    return F.max(F.when(condition, 1).otherwise(0))


def return_rate(payments: DataFrame, before: dt.date) -> DataFrame:
    """Returned payments over returned and cleared ones, per transaction date; copies of a payment count once."""
    tried = payments.filter((F.col("transaction_ts") < ntz(before)) & codes.code_in("mode", PAYMENT_MODES) & codes.code_in("status", ("R", "D")))
    returned = codes.code("status") == "R"
    once = tried.groupBy(F.to_date("transaction_ts").alias("day"), "payment_id").agg(_any(returned).alias("returned"))
    return _daily_ratio(once, F.col("returned"), F.lit(1))


def pay_in(apps: DataFrame, scored: DataFrame, before: dt.date) -> DataFrame:
    """Mean pay-in per application date; copies of an application count once, each of its scores counts."""
    dated = apps.filter(F.col("application_ts") < ntz(before)).select(*APP_KEY, F.to_date("application_ts").alias("day")).distinct()
    scores = scored.filter(F.col("payin").isNotNull()).groupBy(*APP_KEY).agg(F.sum("payin").alias("payin"), F.count(F.lit(1)).alias("scores"))
    return _daily_ratio(dated.join(scores, APP_KEY), F.col("payin"), F.col("scores"))


def default_rate(flags: DataFrame) -> DataFrame:
    """Distinct defaulted over distinct eligible loans per application date, from first-payment flags."""
    per_loan = flags.groupBy(F.to_date("application_ts").alias("day"), "loan_id").agg(
        F.max("is_default").alias("defaulted"), F.max("is_eligible").alias("eligible")
    )
    return _daily_ratio(per_loan, F.col("defaulted"), F.col("eligible"))
