"""What lead providers and their sources bring, and when a provider falls silent.

Applications, loans and scores are each reduced to one row per application
before they are joined, so a repeated application, a second loan or a new
score never multiplies the sums of another table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendpulse.functions import codes
from lendpulse.functions.dates import ntz
from lendpulse.functions.text import canonical_source
from lendpulse.operators.sales import application_day

APP_KEY = ["application_id", "portfolio_id"]
MONEY = "decimal(28,2)"
#: Date that stands for an unknown one.
UNKNOWN_DAY = dt.date(1900, 1, 1)


def _one_per_application(apps: DataFrame, **columns: Column) -> DataFrame:
    """One row per application with the given columns; of differing copies the least counts."""
    named = F.struct(*[column.alias(name) for name, column in columns.items()])
    return apps.select(*APP_KEY, named.alias("_row")).groupBy(*APP_KEY).agg(F.min("_row").alias("_row")).select(*APP_KEY, "_row.*")


def lead_source_report(apps: DataFrame, providers: DataFrame, loans: DataFrame, scored: DataFrame) -> DataFrame:
    """Per provider name and canonical source: new-customer applications, accepts, loans, costs and defaults.

    Provider ids that share a name merge; unknown ids have no name. NULL names
    and sources are groups of their own. Rates are NULL where nothing was
    accepted or originated.
    """
    paid = codes.code("campaign") != "RETURN"
    new = _one_per_application(
        apps.filter(codes.is_new_customer("steps")),
        provider_id=F.col("provider_id"),
        canonical_source=canonical_source("lead_source", "provider_id"),
        accepted=F.coalesce(F.col("denial_code") == 0, F.lit(False)),
        offer=F.when(paid, F.col("offer_price")),
    )
    borrowed = loans.filter(codes.is_valid_loan("loan_status")).groupBy(*APP_KEY).agg(
        F.coalesce(F.sum("originated_amount"), F.lit(0)).cast(MONEY).alias("amount")
    )
    defaults = scored.filter(F.col("fpd") == 1).select(*APP_KEY, F.lit(True).alias("fpd")).distinct()
    rows = new.join(borrowed, APP_KEY, "left").join(defaults, APP_KEY, "left").join(providers, "provider_id", "left")
    originated = F.col("accepted") & F.col("amount").isNotNull()
    money = lambda condition, amount: F.sum(F.coalesce(F.when(condition, F.col(amount)), F.lit(0).cast(MONEY))).cast(MONEY)
    ratio = lambda part, whole: F.when(F.col(whole) != 0, F.col(part).cast("double") / F.col(whole))
    return (
        rows.groupBy("provider_name", "canonical_source")
        .agg(
            F.count(F.lit(1)).alias("seen"),
            F.count_if("accepted").alias("accepted"),
            F.count_if(originated).alias("originated"),
            money(originated, "amount").alias("funded"),
            money(F.col("accepted"), "offer").alias("bid_cost"),
            F.count_if(originated & F.col("fpd").isNotNull()).alias("defaulted"),
        )
        .withColumns(
            {
                "conversion_rate": ratio("originated", "accepted"),
                "bid_cost_per_orig": ratio("bid_cost", "originated"),
                "default_rate": ratio("defaulted", "originated"),
            }
        )
    )


def provider_outages(apps: DataFrame, providers: DataFrame, today: dt.date, days: int = 3) -> DataFrame:
    """Runs of at least ``days`` dates without any application, per provider name.

    Only dates after a provider's first application and before ``today``
    count. Applications are first reduced to one row per provider id and
    date, so the window below sees dates, never applications.
    """
    dated = apps.filter((F.col("application_ts") < ntz(today)) & (application_day() != F.lit(UNKNOWN_DAY)))
    active = dated.select("provider_id", application_day().alias("day")).distinct()
    named = active.join(providers.filter(F.col("provider_name").isNotNull()), "provider_id").select("provider_name", "day").distinct()
    following = F.lead("day").over(Window.partitionBy("provider_name").orderBy("day"))
    gaps = named.select(
        "provider_name",
        F.date_add("day", 1).alias("start_date"),
        F.date_sub(F.coalesce(following, F.lit(today)), 1).alias("end_date"),
        following.isNull().alias("is_open"),
    ).withColumn("days", F.date_diff("end_date", "start_date") + 1)
    return gaps.filter(F.col("days") >= days).select("provider_name", "start_date", "end_date", "days", "is_open")
