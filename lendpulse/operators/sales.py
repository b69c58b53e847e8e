"""Accept counts, accept-rate parts and lead-provider reports over applications.

All time filters are written as ranges on the raw ``application_ts`` column
so they reach the Parquet scan as pushed filters. Distinct counts per day
are planned by Spark as a two-level aggregate (day, applicant) then day,
which spreads a hot day over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendpulse.functions import codes
from lendpulse.functions.dates import as_datetime, ntz

DAY = dt.timedelta(days=1)


def on_days(ts: str | Column, first: dt.date | None, last: dt.date) -> Column:
    """``ts`` falls on a calendar day in [first, last], or on any up to ``last`` without a first one."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c < ntz(last + DAY) if first is None else (c >= ntz(first)) & (c < ntz(last + DAY))


def application_day(ts: str = "application_ts") -> Column:
    return F.to_date(F.col(ts))


def accepted_guid() -> Column:
    """Applicant GUID when the application status is accepted, else NULL."""
    return F.when(codes.is_accepted_status("status"), F.col("app_guid"))


def net_application() -> Column:
    """Application id when it counts toward the accept-rate base (scored)."""
    return F.when(F.col("denial_code") != codes.NOT_SCORED_DENIAL, F.col("application_id"))


def daily_accept_count(apps: DataFrame, first: dt.date | None, last: dt.date) -> DataFrame:
    """Distinct accepted applicants per day with any, days in [first, last]."""
    rows = apps.filter(on_days("application_ts", first, last) & codes.is_accepted_status("status"))
    return (
        rows.groupBy(application_day().alias("day"))
        .agg(F.count_distinct("app_guid").alias("accept_count"))
    )


def approx_daily_accept_count(apps: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct accepted applicants per day (all days)."""
    rows = apps.filter(codes.is_accepted_status("status"))
    return rows.groupBy(application_day().alias("day")).agg(
        F.approx_count_distinct("app_guid", rsd=rsd).alias("accept_count")
    )


def accept_rate_parts(apps: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per day with any application: net applications and accepted applicants."""
    rows = apps.filter(on_days("application_ts", first, last))
    return rows.groupBy(application_day().alias("day")).agg(
        F.count_distinct(net_application()).alias("net_apps"),
        F.count_distinct(accepted_guid()).alias("accepted"),
    )


def accept_rate_day(apps: DataFrame, day: dt.date) -> DataFrame:
    """Net and accepted counts of one day; one row even when both are 0."""
    rows = apps.filter(on_days("application_ts", day, day))
    return rows.agg(
        F.count_distinct(net_application()).alias("net_apps"),
        F.count_distinct(accepted_guid()).alias("accepted"),
    ).select(F.lit(day).alias("day"), "net_apps", "accepted")


def provider_window(as_of: dt.datetime, hours: int) -> tuple[dt.datetime, dt.datetime]:
    """Closed range [as_of - 24h - hours, as_of - 24h]."""
    end = as_of - DAY
    return end - dt.timedelta(hours=hours), end


def in_window(ts: str, window: tuple[dt.datetime, dt.datetime]) -> Column:
    return (F.col(ts) >= ntz(window[0])) & (F.col(ts) <= ntz(window[1]))


def accepts_by_provider(
    apps: DataFrame, providers: DataFrame, as_of: dt.datetime | str, hours: int = 4
) -> DataFrame:
    """Distinct accepted applicants per provider name in the recent hour window.

    The provider table is a small fixed lookup; Spark broadcasts it from its
    file size. Ids that share a name merge into one row.
    """
    window = provider_window(as_of_time(as_of), hours)
    rows = apps.filter((F.col("denial_code") == 0) & in_window("application_ts", window))
    joined = rows.join(providers, on="provider_id", how="inner")
    return joined.groupBy("provider_name").agg(F.count_distinct("app_guid").alias("accept_count"))


def as_of_time(as_of: dt.datetime | str) -> dt.datetime:
    return as_datetime(as_of)


def accept_snapshot(by_provider: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Sum of per-provider accept counts, stamped the day before ``as_of``.

    An empty per-provider input fails when the result is computed instead
    of silently reporting zero.
    """
    day = as_of_time(as_of).date() - DAY
    agg = by_provider.agg(
        F.sum("accept_count").alias("_total"), F.count(F.lit(1)).alias("_providers")
    )
    checked = F.when(
        F.col("_providers") == 0,
        F.raise_error(F.lit("accept snapshot: no per-provider accept counts")),
    ).otherwise(F.col("_total"))
    return agg.select(F.lit(day).alias("as_of_date"), checked.cast("long").alias("accept_count"))


def accept_snapshot_value(by_provider: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """The accept snapshot as a daily value (``day``, ``value``); no row at all without per-provider counts."""
    total = by_provider.agg(F.sum("accept_count").alias("value"))
    return total.filter(F.col("value").isNotNull()).select(F.lit(as_of_time(as_of).date() - DAY).alias("day"), "value")


def active_providers(
    apps: DataFrame, providers: DataFrame, as_of: dt.datetime | str, days: int = 3
) -> DataFrame:
    """Distinct provider names with an application after midnight ``days`` days ago."""
    since = as_of_time(as_of).date() - dt.timedelta(days=days)
    recent = apps.filter(F.col("application_ts") > ntz(since)).select("provider_id")
    named = providers.filter(F.col("provider_name").isNotNull())
    # Joining the big side to the small lookup (broadcast) and de-duplicating
    # names with a partial aggregate keeps the application scan shuffle-free.
    return recent.join(named, on="provider_id", how="inner").select("provider_name").distinct()


def top_providers(by_provider: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` providers with most accepted applicants, ties by name; ranked from 1."""
    ranked = by_provider.filter(F.col("provider_name").isNotNull())
    order = Window.orderBy(F.col("accept_count").desc(), F.col("provider_name").asc())
    top = ranked.orderBy(F.col("accept_count").desc(), F.col("provider_name").asc()).limit(k)
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "provider_name", "accept_count"
    )
