"""Originated loans and conversion counts per customer segment.

An originated row is an application with denial code 0 joined to a
non-void loan on (application_id, portfolio_id). Accepted and originated
counts use different segment schemes (steps with both R and O count as RTG
when accepted and in no segment when originated).

Applications are read once: valid loans are counted per application, joined
to the accepted applications, and both sides are summed in one aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendpulse.functions import codes
from lendpulse.operators.sales import application_day, on_days

SEGMENTS = ("NEW", "RTG", "RTO")
APP_KEY = ["application_id", "portfolio_id"]


def originated_rows(apps: DataFrame, loans: DataFrame) -> DataFrame:
    """Applications (denial 0) joined to their non-void loans; one row per pair."""
    accepted = apps.filter(F.col("denial_code") == 0)
    valid = loans.filter(~codes.code_in("loan_status", codes.VOID_LOAN_STATUSES))
    return accepted.join(valid, on=APP_KEY, how="inner")


def originated_loans(apps: DataFrame, loans: DataFrame) -> DataFrame:
    return originated_rows(apps, loans).select(
        "loan_id", "application_id", "portfolio_id", "loan_status", "originated_amount",
        "application_ts", "steps",
    )


def accepted_with_loans(apps: DataFrame, loans: DataFrame, window: Column, *more: str) -> DataFrame:
    """Accepted applications in the time window with ``_loans``, the number of their non-void loans (NULL for none).

    ``more`` names further columns of the applications to keep.
    """
    accepted = apps.filter(window).filter(F.col("denial_code") == 0).select(*APP_KEY, "application_ts", "steps", *more)
    valid = loans.filter(~codes.code_in("loan_status", codes.VOID_LOAN_STATUSES))
    return accepted.join(valid.groupBy(*APP_KEY).agg(F.count(F.lit(1)).alias("_loans")), on=APP_KEY, how="left")


def segment_sums() -> list[Column]:
    """Originated and accepted counts per segment over rows of ``accepted_with_loans``."""
    sides = {
        "originated": (codes.originated_segment("steps"), F.col("_loans")),
        "accepted": (codes.accepted_segment("steps"), F.lit(1)),
    }
    out = []
    for name, (segment, rows) in sides.items():
        for seg in SEGMENTS:
            hits = F.when(rows.isNotNull(), F.when(segment == seg, rows).otherwise(0))
            out.append(F.sum(hits).cast("long").alias(f"{name}_{seg.lower()}"))
    return out


def conversion_totals(apps: DataFrame, loans: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row: originated and accepted counts per segment for application days in [first, last].

    A side with no row in the range gives NULL counts.
    """
    rows = accepted_with_loans(apps, loans, on_days("application_ts", first, last))
    return rows.agg(*segment_sums()).select(
        F.lit(first).alias("start_date"), F.lit(last).alias("end_date"),
        *[f"{n}_{s.lower()}" for n in ("originated", "accepted") for s in SEGMENTS],
    )


def conversion_daily(apps: DataFrame, loans: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Per application day in [start, end]: counts per segment; a missing side is NULL."""
    from lendpulse.functions.dates import ntz

    window = (F.col("application_ts") >= ntz(start)) & (F.col("application_ts") <= ntz(end))
    rows = accepted_with_loans(apps, loans, window)
    return rows.groupBy(application_day().alias("day")).agg(*segment_sums()).select(
        "day", *[f"{n}_{s.lower()}" for n in ("originated", "accepted") for s in SEGMENTS]
    )


def conversion_rates(daily: DataFrame, *more: str) -> DataFrame:
    """Long form (day, segment) with originated, accepted and their ratio.

    Only (day, segment) pairs with accepted rows are kept; a day without
    originated rows counts 0 originated. ``more`` names further key columns.
    """
    stacked = daily.select(
        "day", *more,
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(seg).alias("segment"),
                        F.coalesce(F.col(f"originated_{seg.lower()}"), F.lit(0)).cast("long").alias("originated"),
                        F.col(f"accepted_{seg.lower()}").alias("accepted"),
                    )
                    for seg in SEGMENTS
                ]
            )
        ),
    )
    return stacked.filter(F.col("accepted") > 0).withColumn(
        "rate", F.col("originated") / F.col("accepted")
    )


def daily_originated_new(
    apps: DataFrame, loans: DataFrame, start: dt.datetime | None, end: dt.datetime, before: dt.date
) -> DataFrame:
    """New-customer originated rows per application day in [start, end] and before ``before``; any start if None."""
    from lendpulse.functions.dates import ntz

    window = (F.col("application_ts") <= ntz(end)) & (F.col("application_ts") < ntz(before))
    if start is not None:
        window = (F.col("application_ts") >= ntz(start)) & window
    rows = originated_rows(apps.filter(window), loans).filter(codes.is_new_customer("steps"))
    daily = rows.groupBy(application_day().alias("day")).agg(F.count(F.lit(1)).alias("originated_count"))
    # One row per day is left, so a window over all of them is small.
    latest = F.max("day").over(Window.partitionBy())
    return daily.select("day", "originated_count", (F.col("day") == latest).alias("is_snapshot"))


def percent_rates(totals: DataFrame) -> DataFrame:
    """Add ``rate_<segment>`` = 100 x originated / accepted (NULL on 0 or NULL)."""
    return totals.withColumns(
        {
            f"rate_{s.lower()}": F.when(
                F.col(f"accepted_{s.lower()}") > 0,
                F.lit(100.0) * F.col(f"originated_{s.lower()}") / F.col(f"accepted_{s.lower()}"),
            )
            for s in SEGMENTS
        }
    )
