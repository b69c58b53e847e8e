"""Date parsing, as-of arithmetic and calendar keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2025-10-01 00:00:00"

_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_ISO_DATETIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_US_SHORT = r"^(\d{1,2})/(\d{1,2})/(\d{2})$"


def as_datetime(value: str | dt.datetime | dt.date | None) -> dt.datetime:
    """Parse an as-of parameter; a bare date means midnight."""
    if value is None:
        value = DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip()
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
    raise ValueError(f"unreadable as-of time: {value!r}")


def today_of(as_of: str | dt.datetime | dt.date | None) -> dt.date:
    return as_datetime(as_of).date()


def midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


def ntz(value: dt.datetime | dt.date) -> Column:
    """A zone-less timestamp literal (compares with ``timestamp_ntz`` columns)."""
    if not isinstance(value, dt.datetime):
        value = midnight(value)
    return F.expr(f"TIMESTAMP_NTZ'{value:%Y-%m-%d %H:%M:%S.%f}'")


def date_lit(value: dt.date) -> Column:
    return F.expr(f"DATE'{value:%Y-%m-%d}'")


def parse_history_date(c: str | Column) -> Column:
    """Date from mixed-format history text; NULL when it is not a real date.

    Accepted forms, surrounding blanks ignored: ``yyyy-MM-dd``,
    ``yyyy-MM-dd HH:mm:ss`` and ``M/d/yy`` with the year read as 20yy.
    """
    text = F.trim(F.col(c) if isinstance(c, str) else c)
    us_iso = F.concat(
        F.lit("20"),
        F.regexp_extract(text, _US_SHORT, 3),
        F.lit("-"),
        F.lpad(F.regexp_extract(text, _US_SHORT, 1), 2, "0"),
        F.lit("-"),
        F.lpad(F.regexp_extract(text, _US_SHORT, 2), 2, "0"),
    )
    return (
        F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))
        .when(
            text.rlike(_ISO_DATETIME),
            F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))),
        )
        .when(text.rlike(_US_SHORT), F.try_to_date(us_iso, "yyyy-MM-dd"))
    )


def us_week(d: str | Column) -> Column:
    """Week of year with weeks starting on Sunday and 1 January in week 1 (1..54)."""
    day = F.col(d) if isinstance(d, str) else d
    jan1_dow = F.dayofweek(F.trunc(day, "year"))  # Sunday = 1
    return (F.floor((F.dayofyear(day) + jan1_dow - 2) / 7) + 1).cast("int")


def quarter_label(d: str | Column) -> Column:
    day = F.col(d) if isinstance(d, str) else d
    return F.concat(F.year(day).cast("string"), F.lit("Q"), F.quarter(day).cast("string"))


def year_month(d: str | Column) -> Column:
    day = F.col(d) if isinstance(d, str) else d
    return F.date_format(day, "yyyy_MM")


def month_day(d: str | Column) -> Column:
    day = F.col(d) if isinstance(d, str) else d
    return F.date_format(day, "MM-dd")


# Weekday names accepted in exclusion lists, Monday = 0 as in the rules.
WEEKDAY_NAMES = {
    "monday": 0, "mon": 0,
    "tuesday": 1, "tue": 1,
    "wednesday": 2, "wed": 2,
    "thursday": 3, "thu": 3,
    "friday": 4, "fri": 4,
    "saturday": 5, "sat": 5,
    "sunday": 6, "sun": 6,
}


def weekday_number(entry: Column) -> Column:
    """Weekday number (Monday 0) of one exclusion entry; NULL when unknown.

    Entries are full or three-letter English names (case and blanks
    ignored) or the digits 0-6.
    """
    key = F.lower(F.trim(entry))
    expr = F.when(key.rlike(r"^[0-6]$"), key.cast("int"))
    for name, number in WEEKDAY_NAMES.items():
        expr = expr.when(key == name, F.lit(number))
    return expr


def weekday_set(entries: str | Column) -> Column:
    """Distinct valid weekday numbers of an exclusion list (empty for NULL)."""
    arr = F.col(entries) if isinstance(entries, str) else entries
    numbers = F.filter(F.transform(arr, weekday_number), lambda x: x.isNotNull())
    return F.coalesce(F.array_distinct(numbers), F.array().cast("array<int>"))
