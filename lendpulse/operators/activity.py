"""Alert-log payloads and staff activity.

Alert payloads are parsed with Spark's variant type (``try_parse_json``):
invalid or cut-off JSON becomes NULL instead of failing the job, arrays
and objects explode with the ``variant_explode`` generator, and typed
fields come out with ``try_variant_get``, which also converts quoted
numbers. Everything stays inside the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendpulse.functions.dates import ntz

# Fields of one conversion alert element: (JSON key, output column, type).
CONVERSION_ALERT_FIELDS = [
    ("OriginatedCountNEW", "originated_new", "int"),
    ("AcceptedCountNEW", "accepted_new", "int"),
    ("OriginatedCountRTG", "originated_rtg", "int"),
    ("AcceptedCountRTG", "accepted_rtg", "int"),
    ("OriginatedCountRTO", "originated_rto", "int"),
    ("AcceptedCountRTO", "accepted_rto", "int"),
    ("NEWConversionRate", "rate_new", "double"),
    ("RTGConversionRate", "rate_rtg", "double"),
    ("RTOConversionRate", "rate_rto", "double"),
    ("NEWStatus", "status_new", "int"),
    ("RTGStatus", "status_rtg", "int"),
    ("RTOStatus", "status_rto", "int"),
    ("TimeOfAlert", "time_of_alert", "string"),
]


def _kind(v: Column) -> Column:
    """Top-level kind of a variant: OBJECT, ARRAY, VOID (null) or a scalar type name."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def _explode(parsed: DataFrame) -> DataFrame:
    """One row per element (arrays) or member (objects) of the ``_v`` variant."""
    members = parsed.lateralJoin(parsed.sparkSession.tvf.variant_explode(F.col("_v").outer()))
    return members.withColumnsRenamed({"pos": "_pos", "key": "_key", "value": "_e"}).drop("_v")


def parse_alerts(alerts: DataFrame) -> DataFrame:
    """One typed row per object element of every JSON-array payload (any alert type)."""
    parsed = alerts.select(
        "alert_id", "alert_type", "created_ts", F.try_parse_json("alert_json").alias("_v")
    ).filter(_kind(F.col("_v")) == "ARRAY")
    elements = _explode(parsed).filter(_kind(F.col("_e")) == "OBJECT")
    fields = [
        F.try_variant_get(F.col("_e"), f"$.{key}", dtype).alias(name)
        for key, name, dtype in CONVERSION_ALERT_FIELDS
    ]
    return elements.select("alert_id", "alert_type", "created_ts", *fields)


def _numbers_as_text(json: str) -> Column:
    """Valid JSON text with every number quoted, so that parsing keeps its digits as written.

    Escaped quotes and backslashes are spelled as code points first; then a
    string literal is everything between two quotes, and digits outside of
    one belong to a number. The mark cannot occur in valid JSON.
    """
    mark = "\u0001"
    plain = F.replace(F.replace(F.col(json), F.lit("\\\\"), F.lit("\\u005c")), F.lit('\\"'), F.lit("\\u0022"))
    marked = F.regexp_replace(plain, r'("[^"]*+")|(-?[0-9][0-9.eE+-]*+)', f"$1{mark}$2{mark}")
    return F.replace(F.replace(marked, F.lit(mark * 2), F.lit("")), F.lit(mark), F.lit('"'))


def alert_key_values(alerts: DataFrame, alert_type: str = "AcceRate") -> DataFrame:
    """Top-level scalar (key, value) pairs of one alert type's payloads.

    Object roots give their keys, array roots the element positions; nested
    objects, arrays and nulls drop out. Values are the scalar as text, numbers
    with the digits of the payload.
    """
    valid = alerts.filter((F.col("alert_type") == alert_type) & _kind(F.try_parse_json("alert_json")).isin("OBJECT", "ARRAY"))
    parsed = valid.select("alert_id", F.try_parse_json(_numbers_as_text("alert_json")).alias("_v"))
    pairs = _explode(parsed)
    scalar = ~_kind(F.col("_e")).isin("OBJECT", "ARRAY", "VOID")
    return pairs.filter(scalar).select(
        "alert_id",
        F.coalesce(F.col("_key"), F.col("_pos").cast("string")).alias("key"),
        F.variant_get(F.col("_e"), "$", "string").alias("value"),
    )


def last_action(logins: DataFrame, since: dt.datetime) -> DataFrame:
    """Every row at each user's latest log time since ``since`` (ties all kept).

    The per-user maximum is a partial aggregate (one row per user) joined
    back on (user, time); the join input is tiny, so Spark broadcasts it and
    the log itself is never shuffled, however busy one account is.
    """
    recent = logins.filter(F.col("log_ts") >= ntz(since))
    latest = recent.groupBy("user_name").agg(F.max("log_ts").alias("log_ts"))
    return recent.join(latest, on=["user_name", "log_ts"], how="inner").select(
        "user_name", "log_ts", "action"
    )


def user_activity(logins: DataFrame, user: str, since: dt.datetime) -> DataFrame:
    """One user's rows strictly after ``since``, newest first."""
    rows = logins.filter((F.col("user_name") == user) & (F.col("log_ts") > ntz(since)))
    return rows.select("user_name", "log_ts", "action").orderBy(F.col("log_ts").desc())


def normalized_action(action: str | Column = "action") -> Column:
    """Action text upper-cased, trimmed, with spaces and underscores unified."""
    a = F.col(action) if isinstance(action, str) else action
    return F.regexp_replace(F.upper(F.trim(a)), r"[ _]+", "_")


def staff_activity_daily(logins: DataFrame) -> DataFrame:
    """Per day: distinct active users and lead starts."""
    return logins.groupBy(F.to_date("log_ts").alias("day")).agg(
        F.count_distinct("user_name").alias("users"),
        F.count_if(normalized_action() == "START_LEAD").alias("lead_starts"),
    )
