"""The alert log: conversion alerts as typed JSON rows, appended with fresh ids.

An alert row is (alert_id, alert_type, created_ts, alert_json). A conversion
alert's payload is a one-element JSON array whose object holds the
originated and accepted counts per segment, the rates in percent, a 0/1
status per segment and the alert time as ``HH:mm:ss (dd/MM/yy)`` text, the
same fields ``activity.parse_alerts`` reads back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendpulse.functions.dates import ntz
from lendpulse.operators.activity import CONVERSION_ALERT_FIELDS
from lendpulse.schemas import ALERTS

CONVERSION_ALERT_TYPE = "ConvRate"
ALERT_TIME_FORMAT = "%H:%M:%S (%d/%m/%y)"
ALERTS_SCHEMA = ALERTS
ALERT_COLUMNS = [f.name for f in ALERTS.fields]


def alert_time_text(created: dt.datetime) -> str:
    return created.strftime(ALERT_TIME_FORMAT)


def conversion_alert(counts: DataFrame, created: dt.datetime) -> DataFrame:
    """One alert row per input row of segment counts, rates and 0/1 statuses.

    ``counts`` carries the output columns named in ``CONVERSION_ALERT_FIELDS``
    except the alert time, which is taken from ``created``.
    """
    members = []
    for key, name, dtype in CONVERSION_ALERT_FIELDS:
        if name == "time_of_alert":
            members.append(F.lit(alert_time_text(created)).alias(key))
        else:
            members.append(F.col(name).cast(dtype).alias(key))
    # Every field is written, NULL ones as JSON null, so readers always
    # find all thirteen keys.
    payload = F.to_json(F.array(F.struct(*members)), {"ignoreNullFields": "false"})
    return counts.select(
        F.lit(CONVERSION_ALERT_TYPE).alias("alert_type"),
        ntz(created.replace(microsecond=0)).alias("created_ts"),
        payload.alias("alert_json"),
    )


def with_new_ids(log: DataFrame, alerts: DataFrame) -> DataFrame:
    """Give new alerts ids above every id already in the log, in creation order.

    New alerts are a handful of rows per run, so numbering them in one
    window is cheap; the log itself is only scanned for its largest id.
    """
    top = log.agg(F.coalesce(F.max("alert_id"), F.lit(0)).cast("long").alias("_top")).first()["_top"]
    order = Window.orderBy("created_ts", "alert_type", "alert_json")
    return alerts.select(
        (F.lit(top) + F.row_number().over(order)).cast("long").alias("alert_id"),
        "alert_type", "created_ts", "alert_json",
    )
