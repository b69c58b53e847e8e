"""The alert log keeps every old row and gains one conversion alert with a fresh id."""

from __future__ import annotations

import json

from lendpulse.plans import segments
from lendpulse.sources.tables import read_table
from tests.conftest import data_folder

FIELDS = {
    "OriginatedCountNEW", "AcceptedCountNEW", "OriginatedCountRTG", "AcceptedCountRTG",
    "OriginatedCountRTO", "AcceptedCountRTO", "NEWConversionRate", "RTGConversionRate",
    "RTOConversionRate", "NEWStatus", "RTGStatus", "RTOStatus", "TimeOfAlert",
}


def test_append_adds_one_conversion_alert(spark):
    data_dir = data_folder("odd")
    old = {tuple(r) for r in read_table(spark, data_dir, "alerts").collect()}
    log = segments.append_alerts(spark, data_dir).collect()
    new = [r for r in log if tuple(r) not in old]
    assert len(log) == len(old) + 1 and len(new) == 1
    alert = new[0]
    assert alert["alert_type"] == "ConvRate"
    assert alert["alert_id"] > max(r[0] for r in old)
    payload = json.loads(alert["alert_json"])
    assert isinstance(payload, list) and len(payload) == 1 and set(payload[0]) == FIELDS
    counts = segments.conversion_alert_job(spark, data_dir).first()
    assert payload[0]["AcceptedCountNEW"] == counts["accepted_new"]
    assert payload[0]["OriginatedCountRTG"] == counts["originated_rtg"]


def test_cleared_log_holds_only_the_new_alert(spark):
    data_dir = data_folder("odd")
    log = segments.append_alerts(spark, data_dir, clear=True).collect()
    assert [(r["alert_id"], r["alert_type"]) for r in log] == [(1, "ConvRate")]
