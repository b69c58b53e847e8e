"""Declared schemas of the input tables and of the tables the jobs write.

Zone-less wall-clock times are ``timestamp_ntz``; the history write time
``refreshed_at`` is a UTC instant (``timestamp``). Integer keys are 64-bit.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
_NTZ, _TS, _DATE, _B = T.TimestampNTZType(), T.TimestampType(), T.DateType(), T.BooleanType()
_MONEY = T.DecimalType(18, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


APPLICATIONS = _struct(
    ("application_id", _L), ("portfolio_id", _I), ("app_guid", _S), ("application_ts", _NTZ),
    ("status", _S), ("steps", _S), ("denial_code", _I), ("provider_id", _I), ("lead_source", _S),
    ("esign_status", _S), ("campaign", _S), ("offer_price", _MONEY), ("loaded_at", _NTZ),
)
PROVIDERS = _struct(("provider_id", _I), ("provider_name", _S))
LOANS = _struct(
    ("loan_id", _L), ("application_id", _L), ("portfolio_id", _I), ("loan_status", _S),
    ("originated_amount", _MONEY), ("origination_ts", _NTZ),
)
APPLICATION_DUMP = _struct(("app_guid", _S), ("frequency", _S))
SCORED_APPLICATIONS = _struct(
    ("application_id", _L), ("portfolio_id", _I), ("dm_band", _S), ("cm_band", _S),
    ("ibv_score", _D), ("nd_score", _D), ("ibv_band", _I), ("nd_band", _I), ("is_good", _I),
    ("payin", _D), ("fpd", _I),
)
INSTALLMENTS = _struct(
    ("installment_id", _L), ("loan_id", _L), ("installment_number", _I), ("payment_mode", _I),
    ("due_date", _DATE), ("status", _I),
)
PAYMENTS = _struct(
    ("payment_id", _L), ("loan_id", _L), ("installment_id", _L), ("installment_number", _I),
    ("status", _S), ("type", _S), ("mode", _S), ("attempt_no", _I), ("transaction_ts", _NTZ),
)
LOGINS = _struct(("user_name", _S), ("log_ts", _NTZ), ("action", _S))
ALERTS = _struct(("alert_id", _L), ("alert_type", _S), ("created_ts", _NTZ), ("alert_json", _S))
METRIC_HISTORY = _struct(
    ("as_of_date", _S), ("window_days", _I), ("section", _S), ("metric_key", _S),
    ("metric_label", _S), ("value", _D), ("value_type", _S), ("source", _S), ("refreshed_at", _TS),
)
METRIC_CATALOG = _struct(
    ("metric_key", _S), ("metric_label", _S), ("domain", _S), ("placement", _S), ("priority", _I),
    ("value_type", _S), ("window_days_default", _I), ("cust_type_mode", _S), ("drilldown_url", _S),
    ("placeholder", _B), ("placeholder_reason", _S), ("rule_mode", _S), ("static_lower", _D),
    ("static_upper", _D), ("direction", _S), ("rule_window", _I), ("k", _D), ("z_limit", _D),
    ("change_limit", _D), ("exclude_weekdays", T.ArrayType(_S)), ("signals", T.ArrayType(_S)),
    ("min_history", _I), ("min_seasonal", _I), ("yellow_at", _I), ("red_at", _I),
)
SEGMENT_RULES = _struct(
    ("segment", _S), ("rule_mode", _S), ("static_lower", _D), ("static_upper", _D), ("direction", _S),
    ("rule_window", _I), ("k", _D), ("z_limit", _D), ("change_limit", _D), ("signals", T.ArrayType(_S)),
    ("min_history", _I), ("min_seasonal", _I), ("yellow_at", _I), ("red_at", _I),
)
KPI_TARGET_WEEKS = [f"wk_2025_{week}" for week in range(27, 40)]
KPI_TARGETS = _struct(("metric", _S), *[(name, _S) for name in KPI_TARGET_WEEKS], ("totals", _S))

# Canonical history rows: the date is a real date and NaN values are NULL.
HISTORY = _struct(
    ("as_of_date", _DATE), ("window_days", _I), ("section", _S), ("metric_key", _S),
    ("metric_label", _S), ("value", _D), ("value_type", _S), ("source", _S), ("refreshed_at", _TS),
)
HISTORY_COLUMNS = [field.name for field in HISTORY.fields]
HISTORY_KEY = ["as_of_date", "window_days", "section", "metric_key"]

INPUTS: dict[str, T.StructType] = {
    "applications": APPLICATIONS,
    "providers": PROVIDERS,
    "loans": LOANS,
    "application_dump": APPLICATION_DUMP,
    "scored_applications": SCORED_APPLICATIONS,
    "installments": INSTALLMENTS,
    "payments": PAYMENTS,
    "logins": LOGINS,
    "alerts": ALERTS,
    "metric_history": METRIC_HISTORY,
    "metric_catalog": METRIC_CATALOG,
    "kpi_targets": KPI_TARGETS,
    "segment_rules": SEGMENT_RULES,
}
