"""Jobs over the alert log and the staff login log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendpulse.functions.dates import as_datetime
from lendpulse.operators import activity as V
from lendpulse.sources.tables import read_table

_INT = "INTEGER"
_FIELDS_SQL = ",\n  ".join(
    (
        f"TRY_CAST(e ->> '$.{key}' AS {dtype.upper() if dtype != 'int' else _INT}) AS {name}"
        if dtype != "string"
        else f"e ->> '$.{key}' AS {name}"
    )
    for key, name, dtype in V.CONVERSION_ALERT_FIELDS
)

PARSE_ALERTS_SQL = f"""
WITH p AS (
  SELECT alert_id, alert_type, created_ts,
         CASE WHEN json_valid(alert_json) THEN CAST(alert_json AS JSON) END AS j
  FROM alerts
),
el AS (
  SELECT p.alert_id, p.alert_type, p.created_ts, t.value AS e
  FROM p, json_each(p.j) t
  WHERE json_type(p.j) = 'ARRAY' AND json_type(t.value) = 'OBJECT'
)
SELECT alert_id, alert_type, created_ts,
  {_FIELDS_SQL}
FROM el
"""


def parse_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every conversion-alert element in the alert log."""
    return V.parse_alerts(read_table(spark, data_dir, "alerts"))


ALERT_KEY_VALUES_SQL = """
WITH p AS (
  SELECT alert_id, CASE WHEN json_valid(alert_json) THEN CAST(alert_json AS JSON) END AS j
  FROM alerts WHERE alert_type = 'AcceRate'
)
SELECT p.alert_id, t.key,
  CASE WHEN t.type = 'VARCHAR' THEN t.value ->> '$' ELSE CAST(t.value AS VARCHAR) END AS value
FROM p, json_each(p.j) t
WHERE json_type(p.j) IN ('OBJECT', 'ARRAY') AND t.type NOT IN ('OBJECT', 'ARRAY', 'NULL')
"""


def alert_key_values(spark: SparkSession, data_dir: str, alert_type: str = "AcceRate") -> DataFrame:
    """Top-level scalar key-value pairs of one alert type's payloads."""
    return V.alert_key_values(read_table(spark, data_dir, "alerts"), alert_type)


LAST_ACTION_SQL = """
WITH r AS (SELECT * FROM logins WHERE log_ts >= TIMESTAMP '2025-01-01 00:00:00'),
m AS (SELECT user_name, max(log_ts) AS log_ts FROM r GROUP BY 1)
SELECT r.user_name, r.log_ts, r.action FROM r JOIN m USING (user_name, log_ts)
"""


def last_action(spark: SparkSession, data_dir: str, since: str = "2025-01-01 00:00:00") -> DataFrame:
    """Each user's latest logged action(s) since ``since``."""
    return V.last_action(read_table(spark, data_dir, "logins"), as_datetime(since))


USER_ACTIVITY_SQL = """
SELECT user_name, log_ts, action FROM logins
WHERE user_name = 'svc_leadrouter' AND log_ts > TIMESTAMP '2025-06-01 00:00:00'
ORDER BY log_ts DESC
"""


def user_activity(
    spark: SparkSession, data_dir: str, user: str = "svc_leadrouter", since: str = "2025-06-01 00:00:00"
) -> DataFrame:
    """One user's actions strictly after ``since``, newest first."""
    return V.user_activity(read_table(spark, data_dir, "logins"), user, as_datetime(since))


STAFF_ACTIVITY_DAILY_SQL = """
SELECT CAST(log_ts AS DATE) AS day, count(DISTINCT user_name) AS users,
  count(*) FILTER (WHERE regexp_replace(upper(trim(action)), '[ _]+', '_', 'g') = 'START_LEAD') AS lead_starts
FROM logins GROUP BY 1
"""


def staff_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: distinct active staff users and lead starts."""
    return V.staff_activity_daily(read_table(spark, data_dir, "logins"))
