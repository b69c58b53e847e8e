"""SQL fragments shared by the DuckDB statements that state what jobs return.

Each job module keeps the full statement of a job as a top-level constant
next to the job; these fragments only avoid repeating the date parsing and
daily-series preparation in every statement.
"""

from __future__ import annotations


def history_date(col: str = "as_of_date") -> str:
    """DuckDB expression parsing mixed-format history date text to a DATE."""
    t = f"trim({col})"
    return (
        "CASE "
        f"WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
        f"THEN try_strptime({t}, '%Y-%m-%d')::DATE "
        f"WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S')::DATE "
        f"WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{2}}') "
        f"THEN try_strptime('20' || split_part({t}, '/', 3) || '-' || split_part({t}, '/', 1) "
        f"|| '-' || split_part({t}, '/', 2), '%Y-%m-%d')::DATE "
        "END"
    )


# Canonical history rows: parsed dates, NaN as NULL, unparseable dates dropped.
HISTORY_CTE = f"""
hist AS (
  SELECT {history_date()} AS as_of_date, window_days, section, metric_key, metric_label,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
         value_type, source, refreshed_at
  FROM metric_history
),
history AS (SELECT * FROM hist WHERE as_of_date IS NOT NULL)
"""

# The same rows with their values as stored, NaN included.
STORED_HISTORY_CTE = HISTORY_CTE.replace("CASE WHEN isnan(value) THEN NULL ELSE value END AS value", "value")

# Deterministic "latest write" order: write time, then the remaining columns.
LATEST_WRITE_ORDER = (
    "refreshed_at DESC, metric_label DESC NULLS LAST, value DESC NULLS LAST, "
    "value_type DESC NULLS LAST, source DESC NULLS LAST"
)

# Daily series: window-1 rows, one per (section, metric_key, date).
SERIES_CTE = (
    HISTORY_CTE
    + f""",
series AS (
  SELECT * FROM history WHERE window_days = 1
  QUALIFY row_number() OVER (PARTITION BY section, metric_key, as_of_date
                             ORDER BY {LATEST_WRITE_ORDER}) = 1
)
"""
)

# Effective rules from the catalog (defaults filled).
RULES_CTE = """
rules AS (
  SELECT metric_key,
    CASE WHEN lower(trim(rule_mode)) = 'dynamic' THEN 'dynamic' ELSE 'static' END AS mode,
    CASE WHEN isfinite(static_lower) THEN static_lower END AS lower,
    CASE WHEN isfinite(static_upper) THEN static_upper END AS upper,
    CASE WHEN lower(trim(direction)) IN ('lower_only', 'upper_only') THEN lower(trim(direction))
         ELSE 'both' END AS direction,
    coalesce(rule_window, 30) AS "window",
    CASE WHEN k IS NULL OR NOT isfinite(k) OR k = 0 THEN 1.0 ELSE k END AS k,
    CASE WHEN z_limit IS NULL OR NOT isfinite(z_limit) OR z_limit = 0 THEN 2.0 ELSE z_limit END AS z_limit,
    CASE WHEN change_limit IS NULL OR NOT isfinite(change_limit) OR change_limit = 0 THEN 0.5
         ELSE change_limit END AS change_limit,
    CASE WHEN signals IS NULL THEN ['L', 'U', 'Z', 'P']
         ELSE list_filter(list_transform(signals, lambda s: upper(trim(s))), lambda s: s IN ('L', 'U', 'Z', 'P'))
    END AS signals,
    min_history, coalesce(min_seasonal, 5) AS min_seasonal,
    coalesce(yellow_at, 1) AS yellow_at,
    coalesce(red_at, CASE WHEN lower(trim(rule_mode)) = 'dynamic' THEN 2 ELSE 1 END) AS red_at,
    list_distinct(list_filter(list_transform(exclude_weekdays, lambda e:
      CASE WHEN regexp_full_match(lower(trim(e)), '[0-6]') THEN CAST(lower(trim(e)) AS INTEGER)
           WHEN lower(trim(e)) IN ('monday', 'mon') THEN 0
           WHEN lower(trim(e)) IN ('tuesday', 'tue') THEN 1
           WHEN lower(trim(e)) IN ('wednesday', 'wed') THEN 2
           WHEN lower(trim(e)) IN ('thursday', 'thu') THEN 3
           WHEN lower(trim(e)) IN ('friday', 'fri') THEN 4
           WHEN lower(trim(e)) IN ('saturday', 'sat') THEN 5
           WHEN lower(trim(e)) IN ('sunday', 'sun') THEN 6 END), lambda d: d IS NOT NULL)) AS weekdays
  FROM metric_catalog
)
"""
