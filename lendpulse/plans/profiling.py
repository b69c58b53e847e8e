"""Profiling jobs over scored applications and the weekly targets sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendpulse.operators import profiles as P
from lendpulse.operators import targets as T
from lendpulse.plans.history import history_rows
from lendpulse.plans._sql import HISTORY_CTE
from lendpulse.schemas import KPI_TARGET_WEEKS, SCORED_APPLICATIONS
from lendpulse.sources.tables import read_table


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_applications")


NULL_PROFILE_SQL = (
    "WITH s AS (SELECT * FROM scored_applications),\n"
    "tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE "
    + " OR ".join(f"{f.name} IS NULL" for f in SCORED_APPLICATIONS.fields)
    + ") AS anyn FROM s)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{f.name}' AS column_name, (SELECT n FROM tot) AS rows, "
        f"count(*) FILTER (WHERE {f.name} IS NULL) AS nulls, (SELECT anyn FROM tot) AS rows_with_any_null FROM s"
        for f in SCORED_APPLICATIONS.fields
    )
)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts per column of the scored applications, in one pass."""
    return P.null_profile(_scored(spark, data_dir))


INCOMPLETE_ROWS_SQL = (
    "SELECT * FROM (SELECT *, concat_ws('|', "
    + ", ".join(f"CASE WHEN {f.name} IS NULL THEN '{f.name}' END" for f in SCORED_APPLICATIONS.fields)
    + ") AS missing FROM scored_applications) WHERE missing <> ''"
)


def incomplete_rows(spark: SparkSession, data_dir: str, sample: int | None = None) -> DataFrame:
    """Scored applications with missing fields, and which ones; all of them, or a repeatable sample."""
    return P.incomplete_rows(_scored(spark, data_dir), sample)


SCORE_CUTOFFS_SQL = """
SELECT 'ibv_score' AS score, count(*) AS n, quantile_cont(ibv_score, 0.90) AS p90, quantile_cont(ibv_score, 0.95) AS p95
FROM scored_applications WHERE ibv_score IS NOT NULL AND ibv_score <> 999
UNION ALL
SELECT 'nd_score', count(*), quantile_cont(nd_score, 0.90), quantile_cont(nd_score, 0.95)
FROM scored_applications WHERE nd_score IS NOT NULL
"""


def score_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 90th and 95th percentile cutoffs of both scores."""
    return P.score_cutoffs(_scored(spark, data_dir))


def approx_score_cutoffs(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 90th and 95th percentiles of both scores (bounded memory)."""
    return P.approx_score_cutoffs(_scored(spark, data_dir), accuracy)


BAND_COUNTS_SQL = """
SELECT ibv_band, count(*) AS rows, count(*) FILTER (WHERE ibv_score = 999) AS sentinel
FROM scored_applications GROUP BY 1
"""


def band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per IBV band, NULL band included, with the unscorable count."""
    return P.band_counts(_scored(spark, data_dir))


BAND_REPORT_SQL = """
SELECT ibv_band, count(*) AS rows, avg(is_good) AS good_rate, avg(payin) AS mean_payin
FROM scored_applications WHERE ibv_band IS NOT NULL GROUP BY 1
"""


def band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes per existing IBV band: rows, good rate, mean pay-in."""
    return P.band_report(_scored(spark, data_dir)).select("ibv_band", "rows", "good_rate", "mean_payin")


PERCENTILE_BANDS_SQL = """
WITH s AS (SELECT * FROM scored_applications WHERE nd_score IS NOT NULL),
c AS (SELECT quantile_cont(nd_score, 0.225) AS c1, quantile_cont(nd_score, 0.45) AS c2,
             quantile_cont(nd_score, 0.675) AS c3, quantile_cont(nd_score, 0.90) AS c4 FROM s),
b AS (
  SELECT s.*, CASE WHEN nd_score >= c4 THEN 5 WHEN nd_score >= c3 THEN 4 WHEN nd_score >= c2 THEN 3
                   WHEN nd_score >= c1 THEN 2 ELSE 1 END AS band
  FROM s, c
)
SELECT band, count(*) AS rows, avg(is_good) AS good_rate, avg(payin) AS mean_payin FROM b GROUP BY 1
"""


def percentile_bands(
    spark: SparkSession, data_dir: str, bands: int = 5, top_tail: float = 0.10, higher_is_better: bool = True
) -> DataFrame:
    """Bands of the ND score from percentile cutoffs, with outcomes per band."""
    out = P.percentile_bands(_scored(spark, data_dir), "nd_score", bands, top_tail, higher_is_better)
    return out.select("band", "rows", "good_rate", "mean_payin")


VALID_SCORES_SQL = """
SELECT application_id, portfolio_id, ibv_score, nd_score FROM scored_applications
WHERE ibv_score IS DISTINCT FROM 999
"""


def valid_scores(spark: SparkSession, data_dir: str, score: str = "ibv") -> DataFrame:
    """Rows usable for one score: ``ibv`` drops the sentinel, ``nd`` drops NULLs."""
    df = _scored(spark, data_dir)
    rows = P.valid_ibv(df) if score == "ibv" else P.valid_nd(df)
    return rows.select("application_id", "portfolio_id", "ibv_score", "nd_score")


def _clean_sql(col: str) -> str:
    t = f"replace(trim({col}), ',', '')"
    body = f"CASE WHEN {t} LIKE '%\\%' ESCAPE '\\' THEN left({t}, length({t}) - 1) ELSE {t} END"
    num = (
        f"CASE WHEN regexp_full_match({body}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
        f"THEN CAST({body} AS DOUBLE) END"
    )
    return f"CASE WHEN {t} LIKE '%\\%' ESCAPE '\\' THEN {num} / 100.0 ELSE {num} END"


_SHEET_COLUMNS = [*KPI_TARGET_WEEKS, "totals"]

CLEAN_NUMBERS_SQL = (
    "WITH long AS (\n"
    + "\nUNION ALL\n".join(f"SELECT metric, '{c}' AS column_name, {c} AS raw FROM kpi_targets" for c in _SHEET_COLUMNS)
    + f"\n)\nSELECT metric, column_name, raw, {_clean_sql('raw')} AS number FROM long"
)


def clean_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of the targets sheet in long form with its cleaned number."""
    return T.clean_numbers(read_table(spark, data_dir, "kpi_targets"))


_WEEK_VALUES = ", ".join(_clean_sql(c) for c in KPI_TARGET_WEEKS)

BENCHMARKS_SQL = f"""
WITH w AS (SELECT metric, {_clean_sql('totals')} AS totals, [{_WEEK_VALUES}] AS v FROM kpi_targets)
SELECT metric, totals, list_avg(list_filter(v, lambda x: x IS NOT NULL)) AS week_mean,
  CAST(len(list_filter(v, lambda x: x IS NOT NULL)) AS INTEGER) AS weeks_used
FROM w
"""


def benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals cell and week mean per row of the targets sheet."""
    return T.benchmarks(read_table(spark, data_dir, "kpi_targets"))


BENCHMARK_ALERT_SQL = (
    "WITH "
    + HISTORY_CTE.strip()
    + f""",
b AS (SELECT metric, [{_WEEK_VALUES}] AS v FROM kpi_targets),
latest AS (
  SELECT metric_label, value FROM history WHERE window_days = 1
  QUALIFY row_number() OVER (PARTITION BY metric_label ORDER BY as_of_date DESC, refreshed_at DESC,
                             value DESC NULLS LAST) = 1
)
SELECT b.metric, list_avg(list_filter(b.v, lambda x: x IS NOT NULL)) AS benchmark, l.value AS current,
  CASE WHEN list_avg(list_filter(b.v, lambda x: x IS NOT NULL)) IS NULL OR l.value IS NULL THEN 'Yellow'
       WHEN list_avg(list_filter(b.v, lambda x: x IS NOT NULL)) >= l.value THEN 'Green' ELSE 'Red' END AS status
FROM b LEFT JOIN latest l ON l.metric_label = b.metric
"""
)


def benchmark_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each benchmarked metric's latest daily value against its weekly benchmark."""
    return T.benchmark_alert(read_table(spark, data_dir, "kpi_targets"), history_rows(spark, data_dir))



