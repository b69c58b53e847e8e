"""Approximate queries stay within their error bounds of the exact answers."""

from __future__ import annotations

import os

import duckdb

from lendpulse.plans import profiling, sales
from tests.conftest import data_root


def _dir() -> str:
    return os.path.join(data_root(), "sf0.01")


def test_approx_daily_accepts_within_five_percent(spark):
    got = {r["day"]: r["accept_count"] for r in sales.approx_daily_accept_count(spark, _dir()).collect()}
    path = os.path.join(_dir(), "applications.parquet")
    exact = dict(
        duckdb.sql(
            f"SELECT CAST(application_ts AS DATE), count(DISTINCT app_guid) FROM '{path}' "
            "WHERE upper(rtrim(status)) IN ('A', 'P') GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_cutoffs_are_kept_values_of_nearby_rank(spark):
    path = os.path.join(_dir(), "scored_applications.parquet")
    kept = {
        "ibv_score": "ibv_score IS NOT NULL AND ibv_score <> 999",
        "nd_score": "nd_score IS NOT NULL",
    }
    for row in profiling.approx_score_cutoffs(spark, _dir()).collect():
        values = sorted(v for (v,) in duckdb.sql(f"SELECT {row['score']} FROM '{path}' WHERE {kept[row['score']]}").fetchall())
        n = len(values)
        assert row["n"] == n
        for q, got in ((0.90, row["p90"]), (0.95, row["p95"])):
            assert got in set(values)
            ranks = [i for i, v in enumerate(values) if v == got]
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
