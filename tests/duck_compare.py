"""Compare a Spark job with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float | np.floating):
        if math.isnan(value):
            return "NaN"
        if abs(value) < 1e-12:
            # Differences of equal sums come out as 0 or as a last-bit
            # remainder depending on summation order; both mean zero.
            return 0.0
        return float(f"{float(value):.9g}") + 0.0
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.9g}")
    if isinstance(value, bool | np.bool_):
        return bool(value)
    if isinstance(value, int | np.integer):
        return int(value)
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime().isoformat(sep=" ")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return f"{value.isoformat()} 00:00:00"
    if isinstance(value, list | tuple | np.ndarray):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if value is pd.NaT:
        return None
    return value


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(None if (not isinstance(v, list | tuple | np.ndarray) and pd.isna(v)) else _norm(v) for v in rec))
    return out


def arrow_rows(table: pa.Table) -> list[tuple]:
    """Rows of an Arrow table, in which NaN and NULL differ."""
    columns = [column.to_pylist() for column in table.columns]
    return [tuple(_norm(v) for v in row) for row in zip(*columns, strict=True)]


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str, max_show: int = 5) -> int:
    """Assert the job and the statement return the same bag of rows; returns the row count."""
    got_table, want_table = spark_df.toArrow(), con.sql(sql).to_arrow_table()
    assert got_table.column_names == want_table.column_names, (
        f"columns differ: {got_table.column_names} vs {want_table.column_names}"
    )
    got, want = arrow_rows(got_table), arrow_rows(want_table)
    if Counter(got) != Counter(want):
        got_set, want_set = set(got), set(want)
        only_got = [r for r in got if r not in want_set][:max_show]
        only_want = [r for r in want if r not in got_set][:max_show]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected\nonly in job: {only_got}\nonly in SQL: {only_want}"
        )
    return len(got)
