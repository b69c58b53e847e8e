"""Streaming jobs: same result as the batch job, restart from the checkpoint, safe replays.

All rows are made up for the test: a few applications and metric rows with
late, repeated and lower-case entries.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from lendpulse.operators import history as H
from lendpulse.operators import rules as R
from lendpulse.operators.signals import SERVING_COLUMNS, serving_snapshot
from lendpulse.schemas import APPLICATIONS, HISTORY_COLUMNS, METRIC_CATALOG, METRIC_HISTORY
from lendpulse.streaming.accepts import start_accept_count_stream
from lendpulse.streaming.history import fold_batch, read_history, rebuild_serving, start_history_stream
from tests.duck_compare import rows_of

T = dt.datetime


def _app(app_id, guid, ts, status, loaded):
    return (app_id, 1, guid, ts, status, "S", 0, 5, "src", "V", None, None, loaded)


def _counts(spark, path):
    return {r["day"]: r["accept_count"] for r in spark.read.parquet(path).collect()}


def test_accept_stream_counts_late_rows_once_and_resumes(spark):
    base = tempfile.mkdtemp(prefix="run-accept-stream-")
    source, sink, ckpt = f"{base}/in", f"{base}/out", f"{base}/ckpt"
    first = [
        _app(1, "g1", T(2025, 9, 1, 10), "A", T(2025, 9, 1, 11)),
        _app(2, "g2", T(2025, 9, 1, 12), "p ", T(2025, 9, 1, 13)),
        _app(3, "g1", T(2025, 9, 1, 15), "A", T(2025, 9, 1, 16)),
        _app(4, "g3", T(2025, 9, 2, 9), "D", T(2025, 9, 2, 10)),
        _app(5, None, T(2025, 9, 2, 9), "A", T(2025, 9, 2, 10)),
    ]
    spark.createDataFrame(first, APPLICATIONS).write.parquet(source)
    start_accept_count_stream(spark, source, sink, ckpt).awaitTermination()
    assert _counts(spark, sink) == {dt.date(2025, 9, 1): 2}

    late = [
        _app(6, "g1", T(2025, 9, 1, 20), "A", T(2025, 9, 5, 8)),
        _app(7, "g4", T(2025, 9, 1, 21), "A", T(2025, 9, 5, 8)),
        _app(8, "g3", T(2025, 9, 2, 9), "a", T(2025, 9, 5, 9)),
    ]
    spark.createDataFrame(late, APPLICATIONS).write.mode("append").parquet(source)
    start_accept_count_stream(spark, source, sink, ckpt).awaitTermination()
    assert _counts(spark, sink) == {dt.date(2025, 9, 1): 3, dt.date(2025, 9, 2): 1}


def _metric(date_text, key, value, written):
    return (date_text, 1, "Sales", key, key, value, "count", "test", written)


def _catalog(spark):
    row = {f.name: None for f in METRIC_CATALOG.fields}
    row.update(
        metric_key="A", metric_label="A", domain="Sales", placement="hero", priority=1,
        value_type="count", window_days_default=7, cust_type_mode="total", placeholder=False,
    )
    return R.effective_rules(spark.createDataFrame([tuple(row[f.name] for f in METRIC_CATALOG.fields)], METRIC_CATALOG))


def test_history_stream_equals_batch_upsert_and_replays_safely(spark):
    base = tempfile.mkdtemp(prefix="run-history-stream-")
    source, history, serving = f"{base}/in", f"{base}/history", f"{base}/serving"
    waves = [
        [
            _metric("2025-09-01", "A", 1.0, T(2025, 9, 2, 1)),
            _metric("9/2/25", "A", 2.0, T(2025, 9, 3, 1)),
            _metric("junk", "A", 9.0, T(2025, 9, 3, 1)),
            _metric("2025-08-31 00:00:00", "B", 5.0, T(2025, 9, 1, 1)),
            _metric("2025-08-30", "C", 7.0, T(2025, 9, 1, 1)),
        ],
        [
            _metric("2025-09-01", "A", 1.5, T(2025, 9, 4, 1)),
            _metric("2025-09-02", "A", 0.5, T(2025, 9, 1, 1)),
            _metric("2025-09-03", "A", float("nan"), T(2025, 9, 4, 1)),
        ],
    ]
    rules = _catalog(spark)
    everything = []
    for wave in waves:
        everything += wave
        spark.createDataFrame(wave, METRIC_HISTORY).write.mode("append").parquet(source)
        start_history_stream(spark, source, history, serving, f"{base}/ckpt", rules).awaitTermination()

    def rows(df):
        return sorted(tuple("NaN" if v != v else v for v in r) for r in df.select(*HISTORY_COLUMNS).collect())

    stored = rows(read_history(spark, history))
    canonical = H.canonical_history(spark.createDataFrame(everything, METRIC_HISTORY), keep_nan=True)
    assert stored == rows(H.upsert_history(canonical, canonical))
    assert {(r[0], r[3], r[5]) for r in stored} >= {(dt.date(2025, 9, 1), "A", 1.5), (dt.date(2025, 9, 2), "A", 2.0)}
    served = spark.read.parquet(serving)
    columns = [c for c in SERVING_COLUMNS if c != "refreshed_at"]
    full = serving_snapshot(H.daily_series(read_history(spark, history)), rules)
    assert rows_of(served.select(*columns).orderBy(*columns).toPandas()) == rows_of(
        full.select(*columns).orderBy(*columns).toPandas()
    )
    assert served.count() > 0

    start_history_stream(spark, source, history, serving, f"{base}/ckpt-replay", rules).awaitTermination()
    assert rows(read_history(spark, history)) == stored


def test_serving_rows_read_the_stored_history_once(spark, tmp_path, monkeypatch):
    """Rows made up for the test."""
    path, read = f"{tmp_path}/history", []
    fold_batch(spark, spark.createDataFrame([_metric("2025-09-01", "A", 1.0, dt.datetime(2025, 9, 2))], METRIC_HISTORY), path)

    def stored(rows, target):
        leaves = rows._jdf.queryExecution().withCachedData().collectLeaves()
        read.extend(leaves.apply(i).toString() for i in range(leaves.size()))

    monkeypatch.setattr("lendpulse.streaming.history.replace_stored", stored)
    rebuild_serving(spark, path, _catalog(spark), f"{tmp_path}/serving")
    assert any("InMemoryRelation" in leaf for leaf in read)
    assert not [leaf for leaf in read if "refreshed_at" in leaf and "InMemoryRelation" not in leaf]
