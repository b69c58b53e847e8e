"""Interrupted replacements of stored tables lose no row. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from lendpulse.plans import history
from lendpulse.schemas import HISTORY, METRIC_HISTORY
from lendpulse.sources import replace
from lendpulse.streaming.accepts import count_batch
from lendpulse.streaming.history import fold_batch, read_history, rebuild_serving
from tests.test_streaming import _app, _catalog, _metric

T = dt.datetime


class Interrupted(Exception):
    """Stands for a job that is killed."""


@pytest.fixture
def killed(monkeypatch):
    """Kill the next overwrite of a stored table after the old files it replaces are gone and before new ones are written."""

    def arm(table):
        def stop(spark, copy, path, schema, partition):
            names = {part.parent.name for part in Path(copy).rglob("*.parquet")}
            for part in Path(path).rglob("*.parquet"):
                if partition is None or part.parent.name in names:
                    part.unlink()
            raise Interrupted

        with monkeypatch.context() as patch:
            patch.setattr(replace, "_overwrite", stop)
            with pytest.raises(Interrupted):
                table()

    return arm


def values(rows):
    return sorted((str(r["as_of_date"]), r["value"]) for r in rows.collect())


def test_history_and_serving_rows_survive_a_killed_batch(spark, tmp_path, killed):
    path, serving, rules = f"{tmp_path}/history", f"{tmp_path}/serving", _catalog(spark)
    first = spark.createDataFrame([_metric("2025-09-01", "A", 1.0, T(2025, 9, 2)), _metric("2025-08-01", "A", 3.0, T(2025, 9, 2))], METRIC_HISTORY)
    second = spark.createDataFrame([_metric("2025-09-02", "A", 2.0, T(2025, 9, 3))], METRIC_HISTORY)
    fold_batch(spark, first, path)
    killed(lambda: fold_batch(spark, second, path))
    fold_batch(spark, second, path)
    assert values(read_history(spark, path)) == [("2025-08-01", 3.0), ("2025-09-01", 1.0), ("2025-09-02", 2.0)]
    fold_batch(spark, first.filter("value = 1").replace(1.0, 5.0, "value").withColumn("refreshed_at", first.refreshed_at + dt.timedelta(days=9)), path)
    assert ("2025-09-01", 5.0) in values(read_history(spark, path))

    series = read_history(spark, path).select("section", "metric_key").distinct()
    rebuild_serving(spark, path, rules, serving)
    wanted = spark.read.parquet(serving).count()
    killed(lambda: rebuild_serving(spark, path, rules, serving, series.limit(0)))
    rebuild_serving(spark, path, rules, serving, series.limit(0))
    assert spark.read.parquet(serving).count() == wanted > 0


def test_archive_survives_a_killed_run(spark, tmp_path, killed):
    rows = [(dt.date(2020, 1, day), 1, "s", "a", "A", float(day), "count", "x", T(2020, 2, 1)) for day in (1, 2, 3)]
    old, new = spark.createDataFrame(rows[:2], HISTORY), spark.createDataFrame(rows[2:], HISTORY)
    archive = f"{tmp_path}/archive"
    history.merge_into_archive(old, archive)
    killed(lambda: history.merge_into_archive(new, archive))
    history.merge_into_archive(new.limit(0), archive)
    assert [value for _, value in values(history.read_archive(spark, archive))] == [1.0, 2.0, 3.0]


def test_accept_counts_survive_a_killed_batch(spark, tmp_path, killed):
    from lendpulse.schemas import APPLICATIONS

    sink, pairs = f"{tmp_path}/counts", f"{tmp_path}/pairs"
    batches = [spark.createDataFrame([_app(n, f"g{n}", T(2025, 9, 1, 10), "A", T(2025, 9, n))], APPLICATIONS) for n in (1, 2)]
    count_batch(batches[0], pairs, sink)
    killed(lambda: count_batch(batches[1], pairs, sink))
    for _ in range(2):
        count_batch(batches[1], pairs, sink)
        assert [r["accept_count"] for r in spark.read.parquet(sink).collect()] == [2]
