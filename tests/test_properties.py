"""Property tests of the history upsert and retention split on random small histories.

The histories are made up by hypothesis: a few keys, repeated keys, tied
write times and NULL values.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lendpulse.operators import history as H
from lendpulse.schemas import HISTORY

BASE_DAY = dt.date(2025, 1, 1)
BASE_TS = dt.datetime(2025, 1, 1)

row = st.tuples(
    st.integers(0, 6),
    st.sampled_from(["A", "B", "B "]),
    st.one_of(st.none(), st.floats(-5, 5, allow_nan=False)),
    st.integers(0, 3),
)


def _frame(spark, rows):
    data = [
        (BASE_DAY + dt.timedelta(days=d), 1, "S", key, "label", value, "count", "src", BASE_TS + dt.timedelta(hours=h))
        for d, key, value, h in rows
    ]
    return spark.createDataFrame(data, HISTORY)


def _latest_write_times(rows):
    best = {}
    for d, key, value, h in rows:
        best[(d, key)] = max(best.get((d, key), -1), h)
    return best


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(old=st.lists(row, max_size=8), new=st.lists(row, max_size=8))
def test_upsert_keeps_one_latest_row_per_key_and_is_idempotent(spark, old, new):
    once = H.upsert_history(_frame(spark, old), _frame(spark, new))
    got = once.collect()
    keys = [(r["as_of_date"], r["metric_key"]) for r in got]
    assert len(keys) == len(set(keys))
    latest = _latest_write_times(old + new)
    assert {((r["as_of_date"] - BASE_DAY).days, r["metric_key"]) for r in got} == set(latest)
    for r in got:
        hours = int((r["refreshed_at"] - BASE_TS).total_seconds() // 3600)
        assert hours == latest[((r["as_of_date"] - BASE_DAY).days, r["metric_key"])]
    twice = H.upsert_history(once, _frame(spark, new)).collect()
    assert sorted(map(tuple, twice)) == sorted(map(tuple, got))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=12), days=st.integers(-1, 8))
def test_retention_split_partitions_every_row(spark, rows, days):
    flagged = H.split_retention(_frame(spark, rows), days).collect()
    assert len(flagged) == len(rows)
    newest = max(d for d, _, _, _ in rows)
    for r in flagged:
        offset = (r["as_of_date"] - BASE_DAY).days
        assert r["kept"] == (days <= 0 or offset >= newest - (days - 1))
