"""The bulk extract keeps every row whatever the ranges, and stores one folder per date."""

from __future__ import annotations

import os

from lendpulse.plans import sales
from tests.conftest import data_folder
from tests.duck_compare import rows_of


def _rows(df):
    return sorted(rows_of(df.toPandas()), key=str)


def test_split_ranges_add_up_to_the_whole_table(spark):
    data_dir = data_folder("odd")
    whole = sales.applications_extract(spark, data_dir)
    early = sales.applications_extract(spark, data_dir, upper="2022-06-01 00:00:00")
    late = sales.applications_extract(spark, data_dir, lower="2022-06-01 00:00:00")
    assert whole.count() == spark.read.parquet(os.path.join(data_dir, "applications.parquet")).count()
    assert _rows(early.unionByName(late)) == _rows(whole)
    assert whole.filter("application_ts < TIMESTAMP_NTZ'2000-01-01 00:00:00'").count() > 0


def test_extract_is_stored_by_application_date(spark):
    data_dir = data_folder("sf0.001")
    extract = sales.applications_extract(spark, data_dir, lower="2025-09-01", upper="2025-10-01")
    folders = {path.split("/")[-2] for path in extract.inputFiles()}
    assert folders and all(name.startswith("application_date=2025-09-") for name in folders)
