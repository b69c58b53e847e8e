"""Streaming fold of metric rows into the stored history.

Arriving rows (in the stored-history text layout) are canonicalised, then
folded into the history table with the same last-write-wins rule as the
batch upsert. The history table is partitioned by ``yyyy_MM`` month of
``as_of_date``; a micro-batch only rewrites the months it touches:

1. read the touched months of the current history,
2. merge them with the batch and keep the latest write per key,
3. replace those month partitions by way of a complete copy, from which a
   restarted query finishes a replacement that was interrupted.

Because the merge is deterministic and a replayed batch carries the same
rows, replaying a batch after a failure yields the same history. After each
batch the serving rows of the series the batch touched are recomputed from
the stored history; the other series keep their stored serving rows.
Progress is kept in the checkpoint folder, so a restarted query resumes with
the next unprocessed file.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lendpulse.functions.dates import year_month
from lendpulse.operators import history as H
from lendpulse.operators.series import SERIES_KEY
from lendpulse.operators.signals import SERVING_COLUMNS, serving_snapshot
from lendpulse.schemas import HISTORY, HISTORY_COLUMNS, METRIC_HISTORY
from lendpulse.sources.files import path_exists
from lendpulse.sources.replace import finish_replacement, replace_stored

MONTH = "archive_month"
MONTHLY_HISTORY = T.StructType([*HISTORY.fields, T.StructField(MONTH, T.StringType())])


def metric_row_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Metric rows arriving as Parquet files in ``source_dir``, oldest file first.

    ``files_per_batch`` caps the files of one micro-batch; without it a
    batch takes every file that has arrived.
    """
    reader = spark.readStream.schema(METRIC_HISTORY)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The stored history with its month, or an empty one before the first batch.

    A history that is there but lacks a column is an error: folding into an
    empty table instead would overwrite it.
    """
    if not path_exists(spark, history_path):
        return spark.createDataFrame([], HISTORY).withColumn(MONTH, F.lit(None).cast("string"))
    return spark.read.parquet(history_path).select(*HISTORY_COLUMNS, F.col(MONTH).cast("string"))


def fold_batch(spark: SparkSession, batch: DataFrame, history_path: str) -> None:
    """Fold one micro-batch of stored-layout rows into the month-partitioned history."""
    finish_replacement(spark, history_path, MONTHLY_HISTORY, MONTH)
    rows = H.canonical_history(batch, keep_nan=True).withColumn(MONTH, year_month("as_of_date")).cache()
    try:
        months = [row[MONTH] for row in rows.select(MONTH).distinct().collect()]
        affected = read_history(spark, history_path).filter(F.col(MONTH).isin(months))
        merged = H.upsert_history(affected.drop(MONTH), rows.drop(MONTH)).withColumn(MONTH, year_month("as_of_date"))
        replace_stored(merged.select(*MONTHLY_HISTORY.names), history_path, MONTH)
    finally:
        rows.unpersist()


def touched_series(batch: DataFrame) -> DataFrame:
    """Daily series (section, metric_key) that a micro-batch writes to."""
    rows = H.canonical_history(batch).filter(F.col("window_days") == 1)
    return rows.select(*SERIES_KEY).distinct()


def rebuild_serving(
    spark: SparkSession,
    history_path: str,
    rules: DataFrame,
    serving_path: str,
    touched: DataFrame | None = None,
) -> None:
    """Serving rows from the stored history.

    A series' serving rows depend only on that series, so with ``touched``
    only those series are recomputed and the stored rows of every other
    series are kept as they are (with their own refresh time).
    """
    series = H.daily_series(read_history(spark, history_path))
    if touched is not None:
        series = series.join(touched, on=SERIES_KEY, how="left_semi")
    # The snapshot reads the series several times, each time by series and mostly by date: they are brought together
    # and sorted once, and kept on disk because they grow with the history.
    series = series.select(*SERIES_KEY, "as_of_date", "metric_label", "value", "value_type").repartition(*SERIES_KEY)
    series = series.sortWithinPartitions(*SERIES_KEY, "as_of_date").persist(StorageLevel.DISK_ONLY)
    try:
        rows = serving_snapshot(series, rules).select(*SERVING_COLUMNS)
        finish_replacement(spark, serving_path, rows.schema)
        if touched is not None and path_exists(spark, serving_path):
            kept = spark.read.parquet(serving_path).join(touched, on=SERIES_KEY, how="left_anti")
            rows = rows.unionByName(kept.select(*SERVING_COLUMNS))
        replace_stored(rows, serving_path)
    finally:
        series.unpersist()


def start_history_stream(
    spark: SparkSession,
    source_dir: str,
    history_path: str,
    serving_path: str,
    checkpoint: str,
    rules: DataFrame,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the fold; every batch updates the history, then the serving rows."""
    rules = rules.cache()

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        touched = touched_series(batch).cache()
        try:
            fold_batch(spark, batch, history_path)
            rebuild_serving(spark, history_path, rules, serving_path, touched)
        finally:
            touched.unpersist()

    writer = (
        metric_row_stream(spark, source_dir, files_per_batch)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
