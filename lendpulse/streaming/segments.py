"""Accepted and originated counts per day and customer segment, kept up to date as applications load.

The counts are one streaming aggregate. Its state has one row per day and
segment, however many applications arrive, and Spark restores it from the
checkpoint, so a batch that runs twice counts once. After every batch the
whole small table is stored. The conversion alert jobs can grade segments from
it instead of counting all applications (``counts_path``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendpulse.functions import codes
from lendpulse.operators.conversion import accepted_with_loans
from lendpulse.sources.replace import replace_stored
from lendpulse.streaming.accepts import application_stream


def segment_counts(applications: DataFrame, loans: DataFrame) -> DataFrame:
    """Per (day, segment) with an accepted application: counts, and when the last counted row was loaded.

    Works on a table and on a stream of applications. Repeated application
    rows count each. An accepted application with both return steps belongs to
    RTG, but its loans to no segment.
    """
    rows = accepted_with_loans(applications, loans, F.lit(True), "loaded_at").withColumn("segment", codes.accepted_segment("steps"))
    borrowed = F.when(codes.originated_segment("steps") == F.col("segment"), F.col("_loans"))
    return (
        rows.filter(F.col("segment").isNotNull())
        .groupBy(F.to_date("application_ts").alias("day"), "segment")
        .agg(F.coalesce(F.sum(borrowed), F.lit(0)).alias("originated"), F.count(F.lit(1)).alias("accepted"), F.max("loaded_at").alias("last_loaded_at"))
    )


def start_segment_counts_stream(
    spark: SparkSession,
    source_dir: str,
    loans: DataFrame,
    sink_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the query; each batch replaces the counts at ``sink_path``."""
    counts = segment_counts(application_stream(spark, source_dir, files_per_batch), loans)
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _: replace_stored(batch, sink_path))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
