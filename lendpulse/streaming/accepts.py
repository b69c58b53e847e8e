"""Streaming daily accept count.

Accepted applications (status A or P) are reduced to distinct
(day, applicant) pairs and merged into a stored table of pairs, one partition
per month. A batch reads and replaces only the months it touches, then counts
their days again. A late row for an old day updates that day; a repeated row
or a second application of the same applicant on the same day changes
nothing, and so does a batch that runs twice. Spark keeps no state between
batches but the list of files it has read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendpulse.functions import codes
from lendpulse.functions.dates import year_month
from lendpulse.schemas import APPLICATIONS
from lendpulse.sources.files import path_exists
from lendpulse.sources.replace import finish_replacement, replace_stored

MONTH = "month"


def application_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Applications arriving as Parquet files in ``source_dir``, oldest file first.

    ``files_per_batch`` caps the files of one micro-batch; without it a
    batch takes every file that has arrived.
    """
    reader = spark.readStream.schema(APPLICATIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def accepted_applicants(applications: DataFrame) -> DataFrame:
    """Distinct (month, day, app_guid) of accepted applications with a known applicant."""
    rows = applications.filter(codes.is_accepted_status("status") & F.col("app_guid").isNotNull())
    return rows.select(F.to_date("application_ts").alias("day"), "app_guid", year_month("application_ts").alias(MONTH)).distinct()


def count_batch(batch: DataFrame, pairs_path: str, sink_path: str) -> None:
    """Merge a batch into the stored pairs and count the days of all months it touches."""
    spark = batch.sparkSession
    found = accepted_applicants(batch).cache()
    try:
        counts = found.groupBy("day", MONTH).agg(F.count(F.lit(1)).alias("accept_count")).select("day", "accept_count", MONTH)
        finish_replacement(spark, pairs_path, found.schema, MONTH)
        finish_replacement(spark, sink_path, counts.schema, MONTH)
        months = [row[0] for row in found.select(MONTH).distinct().collect()]
        touched = F.col(MONTH).isin(months)
        stored = lambda: spark.read.schema(found.schema).parquet(pairs_path).filter(touched)
        replace_stored(stored().unionByName(found).distinct() if path_exists(spark, pairs_path) else found, pairs_path, MONTH)
        counts = stored().groupBy("day", MONTH).agg(F.count(F.lit(1)).alias("accept_count"))
        replace_stored(counts.select("day", "accept_count", MONTH), sink_path, MONTH)
    finally:
        found.unpersist()


def start_accept_count_stream(
    spark: SparkSession,
    source_dir: str,
    sink_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the query; each batch updates the per-day counts at ``sink_path`` (and the pairs beside it)."""
    writer = (
        application_stream(spark, source_dir, files_per_batch)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _: count_batch(batch, f"{sink_path.rstrip('/')}_applicants", sink_path))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
