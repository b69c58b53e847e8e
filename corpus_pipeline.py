"""From raw documents to training ids: the stages that a text corpus passes, each on all that its predecessor kept.

``STAGES`` lists (name, function) pairs. Each function takes
``(spark, docs, data_dir)`` and returns a DataFrame; all but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendpulse.llm.bpe_sql import default_ranks, encode_texts
from lendpulse.llm.common import stored, table
from lendpulse.llm.decontamination import benchmark_overlaps
from lendpulse.llm.line_dedup import drop_repeated_passages
from lendpulse.llm.near_duplicates import near_duplicates
from lendpulse.llm.quality import KEPT_FROM, score_quality


def _with_size(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``n_chars`` brought in line with ``text``."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    return docs.select(*columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = score_quality(docs, table(spark, data_dir, "labels"), into="_quality")
    return scored.where(F.col("_quality") >= KEPT_FROM).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages of three or more lines that occur earlier; those left without words go."""
    cleaned = drop_repeated_passages(docs).where((F.col("n_removed") == 0) | (F.btrim("text", F.lit(" \n")) != ""))
    return _with_size(cleaned, docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    extra = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    found = benchmark_overlaps(docs, table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def to_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document: ``doc_id``, ``n_tokens`` and ``ids``."""
    return encode_texts(docs, default_ranks()).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_text),
    ("token ids", to_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored and read again by the next one."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
