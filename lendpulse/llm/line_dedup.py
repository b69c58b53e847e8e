"""Line deduplication: passages of three or more lines stay only where they occur first.

Three lines in a row form a window. Windows that occur anywhere else earlier
are found over all documents, and the lines they cover, merged where windows
overlap, are removed.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from lendpulse.llm.common import table

#: Lines in a window.
WINDOW = 3


def _windows(docs: DataFrame) -> DataFrame:
    """One row per window: the document's ``key``, the number ``at`` of its first line, and two hashes of its lines."""
    lines = F.filter(F.transform(F.split("text", "\n"), lambda line: F.btrim(line)), lambda line: line != "")

    def window(at: Column) -> Column:
        three = [F.get("lines", at + k) for k in range(WINDOW)]
        return F.struct(at.alias("at"), F.xxhash64(*three).alias("h"), F.hash(*three).alias("g"))

    every = F.when(F.size("lines") >= WINDOW, F.transform(F.sequence(F.lit(0), F.size("lines") - WINDOW), window))
    return docs.select(_key().alias("key"), lines.alias("lines")).select("key", F.explode(every).alias("w")).select("key", "w.*")


def _key() -> Column:
    """What tells documents apart, in order of ``doc_id``; as parts of a struct, null ids are equal to each other."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def without_lines(text: str, starts: list[int]) -> tuple[str, int]:
    """``text`` without the lines that windows beginning at ``starts`` cover, and their number; blank lines are not counted."""
    covered = {at + k for at in starts for k in range(WINDOW)}
    kept, at, removed = [], -1, 0
    for line in text.split("\n"):
        filled = bool(line.strip(" "))
        at += filled
        if filled and at in covered:
            removed += 1
        else:
            kept.append(line)
    return "\n".join(kept), removed


@F.pandas_udf(StructType().add("text", StringType()).add("removed", IntegerType()))
def _cleaned(text: pd.Series, starts: pd.Series) -> pd.DataFrame:
    rows = [(None, 0) if s is None else without_lines(t, s) for t, s in zip(text, starts, strict=True)]
    return pd.DataFrame(rows, columns=["text", "removed"])


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove from each ``text`` the lines of every three-line window that occurs earlier.

    Order is by ``doc_id``, then by position, so the first occurrence stays.
    Lines are compared without the blanks around them; blank lines do not count
    and stay. All columns are kept, with ``text`` replaced, and ``n_removed``
    (lines) is added. Null and short texts stay as they are. Rows that repeat
    both id and text count as one document and are treated alike.
    """
    windows = _windows(docs)
    place = F.struct("key", "at")
    repeated = windows.groupBy("h", "g").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").select("h", "g", "first")
    later = windows.join(repeated, ["h", "g"]).where(place != F.col("first"))
    starts = later.groupBy("key").agg(F.sort_array(F.collect_set("at")).alias("starts"))
    rows = docs.select(F.struct("*").alias("row"), _key().alias("key")).join(starts, "key", "left")
    text = F.when(F.col("starts").isNotNull(), F.col("row.text"))
    # Else a later filter on the result is moved before it, and Python cleans every text a second time, in further workers.
    rows = rows.withColumn("clean", _cleaned.asNondeterministic()(text, "starts"))
    own = [F.coalesce("clean.text", "row.text").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "n_removed"]
    return rows.select(*own, F.col("clean.removed").alias("n_removed"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without repeated passages."""
    return drop_repeated_passages(table(spark, data_dir, "documents").select("doc_id", "text"))
