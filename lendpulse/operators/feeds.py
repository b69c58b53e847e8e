"""Display feeds: stacking, overlaying serving values and normalising shapes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALID_STATUSES = ("Red", "Yellow", "Green")


def combine_feeds(*feeds: DataFrame) -> DataFrame:
    """Bag union by column name; a column a feed lacks is NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), feeds)


def overlay_serving(base: DataFrame, serving: DataFrame, window_days: int = 7) -> DataFrame:
    """Replace base rows with the serving value and status of the same metric.

    ``base`` has metric_key, value (text or number) and status; ``serving``
    is the serving snapshot. A serving row is used when its value is a
    number and its status one of Red, Yellow, Green; otherwise the base row
    stays.
    """
    picked = serving.filter(F.col("window_days") == window_days).select(
        "metric_key",
        F.col("value").alias("_serving_value"),
        F.col("status").alias("_serving_status"),
    )
    joined = base.join(picked, on="metric_key", how="left")
    usable = (
        F.col("_serving_value").isNotNull()
        & ~F.isnan("_serving_value")
        & F.col("_serving_status").isin(*VALID_STATUSES)
    )
    return joined.withColumns(
        {
            "value": F.when(usable, F.col("_serving_value").cast("string")).otherwise(F.col("value").cast("string")),
            "status": F.when(usable, F.col("_serving_status")).otherwise(F.col("status")),
            "from_serving": usable,
        }
    ).drop("_serving_value", "_serving_status")


# Raw funnel labels mapped to the executive-facing labels shown on feeds.
LABEL_RENAMES = {
    "Seen": "Apps through the door",
    "Accepted": "Accept Count",
}


def normalize_feed(feed: DataFrame) -> DataFrame:
    """Bring a feed to the (group, metric, value, status) shape.

    A feed grouped by ``section`` or ``domain`` has that column renamed to
    ``group_name``; a history-shaped feed (with ``metric_label``) uses the
    label as the metric. The raw funnel labels ``Seen`` and ``Accepted``
    become their display labels.
    """
    cols = set(feed.columns)
    out = feed
    for candidate in ("GroupName", "section", "domain"):
        if candidate in cols:
            out = out.withColumnRenamed(candidate, "group_name")
            break
    if "metric" not in cols:
        label = "metric_label" if "metric_label" in cols else "metric_key"
        out = out.withColumn("metric", F.col(label))
    out = out.replace(LABEL_RENAMES, subset=["metric"])
    if "status" not in out.columns:
        out = out.withColumn("status", F.lit(None).cast("string"))
    if "value" not in out.columns:
        out = out.withColumn("value", F.lit(None).cast("double"))
    return out.select("group_name", "metric", "value", "status")
