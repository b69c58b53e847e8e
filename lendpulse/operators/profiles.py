"""Score profiling: NULL profile, percentile cutoffs, bands and outcome reports.

Exact percentiles are computed by distributed selection instead of one
global percentile aggregate (which merges every distinct value in one
task):

1. values collapse to (value, count) pairs, so a value repeated a billion
   times is one row;
2. approximate quantile edges (a bounded list) split the value range into
   buckets, and bucket totals give every bucket's first global position;
3. only buckets that hold a needed order statistic go on; their distinct
   values are ranked inside the bucket, and the wanted rows are picked.

The result equals linear interpolation between order statistics at
position q x (n - 1).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Score value that marks an unscorable application.
UNSCORABLE = 999.0


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: total rows, NULL count (NaN is not NULL) and rows with any NULL."""
    cols = df.columns
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(any_null).alias("_any"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n_{i}") for i, c in enumerate(cols)],
    )
    per_column = F.inline(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_n_{i}").alias("nulls"))
                for i, c in enumerate(cols)
            ]
        )
    )
    return agg.select(F.col("_rows").alias("rows"), F.col("_any").alias("rows_with_any_null"), per_column).select(
        "column_name", "rows", "nulls", "rows_with_any_null"
    )


def incomplete_rows(df: DataFrame, sample: int | None = None) -> DataFrame:
    """Rows in which any column is NULL, with ``missing``, the names of those columns joined by ``|``.

    Every such row is returned, or only ``sample`` of them: those with the
    smallest hashes, so the choice does not depend on how the rows are dealt.
    """
    missing = F.concat_ws("|", *[F.when(F.col(c).isNull(), F.lit(c)) for c in df.columns])
    found = df.withColumn("missing", missing).filter(F.col("missing") != "")
    return found if sample is None else found.orderBy(F.xxhash64(*df.columns), *df.columns).limit(sample)


def valid_ibv(df: DataFrame) -> DataFrame:
    """Rows whose IBV score is not the unscorable sentinel (NULL kept)."""
    return df.filter(~F.col("ibv_score").eqNullSafe(UNSCORABLE))


def valid_nd(df: DataFrame) -> DataFrame:
    return df.filter(F.col("nd_score").isNotNull())


def score_values(df: DataFrame, score: str) -> DataFrame:
    """Usable values of one score as a single ``value`` column."""
    if score == "ibv":
        rows = valid_ibv(df).filter(F.col("ibv_score").isNotNull())
        return rows.select(F.col("ibv_score").alias("value"))
    if score == "nd":
        return valid_nd(df).select(F.col("nd_score").alias("value"))
    raise ValueError(f"unknown score {score!r}")


def _bucket_of(value: Column, edges: Sequence[float]) -> Column:
    """Number of edges strictly below ``value`` (a bucket id in 0..len(edges))."""
    if not edges:
        return F.lit(0)
    arr = F.array(*[F.lit(float(e)) for e in edges])
    return F.size(F.filter(arr, lambda e: e < value))


def exact_quantiles(values: DataFrame, qs: Sequence[float], buckets: int = 256) -> DataFrame:
    """One row: ``n`` and column ``q_<i>`` per requested quantile (linear interpolation).

    ``values`` has one double column ``value`` without NULLs.
    """
    freq = values.groupBy("value").agg(F.count(F.lit(1)).alias("cnt"))
    probs = [i / buckets for i in range(1, buckets)]
    edge_row = values.agg(F.percentile_approx("value", probs, 10 * buckets).alias("e")).first()
    edges = sorted(set(edge_row["e"] or [])) if edge_row is not None else []
    bucketed = freq.withColumn("_b", _bucket_of(F.col("value"), edges))
    totals = bucketed.groupBy("_b").agg(F.sum("cnt").alias("_tot"))
    # One row per bucket (at most ``buckets``), so this frame stays small.
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_tot").over(before), F.lit(0)))
    n = totals.agg(F.sum("_tot").alias("n"))
    n_val = n.scalar()
    picks = []
    hit_any, holds_any = F.lit(False), F.lit(False)
    for i, q in enumerate(qs):
        pos = F.lit(float(q)) * (n_val - 1)
        lo = F.floor(pos)
        hi = F.ceil(pos)
        at_lo = (F.col("_start") <= lo) & (lo < F.col("_end"))
        at_hi = (F.col("_start") <= hi) & (hi < F.col("_end"))
        hit_any = hit_any | at_lo | at_hi
        for position in (lo, hi):
            holds_any = holds_any | ((F.col("_off") <= position) & (position < F.col("_off") + F.col("_tot")))
        picks.append((i, pos, lo, at_lo, at_hi))
    in_bucket = Window.partitionBy("_b").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (
        bucketed.join(offsets.filter(holds_any).select("_b", "_off"), on="_b", how="inner")
        .withColumn("_end", F.col("_off") + F.sum("cnt").over(in_bucket))
        .withColumn("_start", F.col("_end") - F.col("cnt"))
    )
    chosen = ranked.filter(hit_any)
    aggs = []
    for i, pos, lo, at_lo, at_hi in picks:
        aggs.append(F.max(F.when(at_lo, F.col("value"))).alias(f"_lo_{i}"))
        aggs.append(F.max(F.when(at_hi, F.col("value"))).alias(f"_hi_{i}"))
    got = chosen.agg(*aggs)
    out = [F.coalesce(n_val.cast("long"), F.lit(0).cast("long")).alias("n")]
    for i, pos, lo, _, _ in picks:
        frac = pos - lo
        v_lo, v_hi = F.col(f"_lo_{i}"), F.col(f"_hi_{i}")
        out.append((v_lo + frac * (v_hi - v_lo)).alias(f"q_{i}"))
    return got.select(*out)


def score_cutoffs(df: DataFrame, qs: Sequence[float] = (0.90, 0.95)) -> DataFrame:
    """Exact p90 and p95 with the number of kept values, per score."""
    rows = []
    for score, name in (("ibv", "ibv_score"), ("nd", "nd_score")):
        q = exact_quantiles(score_values(df, score), qs)
        rows.append(q.select(F.lit(name).alias("score"), "n", F.col("q_0").alias("p90"), F.col("q_1").alias("p95")))
    return rows[0].unionByName(rows[1])


def approx_score_cutoffs(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p90 and p95 (rank error about n / accuracy), per score."""
    rows = []
    for score, name in (("ibv", "ibv_score"), ("nd", "nd_score")):
        v = score_values(df, score)
        q = v.agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("value", [0.90, 0.95], accuracy).alias("_q"),
        )
        rows.append(q.select(F.lit(name).alias("score"), "n", F.col("_q")[0].alias("p90"), F.col("_q")[1].alias("p95")))
    return rows[0].unionByName(rows[1])


def band_counts(df: DataFrame) -> DataFrame:
    """Rows per IBV band (NULL band included) and how many carry the sentinel score."""
    return df.groupBy("ibv_band").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("ibv_score") == UNSCORABLE).alias("sentinel"),
    )


def outcome_report(df: DataFrame, band: str | Column) -> DataFrame:
    b = F.col(band) if isinstance(band, str) else band
    return df.withColumn("_band", b).filter(F.col("_band").isNotNull()).groupBy("_band").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("is_good").alias("good_rate"),
        F.avg("payin").alias("mean_payin"),
    )


def band_report(df: DataFrame) -> DataFrame:
    """Rows, good rate and mean pay-in per existing IBV band."""
    return outcome_report(df, "ibv_band").withColumnRenamed("_band", "ibv_band")


def percentile_bands(
    df: DataFrame,
    score: str = "nd_score",
    bands: int = 5,
    top_tail: float = 0.10,
    higher_is_better: bool = True,
) -> DataFrame:
    """Bands from percentile cutoffs (top tail best, the rest split evenly), then outcomes.

    A score equal to a cutoff goes to the upper band.
    """
    rows = df.filter(F.col(score).isNotNull())
    step = (1.0 - top_tail) / (bands - 1)
    qs = [step * i for i in range(1, bands - 1)] + [1.0 - top_tail]
    if not higher_is_better:
        qs = [1.0 - q for q in reversed(qs)]
    # The cutoffs are one row of a few numbers; fetching them once keeps
    # the banding expression a plain comparison chain.
    cut = exact_quantiles(rows.select(F.col(score).alias("value")), qs).first()
    cutoffs = [F.lit(cut[f"q_{i}"]) for i in range(len(qs))]
    s = F.col(score)
    if higher_is_better:
        band = F.lit(1)
        for i, c in enumerate(cutoffs):
            band = F.when(s >= c, F.lit(i + 2)).otherwise(band)
    else:
        band = F.lit(bands)
        for i, c in enumerate(reversed(cutoffs)):
            band = F.when(s <= c, F.lit(bands - 1 - i)).otherwise(band)
    return outcome_report(rows, band.cast("int")).withColumnRenamed("_band", "band")
