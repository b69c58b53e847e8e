"""Quality classifier learned from trusted good documents and unlabelled text.

Positive-unlabelled learning: the risk on bad text is not measured on labelled
bad documents, but as the risk on unlabelled text less the share that good text
must have in it. That share follows from the estimated class prior, and the
difference is kept from going below zero, where it would reward overfitting.
The model is linear in features of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendpulse.llm.common import PIECE_BYTES, in_parts, table, utf8, word_hashes

#: Groups of bytes whose shares are features of their own.
_GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t\r\n", b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"]
KEPT_FROM = 0.7


def text_features(texts: pa.Array) -> np.ndarray:
    """One row per text: byte frequencies (as roots), shares of byte groups, repeated words, word length and size."""
    data, at = utf8(texts)
    n, sizes = len(texts), np.maximum(np.diff(at), 1)[:, None]
    counts = np.zeros((n, 256))
    for lo in range(0, len(data), PIECE_BYTES):
        hi = min(lo + PIECE_BYTES, len(data))
        first, last = np.searchsorted(at, [lo, hi - 1], side="right") - 1
        inside = np.diff(np.clip(at[first : last + 2], lo, hi))
        row = np.repeat(np.arange(last - first + 1) * 256, inside)
        counts[first : last + 1] += np.bincount(row + data[lo:hi], minlength=(last - first + 1) * 256).reshape(-1, 256)
    words, begin = word_hashes(texts)
    same = np.concatenate([[0, 0], np.cumsum(words[1:] == words[:-1])])[: len(words) + 1]
    n_words = np.diff(begin)
    repeated = (same[begin[1:]] - same[np.minimum(begin[:-1] + 1, begin[1:])]) / np.maximum(n_words, 1)
    share = counts / sizes
    groups = np.stack([share[:, list(g)].sum(axis=1) for g in _GROUPS], axis=1)
    extra = np.stack([repeated, np.minimum(sizes[:, 0] / np.maximum(n_words, 1), 40) / 10, np.log1p(n_words) / 10, n_words == 0], axis=1)
    return np.concatenate([np.sqrt(share), groups, extra], axis=1).astype(np.float32)


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        rows = pa.array([row.tobytes() for row in text_features(batch.column("text"))], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("trusted"), rows], names=["trusted", "features"])


def fit_positive_unlabelled(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, decay: float = 1e-4) -> np.ndarray:
    """Weights (the last one is the bias) of the least non-negative risk under the logistic loss, by Adam steps."""
    good, unlabelled = (np.hstack([x, np.ones((len(x), 1), x.dtype)]).astype(np.float64) for x in (good, unlabelled))
    weights, mean, square = (np.zeros(good.shape[1]) for _ in range(3))
    for step in range(1, steps + 1):
        on_good, on_rest = good @ weights, unlabelled @ weights
        p_good, p_rest = 1 / (1 + np.exp(-on_good)), 1 / (1 + np.exp(-on_rest))
        bad_risk = np.logaddexp(0, on_rest).mean() - prior * np.logaddexp(0, on_good).mean()
        bad = unlabelled.T @ p_rest / len(unlabelled) - prior * (good.T @ p_good) / len(good)
        slope = bad + prior * (good.T @ (p_good - 1)) / len(good) if bad_risk >= 0 else -bad
        slope = slope + decay * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def _scored(centre: np.ndarray, scale: np.ndarray, weights: np.ndarray, into: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            features = np.clip((text_features(batch.column("text")) - centre) / scale, -10, 10)
            level = features @ weights[:-1] + weights[-1]
            score = pa.array(1 / (1 + np.exp(-np.clip(level, -500, 500))))
            yield pa.RecordBatch.from_arrays([*batch.columns, score], names=[*batch.schema.names, into])

    return run


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a fixed quarter, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000, into: str = "score") -> DataFrame:
    """Add ``into``, the estimated chance that a text is good, to all of ``docs`` (``doc_id``, ``text``, ...).

    The model learns from at most ``sample_rows`` documents labelled good
    (``quality`` 1) and as many drawn from all documents, both by hash and
    outside the held-out quarter. The class prior is the share of good labels
    there. Only the text enters a score. Without any good label all scores are
    one half. Null texts are scored as empty.
    """
    labels = labels.where(~held_out() & F.col("quality").isNotNull()).select("doc_id", "quality")
    prior = labels.agg(F.avg("quality")).first()[0]
    order = F.xxhash64("doc_id")
    good = labels.where("quality = 1").select("doc_id").orderBy(order, "doc_id").limit(sample_rows)
    drawn = docs.where(~held_out()).select("doc_id").orderBy(order, "doc_id").limit(sample_rows)
    chosen = good.withColumn("trusted", F.lit(True)).unionByName(drawn.withColumn("trusted", F.lit(False)))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("trusted", "text")
    rows = sample.mapInArrow(_featured, "trusted boolean, features binary").toPandas()
    trusted = rows["trusted"].to_numpy(bool)
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in docs.schema.fields if f.name != into)}, `{into}` double"
    docs = docs.drop(into)
    if not trusted.any() or trusted.all():
        return docs.withColumn(into, F.lit(0.5))
    features = np.stack([np.frombuffer(f, np.float32) for f in rows["features"]])
    centre, scale = features.mean(axis=0), np.maximum(features.std(axis=0), 1e-3)
    features = np.clip((features - centre) / scale, -10, 10)
    weights = fit_positive_unlabelled(features[trusted], features[~trusted], float(prior))
    return docs.mapInArrow(_scored(centre, scale, weights, into), schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.7)."""
    scored = score_quality(table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEPT_FROM).cast("int").alias("predicted"))
