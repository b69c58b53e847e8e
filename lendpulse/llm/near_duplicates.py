"""Near-duplicate documents: MinHash bands propose pairs, Bayesian tests prune them, full shingle sets confirm them.

Documents are reduced in steps that each keep every link between different
texts within the chosen miss probability:

1. Documents with equal shingle sets form a class; only its smallest id goes on.
2. MinHash signatures are cut into bands. Classes that share a band meet in a
   bucket, and each is paired with one member of the bucket (its hub), never
   with all others.
3. Signatures are compared in batches. A pair is dropped as soon as the
   posterior probability that its similarity reaches the threshold falls below
   the miss probability. Each class keeps its most similar hubs.
4. Survivors are confirmed on their full shingle sets and joined into groups.
5. Buckets whose members still lie in different groups are compared across
   groups, so no link is lost to the choice of hubs. Small buckets list these
   pairs, which then pass steps 3 and 4. Large ones never do: they are compared
   block against block, and each task confirms what it finds.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendpulse.llm.common import in_parts, mix, shingle_sets, stored, table
from lendpulse.llm.components import components

#: Bands and rows per band: a pair of similarity 0.8 shares no band with a probability of 3e-5.
BANDS, ROWS = 20, 4
#: Signature values compared between two tests of a pair.
BATCH = 16
#: Classes of a bucket that are compared with each other in one task.
BLOCK = 1024
#: Buckets of at most so many classes list their pairs across groups.
FEW = 32

#: One hash function per signature value: products with an odd number, in 32 bits.
_FACTORS = (mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)

_DIGEST = "doc_id long, n_shingles long, set_key binary, signature binary, bands array<long>"


def fewest_matches(threshold: float, miss: float, steps: list[int]) -> list[int]:
    """For each number of compared signature values, the fewest equal ones that keep a pair.

    With a uniform prior, the probability that a pair with ``m`` equal values
    of ``n`` has a similarity of at least ``threshold`` is that of at most
    ``m`` successes in ``n + 1`` trials of that chance.
    """
    out = []
    for n in steps:
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def _minima(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash values, a row per set. The sets lie in one array, so that each hash function takes one pass over all of them."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    hashed, least = np.empty_like(values), np.empty((BANDS * ROWS, len(starts)), np.uint32)
    for k, factor in enumerate(_FACTORS):
        np.multiply(values, factor, out=hashed)
        np.minimum.reduceat(hashed, starts, out=least[k])
    return np.ascontiguousarray(least.T)


def _signatures(width: int):
    salts = mix(np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(977))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            sets = list(shingle_sets(batch.column("text"), width))
            sizes = np.array([len(shingles) for shingles in sets], np.int64)
            keys, signatures, bands = ([None] * len(sets) for _ in range(3))
            filled = np.flatnonzero(sizes)
            if len(filled):
                shingles, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[filled]
                sums = np.stack([np.add.reduceat(values, starts) for values in (shingles, mix(shingles))], axis=1)
                least = _minima(shingles, starts)
                joined = np.broadcast_to(salts, (len(filled), BANDS))
                for value in np.moveaxis(mix(least.astype(np.uint64)).reshape(-1, BANDS, ROWS), 2, 0):
                    joined = mix(joined ^ value)
                for k, key, signature, own in zip(filled, sums, least, joined.view(np.int64), strict=True):
                    keys[k], signatures[k], bands[k] = key.tobytes(), signature.tobytes(), own
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(sizes),
                    pa.array(keys, pa.binary()),
                    pa.array(signatures, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "set_key", "signature", "bands"],
            )

    return run


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(len(column), -1)


def _agreement(left: np.ndarray, right: np.ndarray, least: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the pairs that pass every test, and their equal values. Pairs that fail are compared no further."""
    alive, equal = np.arange(len(left)), np.zeros(len(left), np.int32)
    for k, fewest in enumerate(least):
        part = slice(k * BATCH, (k + 1) * BATCH)
        equal = equal + (left[alive, part] == right[alive, part]).sum(axis=1)
        keep = equal >= fewest
        alive, equal = alive[keep], equal[keep]
    return alive, equal


def _tested(least: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                alive, equal = _agreement(_matrix(batch.column("sig_a")), _matrix(batch.column("sig_b")), least)
                kept = batch.select(["a", "b"]).take(pa.array(alive))
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(equal, pa.int32())], names=["a", "b", "equal"])

    return run


def _overlap(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many entries of ``one`` each of the ``others`` holds; all are sorted and none is empty."""
    sizes = np.array([len(x) for x in others])
    flat = np.concatenate(others)
    found = one[np.minimum(np.searchsorted(one, flat), len(one) - 1)] == flat
    return np.add.reduceat(found.astype(np.int64), np.cumsum(sizes) - sizes)


def _across(least: list[int], percent: int):
    """Confirmed links between different groups within one block pair, at most one for any two groups.

    A pair that shares several bands is compared only in the first of them.
    """

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        links = []
        if left.num_rows and right.num_rows:
            band = left["band"][0].as_py()
            ids, groups, minor = (right[c].to_numpy() for c in ("id", "root", "minor"))
            signatures, sets = _matrix(right["signature"].combine_chunks()), [np.frombuffer(x.as_buffer(), np.uint64) for x in right["shingles"]]
            joined: dict[int, int] = {}
            for one, group, signature, own in zip(
                left["id"].to_pylist(), left["root"].to_pylist(), _matrix(left["signature"].combine_chunks()), left["shingles"], strict=True
            ):
                while group in joined:
                    group = joined[group]
                other = np.flatnonzero((groups != group) & (~minor | (ids > one)))
                other = other[_agreement(np.broadcast_to(signature, (len(other), len(signature))), signatures[other], least)[0]]
                shared = (signatures[other].reshape(-1, BANDS, ROWS) == signature.reshape(BANDS, ROWS)).all(axis=2)
                other = other[shared.argmax(axis=1) == band]
                if not len(other):
                    continue
                own = np.frombuffer(own.as_buffer(), np.uint64)
                both = _overlap(own, [sets[k] for k in other])
                total = len(own) + np.array([len(sets[k]) for k in other]) - both
                for k in other[100 * both >= percent * total]:
                    if groups[k] != group:
                        links.append((one, int(ids[k])))
                        joined[int(groups[k])] = group
                        groups = np.where(groups == groups[k], group, groups)
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})

    return run


def _shingles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            sets = pa.array([shingles.tobytes() for shingles in shingle_sets(batch.column("text"), width)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), sets], names=["id", "shingles"])

    return run


def _confirmed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (one, other))
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _sided(frame: DataFrame, side: str, value: str, name: str) -> DataFrame:
    return frame.select(F.col("id").alias(side), F.col(value).alias(name))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, miss: float = 1e-5, hubs: int = 2) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a similarity of at least ``percent`` / 100.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links, itself included) and ``kept`` (whether
    that is its own id).

    Documents without words are linked with nothing. One with fewer words than
    ``width`` has its whole word sequence as its only shingle. Rows that share
    an id count as one document; rows without an id keep a null component
    and are kept. An empty table gives an empty result.
    """
    digests = stored(docs.select("doc_id", "text").mapInArrow(_signatures(width), _DIGEST), "digests")
    classes = digests.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("id"))
    heads = stored(
        digests.join(classes, "set_key").where("doc_id = id").select("id", "set_key", "signature", "bands").dropDuplicates(["id", "set_key"]),
        "classes",
    )
    signatures = heads.select("id", "signature")
    members = heads.select("id", F.posexplode("bands").alias("band", "bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min(F.struct(F.xxhash64("id", "bucket"), "id")).getField("id").alias("hub")).where("n > 1")
    members = stored(members.join(shared, "bucket"), "buckets")

    least = fewest_matches(percent / 100, miss, list(range(BATCH, BANDS * ROWS + 1, BATCH)))

    def tested(pairs: DataFrame) -> DataFrame:
        both = pairs.join(_sided(signatures, "a", "signature", "sig_a"), "a").join(_sided(signatures, "b", "signature", "sig_b"), "b")
        return both.mapInArrow(_tested(least), "a long, b long, equal int")

    pairs = members.where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    ranked = tested(pairs).groupBy("a").agg(F.slice(F.sort_array(F.collect_set(F.struct("equal", "b")), asc=False), 1, hubs).alias("best"))
    first = stored(ranked.select("a", F.explode("best.b").alias("b")), "pairs")

    wanted = members.select(F.col("id").alias("doc_id")).distinct()
    sets = stored(docs.select("doc_id", "text").join(wanted, "doc_id").mapInArrow(_shingles(width), "id long, shingles binary"), "shingles")

    def confirmed(pairs: DataFrame) -> DataFrame:
        both = pairs.join(_sided(sets, "a", "shingles", "set_a"), "a").join(_sided(sets, "b", "shingles", "set_b"), "b")
        return stored(both.mapInArrow(_confirmed(percent), "a long, b long"), "confirmed")

    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    columns, keys = ["bucket", "band", "id", "root", "minor", "signature", "shingles"], ["bucket", "x", "y"]

    links = confirmed(first)
    placed = members.join(components(links), F.col("id") == F.col("node"), "left").select("bucket", "band", "n", "id", F.coalesce("root", "id").alias("root"))
    mixed = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("bucket", "low")
    apart = stored(placed.join(mixed, "bucket").withColumn("minor", F.expr("root != low")), "apart")

    few = apart.where(F.col("n") <= FEW)
    both = few.where("minor").alias("l").join(few.alias("r"), "bucket").where("l.root != r.root and (not r.minor or r.id > l.id)")
    listed = both.select(F.least("l.id", "r.id").alias("a"), F.greatest("l.id", "r.id").alias("b")).distinct()
    links = links.unionByName(confirmed(stored(tested(listed).select("a", "b"), "pairs")))

    apart = apart.where(F.col("n") > FEW).join(signatures, "id").join(sets, "id")
    apart = apart.withColumn("blocks", F.ceil(F.col("n") / BLOCK)).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    left = apart.where("minor").select(*columns, F.col("block").alias("x"), every.alias("y"))
    right = apart.select(*(F.expr(c).alias(c) for c in columns), F.col("block").alias("y"), every.alias("x"))
    rest = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_across(least, percent), "a long, b long")
    links = links.unionByName(stored(rest, "confirmed"))

    copies = digests.join(classes, "set_key").select(F.col("doc_id").alias("a"), F.col("id").alias("b")).where("a != b")
    roots = components(links.unionByName(copies)).withColumnRenamed("node", "doc_id")
    return (
        digests.select("doc_id", "n_shingles")
        .join(roots, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def two_word_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by two-word shingles."""
    return near_duplicates(table(spark, data_dir, "documents"), width=2)
