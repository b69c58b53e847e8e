"""Benchmark decontamination: find test passages in training documents, even with words replaced.

Spaced seeds are fixed masks over ten words in a row. A mask hashes only the
words it selects, so it still matches where ignored words were replaced. The
masks below match in every overlap of ten or more words of which at least 80%
are equal: a longer one can be halved until ten words with two replacements or
fifteen with three are left, and some mask ignores each of these. Hits join
the seeds of the benchmark, and all words in step with the item are compared
to confirm an overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendpulse.llm.common import in_parts, mix, stored, table, word_hashes

#: Word positions that each mask selects (1) and ignores (0). Any two positions are ignored together by some mask.
MASKS = (
    "0000111111",
    "0111010101",
    "0111101010",
    "1011001011",
    "1011110100",
    "1100011110",
    "1100110101",
    "1101101001",
    "1110100011",
)
SPAN = len(MASKS[0])
#: Percentage of equal words from which the masks match in every overlap.
LEAST_PERCENT = 80
#: Bits of the filter that spares most documents the join; it has this size whatever the benchmark.
FILTER_BITS = 1 << 24

_RUNS = "doc_id long, at long, words binary, hits array<struct<offset:int,seed:long>>"


def _seeds(words: np.ndarray) -> np.ndarray:
    """One row per mask, one column per position at which ten words begin."""
    size = max(len(words) - SPAN + 1, 0)
    out = np.empty((len(MASKS), size), np.uint64)
    for k, mask in enumerate(MASKS):
        total = np.full(size, k + 1, np.uint64)
        for offset in np.flatnonzero(np.array(list(mask)) == "1"):
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[offset : offset + size]
        out[k] = mix(total)
    return out


def _slots(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two filter bits of each seed."""
    return seeds & np.uint64(FILTER_BITS - 1), seeds >> np.uint64(40)


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, first = word_hashes(pc.utf8_lower(batch.column("text")))
        own = [words[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
        seeds = [_seeds(w).T.reshape(-1).view(np.int64) for w in own]
        yield pa.RecordBatch.from_arrays(
            [batch.column("item_id").cast(pa.int64()), pa.array([w.tobytes() for w in own], pa.binary()), pa.array(seeds, pa.list_(pa.int64()))],
            names=["item_id", "item_words", "seeds"],
        )


def _runs(shared, margin: int):
    """Stretches of documents that hold possible seeds of the benchmark, with ``margin`` more words on either side."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(np.frombuffer(shared.value, np.uint8)).view(bool)
        for batch in in_parts(batches):
            words, first = word_hashes(pc.utf8_lower(batch.column("text")))
            docs, ats, texts, hits = [], [], [], []
            step = 1 << 15
            found, values = [], []
            for lo in range(0, len(words), step):
                seeds = _seeds(words[lo : lo + step + SPAN - 1])
                one, _ = _slots(seeds)
                mask, at = np.nonzero(known[one])
                other = _slots(seeds[mask, at])[1]
                keep = known[other]
                found.append(at[keep] + lo)
                values.append(seeds[mask, at][keep])
            at = np.concatenate([np.zeros(0, np.int64), *found])
            value = np.concatenate([np.zeros(0, np.uint64), *values]).view(np.int64)
            order = np.argsort(at, kind="stable")
            at, value = at[order], value[order]
            text = np.searchsorted(first, at, side="right") - 1
            inside = at + SPAN <= first[text + 1]
            at, value, text = at[inside], value[inside], text[inside]
            cuts = np.flatnonzero((np.diff(at) > margin + SPAN) | (np.diff(text) > 0)) + 1
            for part in np.split(np.arange(len(at)), cuts) if len(at) else []:
                k = text[part[0]]
                begin, end = max(at[part[0]] - margin, first[k]), min(at[part[-1]] + SPAN + margin, first[k + 1])
                docs.append(k)
                ats.append(begin - first[k])
                texts.append(words[begin:end].tobytes())
                hits.append([{"offset": int(a - begin), "seed": int(v)} for a, v in zip(at[part], value[part], strict=True)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()).take(pa.array(docs, pa.int64())),
                    pa.array(ats, pa.int64()),
                    pa.array(texts, pa.binary()),
                    pa.array(hits, pa.list_(pa.struct([("offset", pa.int32()), ("seed", pa.int64())]))),
                ],
                names=["doc_id", "at", "words", "hits"],
            )

    return run


def longest_overlap(equal: np.ndarray, percent: int) -> tuple[int, int]:
    """Begin and end of the longest stretch that begins and ends with true and has at least ``percent`` of 100 entries true."""
    level = np.concatenate([[0], np.cumsum(np.where(equal, 100 - percent, -percent))])
    ends = np.flatnonzero(equal) + 1
    if not len(ends):
        return 0, 0
    lowest = np.minimum.accumulate(np.where(equal, level[:-1], level.max() + 1))
    begins = np.searchsorted(-lowest, -level[ends])
    best = int(np.argmax(ends - begins))
    return int(begins[best]), int(ends[best])


def _verified(least: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for k, (shift, at) in enumerate(zip(batch.column("shift").to_pylist(), batch.column("at").to_pylist(), strict=True)):
                run_words, item = (np.frombuffer(batch.column(c)[k].as_buffer(), np.uint64) for c in ("words", "item_words"))
                lo, hi = max(shift, 0), min(shift + len(item), len(run_words))
                equal = run_words[lo:hi] == item[lo - shift : hi - shift]
                begin, end = longest_overlap(equal, percent)
                if end - begin >= least:
                    rows.append((k, at + lo + begin, end - begin, int(equal[begin:end].sum())))
            index, ats, sizes, same = (pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else [[]] * 4))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(index), batch.column("item_id").take(index), ats, sizes, same],
                names=["doc_id", "item_id", "first_word", "n_words", "n_equal"],
            )

    return run


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, least: int = SPAN, percent: int = 80) -> DataFrame:
    """Passages that documents share with benchmark items.

    An overlap is a stretch of at least ``least`` words (ten or more), in step
    with the item, of which at least ``percent`` of 100 (80 or more) are equal
    (in either case), the first and the last among them. Returns ``doc_id``, ``item_id`` and the longest overlap of the two:
    ``first_word`` in the document, ``n_words`` and ``n_equal``. Items and
    documents with fewer than ten words, null texts among them, overlap with
    nothing; so does everything if either table is empty. Rows without a
    ``doc_id`` are reported under null.
    """
    if least < SPAN or percent < LEAST_PERCENT:
        raise ValueError(f"overlaps are found from {SPAN} words and {LEAST_PERCENT} percent")
    spark = docs.sparkSession
    items = stored(benchmark.select("item_id", "text").mapInArrow(_item_seeds, "item_id long, item_words binary, seeds array<long>"), "benchmark")
    seeds = items.select("item_id", F.posexplode("seeds").alias("at", "seed")).withColumn("at", F.floor(F.col("at") / len(MASKS)))
    own = F.explode(F.array(F.col("seed").bitwiseAND(FILTER_BITS - 1), F.shiftrightunsigned("seed", 40))).alias("bit")
    bits = np.zeros(FILTER_BITS, bool)
    bits[seeds.select(own).distinct().toPandas()["bit"].to_numpy(np.int64)] = True
    shared = spark.sparkContext.broadcast(np.packbits(bits).tobytes())
    longest = (items.agg(F.max(F.octet_length("item_words"))).first()[0] or 0) // 8

    runs = stored(docs.select("doc_id", "text").mapInArrow(_runs(shared, max(longest - SPAN, 0)), _RUNS), "runs").withColumn("run", F.xxhash64("doc_id", "at", "words"))
    hits = runs.select("run", F.explode("hits").alias("hit")).select("run", "hit.*")
    aligned = hits.join(seeds, "seed").select("run", "item_id", (F.col("offset") - F.col("at")).cast("int").alias("shift")).distinct()
    pairs = aligned.join(runs.select("run", "doc_id", "at", "words"), "run").join(items.select("item_id", "item_words"), "item_id")
    found = pairs.mapInArrow(_verified(least, percent), "doc_id long, item_id long, first_word long, n_words long, n_equal long")
    best = F.max(F.struct("n_words", "n_equal", (-F.col("first_word")).alias("before"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", (-F.col("best.before")).alias("first_word"), "best.n_words", "best.n_equal")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All overlaps between the documents and the benchmark items."""
    return benchmark_overlaps(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
