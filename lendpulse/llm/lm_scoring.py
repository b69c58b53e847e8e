"""Cross-entropy difference: how much more a document resembles a target corpus than the background.

Two word-pair models, one of the target documents and one of all documents,
share their vocabulary (every word of all documents) and their smoothing. A
document's score is its loss per byte under the target model less that under
the background model; lower is closer to the target.

Documents are dealt into pieces of bounded size. Each piece lists its distinct
words and word pairs once, however many of its documents hold them. The lists
meet by key, where they are added up over all pieces, and each piece gets the
sums back in the order in which it sent the keys. So neither texts nor counts
are ever copied for each document and pair, and all tables stay distributed.

Words and pairs are told apart by 64-bit hashes of their full, case-sensitive
text. A document's own words are taken out of both models when it is scored;
else rare words would only tell whether it is itself a target.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendpulse.llm.common import CASED_CODES, mix, table, word_hashes

#: Weight of the estimate without context, in counts.
PRIOR = 2.0
#: Bytes of text in a piece, on average; a longer text is taken whole.
PIECE_BYTES = 8 << 20
#: What is counted: pairs, words after any other, and words before any other.
KINDS = ("pair", "word", "before")

_LISTS = "piece long, kind long, part long, n long, keys binary, target binary, background binary"
_SUMS = "piece long, kind long, part long, n long, different long, all_target long, all_background long, target binary, background binary"
_SCORES = "doc_id long, n_bytes long, target_loss double, background_loss double"


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def word_pairs(texts: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """For each word of all texts, the index of its text and the hashes of what is counted. Nothing (0) stands before a first word."""
    words, first = word_hashes(texts, CASED_CODES)
    before = np.roll(words, 1)
    before[first[:-1][first[:-1] < first[1:]]] = 0
    pairs = mix(before * np.uint64(0x9E3779B97F4A7C15) + words)
    return np.repeat(np.arange(len(texts)), np.diff(first)), {"pair": pairs, "word": words, "before": before}


def _own_counts(text: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """For each code, how often its text has it."""
    keys = text * (codes.max(initial=0) + 1) + codes
    order = np.argsort(keys)
    ends = np.flatnonzero(np.diff(keys[order], append=-1))
    sizes = np.diff(ends, prepend=-1)
    counts = np.empty(len(keys), np.int64)
    counts[order] = np.repeat(sizes, sizes)
    return counts


def _documents(piece: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The documents of a piece, and whether each is a target. Rows that only name a target are left out."""
    docs = piece.filter(piece["listed"])
    named = piece.filter(pc.invert(piece["listed"]))["doc_id"]
    return docs, pc.is_in(docs["doc_id"], value_set=named.combine_chunks(), skip_nulls=True).to_numpy()


def _packed(values: np.ndarray) -> bytes:
    """64-bit numbers in compressed form. Bytes of equal rank stand together, so small numbers take little room."""
    ranks = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), 8).T)
    return pa.compress(ranks, codec="zstd", asbytes=True)


def _unpacked(packed: pa.Scalar, n: int) -> np.ndarray:
    ranks = np.frombuffer(pa.decompress(packed.as_buffer(), 8 * n, codec="zstd"), np.uint8)
    return np.ascontiguousarray(ranks.reshape(8, n).T).view(np.int64).reshape(n)


def _column(table: pa.Table, name: str) -> list[np.ndarray]:
    return [_unpacked(packed, n) for packed, n in zip(table[name], table["n"].to_pylist(), strict=True)]


def _listed(parts: int):
    """A piece's distinct keys in ascending order, as steps, with their counts.

    There is a row for each kind and part, also for those without keys. Parts
    are equal ranges of all 64-bit numbers.
    """
    bounds = np.array([k * (1 << 64) // parts for k in range(parts)], np.uint64)

    def run(piece: pa.Table) -> pa.Table:
        docs, wanted = _documents(piece)
        text, found = word_pairs(docs["text"].combine_chunks())
        wanted, number, rows = wanted[text], piece["piece"][0].as_py(), []
        for kind, name in enumerate(KINDS):
            keys, background = np.unique(found[name], return_counts=True)
            own, counts = np.unique(found.pop(name)[wanted], return_counts=True)
            target = np.zeros(len(keys), np.int64)
            target[np.searchsorted(keys, own)] = counts
            starts = [*np.searchsorted(keys, bounds).tolist(), len(keys)]
            for part, (lo, hi) in enumerate(itertools.pairwise(starts)):
                steps = np.diff(keys[lo:hi], prepend=np.uint64(0))
                rows.append((number, kind, part, hi - lo, *(_packed(x) for x in (steps, target[lo:hi], background[lo:hi]))))
        return pa.table([pa.array(c) for c in zip(*rows, strict=True)], names=_names(_LISTS))

    return run


def _summed(lists: pa.Table) -> pa.Table:
    """For each piece's keys, in their order, the counts of all pieces; also the number of different keys and the sums of their counts."""
    keys = np.concatenate([np.cumsum(steps.view(np.uint64)) for steps in _column(lists, "keys")])
    different, at = np.unique(keys, return_inverse=True)
    ends = np.cumsum(lists["n"].to_numpy())[:-1]
    totals, sums = [len(different)], []
    for model in ("target", "background"):
        counts = np.bincount(at, np.concatenate(_column(lists, model)), len(different)).astype(np.int64)
        totals.append(int(counts.sum()))
        sums.append(pa.array([_packed(x) for x in np.split(counts[at], ends)], pa.binary()))
    same = [pa.array([x] * len(lists), pa.int64()) for x in totals]
    return pa.table([*(lists[c] for c in ("piece", "kind", "part", "n")), *same, *sums], names=_names(_SUMS))


def _scored(piece: pa.Table, sums: pa.Table) -> pa.Table:
    """The losses of a piece's documents under both models.

    The estimate of a pair is drawn towards the second word's own frequency,
    and that towards equal chances for all words.
    """
    docs, wanted = _documents(piece)
    text, found = word_pairs(docs["text"].combine_chunks())
    sums, at, own = sums.sort_by("part"), {}, {}
    for name in KINDS:
        at[name] = np.unique(found.pop(name), return_inverse=True)[1]
        own[name] = _own_counts(text, at[name])
    by_kind = {name: sums.filter(pc.equal(sums["kind"], kind)) for kind, name in enumerate(KINDS)}
    vocabulary = max(pc.sum(by_kind["word"]["different"]).as_py() or 0, 1)
    words, n_bytes = np.bincount(text, minlength=len(docs)), pc.fill_null(pc.binary_length(docs["text"]), 0).cast(pa.int64())
    losses = []
    for model, left_out in (("target", wanted[text]), ("background", np.ones(len(text), bool))):
        pair, word, before = (np.concatenate(_column(by_kind[name], model))[at[name]] - left_out * own[name] for name in KINDS)
        total = (pc.sum(by_kind["word"][f"all_{model}"]).as_py() or 0) - left_out * words[text]
        alone = (word + PRIOR / vocabulary) / (total + PRIOR)
        bits = np.bincount(text, -np.log2((pair + PRIOR * alone) / (before + PRIOR)), len(docs))
        losses.append(pa.array(bits / np.maximum(n_bytes.to_numpy(), 1), mask=words == 0))
    return pa.table([docs["doc_id"], n_bytes, *losses], names=["doc_id", "n_bytes", "target_loss", "background_loss"])


def count_pairs(docs: DataFrame) -> DataFrame:
    """How often each word pair of ``docs`` (``text``, boolean ``target``) occurs: ``pair`` (its hash), ``target`` and ``background``."""

    def counted(batches):
        for batch in batches:
            text, found = word_pairs(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(found["pair"].view(np.int64)), batch.column("target").take(pa.array(text))], names=["pair", "target"])

    pairs = docs.select("text", "target").mapInArrow(counted, "pair long, target boolean")
    return pairs.groupBy("pair").agg(F.count_if("target").alias("target"), F.count("*").alias("background"))


def cross_entropy_difference(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Score every document of ``docs`` (``doc_id``, ``text``) against those whose ids are in ``targets``.

    Returns ``doc_id``, ``n_bytes``, ``target_loss``, ``background_loss`` (bits
    per byte) and ``score``, their difference. The background is all documents;
    both models leave out the row that is scored.
    Texts without words have null losses. Without targets, the target model
    knows only equal chances.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    pieces = size // PIECE_BYTES + 1
    parts = pieces // 2 + 1
    named = targets.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.lit(None).cast("string").alias("text"), F.lit(False).alias("listed"))
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.lit(True).alias("listed")).unionByName(named)
    rows = rows.withColumn("piece", F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(pieces).cast("long")))

    sums = rows.groupBy("piece").applyInArrow(_listed(parts), _LISTS).groupBy("kind", "part").applyInArrow(_summed, _SUMS)
    scored = rows.groupBy("piece").cogroup(sums.groupBy("piece")).applyInArrow(_scored, _SCORES)
    return scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def trusted_text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents against those labelled good and not toxic."""
    good = table(spark, data_dir, "labels").where("quality = 1 and coalesce(toxic, 0) = 0")
    return cross_entropy_difference(table(spark, data_dir, "documents"), good)
