"""Token files: ids of all documents in ascending id order, packed with one canonical Huffman code.

The code comes from the counts of all ids and is limited in length, so that a
table decodes one id per lookup. A file is a Parquet folder of chunks; every
chunk holds whole documents, a bit stream, and the bit offset of each block of
ids. Blocks decode independently of each other. ``codes`` beside the chunks
holds the code lengths, which define a canonical code.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendpulse.llm.byte_bpe import word_encoder
from lendpulse.llm.common import stored, table
from lendpulse.session import run_dir

#: Ids per chunk (more only where one document has more) and per independently decodable block.
CHUNK, BLOCK = 1 << 20, 256
#: Texts encoded at once.
_TEXTS = 2000

_CHUNKS = "file int, chunk int, before long, doc_ids array<long>, lengths array<long>, bits binary, checkpoints binary"


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Lengths of an optimal prefix code of at most ``limit`` bits; 0 for ids that never occur."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids need codes of more than {limit} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    merged, single = weights, [np.ones(len(weights), bool)]
    for _ in range(limit - 1):
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, packages])
        rank = np.argsort(both, kind="stable")
        merged = both[rank]
        single.append(rank < len(weights))
    take = 2 * len(order) - 2
    for level in reversed(single):
        singles = int(level[:take].sum())
        lengths[order[:singles]] += 1
        take = 2 * (take - singles)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id."""
    codes = np.zeros(len(lengths), np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    if len(order):
        longest = int(lengths.max())
        steps = np.left_shift(1, longest - lengths[order])
        codes[order] = ((np.cumsum(steps) - steps) >> (longest - lengths[order])).astype(np.uint64)
    return codes


def pack(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bit stream of ``ids``, and the bit offset at which each block begins."""
    size = lengths[ids]
    ends = np.cumsum(size)
    begins = ends - size
    word = begins >> 5
    placed = codes[ids] << (64 - (begins & 31) - size).astype(np.uint64)
    first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]]) if len(ids) else np.zeros(0, np.int64)
    out = np.zeros((int(ends[-1]) >> 5) + 3 if len(ids) else 2, np.uint64)
    if len(ids):
        total = np.add.reduceat(placed, first)
        out[word[first]] += total >> np.uint64(32)
        out[word[first] + 1] += total & np.uint64(0xFFFFFFFF)
    return out.astype(">u4").tobytes(), begins[::BLOCK]


def decode_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Id and code length for every possible next ``width`` bits."""
    width = int(lengths.max(initial=1))
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    repeat = np.left_shift(1, width - lengths[order])
    ids, sizes = np.zeros(1 << width, np.uint32), np.ones(1 << width, np.int64)
    ids[: repeat.sum()] = np.repeat(order, repeat)
    sizes[: repeat.sum()] = np.repeat(lengths[order], repeat)
    return ids, sizes, width


def unpack(bits: bytes, checkpoints: np.ndarray, count: int, table: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
    """All ``count`` ids of a chunk; its blocks are decoded side by side."""
    ids, sizes, width = table
    data = np.frombuffer(bits, np.uint8).astype(np.uint32)
    window = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
    at, out = checkpoints.astype(np.int64), np.empty((BLOCK, len(checkpoints)), np.uint32)
    last = len(window) - 1
    for k in range(BLOCK):
        peek = (window[np.minimum(at >> 3, last)] >> (32 - width - (at & 7)).astype(np.uint32)) & np.uint32((1 << width) - 1)
        out[k] = ids[peek]
        at += sizes[peek]
    return out.T.reshape(-1)[:count]


def _encoded(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(path)
        end = np.array([end_id], encode.dtype).tobytes()
        for batch in batches:
            for lo in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(lo, _TEXTS)
                ids = [x + end for x in encode(part.column("text").to_pylist())]
                widths = pa.array([encode.dtype.itemsize] * len(ids), pa.int32())
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), widths, pa.array(ids, pa.binary())], names=["doc_id", "width", "ids"])

    return run


def _ids(batch: pa.RecordBatch, k: int) -> np.ndarray:
    return np.frombuffer(batch.column("ids")[k].as_buffer(), f"<u{batch.column('width')[k].as_py()}")


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        if batch.num_rows:
            own = np.bincount(np.concatenate([_ids(batch, k) for k in range(batch.num_rows)]), minlength=len(total))
            own[: len(total)] += total
            total = own
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])


def _chunked(lengths: np.ndarray):
    codes = canonical_codes(lengths)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, chunk, before = TaskContext.get().partitionId(), 0, 0
        docs, parts, held = [], [], 0

        def row() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            bits, checkpoints = pack(ids, lengths, codes)
            values = [file, chunk, before, docs, [len(p) for p in parts], bits, checkpoints.astype("<u8").tobytes()]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names=[c.split()[0] for c in _CHUNKS.split(", ")])

        for batch in batches:
            for k, doc in enumerate(batch.column("doc_id").to_pylist()):
                ids = _ids(batch, k)
                if held and held + len(ids) > CHUNK:
                    yield row()
                    chunk, before = chunk + 1, before + held
                    docs, parts, held = [], [], 0
                docs.append(doc)
                parts.append(ids)
                held += len(ids)
        if held:
            yield row()

    return run


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int, max_bits: int = 18) -> None:
    """Encode every whole text of ``docs`` and write the ids, each document followed by ``end_id``.

    Documents are written in ascending ``doc_id`` order, those without an id
    first, and texts of equal ids in any order. Null texts are empty. An empty
    table gives a file without chunks.
    """
    ids = stored(docs.select("doc_id", "text").mapInArrow(_encoded(tokenizer, end_id), "doc_id long, width int, ids binary"), "ids")
    counts = ids.select("width", "ids").mapInArrow(_counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    total[counts["id"]] = counts["n"]
    lengths = code_lengths(total, max_bits)
    spark = docs.sparkSession
    spark.createDataFrame(pa.table({"id": np.arange(len(lengths)), "length": lengths})).coalesce(1).write.parquet(f"{path}/codes")
    ordered = ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_chunked(lengths), _CHUNKS).write.parquet(f"{path}/chunks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode every document: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids`` (little-endian 32-bit)."""
    codes = spark.read.parquet(f"{path}/codes").toPandas()
    lengths = np.zeros(len(codes), np.int64)
    lengths[codes["id"]] = codes["length"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decode_table(lengths)
        for batch in batches:
            for k in range(batch.num_rows):
                sizes = batch.column("lengths")[k].values.to_numpy()
                checkpoints = np.frombuffer(batch.column("checkpoints")[k].as_buffer(), "<u8")
                ids = unpack(batch.column("bits")[k].as_buffer(), checkpoints, int(sizes.sum()), table).astype("<u4")
                ends = np.cumsum(sizes)
                own = [ids[a:b].tobytes() for a, b in zip(ends - sizes, ends, strict=True)]
                files = pa.array(np.full(len(own), batch.column("file")[k].as_py(), np.int32))
                before = pa.array(ends - sizes + batch.column("before")[k].as_py())
                docs = batch.column("doc_ids")[k].values
                yield pa.RecordBatch.from_arrays([files, docs, before, pa.array(sizes), pa.array(own, pa.binary())], names=["file", "doc_id", "before", "n_tokens", "ids"])

    chunks = spark.read.parquet(f"{path}/chunks")
    files = chunks.groupBy("file").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("held"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("earlier"))
    read = chunks.mapInArrow(run, "file int, doc_id long, before long, n_tokens long, ids binary")
    return read.join(F.broadcast(files), "file").select("doc_id", (F.col("before") + F.col("earlier")).alias("start"), "n_tokens", "ids")


def token_file_digests(spark: SparkSession, data_dir: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents to token files, read them back, and give each document's place, size and checksum.

    ``tokenizer`` is a tokenizer file; by default the 50k byte-level vocabulary
    in the folder that ``TOKENIZER_DIR`` names.
    """
    path = run_dir(spark, "token_files")
    write_token_files(table(spark, data_dir, "documents"), tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path, end_id)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
