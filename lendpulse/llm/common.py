"""Helpers shared by the operators: table access, stored intermediates and vectorised word hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from lendpulse.session import run_dir

#: Bytes of text hashed in one piece, so that the working arrays stay near 30 MB.
PIECE_BYTES = 1 << 20
_PRIME = 0x9E3779B97F4A7C15
_INVERSE = pow(_PRIME, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` below ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet below the shared folder and read again.

    This cuts the lineage with files that every executor can read, so a lost
    executor costs only its running tasks.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that working arrays over whole texts stay small."""
    for batch in batches:
        for lo in range(0, batch.num_rows, rows):
            yield batch.slice(lo, rows)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _byte_codes(cased: bool) -> np.ndarray:
    """A 64-bit code per byte: 0 for white space, and unless ``cased``, one code for both cases of A-Z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    if not cased:
        codes[65:91] = codes[97:123]
    codes[[9, 10, 11, 12, 13, 32]] = 0
    return codes


BYTE_CODES, CASED_CODES = _byte_codes(cased=False), _byte_codes(cased=True)
IS_SPACE = BYTE_CODES == 0


def _power_table(base: int, size: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < size:
        have = np.full(max(size, PIECE_BYTES), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _powers[base] = have
    return have


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins (one more entry for the end). Null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    everything = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return everything[starts[0] : starts[-1]], starts - starts[0]


def word_hashes(texts: pa.Array, codes: np.ndarray = BYTE_CODES) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the index of each text's first word (one more entry for the end).

    Words are runs of bytes other than ASCII white space; A-Z and a-z count
    as the same letters, except with ``CASED_CODES``. Whole texts are hashed,
    in pieces of bounded size.
    """
    data, text_at = utf8(texts)
    word = ~IS_SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    firsts = text_at[:-1][text_at[:-1] < text_at[1:]]
    begins[firsts] = word[firsts]
    at = np.flatnonzero(begins)
    hashes = np.empty(len(at), np.uint64)
    cuts = np.unique(np.r_[np.searchsorted(at, np.arange(0, len(data), PIECE_BYTES)), len(at)])
    for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
        start, end = at[lo], at[hi] if hi < len(at) else len(data)
        own = at[lo:hi] - start
        terms = codes[data[start:end]] * _power_table(_PRIME, end - start)[: end - start]
        hashes[lo:hi] = np.add.reduceat(terms, own) * _power_table(_INVERSE, end - start)[own]
    return mix(hashes), np.searchsorted(at, text_at)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    A text with fewer words has its whole sequence as its only shingle; a
    text without words has none.
    """
    hashes, first = word_hashes(texts)

    def joined(count: int, lo: int, hi: int) -> np.ndarray:
        total = np.full(max(hi - lo - count + 1, 0), count, np.uint64)
        for k in range(count):
            total = total * np.uint64(_PRIME) + hashes[lo + k : lo + k + len(total)]
        return mix(total)

    rolled = joined(width, 0, len(hashes))
    for lo, hi in zip(first[:-1], first[1:], strict=True):
        if hi - lo >= width:
            own = np.sort(rolled[lo : hi - width + 1])
            yield own[np.diff(own, prepend=~own[:1]) != 0]
        else:
            yield joined(hi - lo, lo, hi) if hi > lo else rolled[:0]
