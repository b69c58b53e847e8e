"""Byte-level BPE encoding and decoding as recursive SQL over token positions.

Every Python worker runs an in-memory DuckDB on the distinct words of its
partition. A word's bytes are rows of (position, token). They join the merge
table, each word contracts the leftmost pair of the lowest rank, and this
repeats until no word has a pair left. Decoding joins the vocabulary and
aggregates in order of position.
"""

from __future__ import annotations

import base64
import contextlib
import gc
import hashlib
import itertools
import os
import re
from collections.abc import Callable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from lendpulse.llm.byte_bpe import cut_words, joined
from lendpulse.llm.common import table

#: Split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words that the pattern surely leaves whole.
_ONE_PIECE = re.compile(" [A-Za-z]+").fullmatch
#: Distinct words a task remembers before it starts afresh with those that still occur, and those it encodes in one query.
REMEMBERED, AT_ONCE = 60_000, 10_000
#: Texts whose words are encoded together and that leave a task in one batch. All their new words are remembered at once.
_TEXTS = 250
#: Bytes of the longest word that contracts one pair per step. Longer ones are put together from spans of two cells.
LONGEST = 64
_CELL = LONGEST // 2

#: All ways to build a token from two others. ``calm`` tokens are in no merge of a lower rank than
#: their own, so all their pairs in a word can be contracted in one step with the same outcome.
MERGES = """
CREATE TABLE merges AS
WITH pairs AS (
    SELECT l.token AS a, r.token AS b, w.token AS merged
    FROM (SELECT token, bytes, unnest(range(1, octet_length(bytes))) AS cut FROM vocabulary) w
    JOIN vocabulary l ON l.bytes = w.bytes[:w.cut]
    JOIN vocabulary r ON r.bytes = w.bytes[w.cut + 1:]
), lowest AS (
    SELECT token, min(merged) AS merged FROM (SELECT a AS token, merged FROM pairs UNION ALL SELECT b, merged FROM pairs) GROUP BY token
)
SELECT p.*, coalesce(l.merged > p.merged, true) AS calm FROM pairs p LEFT JOIN lowest l ON l.token = p.merged
"""

#: One contraction per word and step. Each row knows the token and the position after it, so that only the merged
#: row and the one before it change; a word without a pair left comes out once more, marked as whole.
ENCODE = """
WITH RECURSIVE steps AS (
    SELECT piece, pos, token, lead(token) OVER own AS following, lead(pos) OVER own AS next_pos, false AS whole
    FROM symbols WHERE size <= {longest} WINDOW own AS (PARTITION BY piece ORDER BY pos)
    UNION ALL
    (
        WITH ranked AS MATERIALIZED (
            SELECT s.*, m.merged, m.merged * (1::BIGINT << 20) + s.pos AS place
            FROM steps s LEFT JOIN merges m ON m.a = s.token AND m.b = s.following WHERE NOT whole
        ), picked AS MATERIALIZED (
            SELECT piece, (least >> 20)::INTEGER AS best, (least & 1048575)::INTEGER AS spot, gone
            FROM (SELECT piece, min(place) AS least, arg_min(next_pos, place) AS gone FROM ranked GROUP BY piece)
        ), contracted AS MATERIALIZED (
            SELECT p.*, r.following AS after_token, r.next_pos AS after_pos FROM picked p LEFT JOIN ranked r ON r.piece = p.piece AND r.pos = p.gone
        )
        SELECT piece, pos, CASE WHEN pos = spot THEN best ELSE token END,
               CASE WHEN pos = spot THEN after_token WHEN next_pos = spot THEN best ELSE following END,
               CASE WHEN pos = spot THEN after_pos ELSE next_pos END, best IS NULL
        FROM ranked JOIN contracted USING (piece) WHERE pos IS DISTINCT FROM gone
    )
)
SELECT piece, pos, token FROM steps WHERE whole
"""

#: The same outcome for long spans in far fewer steps: all pairs of the lowest rank at once where that is safe.
ENCODE_LONG = """
WITH RECURSIVE steps AS (
    SELECT piece, pos, token, 0 AS step FROM symbols WHERE size > {longest}
    UNION ALL
    SELECT piece, pos, CASE WHEN chosen THEN merged ELSE token END, step + 1
    FROM (
        SELECT *, coalesce(lag(chosen) OVER (PARTITION BY piece ORDER BY pos), false) AS gone
        FROM (
            SELECT *, lowest IS NOT NULL AND merged IS NOT DISTINCT FROM lowest AND CASE
                WHEN calm THEN (n - coalesce(max(CASE WHEN merged IS DISTINCT FROM lowest THEN n END) OVER earlier, 0)) % 2 = 1
                ELSE count(CASE WHEN merged = lowest THEN 1 END) OVER earlier = 1 END AS chosen
            FROM (
                SELECT s.*, m.merged, m.calm, min(m.merged) OVER (PARTITION BY piece) AS lowest
                FROM (
                    SELECT *, lead(token) OVER own AS following, row_number() OVER own AS n
                    FROM steps WINDOW own AS (PARTITION BY piece ORDER BY pos)
                ) s LEFT JOIN merges m ON m.a = s.token AND m.b = s.following
            )
            WINDOW earlier AS (PARTITION BY piece ORDER BY pos ROWS UNBOUNDED PRECEDING)
        )
        WHERE lowest IS NOT NULL
    )
    WHERE NOT gone
)
SELECT piece, pos, token FROM steps QUALIFY step = max(step) OVER (PARTITION BY piece)
"""

#: The database has one thread, so strings are put together in the order of the sorted rows.
JOINED = """
SELECT piece, count(*) AS n, string_agg(written, '') AS ids, unhex(string_agg(digits, '')) AS decoded
FROM (SELECT t.piece, v.written, v.digits FROM tokens t JOIN vocabulary v USING (token) ORDER BY t.piece, t.pos)
GROUP BY piece
"""


@contextlib.contextmanager
def _without_collection() -> Iterator[None]:
    """Pause Python's search for reference cycles, which takes long where many small objects are made and none refers back."""
    was_on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_on:
            gc.enable()


class SqlEncoder:
    """Encodes and decodes words with the ranks of a ``.tiktoken`` file."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = [line.split() for line in file if line.strip()]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
        self._load("vocabulary", {"token": pa.array([int(r) for _, r in ranks], pa.int32()), "bytes": pa.array([base64.b64decode(b) for b, _ in ranks], pa.binary())})
        self.db.execute("ALTER TABLE vocabulary ADD COLUMN written VARCHAR; ALTER TABLE vocabulary ADD COLUMN digits VARCHAR")
        self.db.execute("UPDATE vocabulary SET written = token || ',', digits = hex(bytes)")
        self.db.execute(MERGES)
        self.single = {base64.b64decode(b): int(r) for b, r in ranks}
        self.of_byte = np.array([self.single[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(PATTERN)
        self.known: dict[str, tuple[int, str, bytes]] = {}
        self.older: dict[str, tuple[int, str, bytes]] = {}

    def _load(self, name: str, columns: dict[str, pa.Array]) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _remembered(self, words: list[str]) -> list[tuple[int, str, bytes] | None]:
        """What is known of each word; what only the older memory has moves to the newer one."""
        found = [*map(self.known.get, words)]
        if self.older:
            for k, word in enumerate(words):
                if found[k] is None and word in self.older:
                    found[k] = self.known[word] = self.older[word]
        return found

    def learn(self, words: list[str]) -> list[tuple[int, str, bytes]]:
        """Encode and decode distinct words. Each piece of a new word is encoded once and remembered like a word."""
        with _without_collection():
            found = self._remembered(words)
            new = [k for k, entry in enumerate(found) if entry is None]
            parted = [[words[k]] if _ONE_PIECE(words[k]) else self.split.findall(words[k]) for k in new]
            pieces = list(set(itertools.chain.from_iterable(parted)))
            unknown = [piece for piece, entry in zip(pieces, self._remembered(pieces), strict=True) if entry is None]
            for lo in range(0, len(unknown), AT_ONCE):
                self._learn(unknown[lo : lo + AT_ONCE])
            for k, own in zip(new, parted, strict=True):
                if len(own) > 1:
                    counts, ids, decoded = zip(*[self.known[piece] for piece in own], strict=True)
                    self.known[words[k]] = sum(counts), "".join(ids), b"".join(decoded)
                found[k] = self.known[words[k]]
        return found

    def _learn(self, pieces: list[str]) -> None:
        texts = [piece.encode() for piece in pieces]
        integers = lambda values: pa.array(values, pa.int32())
        whole = [(k, 0, self.single[b]) for k, b in enumerate(texts) if b in self.single]
        parted = [(k, b) for k, b in enumerate(texts) if b not in self.single]
        whole += self._from_spans([(k, b) for k, b in parted if len(b) > LONGEST])
        self._contract([(k, b) for k, b in parted if len(b) <= LONGEST])
        columns = zip(*whole, strict=True) if whole else ([], [], [])
        self._load("whole", {name: integers(values) for name, values in zip(("piece", "pos", "token"), columns, strict=True)})
        self.db.execute("INSERT INTO tokens SELECT * FROM whole")
        for k, n, ids, decoded in self.db.execute(JOINED).fetchall():
            self.known[pieces[k]] = (n, ids, decoded)

    def _contract(self, parted: list[tuple[int, bytes]]) -> None:
        """Fill the table ``tokens`` with those of each numbered piece."""
        sizes = np.array([len(b) for _, b in parted], np.int32)
        starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
        symbols = {
            "piece": np.repeat(np.array([k for k, _ in parted], np.int32), sizes),
            "pos": np.arange(len(starts), dtype=np.int32) - starts.astype(np.int32),
            "token": self.of_byte[np.frombuffer(b"".join([b for _, b in parted]), np.uint8)],
            "size": np.repeat(sizes, sizes),
        }
        self._load("symbols", {name: pa.array(values, pa.int32()) for name, values in symbols.items()})
        self.db.execute(f"CREATE OR REPLACE TABLE tokens AS {ENCODE.format(longest=LONGEST)}")
        if len(sizes) and sizes.max() > LONGEST:
            self.db.execute(f"INSERT INTO tokens {ENCODE_LONG.format(longest=LONGEST)}")

    def _from_spans(self, parted: list[tuple[int, bytes]]) -> list[tuple[int, int, int]]:
        """Rows (piece, position, token) of long pieces, put together from overlapping spans.

        Byte pairs contract to the only sequence in which all neighbours are
        what their own bytes contract to. So where two spans share a token at
        the same place, the first may go on as the second. Spans that share
        none, as in long repetitions, are contracted again as one.
        """
        if not parted:
            return []
        text = dict(parted)
        spans = [(k, lo, lo + 1) for k, b in parted for lo in range(-(-len(b) // _CELL) - 1)]
        tokens: dict[tuple[int, int, int], dict[int, int]] = {}
        while True:
            new = [span for span in spans if span not in tokens]
            self._contract([(n, text[k][lo * _CELL : (hi + 1) * _CELL]) for n, (k, lo, hi) in enumerate(new)])
            tokens |= {span: {} for span in new}
            for n, pos, token in self.db.execute("SELECT piece, pos, token FROM tokens ORDER BY piece, pos").fetchall():
                tokens[new[n]][new[n][1] * _CELL + pos] = token
            joints = [self._joint(tokens[a], tokens[b]) if a[0] == b[0] else -1 for a, b in itertools.pairwise(spans)] + [-1]
            if None not in joints:
                break
            spans = self._widened(spans, joints)
        rows, begin = [], 0
        for span, joint in zip(spans, joints, strict=True):
            rows += [(span[0], pos, token) for pos, token in tokens[span].items() if pos >= begin and (joint < 0 or pos < joint)]
            begin = max(joint, 0)
        return rows

    @staticmethod
    def _joint(before: dict[int, int], after: dict[int, int]) -> int | None:
        """Where two spans first have the same token at the same place."""
        return next((pos for pos, token in after.items() if before.get(pos) == token), None)

    @staticmethod
    def _widened(spans: list[tuple[int, int, int]], joints: list[int | None]) -> list[tuple[int, int, int]]:
        """The spans, with each that has no joint merged with those after it until it has at least doubled."""
        out, at = [], 0
        while at < len(spans):
            piece, lo, hi = spans[at]
            if joints[at] is None:
                least = 2 * hi - lo
                while hi < least and at + 1 < len(spans) and spans[at + 1][0] == piece:
                    at += 1
                    hi = spans[at][2]
            out.append((piece, lo, hi))
            at += 1
        return out

    def __call__(self, texts: list[str | None]) -> Iterator[tuple[int, str, bytes]]:
        """For each text: the number of ids, the ids joined by commas, and the bytes they decode to."""
        if len(self.known) > REMEMBERED:
            self.older, self.known = self.known, {}
        first, words, distinct = cut_words(texts)
        counts, ids, decoded = zip(*self.learn(distinct), strict=True) if distinct else ((), (), ())
        before = np.append(0, np.cumsum(np.array(counts, np.int64)[words.to_numpy()]))[first]
        for n, own, data in zip(np.diff(before).tolist(), joined(ids, words, first), joined(decoded, words, first), strict=True):
            yield n, own[:-1].decode(), data


def _over_texts(path: str, describe: Callable[[int, str, bytes], tuple], names: list[str]):
    """Replace the column ``text`` by what ``describe`` makes of each encoded text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers outlive their tasks; the database must not, or later stages lack its memory.
        encoder = SqlEncoder(path)
        with contextlib.closing(encoder.db):
            for batch in batches:
                for lo in range(0, batch.num_rows, _TEXTS):
                    part = batch.slice(lo, _TEXTS)
                    columns = zip(*(describe(*row) for row in encoder(part.column("text").to_pylist())), strict=True)
                    yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), *map(pa.array, columns)], names=["doc_id", *names])
        pa.default_memory_pool().release_unused()

    return run


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """Encode every whole text of ``docs`` with the ranks of a ``.tiktoken`` file, and decode the ids again.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (an array) and ``decoded`` (bytes).
    Null texts are empty and give no ids. Strings of special tokens are
    ordinary text.
    """
    describe = lambda n, ids, decoded: (n, np.array(ids.split(",") if ids else [], np.int64), decoded)
    return docs.select("doc_id", "text").mapInArrow(_over_texts(ranks, describe, ["n_tokens", "ids", "decoded"]), "doc_id long, n_tokens long, ids array<long>, decoded binary")


def encoding_digests(docs: DataFrame, ranks: str) -> DataFrame:
    """Like ``encode_texts``, with digests of the ids (decimal, joined by commas) and of the decoded bytes."""
    digest = lambda data: hashlib.sha256(data).hexdigest()
    describe = lambda n, ids, decoded: (n, digest(ids.encode()), digest(decoded))
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(_over_texts(ranks, describe, ["n_tokens", "ids_sha256", "decoded_sha256"]), schema)


def default_ranks() -> str:
    """The multilingual rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the ids and decoded bytes of all documents."""
    return encoding_digests(table(spark, data_dir, "documents"), default_ranks())
