"""Shards of nearly equal size by histogram sort.

Documents are sorted by a key: the hash of the text, then that of the id, then
a row number. Sizes are counted between candidate boundaries of the key, and
only around the places where a shard should end are the boundaries refined,
until each lies within a tolerance. Then every document moves once. Equal texts
are neighbours in this order, so they share a shard unless a boundary within the
tolerance has to cut their group.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendpulse.llm.common import stored, table

#: Bytes that each document takes besides its text.
OVERHEAD = 8
#: Bytes sorted in one task, and the most tasks that the shards are cut into for that (more shards mean more tasks).
PART_BYTES, PARTS = 64 << 20, 2000

_KEY, _SIZE = "_sort_key", "_sort_size"


class Boundary(NamedTuple):
    """A place in the sort order: rows from ``key`` on lie behind it."""

    key: str
    size: int
    rows: int


def text_size(text: str = "text") -> Column:
    """Bytes that a document takes: its text in UTF-8 (none for null) and a fixed overhead."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + OVERHEAD).cast("long")


def _sort_key() -> Column:
    """48 hexadecimal digits that no two rows share."""
    parts = F.xxhash64(F.coalesce("text", F.lit(""))), F.xxhash64("doc_id"), F.monotonically_increasing_id()
    return F.concat(*[F.lpad(F.hex(part), 16, "0") for part in parts])


def _lookup(spark: SparkSession, rows: list[tuple], columns: str) -> DataFrame:
    """A few rows as a table that is broadcast; ``columns`` lists names and types."""
    names = [column.split()[0] for column in columns.split(", ")]
    text = json.dumps([dict(zip(names, row, strict=True)) for row in rows])
    return F.broadcast(spark.range(1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{columns.replace(' ', ':').replace(',:', ',')}>>"))))


def _common_digits(one: str, other: str) -> int:
    return next((n for n, (x, y) in enumerate(zip(one, other, strict=True)) if x != y), len(one))


def find_boundaries(rows: DataFrame, wanted: list[float], slack: list[float], digits: int) -> list[Boundary]:
    """The boundary nearest to each ``wanted`` number of bytes, as exact as its ``slack`` demands.

    ``wanted`` ascends. Every pass counts rows and bytes per next digit of the
    key, but only below those prefixes in which a boundary is still open. So
    the driver gets at most 16 counts per open boundary.
    """
    found: dict[int, Boundary] = {}
    # Key prefix, digits to count by, what lies before it, and the boundaries to find in it.
    unsettled = [("", digits, 0, 0, list(range(len(wanted))))] if wanted else []
    top = F.substring(_KEY, 1, digits)
    while unsettled:
        if unsettled[0][0]:
            probes = [(prefix[:digits], prefix, depth) for prefix, depth, *_ in unsettled]
            near = _lookup(rows.sparkSession, probes, "top string, prefix string, depth int")
            counted = rows.withColumn("top", top).join(near, "top").where(F.startswith(_KEY, "prefix"))
        else:
            counted = rows.select("*", F.lit("").alias("prefix"), F.lit(digits).alias("depth"))
        counts = counted.groupBy("prefix", F.substr(_KEY, F.lit(1), "depth").alias("bucket")).agg(
            F.sum(_SIZE).alias("size"), F.count("*").alias("n"), F.min(_KEY).alias("low"), F.max(_KEY).alias("high")
        )
        buckets: dict[str, list] = {}
        for row in sorted(counts.collect(), key=lambda r: r.bucket):
            buckets.setdefault(row.prefix, []).append(row)
        deeper = []
        for prefix, _, size, before, inside in unsettled:
            for row in buckets[prefix]:
                own = [k for k in inside if size < wanted[k] <= size + row.size]
                middle = [min(wanted[k] - size, size + row.size - wanted[k]) for k in own]
                if row.n == 1 or all(far <= slack[k] for k, far in zip(own, middle, strict=True)):
                    ends = Boundary(row.bucket, size, before), Boundary(row.bucket + "G", size + row.size, before + row.n)
                    found |= {k: ends[2 * (wanted[k] - size) > row.size] for k in own}
                else:
                    same = row.low[: _common_digits(row.low, row.high)]
                    deeper.append((same, len(same) + 1, size, before, own))
                size, before = size + row.size, before + row.n
        unsettled = deeper
    return [found[k] for k in range(len(wanted))]


def into_shards(docs: DataFrame, shards: int = 24, tolerance: float = 0.005) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0, without gaps in a shard) to every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; columns named ``shard`` or ``slot``
    are replaced. Each boundary between shards is off by at most ``tolerance``
    of a shard, or by half the size of the one document that lies there. Null
    texts count as empty, and rows repeated whole or with a null id are rows of
    their own. An empty table stays empty.

    The driver holds one boundary per shard, or up to ``PARTS`` where large
    shards are sorted in several tasks.
    """
    kept = [F.col(f"`{name}`") for name in docs.columns if name not in ("shard", "slot", _KEY, _SIZE)]
    rows = stored(docs.select(*kept, _sort_key().alias(_KEY), text_size().alias(_SIZE)), "sort_keys")
    total = rows.agg(F.sum(_SIZE)).first()[0] or 0
    lanes = max(1, min(-(-total // (shards * PART_BYTES)), PARTS // shards))
    parts = shards * lanes
    wanted = [total * k / parts for k in range(1, parts)] if total else []
    slack = [total / shards * tolerance if k % lanes == 0 else total / parts / 4 for k in range(1, parts)]
    digits = max(2, len(f"{2 * parts:x}"))
    cuts = find_boundaries(rows.select(_KEY, _SIZE), wanted, slack, digits)

    starts = [0, *[cut.rows for cut in cuts]]
    places = [(k, k // lanes, start - starts[k - k % lanes]) for k, start in enumerate(starts)]
    first, inner, passed = [], {}, 0
    for cut in cuts:
        inner.setdefault(cut.key[:digits], []).append(cut.key)
    for k in range(16**digits):
        top = f"{k:0{digits}X}"
        first.append((top, passed, inner.get(top, [])))
        passed += len(inner.get(top, []))
    spark = docs.sparkSession
    tops = _lookup(spark, first, "_top string, _first int, _cuts array<string>")
    places = _lookup(spark, places, "_part int, shard int, _start long")
    part = F.col("_first") + F.size(F.filter("_cuts", lambda cut: cut <= F.col(_KEY)))
    dealt = rows.withColumn("_top", F.substring(_KEY, 1, digits)).join(tops, "_top").withColumn("_part", part).drop("_top", "_first", "_cuts")
    place = F.row_number().over(Window.partitionBy("_part").orderBy(_KEY)) - 1
    return dealt.withColumn("_place", place).join(places, "_part").select(*kept, "shard", (F.col("_start") + F.col("_place")).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``into_shards`` as Parquet, one folder per shard, in order of ``slot`` within each file."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document among 24 shards of nearly equal bytes, with its size and checksum."""
    return into_shards(table(spark, data_dir, "documents")).select(
        "doc_id",
        text_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
