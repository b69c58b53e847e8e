"""Sharding, hard negatives and the filter audit against brute-force versions, on small made-up rows."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from lendpulse.llm.filter_audit import shapley_weights, text_filter_audit
from lendpulse.llm.hard_negatives import hard_negatives
from lendpulse.llm.sharding import into_shards, write_shards

DOCS = "doc_id long, text string, shard string, source string"


def shard_rows(found) -> dict[int, list]:
    shards: dict[int, list] = {}
    for row in found.collect():
        shards.setdefault(row.shard, []).append(row)
    return shards


def size(text: str | None) -> int:
    return 8 + len((text or "").encode())


def test_shards_are_even_and_slots_have_no_gaps(spark, tmp_path):
    """A third of the rows are copies of one text; some rows repeat an id or lack it."""
    chance = random.Random(5)
    texts = ["é" * chance.randrange(1, 120) + str(k) for k in range(2000)] + ["same text " * 6] * 1000 + [None, "", ""]
    rows = [(k, text, "old", None) for k, text in enumerate(texts)] + [(7, texts[7], "old", None)] * 3 + [(None, "x", None, None)]
    docs = spark.createDataFrame(rows, DOCS).repartition(7)
    found = into_shards(docs, shards=6)
    assert found.columns == ["doc_id", "text", "source", "shard", "slot"]
    shards = shard_rows(found)
    assert sorted((r.doc_id or -1, r.text or "") for s in shards.values() for r in s) == sorted((r[0] or -1, r[1] or "") for r in rows)
    fair = sum(size(r[1]) for r in rows) / 6
    for k in range(6):
        assert sorted(r.slot for r in shards[k]) == list(range(len(shards[k])))
        assert abs(sum(size(r.text) for r in shards[k]) - fair) <= 0.01 * fair + 250
    assert sum(any(r.text == "same text " * 6 for r in s) for s in shards.values()) <= 4
    write_shards(found, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").count().count() == 6


def test_slots_continue_over_the_parts_of_a_large_shard(spark, monkeypatch):
    monkeypatch.setattr("lendpulse.llm.sharding.PART_BYTES", 500)
    docs = spark.createDataFrame([(k, f"text {k}", None, None) for k in range(900)], DOCS)
    for rows in shard_rows(into_shards(docs, shards=3)).values():
        assert sorted(r.slot for r in rows) == list(range(len(rows)))


def test_few_or_no_rows_can_be_sharded(spark):
    one = spark.createDataFrame([(1, "a" * 500, None, None), (2, "b", None, None)], DOCS)
    assert into_shards(one, shards=5).count() == 2
    assert into_shards(one.limit(0)).count() == 0


def brute_negatives(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    usable = {i: (label, np.floor(256 * np.array(v, np.float32).astype(float))) for i, label, v in rows if label is not None and v and None not in v and np.isfinite(np.array(v, float)).all()}
    out = set()
    for a in anchors & usable.keys():
        score = {i: int(usable[a][1] @ v) for i, (_, v) in usable.items()}
        order = sorted((i for i in usable if i != a), key=lambda i: (-score[i], i))
        own = usable[a][0]
        for p in [i for i in order if usable[i][0] == own][:5]:
            fit = [i for i in order if usable[i][0] != own and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:10]
            out |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize("block", [50, 16384])
def test_hard_negatives_equal_a_brute_force_search(spark, monkeypatch, block):
    """Vectors with copies, ties, and unusable rows; with small and large blocks."""
    monkeypatch.setattr("lendpulse.llm.hard_negatives.CANDIDATES", block)
    monkeypatch.setattr("lendpulse.llm.hard_negatives.MEMBERS", block // 10)
    monkeypatch.setattr("lendpulse.llm.hard_negatives.FIRST_STEP", 16)
    chance = np.random.default_rng(1)
    centres = chance.standard_normal((4, 6))
    rows = [(k, int(chance.integers(4)), (centres[k % 4] + chance.standard_normal(6) * 0.7).round(1).tolist()) for k in range(300)]
    rows += [(k, 1, rows[3][2]) for k in range(300, 380)]
    rows += [(400, None, [1.0] * 6), (410, 2, None), (420, 2, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (430, 2, [float("inf")] * 6), (440, 3, [0.0] * 6), (450, 1, [])]
    table = spark.createDataFrame(rows, "id long, label int, vector array<float>")
    found = hard_negatives(table.unionByName(table.where("id < 20")), table.id % 10 == 0, clusters=3).collect()
    assert len(found) > 500
    assert {tuple(r) for r in found} == brute_negatives(rows, set(range(0, 500, 10)))
    assert len(found) == len({tuple(r) for r in found})


def test_hard_negatives_need_anchors_and_rows(spark):
    table = spark.createDataFrame([(1, 1, [1.0, 2.0]), (3, 1, [1.0, 2.0])], "id long, label int, vector array<float>")
    assert hard_negatives(table, table.id == 2).count() == 0
    assert hard_negatives(table, table.id == 1).count() == 0
    assert hard_negatives(table.limit(0), table.id == 1).count() == 0


def brute_audit(docs: list[tuple], labels: dict[int, tuple]) -> dict[tuple, tuple]:
    first: dict[str, int] = {}
    for doc_id, text, _ in docs:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    fails: dict[str, list] = {}
    for doc_id, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        own = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < doc_id,
        }
        fails.setdefault(source or "", []).append(({k for k, v in own.items() if v}, labels.get(doc_id, (0, 0))))
    out = {}
    for part, rows in fails.items():
        removals = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                removals[name] += len(gone)
                out[part, "".join(order), step] = (
                    len(left), len(gone), sum(name in r[0] for r in rows) - len(gone), sum(r[0] == {name} for r in rows),
                    sum(r[1][0] == 1 for r in gone), sum(r[1][1] == 1 for r in gone),
                )
        for (own, order, step), values in list(out.items()):
            if own == part:
                out[own, order, step] = (*values, removals[order[step - 1]])
    return out


def test_audit_equals_filters_applied_in_every_order(spark):
    """Made-up texts that fail different filters, with copies across sources and null texts."""
    chance = random.Random(2)
    docs = []
    for k in range(160):
        vocabulary = chance.choice([30, 600])
        words = [f"w{chance.randrange(vocabulary)}" for _ in range(chance.choice([0, 5, 199, 200, 260]))]
        text = chance.choice([" ", "\n", "\x0b ", " "]).join(words) + chance.choice(["", "", " $", " " + "AB" * chance.randrange(20)])
        docs.append((k, text, chance.choice(["x", "y", None])))
    docs += [(k, docs[k % 9][1], "y") for k in range(160, 220)] + [(300, None, "x"), (301, "", None)]
    labels = {k: (chance.choice([0, 1, None]), chance.choice([0, 1])) for k in range(0, 220, 2)}
    table = spark.createDataFrame(docs, "doc_id long, text string, source string")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    found = text_filter_audit(table, marks).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r[3:]) for r in found} == brute_audit(docs, labels)
    assert len(found) == 3 * 600
    assert text_filter_audit(table.limit(0), marks).count() == 0


def test_shares_add_up_to_all_removals():
    for players in (2, 3, 5):
        weights = shapley_weights(players)
        totals = [sum(column) for column in zip(*weights, strict=True)]
        assert totals[1:-1] == [0] * (len(totals) - 2)
        assert totals[-1] == -totals[0] > 0
