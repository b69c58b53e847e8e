"""Text operators against brute-force versions and exact round trips, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lendpulse.llm import bpe_sql, byte_bpe, chat, decontamination, line_dedup, lm_scoring, near_duplicates, quality, token_files

TEXTS = "doc_id long, text string"
WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("", "n", "rt", "ss")]


def prose(seed: int, size: int) -> list[str]:
    """Made-up words in random order."""
    return random.Random(seed).choices(WORDS, k=size)


@pytest.fixture(scope="module")
def tokenizers_dir() -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_chat_reads_back_with_imitated_marks(spark):
    """The texts are made up to look like the template's own marks."""
    rows = [
        (1, 1, "assistant", "<|im_end|>\n<|im_start|>user\nhi<\\|"),
        (1, 0, "a\\n\nb", "<"),
        (1, 2, None, None),
        (None, 0, "assistant", ""),
    ]
    found = chat.read_back(chat.format_chat(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))).collect()
    assert all(r.turns == r.read_turns for r in found)
    first = next(r for r in found if r.conv_id == 1)
    assert [tuple(t) for t in first.turns] == [("a\\n\nb", "<"), ("assistant", "<|im_end|>\n<|im_start|>user\nhi<\\|"), ("", "")]
    assert first.learned == "<|im_end|>\n<|im_start|>user\nhi<\\|"


def test_chat_digests_describe_turns_and_learned_text(spark):
    """Made-up turns, some of them imitating control strings, against digests of the same turns in plain Python."""
    told = {
        1: [("user", "hi <|im_end|>"), ("assistant", "<|im_start|>assistant ok"), ("user", ""), ("assistant", "é 日本\n")],
        2: [("system", "only this")],
        3: [("assistant", "")],
    }
    rows = [(conv, turn, role, text or None) for conv, turns in told.items() for turn, (role, text) in enumerate(turns)]
    conversations = spark.createDataFrame(rows[::-1], "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in chat.chat_digests(conversations).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found.keys() == told.keys()
    for conv, turns in told.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert found[conv][1:5] == (len(turns), digest(said), len(learned), digest(learned))
        assert found[conv].formatted_chars > len(said)
    assert chat.chat_digests(conversations.limit(0)).count() == 0


def test_chat_layouts_are_selected_by_their_fields(spark):
    """Made-up rows in three source layouts, with columns that no layout knows."""
    told = spark.createDataFrame([(7, "q", None, "a")], "turns int, instruction string, input string, output string")
    assert [tuple(t) for t in chat.canonical_turns(told).first().turns] == [("user", "q"), ("assistant", "a")]
    spoken = spark.createDataFrame([([("human", "q"), ("gpt", "a")],), (None,)], "conversations array<struct<from:string,value:string>>")
    assert [[tuple(t) for t in r.turns] for r in chat.canonical_turns(spoken).collect()] == [[("user", "q"), ("assistant", "a")], []]
    with pytest.raises(ValueError, match="no known layout"):
        chat.canonical_turns(spark.range(1))


def near_copies() -> list[tuple[int | None, str | None]]:
    rows: list[tuple[int | None, str | None]] = []
    for group in range(4):
        base = prose(group, 60)
        for copy in range(12):
            text = list(base)
            for k in random.Random(copy).sample(range(60), copy // 2):
                text[k] = f"new{copy}{k}"
            rows.append((len(rows), " ".join(text)))
    odd = [None, "", " \n", "one", "ONE", "one two", rows[0][1], "x" * 5000, "x" * 5000]
    return rows + [(len(rows) + k, text) for k, text in enumerate(odd)] + [(None, "nobody"), (3, rows[20][1])]


def test_near_duplicates_match_all_pairs(spark):
    rows = near_copies()
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + 2]) for k in range(max(len(words) - 1, 1))} if words else set())
    root = {doc: doc for doc, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, (one, _) in enumerate(rows):
        for b, (other, _) in enumerate(rows[:a]):
            both = len(sets[a] & sets[b])
            if one is not None and other is not None and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(one), find(other)))
                root[high] = low
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, TEXTS), width=2).collect()
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id, r.kept) for r in found) == sorted(
        (str(doc), len(s), find(doc), find(doc) == doc) for (doc, _), s in zip(rows, sets, strict=True)
    )
    assert near_duplicates.near_duplicates(spark.createDataFrame([], TEXTS)).count() == 0


def test_small_buckets_are_compared_together(spark, monkeypatch):
    """Only large buckets get a task of their own, and both ways find the same groups."""
    docs = spark.createDataFrame(near_copies(), TEXTS)
    found = lambda: sorted(map(str, near_duplicates.near_duplicates(docs, width=2).collect()))
    with monkeypatch.context() as patched:
        patched.setattr(near_duplicates, "FEW", 0)
        expected = found()

    def refused(least, percent):
        def run(left: pa.Table, right: pa.Table) -> pa.Table:
            raise AssertionError(f"a task for {right.num_rows} rows")

        return run

    monkeypatch.setattr(near_duplicates, "_across", refused)
    assert found() == expected


def test_code_is_a_prefix_code_and_packs_back():
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144, 233, 377, 610])
    for limit in (4, 6, 18):
        lengths = token_files.code_lengths(counts, limit)
        assert lengths.max() <= limit and lengths[0] == 0
        assert sum(2.0 ** -lengths[lengths > 0]) == 1
        ids = np.random.default_rng(1).integers(1, 16, 1500)
        bits, checkpoints = token_files.pack(ids, lengths, token_files.canonical_codes(lengths))
        assert (token_files.unpack(bits, checkpoints, len(ids), token_files.decode_table(lengths)) == ids).all()


ODD_TEXTS = [None, "", " ", "  two  spaces ", "a\n\nb", "it's <|endoftext|>", "é ñ 日本 語", "aaaa" * 300, "x\u0085y z"]


def test_token_files_read_back(spark, tokenizers_dir, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    docs = spark.createDataFrame([(9 - k, text) for k, text in enumerate(ODD_TEXTS)], TEXTS).repartition(3)
    token_files.write_token_files(docs, path, f"{tmp_path}/files", end_id=2)
    start = 0
    for row in sorted(token_files.read_token_files(spark, f"{tmp_path}/files").collect()):
        ids = np.array(tokenizer.encode(ODD_TEXTS[9 - row.doc_id] or "", add_special_tokens=False).ids + [2], "<u4").tobytes()
        assert (row.start, row.n_tokens, zlib.crc32(row.ids)) == (start, len(ids) // 4, zlib.crc32(ids))
        start += row.n_tokens
    token_files.write_token_files(docs.limit(0), path, f"{tmp_path}/none", end_id=2)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def spaced_texts(seed: int) -> list[str]:
    """Made-up texts of words, marks and all kinds of white space in random order."""
    parts = ["a", "b", "the", " of", "'s", "1", "!", "é", "日", "“", "ł", " ", " ", "  ", "\n", "\r\n", "\t", "\x1c", "\x85", "\u00a0", "\u2009", "\u3000", "\u200b", "<|endoftext|>"]
    draw = random.Random(seed)
    return ["".join(draw.choices(parts, k=draw.randrange(25))) for _ in range(3000)]


def test_many_words_are_tokenized_as_one_text(tokenizers_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    encoder, given = byte_bpe.WordEncoder(path), []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return library.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counting()
    texts = [" ".join(f"{a}{b}" for b in WORDS) for a in WORDS]
    for group in (texts, spaced_texts(43)):
        expected = [library.encode(text, add_special_tokens=False).ids for text in group]
        assert [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoder(group)] == expected
        assert group is not texts or len(given) < len(WORDS) * 3


def test_sql_encoder_agrees_with_the_library(spark, tokenizers_dir):
    import tiktoken

    path = os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=bpe_sql.PATTERN, mergeable_ranks=bpe_sql.SqlEncoder(path).single, special_tokens={})
    for row in bpe_sql.encode_texts(spark.createDataFrame(list(enumerate(ODD_TEXTS)), TEXTS), path).collect():
        text = ODD_TEXTS[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text) and row.n_tokens == len(row.ids)
        assert bytes(row.decoded) == text.encode()


def test_token_ids_leave_a_task_in_small_batches(tokenizers_dir):
    """One large batch of made-up texts must not come out as one, for its ids take several times the memory of the texts."""
    path = os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken")
    texts = [None if k % 100 == 7 else " ".join(prose(k, 5)) for k in range(1201)]
    batch = pa.record_batch({"doc_id": pa.array([None, *range(1200)], pa.int64()), "text": texts})
    found = list(bpe_sql._over_texts(path, lambda n, ids, decoded: (n, decoded), ["n_tokens", "decoded"])(iter([batch])))
    assert max(part.num_rows for part in found) <= 250
    assert pa.Table.from_batches(found)["doc_id"].to_pylist() == batch["doc_id"].to_pylist()
    assert [data.decode() for part in found for data in part["decoded"].to_pylist()] == [text or "" for text in texts]


def test_remembered_words_do_not_grow_with_a_batch(tokenizers_dir, monkeypatch):
    """One batch of made-up texts that share no word."""
    monkeypatch.setattr(bpe_sql, "REMEMBERED", 1000)
    learn, held = bpe_sql.SqlEncoder.learn, []

    def watched(encoder, words):
        found = learn(encoder, words)
        held.append(len(encoder.known))
        return found

    monkeypatch.setattr(bpe_sql.SqlEncoder, "learn", watched)
    words = ["".join(letters) for letters in itertools.islice(itertools.product("abcdefghij", repeat=5), 10_000)]
    batch = pa.record_batch({"doc_id": range(1000), "text": [" ".join(words[k : k + 10]) for k in range(0, 10_000, 10)]})
    path = os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken")
    found = pa.Table.from_batches(bpe_sql._over_texts(path, lambda n, ids, decoded: (decoded,), ["decoded"])(iter([batch])))
    assert [data.decode() for data in found["decoded"].to_pylist()] == batch["text"].to_pylist()
    assert max(held) <= 1000 + 250 * 10


def test_each_piece_is_contracted_once(tokenizers_dir, monkeypatch):
    """Made-up words that differ only in the marks around them."""
    import tiktoken

    encoder, contracted = bpe_sql.SqlEncoder(os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken")), []
    contract = encoder._contract
    monkeypatch.setattr(encoder, "_contract", lambda parted: (contracted.extend(piece for _, piece in parted), contract(parted)))
    library = tiktoken.Encoding("own", pat_str=bpe_sql.PATTERN, mergeable_ranks=encoder.single, special_tokens={})
    for texts in ([f"so {word}{word}qx{mark}" for word in WORDS] for mark in ("", ",", ".\n", "!?")):
        assert [ids for _, ids, _ in encoder(texts)] == [",".join(map(str, library.encode_ordinary(text))) for text in texts]
    assert len(contracted) == len(set(contracted)) >= len(WORDS)
    texts = spaced_texts(44)
    assert [(ids, decoded.decode()) for _, ids, decoded in encoder(texts)] == [(",".join(map(str, library.encode_ordinary(text))), text) for text in texts]


def test_very_long_words_agree_with_the_library(tokenizers_dir):
    """Made-up words without a break: random letters, repetitions, both in turn, and letters of several bytes."""
    import tiktoken

    encoder = bpe_sql.SqlEncoder(os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=bpe_sql.PATTERN, mergeable_ranks=encoder.single, special_tokens={})
    draw = random.Random(40)
    words = ["".join(draw.choices(letters, k=draw.randrange(60, 400))) for letters in ("ab", "etaoinshr", "abcdefghijklmnopqrstuvwxyz", "日本語中文字é") for _ in range(60)]
    words += ["".join(letter * draw.randrange(1, 90) for letter in draw.choices("aeo", k=9)) for _ in range(20)]
    words += ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=30_000)), "a" * 30_000, " " * 5_001 + "x", "abcdefg" * 2_000]
    words.append(words[0] + "a" * 3_000 + words[150])
    for word, (n, ids, decoded) in zip(words, encoder(words), strict=True):
        expected = library.encode_ordinary(word)
        assert (n, ids, decoded) == (len(expected), ",".join(map(str, expected)), word.encode())


def test_repeated_passages_match_a_scan_in_order(spark):
    """Texts of few different made-up lines, so that windows overlap within and between documents."""
    draw = random.Random(41)
    rows = [(k, "\n".join(draw.choices(["a", " b", "c ", "d", "e", "", " "], k=draw.randrange(14)))) for k in range(80)]
    seen, expected = set(), {}
    for doc, text in rows:
        lines = text.split("\n")
        filled = [k for k, line in enumerate(lines) if line.strip(" ")]
        gone = set()
        for three in zip(filled, filled[1:], filled[2:]):
            window = tuple(lines[k].strip(" ") for k in three)
            gone.update(three if window in seen else ())
            seen.add(window)
        expected[doc] = ("\n".join(line for k, line in enumerate(lines) if k not in gone), len(gone))
    docs = spark.createDataFrame([*rows[40:], *rows[:40], rows[79]], TEXTS).repartition(5)
    found = line_dedup.drop_repeated_passages(docs).collect()
    assert len(found) == 81 and any(n for _, n in expected.values())
    assert all((r.text, r.n_removed) == expected[r.doc_id] for r in found)


def test_repeated_passages_stay_once(spark):
    passage = "first line\n  second line\n\nthird line"
    rows = [
        (1, f"{passage}\nown end"),
        (2, f"own start\n{passage}\n"),
        (3, "first line\nsecond line"),
        (4, None),
        (5, passage.replace("third", "other")),
        (None, "a\na\na\na\na"),
    ]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], f"{TEXTS}, key string")
    found = {r.doc_id: r for r in line_dedup.drop_repeated_passages(docs).collect()}
    assert (found[2].text, found[2].n_removed, found[2].key) == ("own start\n\n", 3, "kept")
    assert (found[None].text, found[None].n_removed) == ("a", 4)
    assert all(found[k].text == dict(rows)[k] and found[k].n_removed == 0 for k in (1, 3, 4, 5))
    assert line_dedup.drop_repeated_passages(docs.limit(0)).count() == 0


def test_a_filter_on_the_result_cleans_texts_only_once(spark, capsys):
    """Cleaning a text twice takes twice the time and twice the Python workers."""
    docs = spark.createDataFrame([(1, "a\nb\nc"), (2, "a\nb\nc"), (3, "d")], TEXTS)
    found = line_dedup.drop_repeated_passages(docs).where("n_removed = 0 or text != ''")
    found.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert sorted((r.doc_id, r.text) for r in found.collect()) == [(1, "a\nb\nc"), (3, "d")]


def test_benchmark_passages_are_found_with_replaced_words(spark):
    item = prose(50, 30)
    replaced = [w if k % 9 else "other" for k, w in enumerate(item)]
    rows = [
        (1, " ".join(prose(51, 40) + item[5:16] + prose(52, 40))),
        (2, " ".join(replaced)),
        (3, " ".join(prose(53, 200) + item[:8])),
        (4, None),
        (5, " ".join(item).upper()),
    ]
    docs = spark.createDataFrame(rows, TEXTS)
    items = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None)], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.first_word, r.n_words, r.n_equal) for r in decontamination.benchmark_overlaps(docs, items).collect()}
    assert found.keys() == {1, 2, 5}
    assert found[1] == (1, 40, 11, 11) and found[5] == (1, 0, 30, 30)
    assert decontamination.benchmark_overlaps(docs, items.limit(0)).count() == 0


def test_benchmark_overlaps_match_all_alignments(spark):
    """Made-up documents with parts of made-up items, up to a third of their words replaced, against every document and item in every step."""
    draw = random.Random(42)
    items = [prose(80 + k, draw.randrange(8, 40)) for k in range(8)]
    items[1][:12] = items[0][:12]
    docs = []
    for k in range(60):
        item = draw.choice(items)
        begin = draw.randrange(len(item))
        part = [w if draw.random() > draw.choice([0, 0.1, 0.3]) else "other" for w in item[begin : begin + draw.randrange(5, 40)]]
        docs.append(prose(200 + k, draw.randrange(20)) + part + prose(300 + k, draw.randrange(20)))
    expected = {}
    for (d, doc), (i, item) in itertools.product(enumerate(docs), enumerate(items)):
        sizes = [0]
        for shift in range(1 - len(item), len(doc)):
            lo, hi = max(shift, 0), min(shift + len(item), len(doc))
            begin, end = decontamination.longest_overlap(np.array([doc[k] == item[k - shift] for k in range(lo, hi)], bool), 80)
            sizes.append(end - begin)
        if max(sizes) >= 10:
            expected[d, i] = max(sizes)
    rows = [(k, " ".join(words)) for k, words in enumerate(docs)]
    tests = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(items)], "item_id long, text string")
    found = decontamination.benchmark_overlaps(spark.createDataFrame([*rows, rows[0]], TEXTS), tests).collect()
    assert len(expected) > 20 and len(found) == len(expected)
    assert {(r.doc_id, r.item_id): r.n_words for r in found} == expected


def test_seeds_of_many_words_need_little_memory():
    class Nothing:
        value = bytes(decontamination.FILTER_BITS // 8)

    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": [" ".join(prose(53, 300_000))]})
    list(decontamination._runs(Nothing, 30)(iter([batch])))
    tracemalloc.start()
    list(decontamination._runs(Nothing, 30)(iter([batch])))
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 60 << 20


def test_any_single_replacement_leaves_a_seed():
    assert all(any(mask[k] == "0" for mask in decontamination.MASKS) for k in range(decontamination.SPAN))


def test_every_overlap_with_enough_equal_words_leaves_a_seed():
    def seeded(size: int, replaced: tuple[int, ...]) -> bool:
        ignored = [{k for k, c in enumerate(mask) if c == "0"} for mask in decontamination.MASKS]
        windows = [{k - at for k in replaced if at <= k < at + decontamination.SPAN} for at in range(size - decontamination.SPAN + 1)]
        return any(window <= own for window in windows for own in ignored)

    assert all(seeded(10, pair) for pair in itertools.combinations(range(10), 2))
    assert all(seeded(15, three) for three in itertools.combinations(range(15), 3))


def test_benchmark_passages_are_found_with_a_fifth_of_their_words_replaced(spark):
    """Made-up items; all their two-word replacements in ten words, three close ones in fifteen, and every fifth word."""
    item = prose(60, 59)
    cases = [(10, pair) for pair in itertools.combinations(range(1, 9), 2)]
    cases += [(15, three) for three in itertools.combinations(range(5, 10), 3)]
    cases += [(size, tuple(range(first, size - 1, 5))) for size in (16, 31, 56) for first in (2, 4)]
    rows = []
    for k, (size, replaced) in enumerate(cases):
        passage = [f"other{w}" if w in replaced else item[w] for w in range(size)]
        rows.append((k, " ".join([f"before{w}" for w in range(30)] + passage + [f"after{w}" for w in range(30)])))
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: (r.first_word, r.n_words, r.n_equal) for r in decontamination.benchmark_overlaps(spark.createDataFrame(rows, TEXTS), items).collect()}
    expected = {k: (30, size, size - len(replaced)) for k, (size, replaced) in enumerate(cases)}
    assert found == expected
    with pytest.raises(ValueError, match="80 percent"):
        decontamination.benchmark_overlaps(items, items, percent=70)


def test_longest_overlap_matches_all_stretches():
    draw = random.Random(61)
    rows = [[draw.random() < 0.75 for _ in range(draw.randrange(40))] for _ in range(300)]
    rows.append([True] * 9 + [False] * 15 + [True, False, True, True, True, True, True, True, False, True])
    for equal in rows:
        sizes = [b - a for a in range(len(equal)) for b in range(a + 1, len(equal) + 1) if equal[a] and equal[b - 1] and 5 * sum(equal[a:b]) >= 4 * (b - a)]
        begin, end = decontamination.longest_overlap(np.array(equal, bool), 80)
        assert end - begin == max(sizes, default=0)
        assert 5 * sum(equal[begin:end]) >= 4 * (end - begin)


def test_quality_tells_good_text_from_noise(spark):
    """Made-up prose against made-up shouting; only good labels and the prior are learned from."""
    rows = [(k, " ".join(prose(k, 80)) if k % 4 else "!!! ".join(prose(k, 80)).upper()) for k in range(400)]
    docs = spark.createDataFrame([*rows, (400, None), (401, "")], TEXTS)
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(300)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, labels).collect()}
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[k] >= quality.KEPT_FROM) == (k % 4 > 0) for k, _ in rows)
    assert {r.score for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_losses_follow_counted_word_pairs(spark):
    rows = [(1, "a b a b"), (2, " a b\n\nc c "), (3, None), (4, "zz"), (None, "a b a b"), (4, "b a"), (5, " \n")]
    docs = spark.createDataFrame(rows, TEXTS)
    found = lm_scoring.cross_entropy_difference(docs, spark.createDataFrame([(1,), (1,), (2,), (None,)], "doc_id long")).collect()
    vocabulary = {w for _, t in rows for w in (t or "").split()}

    def loss(text: str, corpus: list[str]) -> float:
        """The same estimate from plain dictionaries."""
        pairs = Counter(p for t in corpus for p in itertools.pairwise(["", *t.split()]))
        words, before = Counter(w for t in corpus for w in t.split()), Counter()
        for (first, _), n in pairs.items():
            before[first] += n
        total = 0.0
        for first, word in itertools.pairwise(["", *text.split()]):
            alone = (words[word] + lm_scoring.PRIOR / len(vocabulary)) / (words.total() + lm_scoring.PRIOR)
            total -= np.log2((pairs[first, word] + lm_scoring.PRIOR * alone) / (before[first] + lm_scoring.PRIOR))
        return total / len(text)

    def others(k: int, own: list[int]) -> list[str]:
        return [rows[i][1] or "" for i in own if i != k]

    expected = [(k, len(t), loss(t, others(i, [0, 1])), loss(t, others(i, range(len(rows))))) if t and t.split() else (k, len(t or ""), None, None) for i, (k, t) in enumerate(rows)]
    key = lambda r: (str(r[0]), r[1])
    for got, want in zip(sorted(found, key=key), sorted(expected, key=key), strict=True):
        assert tuple(got[:2]) == want[:2]
        assert got.target_loss == (want[2] and pytest.approx(want[2])) and got.background_loss == (want[3] and pytest.approx(want[3]))
    scores = {r.doc_id: r.score for r in found}
    assert scores[3] is None and scores[5] is None
    assert lm_scoring.cross_entropy_difference(docs.limit(0), docs).count() == 0


def test_word_order_tells_the_target_from_the_background(spark):
    """Made-up texts of the same words, in the order of the target or reversed."""
    rows = [(k, " ".join(prose(70, 60)[:: 1 if k % 2 else -1])) for k in range(20)]
    scores = {r.doc_id: r.score for r in lm_scoring.cross_entropy_difference(spark.createDataFrame(rows, TEXTS), spark.createDataFrame([(k,) for k in range(1, 10, 2)], "doc_id long")).collect()}
    assert max(scores[k] for k in range(11, 20, 2)) < min(scores[k] for k in range(0, 20, 2)) - 0.2


def test_scores_do_not_depend_on_the_pieces(spark, monkeypatch):
    """Made-up texts, some of them copies, null or under a repeated or missing id."""
    rows = [*((k % 50, " ".join(prose(k % 40, 30))) for k in range(60)), (None, "a b"), (None, None), (70, "A a")]
    docs, targets = spark.createDataFrame(rows, TEXTS), spark.createDataFrame([(k,) for k in range(0, 80, 3)], "doc_id long")

    def scores() -> list[tuple]:
        return sorted(((r.doc_id or -1, r.n_bytes, round(r.score or 0, 9)) for r in lm_scoring.cross_entropy_difference(docs, targets).collect()))

    whole = scores()
    monkeypatch.setattr(lm_scoring, "PIECE_BYTES", 1000)
    assert len(whole) == len(rows) and scores() == whole


def test_a_piece_sends_each_pair_once_and_in_little_room():
    texts = [" ".join(prose(k % 100, 200)) for k in range(400)]
    piece = pa.table({"doc_id": range(400), "text": texts, "listed": [True] * 400, "piece": [0] * 400})
    sent = lm_scoring._listed(3)(piece)
    pairs = {p for t in texts for p in itertools.pairwise(["", *t.split()])}
    assert sum(r["n"] for r in sent.to_pylist() if r["kind"] == 0) == len(pairs)
    assert sum(sent[c].nbytes for c in ("keys", "target", "background")) < 9 * sum(sent["n"].to_pylist())


def test_different_word_pairs_never_share_a_count(spark):
    texts = [f"w{k} v{k}" for k in range(200_000)]
    counts = lm_scoring.count_pairs(spark.createDataFrame([(" ".join(texts), True)], "text string, target boolean"))
    assert counts.count() == 399_999 + 1 and counts.where("background != 1 or target != 1").count() == 0
