"""URL filter, vector search, components and the pipeline on small made-up rows."""

from __future__ import annotations

import os

import numpy as np
import pytest

from lendpulse.llm import url_filter, vector_search
from lendpulse.llm.components import components


def test_longest_rule_decides(spark):
    urls = {
        1: ("http://a.Example.com/en/1?x=1", "a.example.com", "/en/1", "example.com/en/", "block"),
        2: ("https://m.www.example.com/en/#top", "m.www.example.com", "/en/", "www.example.com/en/", "allow"),
        3: ("http://example.com", "example.com", "", None, None),
        4: ("http://b.net/es/x/?q", "b.net", "/es/x/", "net/es/", "block"),
        5: ("no scheme", "", "", None, None),
        6: (None, "", "", None, None),
        7: ("http://other-net/es/", "other-net", "/es/", None, None),
    }
    pages = spark.createDataFrame([(k, v[0], "") for k, v in urls.items()], "page_id long, url string, host string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    for k, (_, host, path, rule, verdict) in urls.items():
        assert (found[k].host, found[k].path, found[k].rule) == (host, path, rule)
        assert found[k].verdict == verdict if verdict else found[k].verdict in ("allow", "block")
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_trees_learn_from_the_url_text(spark):
    """Made-up labelled URLs: the bad ones carry long numbers."""
    labelled = [(f"http://site{k % 7}.org/" + ("page" if k % 2 else f"{k:012d}"), k % 2) for k in range(400)]
    pages = spark.createDataFrame([(0, "http://new.org/page"), (1, "http://new.org/000000009999")], "page_id long, url string")
    found = url_filter.judge_urls(pages, rules=url_filter.CRAWL_RULES, labelled=spark.createDataFrame(labelled, "url string, label int"))
    assert {r.page_id: r.verdict for r in found.collect()} == {0: "allow", 1: "block"}


def test_search_finds_the_nearest_with_copies_and_unusable_vectors(spark):
    chance = np.random.default_rng(3)
    vectors = {k: chance.standard_normal(24).astype(np.float32).tolist() for k in range(300)}
    vectors |= {k: vectors[5] for k in range(300, 340)}
    odd = {900: None, 920: [0.0] * 24, 940: [float("nan")] * 24, 960: [None] * 24, 980: [1.0]}
    table = spark.createDataFrame(list((vectors | odd).items()), "id long, vector array<float>")
    found = vector_search.nearest_vectors(table, table.where("id % 20 = 0"), count=20, lists=4, probes=4).collect()
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    right = 0
    for query in range(0, 340, 20):
        score = matrix @ matrix[query]
        score[query] = -np.inf
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 21))
        right += len({r.vec_id for r in own} & set(ids[np.lexsort((ids, -score))[:20]].tolist()))
    assert right >= 0.95 * 17 * 20
    assert len(found) == 17 * 20
    assert vector_search.nearest_vectors(table.limit(0), table).count() == 0


@pytest.mark.parametrize("size", [500, 3000])
def test_default_settings_find_nine_of_ten_neighbours(spark, size):
    chance = np.random.default_rng(size)
    matrix = chance.standard_normal((size, 32)).astype(np.float32)
    table = spark.createDataFrame([(k, row.tolist()) for k, row in enumerate(matrix)], "id long, vector array<float>")
    found = vector_search.nearest_vectors(table, table.where("id % 20 = 0")).collect()
    scores = matrix[::20].astype(float) @ matrix.T.astype(float)
    scores[np.arange(len(scores)), np.arange(0, size, 20)] = -np.inf
    nearest = {(20 * query, int(k)) for query, row in enumerate(scores) for k in np.argsort(-row)[:20]}
    assert len(found) == len(nearest)
    assert len({(r.query_id, r.vec_id) for r in found} & nearest) >= 0.9 * len(nearest)


def test_components_of_a_chain_a_star_and_odd_links(spark):
    chain = [(k, k + 1) for k in range(10, 60)]
    star = [(100, k) for k in range(101, 160)]
    rows = [*chain, *star, (5, 5), (None, 3), (60, 10), (200, 199)]
    found = {r.node: r.root for r in components(spark.createDataFrame(rows, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(11, 61), 10), **dict.fromkeys(range(101, 160), 100), 200: 199}


def test_pipeline_keeps_clean_text_and_drops_the_rest(spark, sf0001):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf0001)
        assert out.columns == docs.columns
        assert 0 < out.count() <= docs.count()
    assert corpus_pipeline.run(spark, sf0001).columns == ["doc_id", "n_tokens", "ids"]
