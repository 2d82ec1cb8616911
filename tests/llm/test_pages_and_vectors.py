"""Searches, address rules and languages on small made-up rows."""

import numpy as np
import pytest

from storelens.llm import language
from storelens.llm.language import page_languages, train_text_model
from storelens.llm.url_filter import filter_urls
from storelens.llm.vector_search import search_block, top_inner_products


def test_search_matches_brute_force(spark):
    random = np.random.default_rng(0)
    vectors = random.integers(-3, 4, (300, 6))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, [1] * 6), (400, None), (401, [None] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = top_inner_products(table.where("vec_id % 20 = 0"), table, k=7).collect()
    for query in range(0, 300, 20):
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:7]
        assert [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])] == order


def test_wide_cells_still_give_exact_results():
    random = np.random.default_rng(1)
    vectors = random.integers(-100_000, 100_000, (500, 8))
    ids = np.arange(500)
    queries, found, scores = search_block(ids[:20], vectors[:20], ids, vectors, 5)
    for q in range(20):
        exact = vectors @ vectors[q]
        exact[q] = np.iinfo(np.int64).min
        assert scores[queries == q].tolist() == sorted(exact, reverse=True)[:5]


def test_rules_come_before_the_model(spark):
    urls = ["https://A.Shop.org/es/1?x", "http://shop.org", "http://buy-cheap-pills.test/x#/y", "mail:me", None, "http://notshop.org/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("org", "/", "allow"), ("shop.org", "/es/", "block")]
    found = {r.page_id: r for r in filter_urls(pages, rules).collect()}
    assert (found[0].host, found[0].path, found[0].rule, found[0].verdict) == ("a.shop.org", "/es/1", "shop.org/es/", "block")
    assert found[1].path == "" and found[1].rule is None
    assert found[2].path == "/x" and found[2].verdict == "block"
    assert found[3].host == found[4].host == "" and found[5].rule == "org/"


@pytest.mark.parametrize("hot_hosts", [1, 3, 1000])
def test_host_decides_where_text_is_silent(spark, monkeypatch, hot_hosts):
    monkeypatch.setattr(language, "HOT_HOSTS", hot_hosts)
    german, english = "der die das und nicht eine schule " * 5, "the and that with this school from " * 5
    sample = spark.createDataFrame([(german, "de"), (english, "en")], "text string, lang string")
    model = train_text_model(sample, ["de", "en"])
    page = lambda text, lang: f'<html lang="{lang}"><script>the the</script><p>{text}</p></html>'
    rows = [(i, f"http://a.test/{i}", page(german, "de")) for i in range(20)]
    rows += [(50 + i, f"http://b.test/{i}", page(english, "en")) for i in range(20)]
    rows += [(98, "http://a.test/x", None), (99, "http://b.test/x", ""), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.lang for r in page_languages(pages, model, ["de", "en"]).collect()}
    assert len(found) == len(rows) and found[98] == "de" and found[99] == "en"
    assert all(found[i] == "de" for i in range(20)) and found[55] == "en"


def test_markup_that_never_ends_is_read_once():
    text = "<p>ab &amp; cd</p><!-- x -->" + "<script>x" * 50_000 + "<" * 500_000
    assert language.HIDDEN.sub("", text) == "ab  cd"
    assert language.DECLARED.search("<html " * 200_000) is None
