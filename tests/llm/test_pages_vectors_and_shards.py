"""Page texts, url rules, vector search and shards on small rows made up for the tests."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulcheck.llm import exact_topk, hilbert_shards, html_extract, url_rules

from .conftest import SCHEMA, documents

PROSE = "The harvest was late this year, and most of the barges waited for two weeks at the upper lock."
PAGE = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p>";</script></head><body>
<header><a href="/">Home</a></header><nav><ul><li><a href="/a">News</a><li><a href="/b">Shop</a></ul></nav>
<div id="cookie-notice">We use cookies.</div><!-- <p>old</p> --><div class="ad">Buy now!</div>
<{{tag}}><h1>Late &amp; slow</h1><p><b>{PROSE}<br><p>Short.</p><p>{PROSE} a&#60;b&nbsp;c</p>
<div class="comments"><p>{PROSE}</p></div></{{end}}><aside><p>{PROSE}</p></aside><form>Mail <input name="m"></form>
<footer>&copy; 2021</footer>"""


@pytest.mark.parametrize("tag,end", [("article", "article"), ("div class='post-content'", "div"), ("main", "main")])
def test_main_text_leaves_boilerplate_out(tag, end):
    page = PAGE.replace("{tag}", tag).replace("{end}", end)
    assert html_extract.main_text(page).split("\n") == ["Late & slow", PROSE, "Short.", f"{PROSE} a<b c"]


@pytest.mark.parametrize("start", [
    '<div class="content with-sidebar"><article>', '<div class="with-sidebar"><article>', '<div class="has-comments"><main>',
    '<div id="page" class="no-ads"><div class="sidebar-right"><article>', '<div class="content with-sidebar"><section>'])
def test_layout_names_do_not_cost_the_article(start):
    page = f"""<body class="sidebar"><nav class="menu"><a href="/">Home</a></nav>{start}<header class="entry-header"><h1>Late</h1></header><p>{PROSE}</p>
<p>{PROSE}</p></article></main></section><div class="comments-area"><article><p>{PROSE}</p></article></div>
<div class="sidebar"><article><p>{PROSE}</p></article></div></div></div>"""
    headline = [] if "section" in start else ["Late"]
    assert html_extract.main_text(page).split("\n") == [*headline, PROSE, PROSE]


@pytest.mark.parametrize("name", ["related-posts", "sidebar", "comments", "content comments"])
def test_articles_beside_the_main_text_stay_out(name):
    page = f'<div class="post"><p>{PROSE}</p><p>{PROSE}</p></div><div class="{name}"><article><p>{PROSE}</p></article></div>'
    assert html_extract.main_text(page).split("\n") == [PROSE, PROSE]


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "u", ""), (3, "u", "<p"), (4, "u", "<article><p>One two"), (5, "u", "<div " * 3000)]
    got = html_extract.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [(r.page_id, r.text, r.n_chars) for r in got] == [(1, "", 0), (2, "", 0), (3, "", 0), (4, "One two", 7), (5, "", 0)]


def test_minimum_cut_is_the_cheapest_labelling():
    r = random.Random(4)
    for _ in range(150):
        n = r.randint(1, 8)
        score = [r.uniform(-3, 3) for _ in range(n)]
        edges = [{} for _ in range(n)]
        for i, j in itertools.combinations(range(n), 2):
            if r.random() < 0.5:
                edges[i][j] = edges[j][i] = r.uniform(0, 3)
        cost = lambda x: sum(abs(s) for s, c in zip(score, x) if c != (s > 0)) + sum(
            w for i in range(n) for j, w in edges[i].items() if i < j and x[i] != x[j])
        best = min(map(cost, itertools.product([True, False], repeat=n)))
        assert cost(html_extract.minimum_cut(score, edges)) == pytest.approx(best)


def test_url_rules_match_trying_every_rule(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
             ("a.example.net", "/", "block")]
    hosts = ["example.net", "x.a.example.net", "b.example.net", "myexample.net", "net", "Example.COM", "w.example.com", "org",
             "x.y.org", "zorg", "a.example.nett", ""]
    urls = [f"http://{h}{p}" for h in hosts for p in ["/en/1?q=/de/", "/de/", "/fr/x#y", "/", "", "?a/fr/"]] + [None, "/en/", "ftp"]
    got = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"),
                               spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    for r in got:
        url = urls[r.page_id] or ""
        rest = url.partition("://")[2].split("?")[0].split("#")[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fit = [(len(h + p), h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        want = max(fit, default=(0, None, "allow"))
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *want[1:]), url
    assert len(got) == len(urls)


def test_top_k_matches_all_products(spark, monkeypatch):
    monkeypatch.setattr(exact_topk, "_VECTORS", 64)
    monkeypatch.setattr(exact_topk, "_QUERIES", 8)
    r = np.random.default_rng(3)
    v = r.normal(size=(300, 6)).round(1)
    v[50:90] = v[0]
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(300, None), (301, [1.0, None]), (302, [float("nan")] * 6), (303, [float("inf")] * 6)]
    got = exact_topk.exact_top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0)
    q = np.floor(v * 256).astype(int)
    want = {}
    for i in range(0, 300, 10):
        best = sorted((-int(q[i] @ q[j]), j) for j in range(300) if j != i)[:5]
        want |= {(i, n + 1): (j, -s) for n, (s, j) in enumerate(best)}
    assert {(x.query_id, x["rank"]): (x.vec_id, x.score) for x in got.collect()} == want


def test_few_vectors_give_few_results(spark):
    rows = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in exact_topk.exact_top_k(rows, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 256 * 512)]
    assert exact_topk.exact_top_k(rows.where("false"), F.lit(True)).collect() == []


@pytest.mark.parametrize("dims,bits", [(2, 4), (3, 3)])
def test_hilbert_curve_steps_to_a_neighbour(dims, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
    place = hilbert_shards.hilbert_index(cells, bits)
    path = cells[np.argsort(place)]
    assert sorted(place) == list(range(len(cells))) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_and_gapless(spark, docs, texts, no_docs):
    got = hilbert_shards.shard_report(docs).collect()
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(8)}
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    assert all(x == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert hilbert_shards.shard_report(no_docs).collect() == []


def test_sources_with_a_common_start_get_their_own_shards(spark):
    rows = [(i, "x", "en", f"crawl-{2020 + i % 8}", 1) for i in range(400)]
    found = hilbert_shards.shard_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 400 and len({(r.shard, r.doc_id % 8) for r in found}) == 8


def test_written_shards_hold_all_columns(spark, texts, tmp_path):
    docs = documents(spark, texts).withColumn("rank", F.lit(1)).withColumn("total", F.lit("x"))
    hilbert_shards.write_shards(docs, [F.col("n_chars")], 3, str(tmp_path / "s"))
    back = spark.read.parquet(str(tmp_path / "s"))
    assert back.count() == len(texts) and {"rank", "total", "text"} <= set(back.columns)
