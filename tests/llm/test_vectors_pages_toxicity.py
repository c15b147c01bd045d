"""Vector search and de-duplication, page texts and toxicity against brute force or held-out accuracy."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from quarry.llm import components, embedding_dedup, html_text, toxicity, vector_search
from quarry.operators.links import connected_components

#: Made-up vectors: a tight group, copies, ties, and some that cannot be compared.
random.seed(2)
NAN, INF = float("nan"), float("inf")


def made_up():
    gauss = lambda n: [random.gauss(0, 1) for _ in range(n)]
    centre = gauss(16)
    rows = [(i, gauss(16)) for i in range(1, 200)]
    rows += [(i, [x + random.gauss(0, 0.1) for x in centre]) for i in range(200, 260)]
    rows += [(i, [2 * x for x in rows[4][1]]) for i in range(260, 264)]
    rows += [(300, None), (301, [0.0] * 16), (302, [NAN] * 16), (303, [INF] * 16), (304, [None] * 16), (305, [1.0, 2.0]), (306, []), (None, gauss(16)), rows[7]]
    return rows


@pytest.fixture(params=["made up", "empty", "sf0.01", "odd"])
def vectors(request, spark):
    if request.param in ("made up", "empty"):
        return spark.createDataFrame(made_up() if request.param == "made up" else [], "vec_id long, embedding array<double>")
    return spark.read.parquet(f"{data_dir()}/{request.param}/embeddings.parquet")


def usable(rows):
    """Comparable vectors by id, and the cosines of all pairs."""
    good = {}
    for r in rows:
        v = r["embedding"]
        if r["vec_id"] is not None and v and None not in v and all(map(math.isfinite, v)) and any(v):
            good[r["vec_id"]] = min(v, good.get(r["vec_id"], v))
    size = max({len(v) for v in good.values()}, key=lambda n: sum(len(v) == n for v in good.values()), default=0)
    good = {i: v for i, v in good.items() if len(v) == size}
    x = np.array(list(good.values()), float).reshape(len(good), size)
    x = x / np.linalg.norm(x, axis=1, keepdims=True) if len(good) else x
    return np.array(list(good)), x @ x.T


def test_nearest_neighbours_reach_the_recall(vectors):
    ids, cosine = usable(vectors.collect())
    got = {}
    for r in vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 5 = 0")).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    asked = [i for i in range(len(ids)) if ids[i] % 5 == 0]
    assert set(got) == {ids[i] for i in asked}
    hits = 0
    position = {v: i for i, v in enumerate(ids)}
    for i in asked:
        found = sorted(got[ids[i]])
        assert [r for r, *_ in found] == [1, 2, 3, 4, 5]
        assert [(-round(s, 12), v) for _, v, s in found] == sorted((-round(s, 12), v) for _, v, s in found)
        assert all(s == pytest.approx(cosine[i, position[v]], abs=1e-12) and v != ids[i] for _, v, s in found)
        best = sorted((-round(cosine[i, j], 12), ids[j]) for j in range(len(ids)) if j != i)[:5]
        hits += len({v for _, v in best} & {v for _, v, _ in found})
    assert hits >= 0.9 * 5 * len(asked)


def test_few_vectors_are_all_found(spark):
    rows = spark.createDataFrame([(i, [float(i == j) for j in range(4)]) for i in range(4)], "vec_id long, embedding array<float>")
    got = vector_search.nearest_neighbours(rows, rows).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in got) == [(q, k + 1, v) for q in range(4) for k, v in enumerate(x for x in range(4) if x != q)]


def test_duplicate_vectors_equal_brute_force(vectors):
    rows = vectors.collect()
    ids, cosine = usable(rows)
    near = (cosine >= 0.9) & ~np.eye(len(ids), dtype=bool)
    root = ids[components.local_roots(len(ids), *np.nonzero(near))] if len(ids) else ids
    smallest = {r: min(ids[root == r]) for r in set(root)}
    want = {i: (int(n), int(smallest[r])) for i, n, r in zip(ids, near.sum(1), root)}
    got = embedding_dedup.duplicate_vectors(vectors).collect()
    assert sorted(str(r["vec_id"]) for r in got) == sorted(str(r["vec_id"]) for r in rows)
    for r in got:
        assert (r["n_links"], r["component_id"]) == want.get(r["vec_id"], (0, r["vec_id"]))
        assert r["kept"] == (r["vec_id"] == r["component_id"])


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 540)] + [(7, 7), (520, 3), (900, 901), (901, 900)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    want = {i: 100 for i in range(100, 161)} | {i: 3 for i in (3, *range(500, 540))} | {900: 900, 901: 900}
    assert got == want


#: Made-up pages, each with the text that a reader would call the article.
PAGES = [
    ("<html><head><title>T</title></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav><article><h1>Big &amp; small</h1><p>One <b>t</b>wo.<br>Three</p><p>End</p></article><footer>Foot here</footer>", "Big & small One two. Three End"),
    ("<body><div class='menu'>a b c d</div><div class='content'><h2>Head</h2><p>Text of the story goes on and on.</p><div class='ad banner'>Buy this now</div><ul><li>first</li><li>second</li></ul><p>Last</p></div><div id='comments'><p>I like this story a lot, thanks for it all</p></div></body>", "Head Text of the story goes on and on. first second Last"),
    ("<main><header><h1>Title</h1></header><p>Body text</p><form><p>Your mail</p><input name=x></form></main><aside><p>More stories to read on this site today</p></aside>", "Title Body text"),
    ("<p>Only a paragraph &lt;b&gt; &#233;\n\t with  space", "Only a paragraph <b> é with space"),
    ("<script>if (a<b) x('</p>')</script><style>p{}</style><!-- no <p>hidden</p> --><p title=\"a > b\">Seen", "Seen"),
    (None, ""), ("", ""), ("<nav>only menu</nav>", ""), ("<p", "<p"),
]


def test_article_text_of_made_up_pages(spark):
    rows = spark.createDataFrame([(i, None, p, "x") for i, (p, _) in enumerate(PAGES)], "page_id long, url string, html string, text string")
    for weights in ({}, html_text.learn_weights(rows)):
        got = {r["page_id"]: (r["text"], r["n_chars"]) for r in html_text.extract_text(rows, weights).collect()}
        assert got == {i: (t, len(t)) for i, (_, t) in enumerate(PAGES)}


#: Made-up pages whose article or heading stands in a part named like something beside it.
STORY = "<p>The story goes on for a while and then it ends well.</p>"
WRAPPED = [
    (f"<article><header class='entry-header'><h1>Big title</h1></header>{STORY}</article>", "Big title "),
    (f"<div class='content has-sidebar'><article><h1>Big title</h1>{STORY}</article><div class='sidebar'><p>Other posts</p></div></div>", "Big title "),
    (f"<div class='content has-sidebar'><h1>Big title</h1>{STORY}<div class='sidebar'><p>Other posts</p></div></div>", "Big title "),
    (f"<form id='page'><nav>Home</nav><div class='text'><h1>Big title</h1>{STORY}</div><footer>Foot</footer></form>", "Big title "),
    (f"<article><h1>Big title</h1>{STORY}</article><div id='comments'><article><h2>Ann</h2><p>I like it</p></article></div>", "Big title "),
]


def test_article_text_inside_wrappers():
    for page, title in WRAPPED:
        assert html_text.main_text(page, {}) == title + "The story goes on for a while and then it ends well."


def test_elements_without_end_tags_end_with_the_next():
    page = "<article><h1>T</h1><p class='notice'>Read this first<p>Two is the long story<ul><li class='share'>Send<li>one<ul><li>a</ul><li>two</ul><table><tr><td class='ad'>buy<td>cell<tr><td>last</table></article>"
    assert html_text.main_text(page, {}) == "T Two is the long story one a two cell last"
    assert html_text.main_text("<div class='page-header-fixed'><p>All there is</p></div>", {}) == "All there is"


def test_vectors_of_several_lengths_are_compared_among_themselves(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 0.0, 0.0]), (4, [5.0, 0.1, 0.0]), (5, [1.0]), (6, [1.0, 0.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embedding_dedup.duplicate_vectors(vectors).collect()}
    assert found == {1: (1, 1), 2: (1, 1), 3: (2, 3), 4: (2, 3), 5: (0, 5), 6: (2, 3)}
    near = vector_search.nearest_neighbours(vectors, vectors, k=2).collect()
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in near} == {(1, 1, 2), (2, 1, 1), (3, 1, 6), (3, 2, 4), (4, 1, 3), (4, 2, 6), (6, 1, 3), (6, 2, 4)}


def test_article_text_equals_the_marked_article(spark):
    import html as entities
    import re

    pages = spark.read.parquet(f"{data_dir()}/sf0.01/pages.parquet")
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(pages, html_text.learn_weights(pages)).collect()}
    for r in pages.collect():
        article = re.search("<article>(.*?)</article>", r["html"], re.S)[1]
        text = re.sub(r"</?b>", "", article)
        assert got[r["page_id"]] == " ".join(entities.unescape(re.sub(r"</?(?:p|h1|br)>", " ", text)).split())


def test_long_page_takes_linear_time(spark):
    rows = spark.createDataFrame([(1, "u", "<div>" * 3000 + "<p>word " * 30_000)], "page_id long, url string, html string")
    assert html_text.extract_text(rows, {}).first()["n_chars"] == 5 * 30_000 - 1


def test_maximal_segments_equal_their_definition():
    random.seed(4)
    for _ in range(500):
        scores = [random.choice([-3, -2, -1, 1, 2, 4]) for _ in range(random.randint(0, 12))]

        def split(a, b):
            parts = [(sum(scores[i:j]), -(j - i), i, j) for i in range(a, b) for j in range(i + 1, b + 1)]
            best = max(parts, default=(0, 0, 0, 0))
            if best[0] <= 0:
                return []
            # The best part, extended over neighbours that add nothing, is found first, then both sides.
            total, _, i, j = best
            return [*split(a, i), (i, j, total), *split(j, b)]

        got = toxicity.maximal_segments(scores)
        assert sorted(got) == sorted(split(0, len(scores)))
        assert all(sum(scores[a:b]) == t > 0 for a, b, t in got)


def test_toxicity_on_held_out_documents(spark):
    tables = f"{data_dir()}/sf0.1"
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    held = F.col("doc_id") % 5 == 0
    model = toxicity.fit_toxicity(labels.where(~held).join(docs, "doc_id").select("text", "toxic"))
    rows = toxicity.score_toxicity(docs, model).join(labels, "doc_id").where(held).select("toxic", "score").toPandas()
    found, true = rows["score"] >= 0.5, rows["toxic"] == 1
    assert (found & true).sum() >= 0.85 * true.sum()
    assert (found & true).sum() >= 0.9 * found.sum()
    kept = toxicity.keep_clean(docs, model)
    assert kept.columns == docs.columns
    assert kept.count() == toxicity.score_toxicity(docs, model).where("score < 0.5").count()


def test_toxicity_of_odd_rows(spark):
    labelled = spark.createDataFrame([("you absolute fool", 1), ("a fine day", 0), (None, 0), ("x", None)] * 3, "text string, toxic int")
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "fool"), (3, "word " * 100_000), (3, "fool fool")], "doc_id long, text string")
    for rows in (labelled, labelled.limit(0), labelled.where("toxic = 0")):
        got = toxicity.score_toxicity(docs, toxicity.fit_toxicity(rows)).collect()
        assert len(got) == 5 and all(0 <= r["score"] <= 1 for r in got)
        assert all(r["score"] < 0.5 for r in got if r["doc_id"] in (1, 2))


def test_links_are_found_across_many_codes(spark, monkeypatch):
    # One vector a cell gives 20 codes in each half, all close to each vector of this made-up tight group.
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 1)
    generator = np.random.default_rng(5)
    rows = np.ones(64) + generator.normal(scale=0.2, size=(400, 64))
    got = embedding_dedup.duplicate_vectors(spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>"))
    assert got.agg(F.sum("n_links")).first()[0] >= 0.99 * 400 * 399


def test_passages_are_found_after_single_toxic_words():
    # Made-up text: each word stands alone early on, then all stand together, twice.
    words = ["fool", "idiot", "bastard", "moron"]
    model = toxicity.ToxicityModel(dict.fromkeys(words, 4.0), 0.0, 1.0, 1.0, -2.0)
    calm = ["calm"] * 200
    text = [x for w in words for x in (w, *calm)] + words + calm[:10] + words
    found = model.evidence(model.segments(" ".join(text), {}))[1]
    assert [(a, b) for a, b, _ in found] == [(804, 808), (818, 822)]
