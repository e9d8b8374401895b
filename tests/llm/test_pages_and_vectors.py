"""Page text and vector search, on small pages and vectors made up for these tests."""

from __future__ import annotations

import math
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablekit.llm import html_text, vector_search

PARAGRAPHS = ["The first paragraph holds a fair amount of text, as articles do.", "The second is about as long & has a link inside it."]
ARTICLE = f"<h1>A  headline</h1><p>{PARAGRAPHS[0]}<p>{PARAGRAPHS[1].replace('&', '&amp;').replace('link', '<a href=x>link</a>')}"
EXPECTED = "\n".join(["A headline", *PARAGRAPHS])
FURNITURE = (
    "<header>Site name</header><nav><ul><li><a href=a>Menu</a></ul></nav><aside>Aside</aside><div class='cookieNotice'>Cookies</div>"
    "<div class='ad'>Buy this</div><div class='adbox'>Buy that</div><div id=topnav><a href=b>Go</a></div><form>Mail <input></form><script>var t='</p>';</script><style>p{}</style><footer>&copy; us</footer>"
)


@pytest.mark.parametrize(
    "page",
    [
        f"<html><body>{FURNITURE}<article>{ARTICLE}</article>{FURNITURE}</body></html>",
        f"<body>{FURNITURE}<article><header><h1>A headline</h1></header>{ARTICLE[20:]}<div id=comments><p>Reader words</div></article>",
        f"<body><div class='page with-sidebar'><div class=post>{ARTICLE}</div><div class=sidebar><p>Side words</p></div></div>{FURNITURE}",
        f"<main>{ARTICLE}<section class='related'><p>More to read</section></main>{FURNITURE}",
    ],
)
def test_article_without_furniture(page):
    assert html_text.main_text_of(page) == EXPECTED


WIDGET = "<div class='elementor-widget elementor-widget-text-editor'>"


@pytest.mark.parametrize(
    "page",
    [
        f"<body>{FURNITURE}{WIDGET}<p>{PARAGRAPHS[0]}<p>{PARAGRAPHS[1]}</div>{FURNITURE}</body>",
        f"<body>{FURNITURE}<div>{WIDGET}<p>{PARAGRAPHS[0]}</div>{WIDGET}<p>{PARAGRAPHS[1]}</div></div>{FURNITURE}</body>",
        f"<body>{FURNITURE}<h1>Site</h1><article class='post category-social'><p>{PARAGRAPHS[0]}<p>{PARAGRAPHS[1]}"
        f"<div class=social-share><a href=x>Share</a></div></article>{FURNITURE}</body>",
        f"<body>{FURNITURE}<div class=post><p>{PARAGRAPHS[0]}<p>{PARAGRAPHS[1]}</div><div id=comments>{'<p>Readers write as much as that.' * 8}</div></body>",
    ],
)
def test_names_do_not_remove_the_article(page):
    assert html_text.main_text_of(page) == "\n".join(PARAGRAPHS)


def test_odd_pages(spark):
    pages = [None, "", "plain &lt;text&gt;", "<p>", "<div>" * 5000 + "deep", "<p>a\n b</p>c<br>d"]
    got = spark.createDataFrame(list(enumerate(pages)), "i int, html string").select("i", html_text.main_text(F.col("html")).alias("t"))
    assert [r["t"] for r in got.orderBy("i").collect()] == ["", "", "plain <text>", "", "deep", "a b\nc d"]


def test_odd_declarations_are_comments():
    pages = ["<p>a<![foo[x]]>b</p>", "<p>a<![if IE]>b<![endif]>c", "<![CDATA[x]]>y"]
    assert [html_text.main_text_of(p) for p in pages] == ["ab", "abc", "y"]


def test_many_open_elements_take_no_longer_each():
    start = time.perf_counter()
    assert html_text.main_text_of("<body>" + "<font>x" * 100_000) == "x" * 100_000
    html_text.main_text_of("<body>" + "<h1>x" * 50_000)
    assert time.perf_counter() - start < 30


def brute(rows, k):
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for place, (query, q) in enumerate(whole):
        if query is not None and query % 10 == 0:
            scores = [(-sum(a * b for a, b in zip(q, v)), i if i is not None else math.inf) for j, (i, v) in enumerate(whole) if j != place]
            found += [(query, rank, None if i == math.inf else i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


def test_search_against_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] * (1 + i % 3) + rng.normal(size=8) * 0.1).tolist()) for i in range(900)]
    rows += [(1000 + i, [0.5] * 8) for i in range(600)]  # one very common vector
    rows += [(2000, None), (2010, [1.0, None]), (2020, [math.nan] * 8), (2030, [math.inf]), (None, rows[0][1]), (20, rows[20][1]), (2040, [2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumns({"row": F.lit(1), "v": F.lit("x")})
    got = [tuple(r) for r in vector_search.top_products(df, F.col("vec_id") % 10 == 0, k=5).collect()]
    assert sorted(got, key=str) == brute(rows, 5)


def test_search_with_few_or_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [2.0])], "vec_id long, embedding array<float>")
    got = vector_search.top_products(df, F.col("vec_id") == 0)
    assert sorted(tuple(r) for r in got.collect()) == [(0, 1, 1, 2048 * 1024), (0, 2, 2, 2048 * 1024)]
    assert vector_search.top_products(df.limit(0), F.lit(True)).count() == 0
