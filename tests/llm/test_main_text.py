"""Tests for main text extraction. The pages are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import html
import re
from itertools import combinations, product
from operator import eq
from random import Random
from statistics import mean

import pytest

from lastro.llm import queries
from lastro.llm.block_classifier import DEFAULT_WEIGHTS
from lastro.llm.html_blocks import Page
from lastro.llm.main_text import extract_main_text, fit_weights
from lastro.llm.min_cut import find_source_side
from tests.builders import make_df, collect_sorted
from tests.llm import corpus
from tests.llm.layouts import generate_labelled_pages

PAGE_DDL = "page_id long, url string, html string"

MENU_HTML = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(5)) + "</ul>"
)
LAYOUTS = [
    """<header><h1>Site</h1>{menu}</header><main><article><header><h1>{title}</h1>
       <p class=byline>By someone</p></header><p>{a}</p><aside>{x}</aside><p>{b}<p>{c}
       <section id=comments><article><p>{y}</p><p>{z}</p></article></section></article></main>
       <footer>{x}</footer>""",
    """<body class="has-sidebar"><div id=cookieNotice>{x}</div><div class="wrap with-sidebar">
       <div class=post><h1>{title}</h1><div>{a}</div><div class="ad-slot">{y}</div><div>{b}</div>
       <div>{c}</div><form><label>Mail</label><p>{x}</p></form></div>
       <div class=sidebar><p>{z}</p>{menu}</div></div>""",
    """<div class=k1>{menu}</div><div class=k2>{x}</div><div class=k3><h1>{title}</h1><p>{a}</p>
       <p>{b}</p><p>{c}</p></div><div class=k4><div><b>Ann</b><p>{y}</p></div><div><b>Bo</b>
       <p>{z}</p></div></div><div class=k5>{x}</div>""",
    """<table><tr><td colspan=2>{x}<tr><td>{menu}<td><b>{title}</b><br>{a}<br><br>{b}<br>{c}
       <tr><td>{x}</table>""",
    """<form id=all><nav>{menu}</nav><h1>{title}</h1><div class=story><section><p>{a}</p></section>
       <section><p>{b}</p><p>{c}</p></section>{menu}</div><p hidden>{y}</p></form>""",
    """<main><div><h1>{title}</h1><p>{a}</p><p>{b}</p><ul><li>{c}</ul></div>
       <div><h3>More</h3><p>{z}</p>{menu}</div><div><div><p>{y}</p></div></div></main>""",
    """<div><div class=q1><h1>{title}</h1><p>{a}</p><div><a href=/go>{x}</a></div><p>{b}</p></div>
       <div class=q2>{x}</div><div class=q1><p>{c}</p></div></div>""",
    """<div><h2>{title}</h2><p>{a}</p><div><small>Advertisement</small><p>{x}</p></div><p>{b}</p>
       <p>{c}</p></div><div><h3>6 Comments</h3><p>{y}<p>{z}<p>{y}<p>{z}<p>{y}<p>{z}</div>""",
    """<div class=row><p>{y}</p></div><div class=row><h1>{title}</h1><p>{a}<p>{b}<p>{c}</div>
       <div class=row><h4>Ann</h4><p>{z}</p></div><div class=row><p>{x}</p></div>""",
]

# Misleading class names and IDs, articles split across containers, and boilerplate inside articles.
EDGE_CASE_LAYOUTS = [
    '<nav>{menu}</nav><article class="post comments-open"><h2>{title}</h2><p>{a}<p>{b}<p>{c}',
    """<div class="layout sidebar-right"><article><h2>{title}</h2><p>{a}<p>{b}<p>{c}</article>
       <aside><p>{y}</aside></div><footer>{x}</footer>""",
    """<article><h1>{title}</h1><section id=related-work><p>{a}</section>
       <section id=side-effects><h2>{b}</h2><p>{c}</section></article>""",
    """<main><div class=lead><h1>{title}</h1><p>{a}</div><div class=rest><p>{b}<p>{c}</div></main>
       <footer>{x}</footer>""",
    """<div class=story><h1>{title}</h1><p>{a}</div><div class=ad>{x}</div>
       <div class=story><h2>{b}</h2><p>{c}</div>""",
    "<article><h1>{title}</h1><p>{a}<p>{b}<p>{c}<h3>2 Comments</h3><p>{y}<p>{z}</article>",
    """<article><h1>{title}</h1><p>{a}</p><a class=ad href=/go>{x}</a><p>{b}</p><a hidden>{z}</a>
       <p>{c}</p></article>""",
]


def extract_texts(spark, pages, **options):
    pages_df = make_df(
        spark, PAGE_DDL, ((n, None, page) for n, page in enumerate(pages))
    )
    return [
        text
        for _, text in collect_sorted(
            extract_main_text(pages_df, **options), "page_id", "text"
        )
    ]


def test_min_cut_matches_brute_force_labelling():
    random = Random(1)
    for n in [*range(9)] * 25:
        gains = [random.randint(-6, 6) for _ in range(n)]
        pairs = [pair for pair in combinations(range(n), 2) if random.random() < 0.4]
        edges = [(*pair, random.randint(0, 4)) for pair in pairs]

        def score_labels(labels):
            cut_weight = sum(weight for u, v, weight in edges if labels[u] != labels[v])
            return sum(
                gain * label for gain, label in zip(gains, labels)
            ) - cut_weight, -sum(labels)

        assert find_source_side(gains, edges) == list(
            max(product((False, True), repeat=n), key=score_labels)
        )


def test_extracts_articles_with_and_without_semantic_markup(spark):
    random, pages, articles = Random(2), [], []
    for layout in (LAYOUTS + EDGE_CASE_LAYOUTS) * 6:
        lengths = dict(title=5, a=70, b=random.randint(1, 30), c=45, x=9, y=40, z=30)
        parts = {
            name: corpus.generate_text(random, n) + "." for name, n in lengths.items()
        }
        pages.append(layout.format(menu=MENU_HTML, **parts))
        articles.append("{title} {a} {b} {c}".format(**parts))
    assert extract_texts(spark, pages) == articles


def test_extracts_article_split_across_siblings_regardless_of_attributes(spark):
    random = Random(4)
    title, a, b, c, d = (
        corpus.generate_text(random, n) + "." for n in (5, 60, 50, 55, 45)
    )
    page = f"<div {{}}><h1>{title}</h1><p>{a}<p>{b}</div><div {{}}><p>{c}<p>{d}</div>"
    matching_attrs = [
        ("class='story' id='p1'", "class='story' id='p2'"),
        ("class='k1 k2' data-part=1", 'data-part=2 CLASS="k2 k1"'),
        ("data-part=k", "data-part=k"),
    ]
    differing_attrs = [("class=k1 id=p1", "class=k2 id=p2"), ("id=p1", "id=p2")]
    texts = extract_texts(
        spark, [page.format(*pair) for pair in matching_attrs + differing_attrs]
    )
    assert texts == [f"{title} {a} {b} {c} {d}"] * 5


def test_training_reproduces_default_weights(spark):
    pages = generate_labelled_pages(seed=1, n_pages=2000)
    training_df = make_df(
        spark, "html string, article string", [*pages, pages[0], (None, None)]
    )
    assert fit_weights(training_df) == pytest.approx(DEFAULT_WEIGHTS, abs=0.006)
    assert fit_weights(training_df.limit(0)) == {}


def test_smoothing_improves_accuracy_on_unseen_layouts(spark):
    pages, articles = zip(*generate_labelled_pages(seed=3, n_pages=500))
    smoothed_accuracy, baseline_accuracy = (
        mean(map(eq, extract_texts(spark, pages, **options), articles))
        for options in ({}, {"smoothness": 0})
    )
    assert smoothed_accuracy > 0.87 and smoothed_accuracy > baseline_accuracy + 0.05


@pytest.mark.parametrize("name", ["x7", "comments-open", "sidebar", "related-work"])
def test_extracts_article_regardless_of_container_class_and_id(spark, name):
    title, a, b = (corpus.generate_text(Random(n), n) + "." for n in (5, 60, 50))
    page = f"<nav>{MENU_HTML}</nav><div class={name}><{{}} id={name}><{{}}>{title}</{{}}><p>{a}<p>{b}"
    pages = [
        page.format(tag, title_tag, title_tag)
        for tag in ("article", "div")
        for title_tag in ("h1", "h2", "p")
    ]
    assert extract_texts(spark, pages) == [f"{title} {a} {b}"] * 6


def test_smoothing_keeps_link_between_content_blocks(spark):
    paragraph = corpus.generate_text(Random(3), 60) + "."
    page = f"<nav>{MENU_HTML * 9}</nav><article><p>{paragraph}<p><a href=x>Source</a><p>{paragraph}"
    assert extract_texts(spark, [page]) == [f"{paragraph} Source {paragraph}"]
    assert extract_texts(spark, [page], smoothness=0) == [f"{paragraph} {paragraph}"]


def test_parser_strips_markup_and_decodes_entities():
    page = """<?xml?><!DOCTYPE html><title>t</title><STYLE>p{}</style><script>"</p>"</SCRIPT>
        <p title="a>b">Fish &amp;amp;\n <b>ch</b>ips&nbsp;&#x41;&#000066; &lt;i&gt; 1 < 2
        <!-- <p>no --></div></span><p>next<br>line<img alt="never closed"""
    assert [text for text, _, _ in Page(page).blocks] == [
        "Fish &amp; chips AB <i> 1 < 2",
        "next",
        "line",
    ]
    assert Page("&#" + "9" * 5000 + ";").blocks[0][0] == "�"


def test_handles_edge_case_pages(spark):
    nested_page = "<div>" * 30_000 + "<article><p>Deep down."
    long_page = "<article>" + "<p>On and on.</p><div class=ad>Buy!</div>" * 10_000
    pages = [
        None,
        "",
        "<",
        f"<nav>{MENU_HTML}</nav><footer>The end.</footer>",
        nested_page,
        nested_page,
        long_page,
    ]
    assert extract_texts(spark, pages) == [
        *["", "", "<", "", "Deep down.", "Deep down."],
        " ".join(["On and on."] * 10_000),
    ]
    assert extract_texts(spark, []) == []


def test_handles_duplicate_rows_and_clashing_columns(spark):
    pages = make_df(spark, PAGE_DDL, [(None, None, "<main>é😀</main>")] * 2)
    rows = extract_main_text(
        corpus.with_clashing_columns(pages, "text", "N_CHARS")
    ).collect()
    assert [(row.text, row.n_chars) for row in rows] == [("é😀", 2)] * 2
    corpus.assert_clashing_columns_survive(rows)


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = collect_sorted(
        queries.read_table(spark, sample_dir, "pages"), "page_id", "html"
    )
    actual = collect_sorted(queries.main_text(spark, sample_dir), "page_id", "text")
    assert actual == [(page_id, extract_article(page)) for page_id, page in pages]
