"""Tests for HTML main-text extraction. All pages defined here, including notices and reader comments, are synthetic."""

import html
import itertools
import re

import numpy as np
import pytest

from funnelcast.llm import queries
from funnelcast.llm.html_dom import parse_pages
from funnelcast.llm.html_extraction import (
    PRIOR_MODEL,
    extract_main_text,
    fit_content_model,
    derive_labels_from_markup,
    sum_product,
)
from funnelcast.operators.frames import create_small_dataframe
from funnelcast.sources.tables import read_table
from tests.llm.layouts import random_page
from tests.llm.samples import random_text, read_sample_rows, with_colliding_columns
from tests.support import assert_same_rows, get_data_dir, get_physical_plan

SCHEMA = "page_id long, url string, html string"

TITLE = "A headline"
FIRST = random_text(60, 1)
SECOND = random_text(45, 2)
OTHER = random_text(30, 3)
BODY = f"<p>{FIRST} <a href=/x>see</a></p><h2>Part</h2><ul><li>one<li>two</ul><p>Ok.<blockquote>{SECOND}</blockquote>"
ARTICLE = f"<h1>{TITLE}</h1>{BODY}"
WANTED = f"{TITLE} {FIRST} see Part one two Ok. {SECOND}"
LINKS = "<ul>" + "<li><a href='/a'>Some section</a></li>" * 5 + "</ul>"
REPLIES = f"<h3>Replies</h3>{f'<div><b>reader</b><p>{OTHER * 5}</p></div>' * 6}"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{ARTICLE}</article>"
    f"<section id=comments><article>{REPLIES}</article></section></main><aside><p>{OTHER}</aside><footer>{OTHER}",
    "named": f"<div class='sidebar-layout'><div id=topMenu>{LINKS}</div><div class=cookie-notice><p>{OTHER}</div>"
    f"<div id=content>{ARTICLE}</div><div class=sidebar><p>{OTHER}</div></div>",
    "furniture inside": f"<article><header><h1>{TITLE}</h1></header><div class=ad>{OTHER}</div>{BODY}<footer>Tags"
    f"</footer><form><p>Sign up<button>Go</button></form><div class=post-comments>{REPLIES}</div></article>",
    "loosely named": f"<article>{ARTICLE}<p class=share-this>{OTHER}<div class=ad-leaderboard><p>{OTHER}</div>"
    f"<div id=discussion>{REPLIES}</div><section id=related><h2>More</h2>{LINKS}</section></article>"
    f"<div class=sidebar-blue><div class=content><p>{OTHER}</div></div><p class=copyright>{OTHER}",
    "unnamed": f"<div>{LINKS}</div><div>{OTHER}</div><div><div>{ARTICLE}</div><div><h3>More</h3><p>{OTHER}</p>{LINKS}"
    f"</div></div><div>{REPLIES}</div><div>&copy; Site</div>",
    "table": f"<table><tr><td colspan=2>Site<tr><td>{LINKS}<td>{ARTICLE}<td>{OTHER}<tr><td>&copy; Site</table>",
    "flat": f"<div>{LINKS}</div><div>{OTHER}</div>{ARTICLE}<div>&copy; Site</div>",
    "headline apart": f"<nav>{LINKS}</nav><h1>{TITLE}</h1><div class=entry-content>{BODY}</div><div><p>{OTHER}</div>",
    "one big form": f"<form><div class=menu>{LINKS}</div><div>{ARTICLE}</div><div id=footer>{OTHER}</div></form>",
    "form without title": f"<form><div class=menu>{LINKS}</div><div><h3>{TITLE}</h3>{BODY}</div></form>",
    "modifiers": f"<article class='post has-comments tag-social'>{ARTICLE}</article><div id=comments>{REPLIES}</div>",
    "teasers": f"<article>{ARTICLE}</article><div><article><h3><a href=/b>Next</a></h3><p>{OTHER}</article></div>",
    "lesser headline": f"<title>{TITLE} | Site</title><div><h2>{TITLE}</h2>{BODY}</div><div>{REPLIES}</div>",
    "sections": f"<div>{LINKS}</div><div><h1>{TITLE}</h1><section><p>{FIRST} see</section><section><h2>Part</h2>"
    f"<p>one two Ok.</section><section><p>{SECOND}</section></div><div><p>{OTHER}</div>",
}

SITE_TEMPLATE = f"<nav>{LINKS}</nav>{{}}<div class=sidebar><p>{OTHER}</div><div id=comments>{REPLIES}</div><footer>{OTHER}"
SECTION_TEMPLATE = f"<h1>{TITLE}</h1><p>{FIRST} see<{{0}} {{1}}><h2>Part</h2><p>one two Ok.<p>{SECOND}</{{0}}>"
TOPICS = (
    "side-effects",
    "related-work",
    "legal-status",
    "discussion",
    "ad-hoc-networks",
    "header-files",
)

MISLEADING_NAME_PAGES = [
    *(
        f"<{tag}>{SECTION_TEMPLATE.format('section', f'id={topic}')}</{tag}>"
        for topic in TOPICS
        for tag in ("article", "div")
    ),
    *(
        f"<article>{SECTION_TEMPLATE.format('div', f'class={topic}')}</article>"
        for topic in (*TOPICS, "cookie-recipe")
    ),
    f"<h1>{TITLE}</h1><article class='post comments-open'>{BODY}</article>",
    f"<div class='layout sidebar-right'><article><h2>{TITLE}</h2>{BODY}</article></div>",
    f"<div class='container sidebar-left'><article><h2>{TITLE}</h2>{BODY}</article><aside>{OTHER}</aside></div>",
    f"<div class='layout sidebar-right'><h2>{TITLE}</h2>{BODY}</div>",
    f"<article class=legal>{ARTICLE}</article>",
    f"<article>{ARTICLE.replace('<h2>', '<h2 id=search>').replace('Ok.', '<i class=ad-hoc>Ok.</i>')}</article>",
]

EDGE_CASE_PAGES = {
    None: "",
    "": "",
    f"<nav>{LINKS}</nav><footer>{OTHER}</footer>": "",
    "just text, 1 < 2": "just text, 1 < 2",
    "<p>a&amp;b &lt;p&gt;&#x1F600;&eacute;\n\t c<br>d<b>e</b>&nbsp;f</p>": "a&b <p>😀é c de f",
    "<P title='a>b'>kept<!-- <p>no</p> --><SCRIPT>'</p>'</SCRIPT><style>p{}</style></div></p><p <b": "kept",
    "<p>seen<span hidden>un<span>se</span>en</span> too<svg><g>no</g></svg><p style='display: none'>no": "seen too",
    "<div>" * 20_000 + FIRST: FIRST,
    f"<p>&#{'9' * 5_000};": "�",
    "<article>" + f"<p>{FIRST}" * 10_000: " ".join([FIRST] * 10_000),
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_content_model(
        derive_labels_from_markup(read_table(spark, get_data_dir("sf0.01"), "pages"))
    )


def extract_content(model, page: str) -> str:
    trees = parse_pages([page])
    return " ".join(
        itertools.compress(trees.texts, model.is_content(trees)[trees.chars > 0])
    )


def test_marginals_match_enumeration():
    parent = np.array([-1, 0, 1, 1, 0, 4, -1])
    levels = [np.array(nodes) for nodes in ([0, 6], [1, 4], [2, 3, 5])]
    rng = np.random.default_rng(0)
    evidence = rng.normal(size=7)
    potentials = rng.normal(size=(7, 2, 2))
    states = np.array(list(itertools.product((0, 1), repeat=7)))
    edge_scores = sum(
        potentials[node, states[:, parent[node]], states[:, node]]
        for node in range(1, 6)
    )
    weights = np.exp(states @ evidence + edge_scores)
    assert sum_product(evidence, potentials, parent, levels)[0] == pytest.approx(
        weights @ states / weights.sum()
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_common_layouts(model, layout):
    assert extract_content(model, LAYOUTS[layout]) == WANTED


@pytest.mark.parametrize("number", range(len(MISLEADING_NAME_PAGES)))
def test_keeps_article_text_with_boilerplate_like_class_or_id(model, number):
    assert extract_content(model, MISLEADING_NAME_PAGES[number]) == WANTED
    assert (
        extract_content(model, SITE_TEMPLATE.format(MISLEADING_NAME_PAGES[number]))
        == WANTED
    )


def precision_and_recall(model, seeds: range) -> tuple[float, float]:
    """Return the model's precision and recall over the text blocks of randomly generated pages."""
    predicted, expected = set(), set()
    for page, main_text in map(random_page, seeds):
        trees = parse_pages([page])
        predicted |= set(
            itertools.compress(trees.texts, model.is_content(trees)[trees.chars > 0])
        )
        expected |= set(main_text.split("\n"))
    return len(predicted & expected) / len(predicted), len(predicted & expected) / len(
        expected
    )


def test_trained_model_outperforms_prior_on_held_out_layouts(spark):
    trained_model = fit_content_model(
        create_small_dataframe(
            spark, list(map(random_page, range(200))), "html string, main_text string"
        )
    )
    prior_scores, trained_scores = (
        precision_and_recall(candidate, range(1000, 1300))
        for candidate in (PRIOR_MODEL, trained_model)
    )
    assert (
        trained_scores[0] > prior_scores[0]
        and trained_scores[1] > prior_scores[1]
        and min(trained_scores) > 0.97
    )


def test_training_overrides_prior(spark):
    def make_labeled_page(seed):
        blocks = [
            random_text(4, seed),
            random_text(50, seed + 1),
            random_text(9, seed + 2),
        ]
        return "<nav>Home</nav><div><h1>{}</h1><p>{}</p><div>{}</div></div>".format(
            *blocks
        ), "\n".join(blocks)

    trained_model = fit_content_model(
        create_small_dataframe(
            spark,
            list(map(make_labeled_page, range(40))),
            "html string, main_text string",
        )
    )
    held_out, main_text = make_labeled_page(100)
    assert (
        extract_content(PRIOR_MODEL, held_out)
        != main_text.replace("\n", " ")
        == extract_content(trained_model, held_out)
    )


def test_extracts_text_from_edge_case_pages_without_shuffle(spark, model):
    rows = [(i, None, page) for i, page in enumerate(EDGE_CASE_PAGES)] + [
        (None, "u", "")
    ] * 2
    result_df = extract_main_text(
        with_colliding_columns(create_small_dataframe(spark, rows, SCHEMA)), model
    )
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("page_text(") == 1
    )
    expected = [
        (page_id, url, EDGE_CASE_PAGES[page], len(EDGE_CASE_PAGES[page]))
        for page_id, url, page in rows
    ]
    assert_same_rows(result_df.select("page_id", "url", "text", "n_chars"), expected)


def test_extracts_sample_articles_with_and_without_semantic_markup(spark, model):
    def get_article_text(page):
        return " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )

    result_df = queries.html_extraction(spark, get_data_dir("sf0.01")).select(
        "page_id", "text"
    )
    assert_same_rows(
        result_df,
        [
            (row["page_id"], get_article_text(row["html"]))
            for row in read_sample_rows("pages")
        ],
    )
    held_out = [row["html"] for row in read_sample_rows("pages", "sf0.1")[-500:]]
    stripped_pages = (
        re.sub(r'<(/?)(article|nav|footer|div class="ad")>', r"<\1div>", page)
        for page in held_out
    )
    assert (
        sum(
            extract_content(model, stripped) == get_article_text(page)
            for stripped, page in zip(stripped_pages, held_out)
        )
        >= 495
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_small_dataframe(spark, [], SCHEMA)
    assert (
        extract_main_text(
            empty_df, fit_content_model(derive_labels_from_markup(empty_df))
        ).collect()
        == []
    )
