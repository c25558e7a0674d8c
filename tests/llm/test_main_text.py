"""Tests for HTML parsing, LSTM numerics and main text extraction from unseen synthetic pages."""

import html
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.site_layouts import ARTICLE, SITE_PAGES
from tests.llm.support import (
    collect_by_id,
    random_words,
    random_sentence,
    read_column_by_key,
    with_conflicting_columns,
)
from tests.support import create_df, collect_tuples
from vitalframe.llm import lstm
from vitalframe.llm.html_blocks import parse_page
from vitalframe.llm.html_examples import generate_synthetic_example
from vitalframe.llm.main_text import extract_main_text, fit_block_labeller
from vitalframe.llm.queries import page_texts, read_corpus_table
from vitalframe.schemas import LONG, STRING, build_schema

TITLE = random_sentence(1, 6)
ONE = random_sentence(2, 70)
TWO = random_sentence(3, 45)
CHAT = random_sentence(4, 40)
LINKS_HTML = "".join(
    f'<li><a href="/{word}">{word}</a></li>' for word in random_words(5, 5)
)
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{LINKS_HTML}</ul></nav></header><main><article>
        <h1>{TITLE}</h1><p>{ONE}</p><aside>{CHAT}</aside><p>{TWO}</p></article>
        <section id="comments"><article><p>{CHAT}</p></article></section></main>
        <footer><p>{CHAT}</p></footer>""",
    "named": f"""<div class="cookieBanner"><p>{CHAT}</p><button>Accept</button></div>
        <div id="wrapper"><div class="sidebar-left"><p>{CHAT}</p></div><div class="post-content">
        <h1>{TITLE}</h1><p>{ONE}<div class="ad-slot">{CHAT}</div><p>{TWO}</div>
        <div class="user-comments"><p>{CHAT}</p><p>{CHAT}</p></div></div>""",
    "nameless": f"""<div><ul>{LINKS_HTML}</ul></div><div class="x1"><h1>{TITLE}</h1><p>{ONE}</p>
        <p>{TWO}</p></div><div><h3>More</h3><ul>{LINKS_HTML}</ul></div><form><p>Join us</p></form>
        <div>&copy; 2025 Example</div>""",
    "table": f"""<table><tr><td><ul>{LINKS_HTML}</ul><td><h1>{TITLE}</h1><p>{ONE}<p>{TWO}</table>
        <div class="footer">{CHAT}</div>""",
    "framed": f"""<form id="page"><nav>{LINKS_HTML}</nav><div class="layout with-sidebar"><article>
        <h1>{TITLE}</h1><p>{ONE}<p>{TWO}</article><div class="sidebar">{CHAT}</div></div></form>""",
    "logo in an aside": f"""<aside><h1>Site</h1><p>{CHAT}</p></aside>
        <article><h1>{TITLE}</h1><p>{ONE}</p><p>{TWO}</p></article>""",
    "bare": f"<h1>{TITLE}</h1><p>{ONE}</p><p>{TWO}</p>",
}
for opening in (
    '<article class="post category-social">',
    '<article class="post tag-cookies">',
    '<main class="with-sidebar"><article>',
    '<main class="sidebar-right"><article class="comments-open">',
):
    LAYOUTS[opening] = (
        f"<nav>{LINKS_HTML}</nav><div>{opening}{LAYOUTS['bare']}</div><footer>{CHAT}"
    )
for insert in (
    '<ins class="ad">%s</ins>',
    '<span class="advert">%s</span>',
    "<span hidden>%s</span>",
    '<cookie-banner class="cookie-notice">%s</cookie-banner>',
    "<cookie-banner><p>%s</p></cookie-banner>",
    '<b>Ad</b> <ins class="ad"><i>%s</i></ins>',
):
    LAYOUTS[insert] = (
        f"<article><h1>{TITLE}</h1><p>{ONE}</p>{insert % CHAT}<p>{TWO}</p></article>"
    )


def pages(spark, rows):
    schema = build_schema(page_id=LONG, html=STRING, text=STRING)
    return create_df(spark, schema, [dict(zip(schema.names, row)) for row in rows])


def extract_block_texts(markup):
    return [block.text for block in parse_page(markup).blocks]


@pytest.fixture(scope="module")
def labeller(spark):
    return fit_block_labeller(pages(spark, []))


@pytest.fixture(scope="module")
def corpus_labeller(spark, medium_tables):
    return fit_block_labeller(read_corpus_table(spark, medium_tables, "pages"))


def test_query_extracts_article_from_every_page(spark, medium_tables):
    actual = collect_by_id(
        page_texts(spark, medium_tables), "text", "n_chars", key="page_id"
    )
    for page_id, markup in read_column_by_key(
        medium_tables, "pages", "page_id", "html"
    ).items():
        parts = re.split(
            "</?(?:p|h1)>", markup.split("<article>")[1].split("</article>")[0]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        expected = "\n\n".join(filter(None, blocks))
        assert actual.pop(page_id) == (expected, len(expected))
    assert not actual


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_unseen_layouts(labeller, layout):
    assert labeller.main_texts([LAYOUTS[layout]]) == [f"{TITLE}\n\n{ONE}\n\n{TWO}"]


@pytest.mark.parametrize("site", SITE_PAGES)
def test_extracts_main_text_from_common_site_types(corpus_labeller, site):
    assert corpus_labeller.main_texts([SITE_PAGES[site]])[0].split("\n\n") == ARTICLE


def test_learns_site_specific_class_names_from_labelled_pages(spark):
    def make_page(seed):
        parts = [f'<div class="kern"><p>{random_sentence(seed, 30)}</p></div>']
        parts.insert(
            seed % 2,
            f'<div class="rand"><p>{random_sentence(-seed - 99, 30)}</p></div>',
        )
        return seed, "".join(parts), random_sentence(seed, 30)

    site_labeller = fit_block_labeller(
        pages(spark, map(make_page, range(90))), "text", composed_pages=100
    )
    assert site_labeller.main_texts([make_page(n)[1] for n in (500, 501)]) == [
        make_page(n)[2] for n in (500, 501)
    ]


def test_handles_edge_case_rows_long_page_and_empty_table(spark, labeller):
    long_page = (
        f"<nav>menu</nav><article>{f'<p>{TWO}' * 20_000}</article><footer>end</footer>"
    )
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, "<script>only()</script>"),
        (3, long_page),
    ]
    result = extract_main_text(with_conflicting_columns(pages(spark, rows)), labeller)
    expected = [(None, ""), (1, ""), (1, ""), (2, ""), (3, "\n\n".join([TWO] * 20_000))]
    assert collect_tuples(result, "page_id", "text") == expected
    assert extract_main_text(pages(spark, []), labeller).count() == 0


@pytest.mark.parametrize(
    "source, blocks",
    [
        (
            "<P>a\n <b>b</b>c<br>d<p>&lt;e&gt; &amp;amp; &#x1F600;",
            ["a bc d", "<e> &amp; 😀"],
        ),
        ('<title>t</title><script>"</p>"</script><!-- <p>x --><p title="a>b">c', ["c"]),
        ("1 < 2</div></p>three<hr>four<style>unclosed", ["1 < 2", "three", "four"]),
        ("<svg/>a<svg><text>b</text></svg>c<div class=", ["ac"]),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;", ["�A"]),
        ('<p><b class="ad">a</b> b<x-y id=z><i>c</x-y></i> d</p>', ["a bc d"]),
        ("<b id=x>" * 50_000 + "deep" + "</i><hr>" * 50_000, ["deep"]),
        ("<div>" * 50_000 + "deep" + "<a b='" * 50_000, ["deep"]),
    ],
    ids=range(8),
)
def test_parses_blocks_from_malformed_html(source, blocks):
    assert extract_block_texts(source) == blocks


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"<>pa='\"&#;9x ", "</", "li", "td", "div", "<!--", "script"])
    )
)
def test_blocks_are_non_empty_and_trimmed_for_any_markup(fragments):
    assert all(
        text and text == " ".join(text.split())
        for text in extract_block_texts("".join(fragments))
    )


def test_synthetic_page_has_one_label_per_block():
    rng = random.Random(1)
    for page, labels in (
        generate_synthetic_example(rng, ["<x>", "y&z"]) for _ in range(300)
    ):
        assert len(page.blocks) == len(labels)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 5, 1])
    inputs = rng.normal(size=(9, 4))
    labels = np.array([1, 0, -1, 1, 1, 0, 0, 1, 0])
    weights = lstm.init_weights(4, 3, 2, np.float64)

    def compute_loss(params):
        logits = lstm.compute_logits(params, lstm.embed(params, inputs), lengths)
        return np.mean((np.logaddexp(0, logits) - labels * logits)[labels >= 0])

    for name, gradient in lstm.compute_gradients(
        weights, inputs, lengths, labels
    ).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(weights | {name: weights[name] + sign * delta})
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        )


def test_lstm_context_is_bidirectional_and_limited_to_one_page():
    weights = lstm.init_weights(4, 3, 2, np.float64)
    lengths = np.array([2, 5])
    original = np.random.default_rng(1).normal(size=(7, 3))
    perturbed = original + (np.arange(7) == 4)[:, None]
    changed = lstm.compute_logits(weights, original, lengths) != lstm.compute_logits(
        weights, perturbed, lengths
    )
    assert changed.tolist() == [False] * 2 + [True] * 5
