"""Tests for main text extraction: HTML parsing, exact inference and held-out pages. All pages are synthetic."""

import re
from html import unescape
from itertools import product
from random import Random

import numpy as np
import pytest

from tests.builders import frame
from tests.comparison import sorted_rows
from tests.llm.corpus import generate_random_words, add_conflicting_columns
from tilltrace.llm.main_text.dom import Forest
from tilltrace.llm.main_text.extraction import (
    extract_main_text,
    fit_content_model,
    label_by_markup,
)
from tilltrace.llm.main_text.tree_model import (
    CHILD_STATES,
    PARENT_STATES,
    STATES,
    WRAPPER,
    ContentModel,
    Trees,
)
from tilltrace.llm.tables import read_pages

LABELLED_SCHEMA = "html string, main_text string"


def make_pages_df(spark, rows):
    return add_conflicting_columns(
        frame(spark, "page_id bigint, url string, html string", rows)
    )


def blog_page(seed):
    rng = Random(seed)

    def generate_text(max_words=60):
        return " ".join(generate_random_words(rng, rng.randint(1, max_words)))

    lines = [generate_text(6), *(generate_text() for _ in range(rng.randint(2, 6)))]
    blocks = [f"<h1>{lines[0]}</h1>", *(f"<p>{line}" for line in lines[1:])]
    blocks.insert(
        rng.randint(1, len(blocks)), f'<div class="adBox">{generate_text()}</div>'
    )
    menu = "".join(f'<li><a href="/">{generate_text(2)}</a>' for _ in range(4))
    comments = "".join(
        f"<div><p>{generate_text()}</p></div>" for _ in range(rng.randint(0, 8))
    )
    return (
        f'<ul>{menu}</ul><div>{"".join(blocks)}</div><div id="comments">{comments}</div>{generate_text(5)}',
        "\n".join(lines),
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n\t d&nbsp;&amp;lt; &#x1F600;<br>e<p>f",
            ["a bc d &lt; 😀", "e", "f"],
        ),
        (
            '<title>t</title><script>"</p>x"</script><style>p{}</style><!-- c -->a<![if x]>',
            ["a"],
        ),
        (
            'a<div hidden><p>b</div><span style="display: none">c</span><button>d</button>e',
            ["ae"],
        ),
        ("<b><p>a</b>b</p>c</div></p>d", ["ab", "c", "d"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>d<svg/>e", ["a", "b", "c", "de"]),
        ("1 < 2 <p", ["1 < 2"]),
    ],
)
def test_parses_html_like_a_browser(html, blocks):
    assert [
        block.removesuffix(" <p") for block in Forest.parse([html]).blocks
    ] == blocks


def test_elements_without_end_tags_are_siblings():
    forest = Forest.parse(["<ul><li><p>a<li>b</ul><p><b>c<p>d", None])
    assert forest.depth[forest.leaves].tolist() == [4, 3, 2, 2]
    assert forest.texts(forest.within(forest.is_a("ul"))) == ["a\nb", ""]


def test_message_passing_matches_brute_force_enumeration():
    rng = np.random.default_rng(12)
    parent = np.array([-1, 0, 1, 1, 0, -1, 5])
    depth = np.array([0, 1, 2, 2, 1, 0, 1])
    features = rng.random((7, 4)) < 0.5
    weights = rng.normal(size=(4, len(CHILD_STATES)))
    potentials = np.zeros((7, 3, 3))
    potentials[:, PARENT_STATES, CHILD_STATES] = np.exp(features @ weights)
    expected = np.zeros((7, 3))
    for states in map(np.array, product(STATES, repeat=7)):
        expected[range(7), states] += potentials[
            range(7), np.where(parent < 0, WRAPPER, states[parent]), states
        ].prod()
    marginals = ContentModel(weights).marginals(Trees(parent, depth, features))
    assert marginals == pytest.approx(
        expected / expected.sum(axis=1, keepdims=True), abs=1e-5
    )


def test_extracts_text_from_held_out_and_edge_case_pages(spark):
    training_rows = [*map(blog_page, range(60)), (None, "x"), ("<p>x", None), ("", "")]
    model = fit_content_model(frame(spark, LABELLED_SCHEMA, training_rows))
    cases = [*map(blog_page, range(100, 130)), (None, ""), ("", "")]
    html, text = cases[0]
    long_text = text.replace("\n", "\n" + "and on it goes\n" * 20_000, 1)
    cases.append(
        (html.replace("</h1>", "</h1>" + "<p>and on it goes" * 20_000), long_text)
    )
    cases.append(("<div>" * 2_000 + html, text))
    rows = [(page_id, None, html) for page_id, (html, _) in enumerate(cases)]
    expected = [
        (page_id, None, text, len(text)) for page_id, (_, text) in enumerate(cases)
    ]
    assert (
        sorted_rows(extract_main_text(make_pages_df(spark, rows[:1] + rows), model))
        == expected[:1] + expected
    )


def test_empty_input_returns_no_rows_or_empty_text(spark):
    empty_model = fit_content_model(label_by_markup(make_pages_df(spark, [])))
    assert extract_main_text(make_pages_df(spark, []), empty_model).isEmpty()
    assert (
        extract_main_text(make_pages_df(spark, [(None, None, "<p>x")]), empty_model)
        .first()
        .text
        == ""
    )


def test_model_trained_on_semantic_markup_generalizes_to_held_out_pages(
    spark, data_root
):
    model = fit_content_model(
        label_by_markup(read_pages(spark, f"{data_root}/sf0.01"), max_pages=60)
    )
    held_out_df = read_pages(spark, f"{data_root}/sf0.1")
    expected = []
    for page_id, _, html in sorted_rows(held_out_df):
        blocks = re.split(
            r"</?(?:h1|p|b|br)>",
            html.partition("<article>")[2].partition("</article>")[0],
        )
        expected.append(
            (
                page_id,
                "\n".join(
                    filter(
                        None, (" ".join(unescape(block).split()) for block in blocks)
                    )
                ),
            )
        )
    assert (
        sorted_rows(extract_main_text(held_out_df, model).select("page_id", "text"))
        == expected
    )
