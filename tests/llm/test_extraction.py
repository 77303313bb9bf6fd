"""Test main-text extraction on pages outside the decision tree's training set. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lendscope.llm.extraction import MainTextModel
from lendscope.llm.html_blocks import extract_text_blocks
from lendscope.llm.jobs import main_text
from lendscope.llm.page_layouts import generate_labelled_pages
from lendscope.runtime import create_local_df
from tests.llm.support import extra_columns_preserved, prose, with_conflicting_columns
from tests.support import read_pandas

FIRST = prose(1, 45)
SECOND = prose(2, 70)
NOISE = prose(3, 50)
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/about>About us</a></ul>"
HTML_FRAGMENTS = [
    *"<>/=\"' !-&#;ap",
    "<p>",
    "</p>",
    "<![x",
    "<script",
    "&#" + "9" * 5000,
]


@pytest.fixture(scope="module")
def model(spark):
    return MainTextModel.fit(generate_labelled_pages(spark))


def extract_texts(spark, model, pages) -> list[str]:
    pages_df = create_local_df(spark, enumerate(pages), "page_id long, html string")
    return [row.text for row in sorted(model.extract(pages_df).collect())]


def test_extracts_article_text_from_every_dataset_page(spark, medium_dir):
    rows = (
        main_text(spark, medium_dir)
        .toPandas()
        .merge(read_pandas(medium_dir, "pages"), validate="1:1", how="outer")
    )
    articles = (
        re.search("<article>(.*)</article>", page, re.DOTALL)[1] for page in rows.html
    )
    assert rows.text.tolist() == [
        " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        for article in articles
    ]
    assert (rows.n_chars == rows.text.str.len()).all()


def test_removes_boilerplate_from_unseen_layouts(spark, model):
    pages = [
        f"""<body class="has-sidebar"><div role=banner>{NOISE}</div><main><article class="post tag-social"><header>
        <h1>Title</h1></header><p>{FIRST}<div class="ad-slot">{NOISE}</div><p>{SECOND}<form><p>{NOISE}</form>
        </article><div id="comments"><article><p class=content>{NOISE}</article></div></main>""",
        f"""<div id="cookie-notice">{NOISE}</div>{MENU_HTML}<div class="entry-content"><h1>Title</h1><p>{FIRST}</p>
        <p hidden>{NOISE}</p><p>{SECOND}</p></div><div class="sidebar"><p>{NOISE}</p></div><p>Imprint</p>""",
        f"<title>{NOISE}</title>{MENU_HTML}<h1>Title</h1><p>{FIRST}<p>{SECOND}</p>{MENU_HTML}<div>All rights reserved</div>",
        f"<form id=page>{MENU_HTML}<article><h1>Title</h1><p>{FIRST}<p>{SECOND}</article><p>{NOISE}</form>",
    ]
    assert extract_texts(spark, model, pages) == [f"Title {FIRST} {SECOND}"] * len(
        pages
    )


def test_exact_match_rate_on_held_out_layouts(spark, model):
    pages = model.extract(generate_labelled_pages(spark, seed=1)).collect()
    assert sum(page.text == " ".join(page.main_blocks) for page in pages) > 0.9 * len(
        pages
    )


def test_handles_edge_case_pages(spark, model):
    cases = {
        None: "",
        "": "",
        f"<nav>{MENU_HTML}</nav><article> </article><footer>{NOISE}</footer>": "",
        "<article><p>a&amp;lt;b &#233;&#x1F600;\n\t c<br>d<b>e</b>f 1 < 2<p>x": "a&lt;b é😀 c def 1 < 2 x",
        "<ARTICLE><P title='a>b'>one<script>s='</p>'</script><!-- <p>no --><style>p{}</style> two<a href=": "one two",
        "<article>" + "<div><p>many words" * 20_000: " ".join(["many words"] * 20_000),
    }
    assert extract_texts(spark, model, [*cases, *cases]) == [*cases.values()] * 2
    assert extract_texts(spark, model, []) == []
    assert extra_columns_preserved(
        model.extract(
            with_conflicting_columns(create_local_df(spark, [("<p>",)], "html string"))
        )
    )


def test_training_labels_determine_main_text(spark):
    page = f"{MENU_HTML}<p>{FIRST}</p>"
    train_df = create_local_df(
        spark,
        [(page, ["Home", "News", "About us"])] * 5,
        "html string, main_blocks array<string>",
    )
    assert extract_texts(spark, MainTextModel.fit(train_df), [page]) == [
        "Home News About us"
    ]


def test_block_word_count_and_link_density():
    (block,) = extract_text_blocks("<p>one <a href=x>two three</a> <a name=y>four</a>")
    assert (block.words, block.link_density) == (4, 0.5)


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join))
def test_blocks_are_nonempty_with_normalized_whitespace(page):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in extract_text_blocks(page)
    )
