"""Synthetic labelled training data for the default main-text classifier.

The classifier uses length, link and structure features, never the words themselves. The dataset therefore consists
of common page layouts filled with placeholders: the word ``main`` in the article and ``other`` everywhere else.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

from lendscope.llm.html_blocks import extract_text_blocks
from lendscope.runtime import create_local_df

# {main 3 9} expands to 3 to 9 article words, and {menu 4 8} to 4 to 8 fragments sampled from _PARTS["menu"].
_PARTS = {
    "menu": ["<li><a href=/>{other 1 3}</a></li>"],
    "teasers": [
        "<li><a href=/>{other 4 14}</a></li>",
        "<p>{other 0 1} <a href=/>{other 8 16}</a></p>",
    ],
    "links": ["<a href=/>{other 1 2}</a> "],
    "comments": [
        "<div><b>{other 1 4}</b><p>{other 2 90}</p></div>",
        "<article><p>{other 2 150}</p></article>",
    ],
    "prose": [
        "<p>{main 18 60}</p>",
        "<p>{main 40 400}</p>",
        "<p>{main 14 50} <a href=/>{main 1 6}</a> {main 4 40}</p>",
        "<h2>{main 1 8}</h2><p>{main 20 120}</p>",
        "<p>{main 20 90}</p><p>{main 1 17}</p><p>{main 20 90}</p>",
    ],
    "anything": [
        "{prose 1 1}",
        "<p>{main 1 3}</p>",
        "<p>{main 1 20}</p>",
        "<p>{main 2 6} <a href=/>{main 1 4}</a></p>",
        "<ul><li>{main 1 9}</li><li>{main 1 9}</li></ul>",
    ],
}
_LAYOUTS = [
    # Sections identified by semantic HTML tags.
    """<header><h1>{other 1 4}</h1><p>{other 0 14}</p></header><nav>{menu 2 5}</nav><div>{other 0 60}</div>
    <article><h1>{main 1 14}</h1>{anything 1 7}<aside>{other 0 70}</aside>{anything 0 3}<p>{links 0 4}</p></article>
    <div>{other 0 80}</div><footer>{other 3 60}</footer>""",
    """<div class=cookie>{other 8 60}</div><ul>{menu 2 4}</ul><main><div>{other 0 30}</div>
    <article><h1>{main 1 14}</h1>{anything 0 6}<footer>{other 0 30}</footer>
    <section id=comments><h2>{other 1 3}</h2>{comments 0 3}</section></article>
    <h3>{other 1 4}</h3><p>{other 0 90}</p>{teasers 0 2}</main><form>{other 2 30}</form>""",
    # Short content with little or no boilerplate.
    "<article>{anything 1 3}</article><footer>{other 0 3}</footer>",
    "<nav>{menu 0 1}</nav><article><p>{main 1 16}</p></article><ul>{menu 0 1}</ul>",
    "{teasers 0 1}<article><p>{main 1 4}</p><p>{main 0 2}</p></article>{teasers 0 1}",
    "<ul>{menu 0 1}</ul><main>{anything 1 2}</main><ul>{menu 0 1}</ul>",
    "<h1><a href=/>{other 1 4}</a></h1><article><h1><a href=/>{main 1 12}</a></h1>{anything 1 2}</article>",
    # Sections identified by id or class attributes.
    """<div id=header>{other 1 9}</div><ul>{menu 2 4}</ul><div class=content><h1>{main 1 14}</h1>{anything 1 7}
    <div class=ad>{other 0 50}</div>{anything 0 3}{teasers 0 3}</div><div><h3>{other 1 4}</h3>{other 0 70}</div>
    <div class=sidebar><h3>{other 1 4}</h3><p>{other 5 90}</p></div><div class=comments>{comments 0 3}</div>""",
    # Only the boilerplate has semantic markup.
    """<nav>{menu 2 4}</nav><div class=ad>{other 0 40}</div><h1>{main 1 14}</h1>{prose 1 5}{teasers 0 2}
    <aside>{other 0 80}</aside><footer>{other 3 50}</footer>""",
    # No semantic markup.
    """<div>{other 0 6}</div><ul>{menu 3 5}</ul><h1>{main 1 14}</h1>{prose 1 6}<p>{links 2 6}</p><h3>{other 1 4}</h3>
    {teasers 1 3}<div>{other 2 14}</div>""",
    "<h1>{main 0 9}</h1>{prose 1 3}",
    "<ul>{menu 0 1}</ul>{prose 1 1}<ul>{menu 2 4}</ul><div>{other 1 12}</div>",
    """<table><tr><td>{links 3 9}<td>{prose 1 6}<td>{teasers 1 3}<tr><td>{other 1 4} {links 3 6}</table>
    <p>{other 2 14}</p>""",
]


def generate_labelled_pages(
    spark: SparkSession, pages_per_layout: int = 24, seed: int = 0
) -> DataFrame:
    """Generate ``(html, main_blocks)`` rows: synthetic pages labelled with the text of their article blocks."""
    rng = random.Random(seed)

    def render(template: str) -> str:
        return re.sub(
            r"\{(\w+) (\d+) (\d+)\}",
            lambda m: expand(m[1], int(m[2]), int(m[3])),
            template,
        )

    def expand(name: str, min_count: int, max_count: int) -> str:
        count = rng.randint(min_count, max_count)
        return (
            "".join(map(render, rng.choices(_PARTS[name], k=count)))
            if name in _PARTS
            else " ".join([name] * count)
        )

    pages = [render(layout) for layout in _LAYOUTS for _ in range(pages_per_layout)]
    rows = [
        (
            page,
            [
                block.text
                for block in extract_text_blocks(page)
                if block.text.startswith("main")
            ],
        )
        for page in pages
    ]
    return create_local_df(
        spark, rows, "html string, main_blocks array<string>"
    ).coalesce(1)
