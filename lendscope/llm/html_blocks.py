"""Split an HTML page into a flat list of text blocks, tolerating malformed markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

# Matches comments, raw-text elements, tags and declarations, any of which may be truncated at the end of the page.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea)(?=[\s>]).*?(?:</(?P=raw)[^>]*>|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Numeric character references with thousands of digits exceed Python's integer string conversion limit.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# HTML element categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
# Keywords in class, id or role attributes that commonly indicate boilerplate or main content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright dialog disqus footer header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply share sharing sidebar social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Names such as has-sidebar or tag-social describe the page rather than the element itself.
_DESCRIPTIVE_NAME = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")


class TextContext(NamedTuple):
    """The structural context of a text fragment.

    ``enclosure`` is 2 inside an article, 1 inside other elements marked as content, and 0 otherwise. ``furniture``
    holds the boilerplate markers (tags and keywords) of the enclosing elements.
    """

    enclosure: int = 0
    furniture: frozenset[str] = frozenset()
    heading: bool = False
    linked: bool = False
    unread: bool = False


class Block(NamedTuple):
    """A run of text between two block boundaries."""

    text: str
    words: int
    link_density: float
    heading: bool
    furniture: bool
    enclosure: int


def extract_text_blocks(page: str | None) -> list[Block]:
    """Return the page's visible blocks in order, with character references decoded and whitespace collapsed."""
    blocks = []
    for _, group in groupby(
        _iter_text_fragments(page or ""),
        key=lambda fragment: (fragment[0], bool(fragment[2].furniture)),
    ):
        fragments = [(text, context) for _, text, context in group]
        if words := "".join(text for text, _ in fragments).split():
            link_words = "".join(
                text if context.linked else " " for text, context in fragments
            ).split()
            block_context = next(context for text, context in fragments if text.strip())
            density = min(len(link_words) / len(words), 1.0)
            is_boilerplate = bool(block_context.furniture)
            blocks.append(
                Block(
                    " ".join(words),
                    len(words),
                    density,
                    block_context.heading,
                    is_boilerplate,
                    block_context.enclosure,
                )
            )
    return blocks


def _iter_text_fragments(page: str) -> Iterator[tuple[int, str, TextContext]]:
    """Yield ``(number of preceding block boundaries, text, context)`` for each visible text fragment."""
    stack = [("", TextContext())]
    open_tags = Counter()
    n_boundaries = 0
    position = 0

    def close_tag(tag: str) -> None:
        depth = open_tags[tag]
        while depth and open_tags[tag] == depth:
            open_tags[stack.pop()[0]] -= 1

    # Append a sentinel declaration to flush any text after the last tag.
    for markup in _MARKUP.finditer(page + "<!>"):
        tag, context = (markup["tag"] or "").lower(), stack[-1][1]
        text = page[position : markup.start()] + (" " if tag == "br" else "")
        if text and not context.unread:
            yield n_boundaries, html.unescape(
                _OVERLONG_REFERENCE.sub("&#xFFFD;", text)
            ), context
        position = markup.end()
        n_boundaries = n_boundaries + (tag in _BLOCK_TAGS)
        if markup["closing"]:
            close_tag(tag)
        elif tag:
            if tag in _BLOCK_TAGS:
                close_tag("p")
            if tag == "a" or (tag in _IMPLICITLY_CLOSED_TAGS and stack[-1][0] == tag):
                close_tag(tag)
            if tag not in _VOID_TAGS and not (
                tag in _SKIPPED_TAGS and markup["attributes"].endswith("/")
            ):
                stack.append(
                    (tag, _child_context(stack[-1][1], tag, markup["attributes"]))
                )
                open_tags[tag] += 1


def _child_context(parent: TextContext, tag: str, attributes: str) -> TextContext:
    """Derive an element's context from its parent's context, its tag and its attributes.

    A header inside an article is not boilerplate because it holds the headline. Neither is a form around an article,
    because some sites wrap the whole page in one.
    """
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = (
        ""
        if tag in ("html", "body")
        else " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    )
    keywords = set(re.findall("[a-z]+", _DESCRIPTIVE_NAME.sub("", names)))
    markers = (keywords & _BOILERPLATE_WORDS) | ({tag} & _BOILERPLATE_TAGS)
    if parent.enclosure == 2:
        markers.discard("header")
    inherited = (
        frozenset()
        if tag == "main"
        else parent.furniture - {"form"} if tag == "article" else parent.furniture
    )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    return TextContext(
        enclosure=max(
            parent.enclosure,
            (
                2
                if tag == "article"
                else int(tag == "main" or bool(keywords & _CONTENT_WORDS))
            ),
        ),
        furniture=inherited | markers,
        heading=bool(re.fullmatch("h[1-6]", tag))
        or (parent.heading and tag not in _BLOCK_TAGS),
        linked=parent.linked or (tag == "a" and "href" in attrs),
        unread=parent.unread or is_hidden or tag in _SKIPPED_TAGS,
    )
