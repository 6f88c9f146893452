"""A small labelled training set for the default main-text decision tree.

Synthetic articles are rendered into common page layouts, so every page's main text is known. Most pages also have
variants without semantic tags and classes, so the tree learns to fall back on word counts and link densities. Others
have misleading class names and ids, so it learns how reliable those are.
"""

import random
import re
from collections.abc import Iterator
from itertools import chain, cycle, islice, product

from pyspark.sql import DataFrame, SparkSession

from sightline.session import create_local_df

# The tree uses text length, not content. In the layouts, [n] is a placeholder for n words and [n>] for an n-word link.
# {sections} is the article with each pair of blocks wrapped in its own <section>.
LAYOUTS = (
    """<header><a href="/">[2]</a><p>[6]</p></header><nav><ul><li>[1>]<li>[1>]<li>[2>]<li>[1>]</ul></nav>
    <main><article>{article}</article><aside><h3>[2]</h3><p>[34]</p><ul><li>[7>]<li>[9>]</ul></aside></main>
    <footer><p>[12]</p><p>[1>] [1>] [2>]</p></footer>""",
    """<div class="cookie-notice"><p>[26] [2>]</p></div><div id="menu">[1>] [1>] [1>] [2>]</div>
    <div class="post">{article}<div>[1] [1>] [1>] [2>]</div></div><div><h4>[3]</h4><ul><li>[6>]<li>[8>]</ul></div>
    <section id="comments"><h3>[2]</h3><article><div>[2>] [1]</div><p>[31]</p><div>[1>]</div></article>
    <article><div>[1>] [1]</div><p>[9]</p><div>[1>]</div></article></section><div class="footer">[9]</div>""",
    """<nav>[1>] [1>] [1>]</nav><div class="advert">[11]</div><article>{article}</article><footer>[14]</footer>""",
    """<div><ul><li>[1>]<li>[2>]<li>[1>]</ul></div><div>[7]</div><article>{article}<ul><li>[8>]<li>[5>]</ul>
    <footer>[3] [2>]</footer></article><div><div>[2>]</div><p>[42]</p><div>[1>]</div><p>[17]</p></div>
    <div>[1>] [1>] [1>]</div><div>[5]</div>""",
    """<form><table><tr><td class="sidebar"><div>[2>]</div><div>[1>]</div><div>[3>]</div></td>
    <td id="content">{article}</td></tr></table><div>[3] [2>] [2>]</div><div>[8]</div></form>""",
    """<div role="banner"><h1>[2>]</h1></div><div class="breadcrumbs">[1>] [1>] [1]</div><main>{article}
    <div class="share">[1>] [1>] [1>]</div><form><h3>[4]</h3><p>[18]</p><label>[2]</label></form></main>
    <div>[4>]</div><div><p>[22]</p></div><div>[1>] [2>]</div>""",
    """<div class="navbar">[1>] [1>]</div><div class="promo">[15] [3>]</div><div id="main"><div>[1>] [2>]</div>
    <div class="story">{article}</div><div>[2>] [2>]</div><h2>[2]</h2><div><h3>[7>]</h3><p>[24]</p></div>
    <div><h3>[5>]</h3><p>[19]</p></div></div><footer><ul><li>[1>]<li>[2>]</ul><div>[21]</div></footer>""",
    """<div>[1>] [2>] [1>]</div><p>[3]</p><ul><li>[1>]<li>[2>]</ul>{article}<p>[2>] [1>]</p><p>[4]</p><div>[2>]</div>
    <h4>[2]</h4><div>[5>]</div><div>[7]</div>""",
    """<nav>[1>] [1>]</nav><div>[3]</div><div>[2>] [1>]</div><article>{sections}</article><div>[1>] [2>]</div>
    <footer><div>[6]</div><div>[1>] [1>]</div></footer>""",
    """<div class="notice"><p>[20] [1>]</p></div><article>{article}</article><section class="comments">
    <div><p>[28]</p></div><div><p>[14]</p></div><div><p>[33]</p></div></section><footer><p>[13]</p></footer>""",
    "{article}",
)

# Hard negatives: notices, adverts and comments with the same structure as the article, distinguishable only by markup.
DECOY_LAYOUTS = (
    '<nav>[1>] [1>]</nav><div class="ad">{decoy}</div><article>{article}</article><div id="comments">{decoy}</div>',
    "<div>{decoy}</div><div>[1>] [2>]</div><main>{article}</main><div>[3>]</div><aside>{decoy}</aside>",
    "<header>{decoy}</header><article><div>[2>]</div>{article}<div>[3>] [1>]</div></article><div>{decoy}</div>",
    '<div class="notice">{decoy}</div><div>[2>]</div><main>{article}</main>',
    "<article>{article}</article><footer>{decoy}</footer>",
)

# Boilerplate inside an article, and main text in boilerplate-like markup. {opening} and {closing} are the article's halves.
AMBIGUOUS_LAYOUTS = (
    '<div class="with menu page"><div>[1>] [2>]</div><article>{article}</article><aside><p>[19]</p></aside></div>',
    '<div class="sidebar layout"><div>{article}</div><div class="sidebar"><p>[14]</p><p>[2>]</p></div></div>',
    "<form><div>[1>] [1>]</div><div>{article}</div><div>[2>] [2]</div></form>",
    '<div id="content"><header><p>[11]</p><div>[3]</div></header>{article}<div class="share">[3]</div></div>',
    '<article>{opening}<div class="ad"><p>[21]</p></div>{closing}<div id="thread"><p>[17]<p>[9]</div></article>',
    '<article>{article}<ol class="replies"><li><p>[24]</p><li>[13]</ol><div id="talk">[12]</div></article>',
    '<article>{article}<div class="related"><h3>[2]</h3><ul><li>[6>]<li>[8>]</ul></div></article>',
    '<article>{article}<section id="comments"><h2>[2]</h2><p>[27]</p><p>[11]</p></section></article>',
    '<nav>[1>] [1>]</nav><article>{opening}<section id="social-life">{closing}</section></article><footer>[8]</footer>',
    '<main><section id="shared-ground">{opening}</section><section id="outlook">{closing}</section></main>',
    '<article><div id="summary">{opening}</div><div class="sidelights">{closing}</div><div>[1>] [1>]</div></article>',
    "<nav>[1>] [2>]</nav><article><header>{headline}<div>[1] [2>]</div></header>{body}</article>",
)
# Articles that start with a headline and whose second half starts with a heading.
SPLIT_ARTICLE_OUTLINES = (
    "h1:6 p:52 p:33 h2:2 p:47 p:21",
    "h1:3 p:64 h2:3 p:38",
    "h1:9 p:25 p:70+2 p:12 h3:1 p:9 li:6 p:55",
    "h1:1 p:18 h2:2 p:90",
)
# Pages without any main text.
NO_ARTICLE_LAYOUTS = (
    '<nav>[1>] [1>]</nav><div class="ad">[7]</div><article></article><footer>[12]</footer>',
    '<div>[1>] [2>]</div><div class="cookie">[13]</div>',
    "<nav>[30]</nav>",
    "<footer><p>[25]</p></footer>",
)

# Each article block is written as tag:word_count, optionally followed by +link_word_count.
ARTICLE_OUTLINES = (
    "h1:8 p:46 p:61+3 p:12 h2:4 p:88 p:35+6 p:3 p:52",
    "h1:4 p:9",
    "h1:11 p:130 p:5 p:1 p:74 p:17+2 p:8",
    "h2:6 p:28 li:5 li:9 li:3 p:41 blockquote:22 h3:2 pre:14 p:33+9",
    "p:57 p:2 p:6 p:240 p:19 p:7+4 p:2",
    "h1:7 div:64 div:38+2 div:91 div:45",
    "p:38 p:66 p:29",
    "p:24 p:31+2 p:105 p:18 p:44",
    "h1:2 p:4 p:15 p:11 p:26 p:1",
)
# Articles that can only be identified by their markup.
SHORT_ARTICLE_OUTLINES = (
    "div:1",
    "p:3",
    "div:7 div:2 div:12",
    "h3:2 li:1 li:4 li:2",
    "p:4+5 p:20",
    "td:1 td:2 td:1 td:5",
    "div:25",
)

# Variants of each page without semantic markup. Word counts vary by up to 2x between pages to prevent overfitting.
NUM_VARIANTS = 2

SEMANTIC_TAG_PATTERN = re.compile(
    r"(</?)(?:article|aside|footer|form|header|main|nav|section)\b"
)
SEMANTIC_ATTRIBUTE_PATTERN = re.compile(r' (?:class|id|role)="[^"]*"')


def generate_labelled_pages(spark: SparkSession) -> DataFrame:
    """Return synthetic pages as rows of ``html`` and the expected ``main_text``."""
    return create_local_df(spark, _generate_pages(), "html string, main_text string")


def _generate_pages() -> Iterator[tuple[str, str]]:
    rng = random.Random(0)
    for layout, outline in product(LAYOUTS, ARTICLE_OUTLINES * NUM_VARIANTS):
        html, main_text = _render_page(layout, outline, rng)
        yield SEMANTIC_ATTRIBUTE_PATTERN.sub(
            "", SEMANTIC_TAG_PATTERN.sub(r"\1div", html)
        ), main_text
    for layout, outline in chain(
        product(LAYOUTS, ARTICLE_OUTLINES),
        product(DECOY_LAYOUTS, ARTICLE_OUTLINES + SHORT_ARTICLE_OUTLINES),
    ):
        yield _render_page(layout, outline, rng)
    for layout, outline in chain(
        product(AMBIGUOUS_LAYOUTS, SPLIT_ARTICLE_OUTLINES * 3),
        product(NO_ARTICLE_LAYOUTS, [""] * 10),
    ):
        yield _render_page(layout, outline, rng)


def _render_page(layout: str, outline: str, rng: random.Random) -> tuple[str, str]:
    def render_boilerplate(placeholder: re.Match) -> str:
        words = _words("page furniture", int(placeholder[1]) * 2 ** rng.uniform(-1, 1))
        return f'<a href="/">{words}</a>' if placeholder[2] else words

    (blocks, main_text), (decoy_blocks, _) = (
        _render_article(outline, phrase, rng)
        for phrase in ("the story", "something else")
    )
    sections = (
        f"<section>{''.join(blocks[start : start + 2])}</section>"
        for start in range(0, len(blocks), 2)
    )
    block_groups = {
        "article": blocks,
        "sections": sections,
        "decoy": decoy_blocks,
        "headline": blocks[:1],
        "body": blocks[1:],
    }
    block_groups |= {
        "opening": blocks[: len(blocks) // 2],
        "closing": blocks[len(blocks) // 2 :],
    }
    fragments = {name: "".join(group) for name, group in block_groups.items()}
    return (
        re.sub(r"\[(\d+)(>?)\]", render_boilerplate, layout).format(**fragments),
        main_text,
    )


def _render_article(
    outline: str, phrase: str, rng: random.Random
) -> tuple[list[str], str]:
    html_blocks, lines = [], []
    for tag, plain_count, link_count in re.findall(r"(\w+):(\d+)\+?(\d*)", outline):
        scale = 2 ** rng.uniform(-1, 1)
        plain_text, link_text = (
            _words(phrase, scale * int(count or 0))
            for count in (plain_count, link_count)
        )
        html_blocks.append(f'<{tag}>{plain_text} <a href="/">{link_text}</a></{tag}>')
        lines.append(f"{plain_text} {link_text}".strip())
    return html_blocks, "\n".join(lines)


def _words(phrase: str, count: float) -> str:
    return " ".join(islice(cycle(phrase.split()), round(count)))
