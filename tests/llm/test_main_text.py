import html
import re
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import regexp_replace

from sightline.llm.html_blocks import text_blocks
from sightline.llm.labelled_pages import generate_labelled_pages
from sightline.llm.main_text import Split, extract_main_text, train_block_tree
from sightline.llm.queries import page_texts
from sightline.llm.tables import read_corpus_table
from sightline.session import create_local_df
from tests.llm.corpus import prose
from tests.support import get_executed_plan, sql, tuples

A = prose(1, 48)
B = prose(2, 72)
C = prose(3, 60)
OTHER = prose(4, 36)
LINKS = "".join(f'<li><a href="/{n}">{prose(n, 2)}</a>' for n in range(5))

# Layouts absent from the default tree's training data, mapped to their expected main text.
PAGES = {
    f"""<body class="has-sidebar"><header><p>{OTHER}</p></header><div id="cookieConsent">{OTHER}</div><ul>{LINKS}</ul>
    <article class="tag-cookies"><header><h1>Title</h1></header><p>{A}<p>Yes.<div class="ad-slot">{OTHER}</div>
    <p>{B} <a href="/x">more</a><form><p>{OTHER}</p><button>Send</button></form><div class="comments"><p>{OTHER}</div>
    </article><aside><article><p>{OTHER}</article></aside><footer>{OTHER}""": [
        "Title",
        A,
        "Yes.",
        f"{B} more",
    ],
    f"<div><ul>{LINKS}</ul></div><div><p>{A}</p><p>{B}</p><p>{C}</p></div><div><ul>{LINKS}</ul>© 2020</div>": [
        A,
        B,
        C,
    ],
    f"""<div class="x1">{OTHER}</div><ul>{LINKS}</ul><div class="x2"><h1>Title</h1><p>{A}<p>No.<ul><li>one<li>two</ul>
    <p>{B}<p>{C}</div><div class="x3"><div><p>{OTHER}</div><div><p>{OTHER}</div></div><div>© 2020</div>""": [
        "Title",
        A,
        "No.",
        "one",
        "two",
        B,
        C,
    ],
    f"<form><div>{OTHER}</div><main><h2>Short</h2><p>{A}</p><p hidden>{OTHER}</p></main></form>": [
        "Short",
        A,
    ],
    f"<nav>{OTHER}</nav><script>document.write('<p>{A}</p>')</script>": [],
}
STORY = f"<h1>Title</h1><p>{A}</p><p>{B}</p><p>{C}</p>"
LINES = ["Title", A, B, C]
MISLEADING_PAGES = dict.fromkeys(
    [
        f'<div class="content-sidebar-wrap"><article>{STORY}</article></div>',
        f'<div class="layout sidebar-right"><article>{STORY}</article><div class="sidebar"><p>{OTHER}</div></div>',
        f'<main><article class="post comments-open">{STORY}</article></main>',
        f'<main><article class="story section-social">{STORY}</article></main>',
        f'<form id="aspnetForm"><div>{STORY}</div></form>',
        f'<article>{STORY}<ol class="commentlist"><li><p>{OTHER}</p></li><li>{OTHER}</li></ol></article>',
        f'<article>{STORY}<div id="disqus_thread"><p>{OTHER}</p></div></article>',
        f'<div class="site-content"><header><p>{OTHER}</p></header><div>{STORY}</div></div>',
    ],
    LINES,
) | {
    f"""<article><h1>Title</h1><p>{A}</p><section id="side-effects"><h2>Side effects</h2><p>{B}</p></section>
    <section id="related-work"><h2>Related work</h2><p>{C}</p></section></article>""": [
        "Title",
        A,
        "Side effects",
        B,
        "Related work",
        C,
    ],
    f'<article><h1>Title</h1><p>{A}</p><div class="rest"><p>{B}</p><p>{C}</p></div></article>': LINES,
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(generate_labelled_pages(spark))


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p> a\n\t<b>b</b>c &amp;lt; &#233;&nbsp;d </p>e", ["a bc &lt; é d", "e"]),
        ("a<br>b<br> <br/>c<hr>d", ["a b", "c", "d"]),
        (
            "<title>t</title><style>p{}</style>a<script>'</p>'</script><!-- <p>x -->b<svg><text>c</text></svg>",
            ["ab"],
        ),
        ("<table><tr><td>a<td>b</table></div></b><ul><li>c<li>d", ["a", "b", "c", "d"]),
        (
            '<div style="display: none"><p>a</div>b<![if x]>c &#' + "9" * 5000 + ";",
            ["bc �"],
        ),
    ],
)
def test_splits_html_into_text_blocks(markup, blocks):
    assert [block.text for block in text_blocks(markup)] == blocks


def test_link_density_is_fraction_of_linked_characters():
    blocks = text_blocks(
        '<p>ab <a href="/">cd ef</a> gh<p><a name="top">ij</a><li><a href="/">kl<li>mn'
    )
    assert [(block.words, block.link_density) for block in blocks] == [
        (4, 0.5),
        (1, 0),
        (1, 1),
        (1, 0),
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/!-[]&#;=\"' x?",
                "<p",
                "<a href",
                "</a>",
                "<li>",
                "<br>",
                "script",
                "<svg>",
            ]
        )
    )
)
def test_parser_handles_malformed_markup(fragments):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in text_blocks("".join(fragments))
    )


def test_deeply_nested_unclosed_tags_are_parsed_in_linear_time():
    start_time = time.process_time()
    assert (
        len(text_blocks("<li><ul>" + "<b>" * 20_000 + "<li>x</li>" * 20_000)) == 20_000
    )
    assert time.process_time() - start_time < 3


@pytest.mark.parametrize("pages", [PAGES, MISLEADING_PAGES])
def test_extracts_main_text_from_unseen_layouts(spark, tree, pages):
    extracted_df = extract_main_text(
        create_local_df(spark, zip(pages), "html string"), tree
    )
    assert dict(tuples(extracted_df)) == {
        page: "\n".join(lines) for page, lines in pages.items()
    }
    assert "Exchange" not in get_executed_plan(extracted_df)


def test_extraction_matches_reference_tree_traversal_with_neighbour_features(
    spark, tree
):
    used_features = set()

    def is_main_text(blocks, index):
        node = tree
        while isinstance(node, Split):
            used_features.add((node.feature, node.side))
            value = (
                getattr(blocks[index + node.side], node.feature)
                if 0 <= index + node.side < len(blocks)
                else 0
            )
            node = node.up_to if value <= node.threshold else node.above
        return node

    for page, _, text in tuples(
        extract_main_text(generate_labelled_pages(spark), tree)
    ):
        blocks = text_blocks(page)
        assert text == "\n".join(
            block.text
            for index, block in enumerate(blocks)
            if is_main_text(blocks, index)
        )
    assert used_features >= {
        (name, side) for name in ("words", "link_density") for side in (-1, 0, 1)
    }


def test_tree_learns_from_neighbour_features_alone(spark):
    page = '<p><a href="/">x</a><p>{0} a<p>{0} b<p>{0} c<p>{0} d'
    labelled_df = create_local_df(
        spark,
        [(page.format(n), f"{n} a") for n in range(30)],
        "html string, main_text string",
    )
    assert train_block_tree(labelled_df) == Split("link_density", -1, 0.5, False, True)
    with pytest.raises(ValueError, match="no text"):
        train_block_tree(labelled_df.limit(0))


def test_handles_edge_case_pages_and_empty_input(spark, tree):
    rows = [
        (1, None),
        (2, ""),
        (None, "<article>" + "<div>" * 5000 + f"<p>{A}" * 5000),
        *[(4, "<main>Hi</main>")] * 2,
    ]
    pages_df = create_local_df(spark, rows, "page_id int, html string").selectExpr(
        "*", "1 AS text", "2 AS _blocks"
    )
    expected = [
        (1, "", 2),
        (2, "", 2),
        (4, "Hi", 2),
        (4, "Hi", 2),
        (None, "\n".join([A] * 5000), 2),
    ]
    assert tuples(extract_main_text(pages_df, tree).drop("html")) == expected
    assert extract_main_text(pages_df, tree).filter("text = 'Hi'").count() == 2
    assert extract_main_text(pages_df.limit(0), tree).isEmpty()


@pytest.fixture(scope="module")
def articles(data_dir):
    rows = []
    for page in sql(data_dir, "FROM pages ORDER BY page_id").to_pylist():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        rows.append((page["page_id"], page["url"], text, len(text)))
    return rows


def test_extracts_articles_from_sample_pages(spark, data_dir, articles):
    assert tuples(page_texts(spark, data_dir)) == articles


def test_held_out_accuracy_without_semantic_markup(spark, data_dir, tree, articles):
    generic_html = regexp_replace(
        "html", r'(</?)(?:article|nav|footer|div class="\w+")>', "$1div>"
    )
    extracted_df = extract_main_text(
        read_corpus_table(spark, data_dir, "pages").withColumn("html", generic_html),
        tree,
    )
    extracted_words = Counter(
        (page_id, word)
        for page_id, text in tuples(extracted_df.select("page_id", "text"))
        for word in text.split()
    )
    expected_words = Counter(
        (page_id, word) for page_id, _, text, _ in articles for word in text.split()
    )
    assert (extracted_words & expected_words).total() > 0.98 * max(
        extracted_words.total(), expected_words.total()
    )
