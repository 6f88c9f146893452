"""Parse a web page into a flat list of text blocks."""

import re
from collections import Counter, defaultdict
from collections.abc import Container, Iterator
from functools import partial
from html.parser import HTMLParser
from typing import NamedTuple

# Elements that don't break a block, that never have content, and whose content isn't page text.
INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q ruby s
    samp small source span strike strong sub sup time tt u var wbr""".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
HEADING_LEVELS = {f"h{level}": 7 - level for level in range(1, 7)}
PARAGRAPH_TYPES = {"p": 1, "blockquote": 2, "pre": 2}
CONTAINER_TAGS = {"div", "section"}

# Start tag -> (open elements it implicitly closes, containers that limit the search for them).
IMPLIED_END_TAGS = {
    "a": ({"a"}, set()),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Tags and class/id/role keywords that indicate boilerplate, the main content area and the article.
# They are only hints for the decision tree. The weak prefixes can also match parts of articles.
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "menu", "nav"}
BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie footer form header masthead menu modal nav navbar newsletter notice pagination popup promo
    sidebar signup sponsored subscribe widget""".split()
)
WEAK_BOILERPLATE_PREFIXES = tuple(
    "alert comment cookie foot nav recommend related repl shar side social sponsor toolbar".split()
)
MAIN_CONTENT_KEYWORDS = {"main", "content"}
ARTICLE_KEYWORDS = {"article", "entry", "post", "story"}
# Modifier classes like "has-sidebar" or "tag-cookies" don't indicate what the element itself is.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|tag)-\S*|\b(?:has|no|with|without)[-_]\S*"
)
IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")

UNMARKED, IN_MAIN, IN_ARTICLE = range(3)
FAINT, PLAIN = 1, 2
TITLED, UNTITLED = 1, 2
# Scoring for the page's content root: the bonus for a headline, in words, and the weight of boilerplate words.
HEADLINE_WORDS = 100
BOILERPLATE_WEIGHT = 0.1
# Bare text in a container may act as a paragraph of its parent, so the parent also gets this fraction of the score.
ANCESTOR_SCORE_DECAY = 0.7


class Block(NamedTuple):
    """Text between two block-level tags.

    ``heading`` ranges from 0 (not a heading) to 6 (``h1``). ``company`` is the non-link word count of the run of
    paragraphs containing the block, relative to the page's main run. ``place`` is -1 before the main run, 0 within
    it and 1 after it.

    The remaining fields are markup hints. ``marked`` is 1 inside the area marked as content, -1 outside it, and 0 if
    the page marks none. ``furniture_tag`` and ``furniture_name`` give the strength of boilerplate hints on enclosing
    elements, and ``boxed`` indicates a named container of a different kind from those enclosing the main run. A name
    on an element that wraps the content root says nothing about an individual block, so it goes in ``wrapped`` instead.
    """

    text: str
    words: int
    link_density: float
    heading: int
    paragraph: int
    company: float = 0.0
    place: int = 0
    marked: int = 0
    furniture_tag: int = 0
    furniture_name: int = 0
    wrapped: int = 0
    boxed: int = 0


class _Element(NamedTuple):
    """A block-level element's parent index and its own markup hints. Parents always precede their children."""

    outer: int = 0
    level: int = UNMARKED
    furniture_tag: int = 0
    furniture_name: int = 0
    box_name: str = ""


class _Scope(NamedTuple):
    """An open element and its inherited state."""

    tag: str = ""
    element: int = 0
    unseen: bool = False
    linked: bool = False
    heading: int = 0
    paragraph: int = 0


def text_blocks(html: str) -> list[Block]:
    """Extract visible text blocks in order, decoding entities and collapsing whitespace. Tolerates malformed HTML."""
    parser = _BlockParser()
    parser.feed(OVERSIZED_CHAR_REF_PATTERN.sub("�", html))
    parser.close()
    parser.end_block()
    return (
        list(_Layout(parser.blocks, parser.homes, parser.elements).described())
        if parser.blocks
        else []
    )


class _Layout:
    """Compute layout features for a page's blocks. ``element_ids`` holds the index of each block's element."""

    def __init__(
        self, blocks: list[Block], element_ids: list[int], elements: list[_Element]
    ):
        self.placed = list(zip(blocks, element_ids, strict=True))
        self.elements = elements
        self.levels, self.tagged, self.named = map(
            self._inherited, ("level", "furniture_tag", "furniture_name")
        )
        self.runs, self.headlined = Counter(), set()
        for block, element_id in self.placed:
            parent_id = elements[element_id].outer
            score = block.words * (1 - block.link_density) * self._worth(element_id)
            self.runs[parent_id] += score * (
                1 if block.paragraph or block.heading else ANCESTOR_SCORE_DECAY
            )
            self.runs[element_id] += score
            if block.heading == HEADING_LEVELS["h1"] and not block.link_density:
                self.headlined.add(parent_id)

    def described(self) -> Iterator[Block]:
        def score_element(element_id: int, bonus: int) -> float:
            score = self.runs[element_id] + bonus * (
                element_id in self.headlined
            ) * self._worth(element_id)
            return score * 3 ** self.levels[element_id]

        content_root, main_run = (
            max(self.runs, key=partial(score_element, bonus=bonus))
            for bonus in (HEADLINE_WORDS, 0)
        )
        name_hints = self._inherited(
            "furniture_name", ignored=self._around(content_root)
        )
        ratios = self._shares()
        container_ids = self._boxes(main_run)
        first_blocks = {}
        run_indices = [
            i
            for i, (_, element_id) in enumerate(self.placed)
            if main_run in (element_id, self.elements[element_id].outer)
        ]
        for index, (block, element_id) in enumerate(self.placed):
            first_block = first_blocks.setdefault(container_ids[element_id], block)
            yield block._replace(
                company=ratios[element_id],
                place=(index > run_indices[-1]) - (index < run_indices[0]),
                marked=(
                    -1
                    if self.levels[element_id] < self.levels[content_root]
                    else min(self.levels[content_root], 1)
                ),
                furniture_tag=self.tagged[element_id],
                furniture_name=name_hints[element_id],
                wrapped=self.named[element_id] - name_hints[element_id],
                boxed=container_ids[element_id]
                and (TITLED if first_block.heading else UNTITLED),
            )

    def _worth(self, element_id: int) -> float:
        return BOILERPLATE_WEIGHT ** (
            self.tagged[element_id] + (self.named[element_id] == PLAIN)
        )

    def _around(self, element_id: int) -> set[int]:
        ancestors = {element_id}
        while element_id:
            ancestors.add(element_id := self.elements[element_id].outer)
        return ancestors

    def _inherited(self, field: str, ignored: Container[int] = ()) -> list[int]:
        """Return the maximum value of the hint ``field`` over each element and its ancestors."""
        hints = [0]
        for index, element in enumerate(self.elements[1:], 1):
            hints.append(
                0
                if index in ignored
                else max(hints[element.outer], getattr(element, field))
            )
        return hints

    def _boxes(self, main_run: int) -> list[int]:
        """Return each element's outermost named container, or 0, ignoring names that also enclose the main run."""
        ignored_names = {
            "",
            *(self.elements[index].box_name for index in self._around(main_run)),
        }
        container_ids = [0]
        for index, element in enumerate(self.elements[1:], 1):
            container_ids.append(
                container_ids[element.outer]
                or index * (element.box_name not in ignored_names)
            )
        return container_ids

    def _shares(self) -> list[float]:
        # Paragraphs may also be grouped into sections, so add all but the largest section's score to their parent.
        sections = defaultdict(list)
        for section_id in {
            self.elements[element_id].outer
            for block, element_id in self.placed
            if block.paragraph
        }:
            sections[self.elements[section_id].outer].append(self.runs[section_id])
        scores = self.runs + Counter(
            {
                parent_id: sum(sizes) - max(sizes)
                for parent_id, sizes in sections.items()
            }
        )
        max_score = max(scores.values(), default=1)
        ratios = [0.0] * len(self.elements)
        for index, element in enumerate(self.elements):
            ratios[index] = (
                1.0
                if index in self.headlined
                else max(scores[index] / max_score, ratios[element.outer])
            )
        return ratios


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.homes, self.elements = [], [_Element()]
        self._scopes = [_Scope()]
        self._depths = defaultdict(lambda: [0])
        self._parts = []
        self._linked_parts = []
        self._first_scope = None
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and not self._after_break:
            self._parts.append(" ")
            self._after_break = True
            return
        if self._breaks_block(tag):
            self.end_block()
            self._close({"p"}, HIDDEN_TAGS)
        if tag in IMPLIED_END_TAGS:
            self._close(*IMPLIED_END_TAGS[tag])
        if tag not in VOID_TAGS:
            parent, attributes = self._scopes[-1], dict(attrs)
            self._depths[tag].append(len(self._scopes))
            self._scopes.append(
                _build_scope(parent, tag, attributes, len(self.elements))
            )
            if tag not in INLINE_TAGS:
                self.elements.append(_build_element(parent.element, tag, attributes))

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID_TAGS:
            if self._breaks_block(tag):
                self.end_block()
            self._close({tag}, set())

    def handle_data(self, data: str) -> None:
        scope = self._scopes[-1]
        if not scope.unseen:
            self._parts.append(data)
            if scope.linked:
                self._linked_parts.append(data)
            if data and not data.isspace():
                self._first_scope, self._after_break = self._first_scope or scope, False

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may reject it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if scope := self._first_scope:
            words = "".join(self._parts).split()
            text = " ".join(words)
            link_density = sum(map(len, "".join(self._linked_parts).split())) / (
                len(text) - len(words) + 1
            )
            # For languages written without spaces, estimate one word per 12 bytes.
            word_count = (
                len(words)
                if text.isascii()
                else max(len(words), len(text.encode()) // 12)
            )
            self.blocks.append(
                Block(text, word_count, link_density, scope.heading, scope.paragraph)
            )
            self.homes.append(scope.element)
        self._parts, self._linked_parts, self._first_scope = [], [], None

    def _breaks_block(self, tag: str) -> bool:
        return (
            tag not in INLINE_TAGS
            and tag not in HIDDEN_TAGS
            and not self._scopes[-1].unseen
        )

    def _close(self, tags: set[str], containers: set[str]) -> None:
        """Close the innermost open element in ``tags`` and its descendants, unless one of ``containers`` is deeper."""
        depth = max(self._depths[tag][-1] for tag in tags)
        if depth and all(self._depths[tag][-1] < depth for tag in containers):
            while len(self._scopes) > depth:
                self._depths[self._scopes.pop().tag].pop()


def _build_scope(
    parent: _Scope, tag: str, attributes: dict[str, str | None], element_id: int
) -> _Scope:
    is_hidden = "hidden" in attributes or bool(
        DISPLAY_NONE_PATTERN.search(attributes.get("style") or "")
    )
    return _Scope(
        tag,
        element=parent.element if tag in INLINE_TAGS else element_id,
        unseen=parent.unseen
        or tag in HIDDEN_TAGS
        or (is_hidden and tag not in ("html", "body")),
        linked=parent.linked or (tag == "a" and "href" in attributes),
        heading=parent.heading if tag in INLINE_TAGS else HEADING_LEVELS.get(tag, 0),
        paragraph=(
            parent.paragraph if tag in INLINE_TAGS else PARAGRAPH_TYPES.get(tag, 0)
        ),
    )


def _build_element(
    parent_id: int, tag: str, attributes: dict[str, str | None]
) -> _Element:
    tokens = set()
    if attributes and tag not in ("html", "body", *HEADING_LEVELS):
        attr_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
        )
        tokens = {
            word.lower()
            for word in IDENTIFIER_WORD_PATTERN.findall(
                MODIFIER_CLASS_PATTERN.sub("", attr_text)
            )
        }
    keywords = tokens | {tag}
    level = (
        IN_ARTICLE
        if keywords & ARTICLE_KEYWORDS
        else IN_MAIN if keywords & MAIN_CONTENT_KEYWORDS else UNMARKED
    )
    return _Element(
        parent_id,
        level,
        furniture_tag=int(tag in BOILERPLATE_TAGS),
        furniture_name=(
            PLAIN
            if keywords & BOILERPLATE_KEYWORDS
            else FAINT * any(t.startswith(WEAK_BOILERPLATE_PREFIXES) for t in tokens)
        ),
        box_name=(
            " ".join(sorted(tokens)) if tag in CONTAINER_TAGS and not level else ""
        ),
    )
