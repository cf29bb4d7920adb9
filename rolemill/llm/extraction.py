"""Extract the main text of web pages by scoring their element trees.

Each paragraph is scored by length and comma count, and its score is propagated to its ancestors.
Container scores are penalized by link density. The highest-scoring container is selected, along
with any siblings that appear to belong to the same article.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolemill.llm.corpus import prepare_for_python

# HTML tags grouped by structural role.
_SUBHEADINGS = frozenset("h2 h3 h4 h5 h6".split())
_PARAGRAPHS = _SUBHEADINGS | frozenset(
    "p h1 pre li dt dd caption figcaption address".split()
)
_NESTED_CONTENT_TAGS = frozenset("ul ol dl blockquote figure".split())
_LISTS = _NESTED_CONTENT_TAGS | frozenset("table thead tbody tfoot tr hgroup".split())
_CONTAINERS = frozenset(
    "div section article main td th center details summary fieldset".split()
)
_BOILERPLATE_TAGS = frozenset("nav aside header footer form menu dialog".split())
_IGNORED_TAGS = frozenset(
    "script style title noscript template iframe svg canvas object video audio"
    " select button textarea label".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = _PARAGRAPHS | _LISTS | _CONTAINERS | _BOILERPLATE_TAGS

# Any block tag closes an open <p>. These tags also close other elements with optional end tags.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    **dict.fromkeys(("dt", "dd"), ("dt", "dd")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role that mark an element as boilerplate.
_ADVERT_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts promo sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset("""
    alert aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies copyright dialog disqus foot footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup recommended related replies reply respond
    share sharing sidebar signup social sponsor subscribe toolbar topbar trending widget
    """.split())
_ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
# Names often combine a keyword with a position prefix or container suffix, e.g. "commentlist".
_COMPOUND_BOILERPLATE_NAME = re.compile(
    "(?:top|bottom|left|right|side|main|sub|site|page|user|reader)?"
    f"({'|'.join(sorted(_BOILERPLATE_WORDS | _ARTICLE_WORDS))})"
    "(?:area|bar|block|box|container|links|list|panel|section|wrap|wrapper)?"
)
# Headings that identify a comment thread or related-articles section, regardless of its class.
_BOILERPLATE_HEADING = re.compile(
    r"(?:(?:\d+ |reader )?comments?|\d+ (?:replies|responses))(?: \(\d+\))?:?"
    r"|(?:leave|add|post) a (?:comment|reply)|(?:related|more) (?:articles|posts|stories)",
    re.IGNORECASE,
)
# Class name prefixes that describe a page's layout or topic, e.g. "has-sidebar".
_MODIFIER_WORDS = frozenset("has no with without tag category".split())

_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integers with thousands of digits, and no valid code point is that long.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{1000,};?")
_COMMAS = ",،、，"

# Fraction of a paragraph's points added to each ancestor container, nearest first.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_MIN_PARAGRAPH_CHARS = 25
_MIN_UNLINKED_CHARS = 80
_ARTICLE_BONUS = 25
_SIBLING_SCORE_RATIO = 0.2


def main_text(html: Column | str) -> Column:
    """Extract a page's article text, one block per line, excluding menus, ads and comments.

    Character references are decoded and whitespace within a block is collapsed. Pages are parsed
    in full, even if very long, deeply nested or malformed. Returns '' for a null page or one with
    no article. Score ties are broken by document order.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [article_text(page.as_py() or "") for page in pages], pa.string()
        )

    return F.arrow_udf(extract_batch, "string")(F.make_valid_utf8(html))


def extract_articles(pages: DataFrame) -> DataFrame:
    """Replace the `html` column with a `text` column computed by `main_text`, without a shuffle.

    Returns one row per input row, including duplicates. An existing `text` column is overwritten;
    other columns pass through unchanged, including nulls. Empty input returns no rows.
    """
    return prepare_for_python(pages).withColumn("text", main_text("html")).drop("html")


def article_text(html: str) -> str:
    """Extract the article text from a single HTML page. See `main_text`."""
    page = _Page()
    page.feed(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
    page.close()
    blocks = _remove_boilerplate(page)
    if not any(block.is_substantial for block in blocks):
        blocks = _remove_boilerplate(page, leniently=True)
    _score_elements(page.elements, blocks)

    selected = _expand_to_siblings(
        max(page.elements, key=lambda element: element.score)
    )
    for element in page.elements:
        if element in selected:
            element.kept = True
        elif element.parent and element.parent.kept:
            is_link_list = element.tag not in _PARAGRAPHS and element.link_density > 0.5
            element.kept, element.among_links = (
                True,
                is_link_list or element.parent.among_links,
            )
    return "\n".join(block.text for block in blocks if block.is_kept)


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: "_Element | None" = None
    children: list["_Element"] = field(default_factory=list)
    container: "_Element" = field(init=False)
    article: "_Element | None" = None
    furniture: bool = False
    may_be_layout: bool = False
    has_text: bool = False
    named_article: bool = False
    holds_main: bool = False
    dropped: bool = False
    kept: bool = False
    among_links: bool = False
    characters: int = 0
    linked: int = 0
    points: float = 0.0

    def __post_init__(self) -> None:
        # Paragraphs, lists and tables are content; only their containers are article candidates.
        is_content = self.tag in _PARAGRAPHS or self.tag in _LISTS
        self.container = self.parent.container if is_content else self

    @property
    def may_be_article(self) -> bool:
        """Whether this element could contain the article despite being flagged as boilerplate.

        An article may have the class "comments-open", or be nested in a form or a "sidebar-left".
        """
        is_wrapper = self.may_be_layout and any(
            child.named_article for child in self.children
        )
        return is_wrapper or self.tag in ("article", "main")

    @property
    def link_density(self) -> float:
        return min(self.linked / max(self.characters, 1), 1)

    @property
    def score(self) -> float:
        bonus = _ARTICLE_BONUS if self.named_article and self.points else 0
        return (self.points + bonus) * (1 - self.link_density)


@dataclass(slots=True)
class _Block:
    element: _Element
    text: str
    linked: int

    @property
    def is_substantial(self) -> bool:
        """Whether the block is inside an article or has enough non-link text for a paragraph."""
        in_article = (
            self.element.article is not None or self.element.container.named_article
        )
        return in_article or len(self.text) - self.linked >= _MIN_PARAGRAPH_CHARS

    @property
    def is_kept(self) -> bool:
        is_prose = len(self.text) - self.linked >= _MIN_UNLINKED_CHARS
        return self.element.kept and (is_prose or not self.element.among_links)


class _Page(HTMLParser):
    """HTML parser that collects block elements and their text blocks in document order."""

    def __init__(self) -> None:
        super().__init__()
        self.elements = [_Element("body")]
        self.blocks: list[_Block] = []
        # Stack of open tags: (tag, enclosing block element, text is ignored, inside a link).
        self._open = [("", self.elements[0], False, False)]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self._end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS and not self._open[-1][2]:
            self._end_block()
            while self._open[-1][1].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self.handle_endtag(self._open[-1][1].tag)
        _, element, ignored, in_link = self._open[-1]
        attributes = dict(attrs)
        words = _name_words(attributes)
        ignored = ignored or tag in _IGNORED_TAGS
        if tag in _BLOCK_TAGS and not ignored:
            element = self._add_element(tag, element, words, _is_hidden(attributes))
        else:
            is_advert = not words.isdisjoint(_ADVERT_WORDS)
            ignored = ignored or is_advert or _is_hidden(attributes)
        self._open.append(
            (tag, element, ignored, in_link or (tag == "a" and "href" in attributes))
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Close the tag and any open descendants. Inline tags never close a block."""
        while self._open_tags[tag]:
            current_tag, element, *_ = self._open[-1]
            if element is not self._open[-2][1]:
                if tag not in _BLOCK_TAGS:
                    return
                self._end_block()
            self._open.pop()
            self._open_tags[current_tag] -= 1
            if current_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        _, _, ignored, in_link = self._open[-1]
        if not ignored:
            self._parts.append(data)
            self._linked += len(data.strip()) * in_link

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse `<![...>` as a comment, as browsers do. The standard parser may raise instead."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # Discard a truncated trailing tag or comment so it isn't emitted as text.
        if re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._open[-1][1]
            self.blocks.append(_Block(element, text, self._linked))
            if element.tag in _SUBHEADINGS and _BOILERPLATE_HEADING.fullmatch(text):
                section = element.parent
                section.furniture |= not (section.has_text or section.named_article)
            while element and not element.has_text:
                element.has_text, element = True, element.parent
        self._parts, self._linked = [], 0

    def _add_element(
        self, tag: str, parent: _Element, words: set[str], hidden: bool
    ) -> _Element:
        element = _Element(tag, parent)
        element.article = parent.article or (element if tag == "article" else None)
        # A header inside an article contains its title; a page-level header is boilerplate.
        is_header = tag == "header" or "header" in words
        element.furniture = (
            hidden
            or not words.isdisjoint(_BOILERPLATE_WORDS)
            or (parent.article is None if is_header else tag in _BOILERPLATE_TAGS)
        )
        is_sidebar_layout = tag == "div" and words > {"sidebar"}
        element.may_be_layout = not hidden and (tag == "form" or is_sidebar_layout)
        if not element.furniture:
            element.named_article = tag in ("article", "main") or bool(
                words & _ARTICLE_WORDS
            )
            if tag == "main" or (tag == "h1" and element.article):
                # Treat ancestors of the main content as layout, even a form or a "sidebar-left".
                wrapper = parent
                while (
                    wrapper
                    and not wrapper.holds_main
                    and wrapper.tag not in ("aside", "nav")
                ):
                    wrapper.holds_main, wrapper = True, wrapper.parent
        parent.children.append(element)
        self.elements.append(element)
        return element


def _name_words(attributes: dict[str, str | None]) -> set[str]:
    """Tokenize an element's class, id and role attributes into lowercase keywords."""
    keywords = set()
    for attribute in attributes.keys() & {"class", "id", "role"}:
        for name in (attributes[attribute] or "").split():
            words = [word.lower() for word in _NAME_WORDS.findall(name)]
            if words and words[0] not in _MODIFIER_WORDS:
                compound_matches = filter(
                    None, map(_COMPOUND_BOILERPLATE_NAME.fullmatch, words)
                )
                keywords.update(words, (match[1] for match in compound_matches))
    return keywords


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attributes.get("style") or "") is not None
    )


def _remove_boilerplate(page: _Page, leniently: bool = False) -> list[_Block]:
    """Return non-boilerplate blocks. If `leniently`, also keep possible article containers."""
    for element in page.elements[1:]:
        is_exempt = element.holds_main or (leniently and element.may_be_article)
        element.dropped = element.parent.dropped or (
            element.furniture and not is_exempt
        )
    return [block for block in page.blocks if not block.element.dropped]


def _score_elements(elements: list[_Element], blocks: list[_Block]) -> None:
    """Propagate block scores to ancestors, and roll up text and link character counts."""
    for block in blocks:
        element, length = block.element, len(block.text)
        element.characters += length
        element.linked += block.linked
        comma_count = sum(map(block.text.count, _COMMAS))
        length_factor = min(max(length - block.linked, 1) / _MIN_PARAGRAPH_CHARS, 1)
        points = length_factor * (1 + comma_count + min(length / 100, 3))
        ancestor = element.container
        for weight in _ANCESTOR_WEIGHTS:
            ancestor.points += weight * points
            if ancestor.parent is None:
                break
            ancestor = ancestor.parent.container
    for element in reversed(elements[1:]):
        element.parent.characters += element.characters
        element.parent.linked += element.linked


def _expand_to_siblings(best: _Element) -> set[_Element]:
    """Expand the best container to its enclosing article, wrappers and related siblings."""
    if not best.score:
        return set()
    sibling_threshold = _SIBLING_SCORE_RATIO * best.points
    selected = [best, best.article or best]
    while (
        selected[-1].parent
        and selected[-1].parent.characters == selected[-1].characters
    ):
        selected.append(selected[-1].parent)
    if selected[-1].parent is None or any(
        node.tag in ("article", "main") for node in selected
    ):
        return set(selected)

    def is_continuation(sibling: _Element) -> bool:
        if sibling.link_density >= 0.25:
            return False
        if sibling.tag in _PARAGRAPHS:
            return sibling.tag != "p" or sibling.characters >= _MIN_PARAGRAPH_CHARS
        if sibling.tag in _NESTED_CONTENT_TAGS:
            # List items with nested blocks indicate a comment thread rather than article text.
            is_flat = not any(item.children for item in sibling.children)
            return is_flat and sibling.characters >= _MIN_PARAGRAPH_CHARS
        return sibling.points >= max(sibling_threshold, 10 if best.named_article else 3)

    return {*selected, *filter(is_continuation, selected[-1].parent.children)}
