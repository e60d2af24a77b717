"""Segment an HTML page into text blocks, each annotated with its DOM context."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their effect on text, ARIA landmark roles, and class/id keywords that indicate page chrome.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
_CONTAINER_TAGS = frozenset("article center div main section td".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_PAGE_CHROME_TAGS = frozenset("aside dialog footer menu nav".split())
_PAGE_CHROME_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
_PAGE_CHROME_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist comments
    consent cookie cookies copyright disqus foot footer gdpr masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo related replies reply share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
_HEADER_WORDS = frozenset({"head", "header"})
_ARTICLE_WORDS = frozenset({"article", "entry", "post", "story"})
_MAIN_WORDS = frozenset({"content", "main"})
# Modifier classes such as ``has-sidebar`` or ``tag-social`` do not indicate the element's own role.
_MODIFIER_WORDS = frozenset({"category", "has", "no", "tag", "with", "without"})

# A start tag implicitly closes an open element in the first set, unless a scope boundary (second set) is nearer.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _BLOCK_TAGS),
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Python's int() rejects strings with thousands of digits, and such a reference is not a valid code point anyway.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


class DomContext(NamedTuple):
    """The context of a piece of text in the DOM.

    ``unread`` flags hidden or skipped content, and ``furniture`` flags page chrome. ``heading`` is the heading level,
    or 0. ``article`` and ``main`` are the IDs of the outermost enclosing region of that type, or 0. ``path`` is the ID
    of the container chain (by tag and class) around the text's paragraph, and ``inner_path`` is the path ID that a
    nested paragraph would get.
    """

    unread: bool = False
    furniture: bool = False
    form: bool = False
    link: bool = False
    heading: int = 0
    article: int = 0
    main: int = 0
    path: int = 0
    inner_path: int = 0


class Block(NamedTuple):
    """Whitespace-normalized text between block boundaries, with its link density and DOM context."""

    text: str
    link_density: float
    place: DomContext


class Page(NamedTuple):
    """The blocks with visible text, in document order, and a mapping from each path ID to its parent."""

    blocks: list[Block]
    outer_paths: dict[int, int]

    def paths_within(self, path: int) -> set[int]:
        """Return ``path`` and all of its descendants."""
        subtree = {path}
        for child, parent in self.outer_paths.items():
            if parent in subtree:
                subtree.add(child)
        return subtree


def parse_page(html: str) -> Page:
    """Parse a page into blocks, tolerating unclosed, misnested or truncated markup."""
    parser = _BlockParser()
    parser.feed(_OVERSIZED_CHAR_REF.sub("\ufffd", html.removeprefix("\ufeff")))
    parser.close()
    parser.end_block()
    return Page(
        parser.blocks, {path: parent for (parent, *_), path in parser.paths.items()}
    )


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.paths: dict[tuple[int, str, str | None], int] = {}
        self._open = [("", DomContext())]
        self._open_counts = Counter()
        self._elements = 0
        self._pieces = []
        self._link_length = 0
        self._first_place = None

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self.handle_endtag("p")
        elif tag == "br":
            self._pieces.append(" ")
        if tag in _IMPLIED_END_TAGS:
            self._end_implied(*_IMPLIED_END_TAGS[tag])
        if tag not in _VOID_TAGS:
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        elif tag == "br":
            self._pieces.append(" ")
        closed_tag = None
        while self._open_counts[tag] and closed_tag != tag:
            closed_tag, _ = self._open.pop()
            self._open_counts[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        context = self._open[-1][1]
        if context.unread:
            return
        if visible_text := data.strip():
            if self._first_place and self._first_place.furniture != context.furniture:
                self.end_block()
            self._first_place = self._first_place or context
            self._link_length += (
                len(" ".join(visible_text.split())) if context.link else 0
            )
        self._pieces.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Treat ``<![`` as a comment, as browsers do. The base class may raise an error on it.
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        if self._first_place:
            text = " ".join("".join(self._pieces).split())
            self.blocks.append(
                Block(text, self._link_length / len(text), self._first_place)
            )
        self._pieces, self._link_length, self._first_place = [], 0, None

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._open[-1][1]
        inner_path = parent.inner_path
        if tag in _CONTAINER_TAGS:
            class_or_id = attributes.get("class") or (
                attributes.get("id") if tag == "div" else None
            )
            inner_path = self.paths.setdefault(
                (inner_path, tag, class_or_id), len(self.paths) + 1
            )
        self._elements += 1
        self._open.append(
            (
                tag,
                _derive_child_context(
                    parent, tag, attributes, self._elements, inner_path
                ),
            )
        )
        self._open_counts[tag] += 1

    def _end_implied(self, tags_to_close: set[str], scope_tags: set[str]) -> None:
        if any(self._open_counts[tag] for tag in tags_to_close):
            nearest = next(
                tag
                for tag, _ in reversed(self._open)
                if tag in tags_to_close or tag in scope_tags
            )
            if nearest in tags_to_close:
                self.handle_endtag(nearest)


def _derive_child_context(
    parent: DomContext,
    tag: str,
    attributes: dict[str, str | None],
    element_id: int,
    inner_path: int,
) -> DomContext:
    role = (attributes.get("role") or "").lower()
    words = (
        _extract_role_words(attributes)
        if attributes and tag not in ("html", "body")
        else frozenset()
    )
    is_article = (
        tag == "article"
        or role == "article"
        or attributes.get("itemprop") == "articleBody"
    )
    is_main = tag == "main" or role == "main"
    # A header inside an article contains its title, so only page-level headers count as chrome.
    is_page_header = (
        tag == "header" or bool(words & _HEADER_WORDS)
    ) and not parent.article
    is_chrome = (
        tag in _PAGE_CHROME_TAGS
        or role in _PAGE_CHROME_ROLES
        or bool(words & _PAGE_CHROME_WORDS)
        or is_page_header
    )
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )
    return DomContext(
        unread=parent.unread or tag in _SKIPPED_TAGS or is_hidden,
        # Some sites wrap the whole page in a form, or in an element named after a sidebar that it contains.
        furniture=(parent.furniture or is_chrome) and not is_main,
        form=(parent.form or tag == "form") and not (is_main or is_article),
        link=parent.link
        and tag not in ("p", "td")
        or tag == "a"
        and "href" in attributes,
        heading=int(tag[1]) if tag in _HEADING_TAGS else parent.heading,
        article=parent.article
        or element_id
        * (is_article or tag in _BLOCK_TAGS and bool(words & _ARTICLE_WORDS)),
        main=parent.main
        or element_id * (is_main or tag in _BLOCK_TAGS and bool(words & _MAIN_WORDS)),
        path=parent.inner_path if tag in _BLOCK_TAGS else parent.path,
        inner_path=inner_path,
    )


def _extract_role_words(attributes: dict[str, str | None]) -> frozenset[str]:
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split()
    parts = [[part.lower() for part in _NAME_PARTS.findall(name)] for name in names]
    return frozenset(
        word for words in parts if _MODIFIER_WORDS.isdisjoint(words) for word in words
    )
