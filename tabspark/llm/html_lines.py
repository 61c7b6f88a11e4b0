"""Extract visible text lines from HTML and classify each by its markup as boilerplate, undeclared or article."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

FURNITURE, UNDECLARED, ARTICLE = range(3)

# Elements that start a new line.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
# Elements that have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not body text.
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Elements implicitly closed by their next sibling, and the containers that limit the scope of that rule.
SIBLING_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("tr",),
}
CONTAINER_TAGS = frozenset(("dl", "menu", "ol", "table", "ul"))
# Tags, ARIA roles and class/id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    ("aside", "dialog", "footer", "form", "menu", "nav", "search")
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disqus footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies reply share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# A class such as "has-sidebar" describes the surrounding layout, not the element itself.
LAYOUT_KEYWORDS = frozenset(
    ("category", "has", "layout", "no", "tag", "with", "without")
)
ARTICLE_CLASSES = frozenset(
    "article article-body article-content entry-content post-body post-content story-body".split()
)
REGION_TAGS = frozenset(("article", "div", "main", "td"))
HIDDEN_STYLE = r"display\s*:\s*none|visibility\s*:\s*hidden"
MIN_ARTICLE_FRACTION = 0.25


class Line(NamedTuple):
    text: str
    role: int


def extract_page_lines(html: str) -> list[Line]:
    """Return one line per block in document order, with character references decoded and whitespace collapsed.

    Link-only lines outside a declared article are marked as boilerplate (``FURNITURE``). If the article
    contains the main heading or a large enough fraction of the text, all lines outside it are boilerplate.
    So are lines outside the smallest element containing both that heading and most of the text. An article
    wrapped in a form, as in some web frameworks, is still detected. Malformed markup is parsed on a
    best-effort basis without raising.
    """
    parser = _LineParser()
    # HTMLParser fails on unknown marked sections, which browsers treat as comments.
    parser.feed(html.replace("<![", "<!"))
    parser.close()
    chars_by_role: Counter[int] = Counter()
    for line in parser.lines:
        chars_by_role[line.role] += len(line.text)
    has_heading = any(
        parser.lines[heading].role == ARTICLE for heading in parser.headings
    )
    has_main_article = has_heading or chars_by_role[ARTICLE] > MIN_ARTICLE_FRACTION * (
        chars_by_role[ARTICLE] + chars_by_role[UNDECLARED]
    )
    region = _find_main_region(parser.lines, parser.headings, parser.spans)
    return [
        (
            line
            if index in region and not (has_main_article and line.role == UNDECLARED)
            else Line(line.text, FURNITURE)
        )
        for index, line in enumerate(parser.lines)
    ]


def _find_main_region(
    lines: list[Line], headings: list[int], spans: list[range]
) -> range:
    """Return the smallest span with the main headings, longest line and most of the text, or else the full page."""
    lengths = [len(text) * (role != FURNITURE) for text, role in lines]
    for heading in headings:
        lengths[heading] = 0
    offsets = [0, *accumulate(lengths)]
    full_page = range(len(lines))
    if not headings:
        return full_page
    required_lines = (headings[0], headings[-1], lengths.index(max(lengths)))
    candidates = (
        span
        for span in spans
        if 2 * (offsets[span.stop] - offsets[span.start]) > offsets[-1]
    )
    return min(
        (span for span in candidates if all(i in span for i in required_lines)),
        key=len,
        default=full_page,
    )


class _Element(NamedTuple):
    """An open element and the state that applies to its text, including state inherited from its ancestors."""

    tag: str
    role: int = UNDECLARED
    unseen: bool = False
    in_link: bool = False
    in_main: bool = False
    only_in_form: bool = False


class _LineParser(HTMLParser):
    """Collects text ``lines``, the line indices of main ``headings``, and the ``spans`` of article candidates."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.headings: list[int] = []
        self.spans: list[range] = []
        self._first_lines: list[int] = []
        self._open = [_Element("")]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[tuple[str, _Element]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            self._close("p")
            self._close_sibling(SIBLING_TAGS.get(tag, ()))
        elif tag == "a":
            self._close("a")
        if tag == "br":
            self.handle_data(" ")
        elif tag not in VOID_TAGS:
            self._open.append(
                _create_child_element(
                    self._open[-1], tag, {name: value or "" for name, value in attrs}
                )
            )
            self._n_open[tag] += 1
            self._first_lines.append(len(self.lines))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append((data, self._open[-1]))

    def close(self) -> None:
        super().close()
        self._end_line()

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its descendants."""
        remaining = self._n_open[tag] - 1
        while 0 <= remaining < self._n_open[tag]:
            closed_tag = self._open.pop().tag
            first_line = self._first_lines.pop()
            self._n_open[closed_tag] -= 1
            if (
                closed_tag in REGION_TAGS
                and self._open[-1].role != ARTICLE
                and not self._pieces
            ):
                self.spans.append(range(first_line, len(self.lines)))

    def _close_sibling(self, tags: tuple[str, ...]) -> None:
        if any(self._n_open[tag] for tag in tags):
            nearest = next(
                tag
                for tag, *_ in reversed(self._open)
                if tag in tags or tag in CONTAINER_TAGS
            )
            if nearest in tags:
                self._close(nearest)

    def _end_line(self) -> None:
        fragments, self._pieces = self._pieces, []
        elements = [element for data, element in fragments if data.strip()]
        if elements:
            role = max(element.role for element in elements)
            # Strip inline boilerplate, such as a share link inside a paragraph, and keep the rest of the line.
            text = "".join(
                data
                for data, element in fragments
                if element.role != FURNITURE or role == FURNITURE
            )
            only_links = role == UNDECLARED and all(
                element.in_link for element in elements
            )
            if self._n_open["h1"] and role != FURNITURE and not only_links:
                self.headings.append(len(self.lines))
            self.lines.append(
                Line(" ".join(text.split()), FURNITURE if only_links else role)
            )


def _create_child_element(
    parent: _Element, tag: str, attributes: dict[str, str]
) -> _Element:
    names = (
        []
        if tag in ("html", "body")
        else f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    )
    names = [
        [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)]
        for name in names
    ]
    aria_role = attributes.get("role", "").lower()
    is_main = "main" in (tag, aria_role)
    is_article = (
        "article" in (tag, aria_role) or attributes.get("itemprop") == "articleBody"
    )
    is_article = is_article or any(
        "-".join(words) in ARTICLE_CLASSES for words in names
    )
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or aria_role in BOILERPLATE_ROLES
        or (tag == "header" and parent.role != ARTICLE and not parent.in_main)
        or any(
            LAYOUT_KEYWORDS.isdisjoint(words)
            and not BOILERPLATE_KEYWORDS.isdisjoint(words)
            for words in names
        )
    )
    role = parent.role
    only_in_form = parent.only_in_form
    if is_boilerplate and not is_main:
        role, only_in_form = FURNITURE, tag == "form" and role == UNDECLARED
    elif (is_article or is_main) and (role == UNDECLARED or only_in_form):
        role = ARTICLE if is_article else UNDECLARED
        only_in_form = False
    hidden = "hidden" in attributes or (
        "style" in attributes and re.search(HIDDEN_STYLE, attributes["style"].lower())
    )
    skip_text = parent.unseen or tag in NON_TEXT_TAGS or bool(hidden)
    return _Element(
        tag,
        role,
        skip_text,
        parent.in_link or "href" in attributes,
        parent.in_main or is_main,
        only_in_form,
    )
