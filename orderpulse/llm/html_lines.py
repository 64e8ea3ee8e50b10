"""Parse a web page into text lines, one per block element, and classify each line by its markup."""

import re
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from orderpulse.llm.html_scan import START, TEXT, parse_attributes, scan
from orderpulse.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

FURNITURE, UNMARKED, ARTICLE = range(3)

# HTML tags grouped by their role in text extraction.
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
_CONTAINER_TAGS = set(
    "address article body center details div dl fieldset figure header hr main ol section".split()
)
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _BOILERPLATE_TAGS
    | _CONTAINER_TAGS
    | {"html", "summary", "table", "tr", "ul"}
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "audio button iframe noscript object script select style svg template textarea title video".split()
)
_SIBLING_CLOSED_TAGS = set("dd dt li td th".split())

# Keywords in classes, ids and roles that commonly indicate boilerplate.
_BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright dialog disclaimer footer gdpr login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup
    social sponsor sponsored subscribe toolbar widget""".split()
)
# Names such as "has-sidebar" or "category-social" describe an element's context or topic, not the element itself.
_QUALIFIERS = {"category", "enabled", "has", "no", "open", "tag", "with", "without"}
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Page(NamedTuple):
    """A parsed page: visible ``lines`` in document order, their ``zones``, and the ``headline`` (title + first h1)."""

    lines: list[str]
    zones: list[int]
    headline: str


def read_page(html: str) -> Page:
    """Parse any string as HTML in linear time. If the page is truncated inside markup, that markup is dropped.

    Character references are decoded, and whitespace within a line is collapsed to a single space.
    """
    parser = _PageParser()
    for token_type, value, raw_attrs in scan(html):
        if token_type == TEXT:
            parser.add_text(value)
        elif token_type == START:
            parser.start_tag(value, raw_attrs)
        else:
            parser.end_tag(value)
    return parser.page()


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    classes: str = ""
    block: str = ""
    """The tag of the innermost block element, which may be this element."""
    container: "_Element | None" = None
    """The nearest ancestor that is a container block, as opposed to a paragraph, heading or similar."""
    first_line: int = 0
    end_line: int = 0
    furniture: bool = False
    hidden: bool = False
    in_link: bool = False
    in_article: bool = False
    in_main: bool = False


class _Line(NamedTuple):
    text: str
    tag: str
    container: _Element | None
    in_article: bool
    in_main: bool
    only_links: bool


class _PageParser:
    def __init__(self):
        self._open = [_Element("")]
        self._open_tags = Counter()
        self._lines: list[_Line] = []
        self._furniture: list[_Element] = []
        self._pieces = []
        self._only_links = True
        self._title = []

    def start_tag(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].hidden:
            self._end_line()
        block = self._open[-1].block
        if tag in _BLOCK_TAGS and (
            block == "p" or {block, tag} <= _SIBLING_CLOSED_TAGS
        ):
            self.end_tag(block)
        if tag == "br":
            self.add_text(" ")
        if tag not in _VOID_TAGS:
            self._open.append(
                self._element(tag, parse_attributes(raw_attrs) if raw_attrs else {})
            )
            self._open_tags[tag] += 1

    def end_tag(self, tag: str) -> None:
        # A misnested inline end tag, as in <b><p>..</b>, does not close its enclosing block.
        can_close_blocks = tag in _BLOCK_TAGS or tag in _INVISIBLE_TAGS
        while self._open_tags[tag] and (
            can_close_blocks or self._open[-1].tag not in _BLOCK_TAGS
        ):
            if self._end_element().tag == tag:
                break

    def add_text(self, data: str) -> None:
        element = self._open[-1]
        if not element.hidden:
            self._pieces.append(data)
            self._only_links &= element.in_link or not any(map(str.isalnum, data))
        elif element.tag == "title":
            self._title.append(data)

    def page(self) -> Page:
        while len(self._open) > 1:
            self._end_element()
        self._end_line()
        boilerplate = self._in_furniture()
        if article := _find_implicit_article(
            [line for line, skip in zip(self._lines, boilerplate) if not skip]
        ):
            article_span = slice(article.first_line, article.end_line)
            self._lines[article_span] = [
                line._replace(in_article=True) for line in self._lines[article_span]
            ]
        body = [line for line, skip in zip(self._lines, boilerplate) if not skip]
        has_article = _is_main_article([line for line in body if line.in_article], body)
        has_main = _is_main_article([line for line in body if line.in_main], body)

        def classify_line(line: _Line, is_boilerplate: bool) -> int:
            in_content = (
                line.in_article if has_article else line.in_main or not has_main
            )
            if (
                is_boilerplate
                or not in_content
                and not (line.tag == "h1" and line.in_main)
            ):
                return FURNITURE
            if has_article and (line.tag in _PROSE_TAGS or line.tag == "article"):
                return ARTICLE
            return FURNITURE if line.only_links and line.tag != "h1" else UNMARKED

        heading = next((line.text for line in body if line.tag == "h1"), "")
        headline = "".join([*self._title, heading])
        return Page(
            [line.text for line in self._lines],
            list(map(classify_line, self._lines, boilerplate)),
            headline,
        )

    def _element(self, tag: str, attrs: dict[str, str]) -> _Element:
        parent = self._open[-1]
        is_block = tag in _BLOCK_TAGS
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or tag == "header"
            and not (parent.in_article or parent.in_main)
        )
        is_hidden = parent.hidden or tag in _INVISIBLE_TAGS
        if attrs and tag not in ("html", "body", "main") and parent.block != "pre":
            # Ignore the id of a heading inside an article: it is an anchor generated from the heading text.
            element_id = (
                ""
                if parent.in_article and tag in _HEADING_TAGS
                else attrs.get("id", "")
            )
            names = f"{attrs.get('class', '')} {attrs.get('role', '')} {element_id}"
            is_boilerplate |= _has_boilerplate_name(names, parent.in_article)
            is_hidden |= "hidden" in attrs or bool(
                _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
            )
        return _Element(
            tag,
            classes=attrs.get("class", ""),
            block=tag if is_block or tag in _INVISIBLE_TAGS else parent.block,
            container=parent if parent.tag in _CONTAINER_TAGS else parent.container,
            first_line=len(self._lines),
            furniture=is_boilerplate and is_block,
            hidden=is_hidden or is_boilerplate and not is_block,
            in_link=parent.in_link or tag == "a" and "href" in attrs,
            in_article=parent.in_article
            or tag == "article"
            or attrs.get("itemprop") == "articleBody",
            in_main=parent.in_main or tag == "main" or attrs.get("role") == "main",
        )

    def _end_element(self) -> _Element:
        element = self._open[-1]
        if element.tag in _BLOCK_TAGS and not element.hidden:
            self._end_line()
        element.end_line = len(self._lines)
        if element.furniture:
            self._furniture.append(element)
        self._open_tags[element.tag] -= 1
        return self._open.pop()

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            elem = self._open[-1]
            self._lines.append(
                _Line(
                    text,
                    elem.block,
                    elem.container,
                    elem.in_article,
                    elem.in_main,
                    self._only_links,
                )
            )
        self._pieces, self._only_links = [], True

    def _in_furniture(self) -> list[bool]:
        """Return a boilerplate flag per line. Forms and layout wrappers around the main content do not count."""
        cum_chars = list(
            accumulate((len(line.text) for line in self._lines), initial=0)
        )
        cum_h1 = list(accumulate((line.tag == "h1" for line in self._lines), initial=0))
        cum_main = list(accumulate((line.in_main for line in self._lines), initial=0))
        depth_deltas = [0] * len(cum_chars)
        for element in self._furniture:
            start, end = element.first_line, element.end_line
            wraps_article = (
                cum_h1[end] > cum_h1[start]
                and 2 * (cum_chars[end] - cum_chars[start]) > cum_chars[-1]
            )
            wraps_main = cum_main[end] > cum_main[start] and not element.in_main
            if not (
                wraps_main
                or wraps_article
                and element.tag in ("article", "div", "form", "section")
            ):
                depth_deltas[start] += 1
                depth_deltas[end] -= 1
        return [depth > 0 for depth in accumulate(depth_deltas[:-1])]


def _has_boilerplate_name(names: str, in_article: bool) -> bool:
    for name in names.split():
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
        is_site_header = (
            "header" in words
            and not in_article
            and words.isdisjoint({"article", "entry", "post"})
        )
        if (is_site_header or words & _BOILERPLATE_WORDS) and words.isdisjoint(
            _QUALIFIERS
        ):
            return True
    return False


def _find_implicit_article(body: list[_Line]) -> _Element | None:
    """Find the container that acts as an unmarked article: the one with the heading and the most prose, if any."""
    scores = Counter()
    for line in body:
        scores[line.container] += len(line.text) * (line.tag in _PROSE_TAGS)
    best = max(scores, key=scores.get, default=None)
    if (
        best is None
        or best.tag not in ("div", "section")
        or any(line.in_article for line in body)
    ):
        return None
    tags = {line.tag for line in body if line.container is best}
    # If several containers share the same tag and classes, each may hold only part of the article.
    n_similar = sum(
        other is not None and (other.tag, other.classes) == (best.tag, best.classes)
        for other in +scores
    )
    return best if {"h1", "p"} <= tags and n_similar == 1 else None


def _is_main_article(candidate: list[_Line], body: list[_Line]) -> bool:
    """Check whether the candidate has the heading or most of the text, since teasers also use article markup."""
    has_most_text = 2 * sum(len(line.text) for line in candidate) > sum(
        len(line.text) for line in body
    )
    return has_most_text or any(line.tag == "h1" for line in candidate)
