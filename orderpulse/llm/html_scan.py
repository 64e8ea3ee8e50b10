"""Single-pass HTML tokenizer.

Crawled pages are often truncated or malformed. As in a browser, an unclosed tag, quote, comment or script extends to
the end of the page. This avoids rescanning input and prevents markup from being treated as text.
"""

import re
from collections.abc import Iterator
from html import unescape

from orderpulse.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

TEXT, START, END = range(3)

_MARKUP_PATTERN = re.compile(
    r"""< (?: (/?) ([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+ (?:"[^"]*+"? | '[^']*+'?)?+ )*+) >?  # tag
            | !-- (?: -?> | .*? (?:--!?> | \Z) )                                             # comment
            | [!?/] [^>]*+ >?                                                                # declaration
          )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?""", re.ASCII
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.ASCII | re.IGNORECASE)
    for tag in ("script", "style")
}
# Truncate to eight digits: that already exceeds the maximum code point, and int() rejects thousands of digits.
_DECIMAL_REFERENCE_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")


def scan(html: str) -> Iterator[tuple[int, str, str]]:
    """Yield tokens in document order: ``(TEXT, decoded_text, "")`` or ``(START or END, tag, raw_attrs)``."""
    pos = 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        if markup.start() > pos:
            yield TEXT, _decode_entities(html[pos : markup.start()]), ""
        pos = markup.end()
        slash, tag, raw_attrs = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        yield END if slash else START, tag, raw_attrs
        if slash:
            continue
        if _is_self_closing(raw_attrs):
            yield END, tag, ""
        elif tag in _RAW_TEXT_END_PATTERNS:
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, pos)
            pos = end_match.start() if end_match else len(html)
    if pos < len(html):
        yield TEXT, _decode_entities(html[pos:]), ""


def parse_attributes(raw_attrs: str) -> dict[str, str]:
    """Parse a tag's attributes into a dict keyed by lowercase name, keeping the first of any duplicates."""
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE_PATTERN.findall(raw_attrs))
    }


def _is_self_closing(raw_attrs: str) -> bool:
    """Check for a trailing slash that is not part of an unquoted value, as it is in ``<a href=/news/>``."""
    return raw_attrs.endswith("/") and raw_attrs[-2:-1] in "\"' \t\n\f\r"


def _decode_entities(text: str) -> str:
    return (
        unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )
