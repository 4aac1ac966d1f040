"""Extract the main text of web pages using the line-block distribution algorithm.

Stripping the markup leaves one line per text block, with blank lines at layout container boundaries. Text lengths are
summed over a sliding window of lines. An article appears as a dense region that starts where these sums rise sharply
and ends where they drop to zero. Link text has zero weight, so menus do not register. Elements marked as boilerplate,
such as ``<footer>`` or ``class="ad"``, are removed with the markup regardless of their length.
"""

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from growthframe.llm.blocks import map_text_blocks

# A dense region must reach this fraction of the page's peak line-block weight.
MIN_PEAK_FRACTION = 0.25

# HTML tags grouped by structural role.
_ARTICLE_TAGS = frozenset({"article", "main"})
_CONTAINER_TAGS = _ARTICLE_TAGS | {"body", "center", "div", "section"}
_BOILERPLATE_TAGS = frozenset(
    {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
)
_WIDGET_TAGS = frozenset(
    {"audio", "button", "canvas", "object", "select", "svg", "template", "video"}
)
_ITEM_TAGS = frozenset({"dd", "dt", "li", "td", "th"})
_PARAGRAPH_TAGS = frozenset(
    "address blockquote br caption details dl fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr ol p pre summary table "
    "tr ul".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _BOILERPLATE_TAGS | _ITEM_TAGS | _PARAGRAPH_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright footer gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo recommended related replies reply share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar".split()
)
# Words indicating that a class name describes the page rather than the element, as in "has-sidebar".
_QUALIFIERS = frozenset({"category", "has", "no", "tag", "with", "without"})

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(iframe|noscript|script|style|textarea|title)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | <[!?/][^>]*+>?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_LONG_CHAR_REF = re.compile(r"&#([0-9]{9,})")


class Line(NamedTuple):
    text: str = ""
    weight: int = 0
    in_main: bool = False
    in_article: bool = False
    is_title: bool = False


def _unescape_html(text: str) -> str:
    """Decode character references. Numbers too long for ``int`` are truncated first but remain out of range."""
    if "&" not in text:
        return text
    return unescape(
        _LONG_CHAR_REF.sub(lambda match: "&#0" + match[1].lstrip("0")[:8], text)
    )


def _tokenize_label(label: str) -> set[str]:
    """Split a label such as ``side-bar_2`` into lowercase words. Camel case yields the whole word and its parts."""
    return {
        word.lower()
        for pattern in ("[A-Za-z]+", "[A-Z]?[a-z]+")
        for word in re.findall(pattern, label)
    }


@lru_cache(maxsize=256)
def _is_boilerplate(name: str, attributes: str, in_article: bool) -> bool:
    if name in ("html", "body", "main"):
        return False
    if name in _WIDGET_TAGS or (
        name in _BOILERPLATE_TAGS and not (name == "header" and in_article)
    ):
        return True
    attrs = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    if "hidden" in attrs or "display:none" in attrs.get("style", "").lower().replace(
        " ", ""
    ):
        return True
    labels = [
        _tokenize_label(label)
        for key in ("class", "id", "role")
        for label in attrs.get(key, "").split()
    ]
    if not in_article and ({"header"} in labels or {"site", "header"} in labels):
        return True
    return any(
        _QUALIFIERS.isdisjoint(words) and not _BOILERPLATE_KEYWORDS.isdisjoint(words)
        for words in labels
    )


class _MarkupStripper:
    """Converts a stream of tags and text into lines, tolerating unclosed tags and unmatched end tags."""

    def __init__(self, window: int):
        self.lines: list[Line] = []
        self._window = window
        self._parts: list[str] = []
        self._weight = self._n_written = 0
        self._open: list[tuple[str, int]] = []
        self._n_open: Counter[str] = Counter()
        self._clutter_depth: int | None = None

    @property
    def _in_article(self) -> bool:
        return bool(self._n_open["article"] or self._n_open["main"])

    def text(self, raw: str) -> None:
        if raw and self._clutter_depth is None:
            self._parts.append(_unescape_html(raw))
            self._weight += 0 if self._n_open["a"] else len(self._parts[-1].strip())

    def start(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self.end("p")
            self.end_line()
        if name == "a" or (
            name in _ITEM_TAGS and self._open and self._open[-1][0] == name
        ):
            self.end(name)
        if (
            name in _VOID_TAGS
            or (name not in _BLOCK_TAGS and attributes.endswith(('"/', "'/", " /")))
            or attributes == "/"
        ):
            return
        if name in _ARTICLE_TAGS and self._clutter_depth is not None:
            # A boilerplate element that contains the article either wraps the whole page or was never closed.
            if name == "main" or self._open[self._clutter_depth][0] in (
                "form",
                "header",
                "nav",
            ):
                self._clutter_depth = None
        if self._clutter_depth is None and _is_boilerplate(
            name, attributes, self._in_article
        ):
            self._clutter_depth = len(self._open)
        self._open.append((name, len(self.lines)))
        self._leave_blank(name, 1)
        self._n_open[name] += 1

    def end(self, name: str) -> None:
        closed_tag = None
        while self._n_open[name] and closed_tag != name:
            closed_tag, n_lines = self._open.pop()
            emitted_line = closed_tag in _BLOCK_TAGS and self.end_line()
            self._n_open[closed_tag] -= 1
            if self._n_written <= n_lines:
                del self.lines[n_lines:]
            else:
                self._leave_blank(closed_tag, 0 if emitted_line else self._window - 1)
            if self._clutter_depth == len(self._open):
                self._clutter_depth = None

    def end_line(self) -> bool:
        text = " ".join("".join(self._parts).split()) if self._parts else ""
        if text:
            context_flags = (
                self._n_open[name] > 0 for name in ("main", "article", "h1")
            )
            self.lines.append(Line(text, min(self._weight, len(text)), *context_flags))
            self._n_written = len(self.lines)
        self._parts, self._weight = [], 0
        return bool(text)

    def _leave_blank(self, name: str, n_lines: int) -> None:
        """Pad sibling containers a full window apart, except inside an article, where they only provide structure."""
        if name in _CONTAINER_TAGS and not self._in_article:
            self.lines += [Line()] * (
                self._window if name in _ARTICLE_TAGS else n_lines
            )


def strip_markup(html: str, window: int) -> list[Line]:
    """Convert HTML into text lines, each weighted by the length of its non-link text."""
    stripper = _MarkupStripper(window)
    pos = int(html.startswith("\ufeff"))
    for tag in _MARKUP.finditer(html):
        stripper.text(html[pos : tag.start()])
        pos = tag.end()
        if tag["closing"]:
            stripper.end(tag["name"].lower())
        elif tag["name"]:
            stripper.start(tag["name"].lower(), tag["attributes"])
    stripper.text(html[pos:])
    stripper.end_line()
    return stripper.lines


def line_block_weights(weights: list[int], window: int) -> list[int]:
    """Return the total weight of the ``window`` lines starting at each line."""
    prefix_sums = list(accumulate(weights + [0] * window, initial=0))
    return [prefix_sums[i + window] - prefix_sums[i] for i in range(len(weights))]


def find_dense_regions(
    sums: list[int], threshold: float, window: int
) -> Iterator[slice]:
    """Yield a slice of lines for each run of nonzero window sums that reaches ``threshold``."""
    start, is_dense = 0, False
    for i, total in enumerate([*sums, 0]):
        if total == 0:
            if is_dense:
                yield slice(start, i)
            start, is_dense = i + window, False
        elif total >= threshold:
            is_dense = True


def _mask_outside_landmarks(lines: list[Line]) -> list[Line]:
    """Blank lines outside ``<article>`` and ``<main>``, if present. A titled article takes precedence over ``<main>``."""
    has_titled_article = any(line.in_article and line.is_title for line in lines)
    mask = [
        line.in_article or (line.in_main and not has_titled_article) for line in lines
    ]
    if not any(mask):
        return lines
    # Use a minimum weight of 1 so that a list of links is not mistaken for the end of the article.
    return [
        line._replace(weight=max(line.weight, 1)) if inside else Line()
        for line, inside in zip(lines, mask)
    ]


def html_to_main_text(html: str, window: int = 3, min_chars: int = 80) -> str:
    """Extract the main text of an HTML page, one text block per line."""
    lines = _mask_outside_landmarks(strip_markup(html, window))
    sums = line_block_weights([line.weight for line in lines], window)
    peak = max(sums, default=0)
    if not (
        regions := list(
            find_dense_regions(
                sums, min(peak, max(min_chars, MIN_PEAK_FRACTION * peak)), window
            )
        )
    ):
        return ""
    start, stop = regions[0].start, regions[-1].stop
    body = [
        line
        for span in find_dense_regions(sums, 0, window)
        if start <= span.start < stop
        for line in lines[span]
    ]
    preceding = next((line for line in reversed(lines[:start]) if line.text), Line())
    return "\n".join(
        line.text
        for line in ([preceding, *body] if preceding.is_title else body)
        if line.text
    )


def extract_main_text(
    pages: DataFrame, window: int = 3, min_chars: int = 80, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's main text: one block per line, in page order, with whitespace collapsed.

    Text lengths are summed over ``window`` lines. A region is dense if it reaches both ``min_chars`` characters and a
    quarter of the page's peak, or the peak itself when that is below ``min_chars``. Sparser regions between two dense
    ones are also kept, as is a title directly before the first. If the page has an ``<article>`` or ``<main>``,
    everything outside those elements is ignored.

    Null, empty and text-free pages yield an empty string. Malformed markup is parsed on a best-effort basis, and long
    pages are not truncated. Rows are processed independently, without a shuffle; empty input yields empty output.
    Other columns are preserved, but an existing ``text`` column is overwritten.
    """

    def extract(block: list[bytes]) -> list:
        return [
            [
                html_to_main_text(html.decode(errors="replace"), window, min_chars)
                for html in block
            ]
        ]

    return pages.withColumns(map_text_blocks(extract, "text string", html_col))
