"""Main text of web pages by the distribution of text over their lines.

A page is cut into lines, one per block of markup. The length of a line is its text
outside links; in an article or main tag all text counts, and weighs more. Lengths are
summed over a sliding window of lines in the same part of the page. A part whose sum
surges, compared with the highest one of the page itself, holds main text: from its first
line with a length to its last, short lines and links between them included. Weaker parts
belong to it as well if they stand between such parts, or beside them in the smallest
element that holds them all and the title, with a heading or a fair share of text.

Menus, page headers and footers, sidebars, notices, adverts, forms and reader comments
are left out, unless the article turns out to stand in such an element.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ExtractParams:
    """Lengths of ``window`` lines are summed; main text reaches the share ``surge`` of the highest
    sum, or the share ``beside`` next to other main text. Text in an article or main tag weighs ``marked``
    times as much as other text.
    """

    window: int = 3
    surge: float = 0.2
    beside: float = 0.05
    marked: float = 5.0


_RAW = "script style noscript template svg iframe object math canvas textarea select title".split()
#: A tag's attributes. A tag without an end stops at the next one, so a broken page is read in one pass.
_INSIDE, _CLOSE = r"(?:[^\"'<>]|\"[^\"]*\"|'[^']*')*+", r"(?:>|(?=<))"
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^<>]*+" + _CLOSE + r"|<(?P<raw>" + "|".join(_RAW) + r")\b" + _INSIDE + r">.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<rest>" + _INSIDE + ")" + _CLOSE, re.S | re.I)
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
              "s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: These end where the next block begins, so a missing end tag does no harm.
_SELF_CLOSING = set("p li dt dd option tr td th".split())
_BOILERPLATE_TAGS = set("nav footer aside form button dialog menu head".split())
_BOILERPLATE_ROLES = set("navigation banner contentinfo complementary search form dialog alert alertdialog menu".split())
_BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
    "notices popup modal newsletter subscribe subscription menu nav navbar navigation breadcrumb breadcrumbs sidebar "
    "widget related recommended share sharing social comment comments disqus replies respond footer login signup "
    "search pagination pager toolbar".split())
_COMMENT_NAMES = set("comment comments disqus reply replies respond".split())
#: Words that may stand beside a boilerplate name in one class name, as in ``site-footer``.
_PLACE_NAMES = set("site page main top bottom left right primary secondary post article box bar area section list links posts "
                   "slot container wrapper overlay unit block google user".split())
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Blocks of running text; any other block is a part of the page of its own.
_TEXT_BLOCKS = _HEADINGS | _SELF_CLOSING | set("ul ol dl table thead tbody tfoot blockquote pre figure figcaption address hgroup".split())
_PAGE_HEADER_NAMES = set("header masthead".split())
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|style)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class _Boilerplate:
    """An element that looks like boilerplate. If only its ``name`` (or a form tag) says so, it
    may be a wrapper of the whole article; ``holds`` is set once that is known.
    """

    name: bool
    comments: bool = False
    holds: bool = False
    article: bool = False
    length: int = 0


@dataclass(eq=False)
class _Part:
    """A part of the page, and the one around it. A ``section`` is never a whole article."""

    section: bool = False
    outer: _Part | None = None


@dataclass
class _Element:
    """An open element and what it passes on to everything in it.

    ``article`` is the outermost article around it, ``part`` the innermost part of the page,
    and ``inside`` lists the boilerplate around it.
    """

    tag: str
    hidden: bool
    article: _Part | None
    part: _Part
    inside: list[_Boilerplate]


_PAGE = _Element("", False, None, _Part(), [])


@dataclass
class _Line:
    """Text of one block. ``length`` is what counts for the distribution."""

    text: str
    length: int
    heading: bool
    title: bool
    part: _Part
    marked: bool
    inside: list[_Boilerplate]


def _names(value: str) -> set[str]:
    """Boilerplate names in a class or id; a name with any other word in it says nothing."""
    found = set()
    for name in value.split():
        words = {w.lower() for w in _NAME.findall(name)}
        if words <= _BOILERPLATE_NAMES | _PAGE_HEADER_NAMES | _PLACE_NAMES:
            found |= words - _PLACE_NAMES
    return found


def _boilerplate(tag: str, rest: str, in_article: bool) -> _Boilerplate | None:
    if tag in _BOILERPLATE_TAGS or tag == "header" and not in_article:
        return _Boilerplate(tag == "form")
    names = set()
    for name, value in _ATTRIBUTE.findall(rest) if rest and tag not in ("html", "body", "main") else ():
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "style" and re.search(r"display\s*:\s*none", value, re.I):
            return _Boilerplate(False)
        if name == "role" and value.lower() in _BOILERPLATE_ROLES:
            return _Boilerplate(False)
        if name in ("class", "id") and tag not in _INLINE:
            names |= _names(value)
    if names & (_COMMENT_NAMES if tag == "article" else _BOILERPLATE_NAMES):
        return _Boilerplate(True, bool(names & _COMMENT_NAMES))
    return _Boilerplate(True) if not in_article and tag != "article" and names & _PAGE_HEADER_NAMES else None


def page_lines(html: str) -> list[_Line]:
    """The lines of a page outside boilerplate."""
    lines: list[_Line] = []
    open_tags: list[_Element] = []
    text: list[str] = []
    linked = at = 0
    heading = top = in_link = titled = anchored = False

    def close_line() -> None:
        nonlocal linked, heading, top
        if text:
            whole = " ".join(unescape("".join(text)).split())
            if whole:
                around = open_tags[-1] if open_tags else _PAGE
                marked = around.article is not None
                own = max(0, len(whole) - linked)
                lines.append(_Line(whole, len(whole) if marked else own, heading, top, around.article if marked else around.part,
                                   marked, around.inside))
                for element in around.inside:
                    element.length += own
            text.clear()
        linked, heading, top = 0, False, False

    def add(piece: str) -> None:
        nonlocal linked
        if piece and not (open_tags and open_tags[-1].hidden):
            text.append(piece)
            linked += len(piece) * in_link

    for found in _MARKUP.finditer(html):
        add(html[at:found.start()])
        at = found.end()
        if not found["tag"]:
            continue
        tag, rest = found["tag"].lower(), found["rest"]
        if tag == "br":
            add(" ")
            continue
        if tag == "a":
            in_link = not found["end"]
        if tag not in _INLINE:
            close_line()
        if found["end"]:
            own = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i].tag == tag), None)
            if own is not None:
                del open_tags[own:]
            continue
        if tag == "body":
            open_tags.clear()
        if tag not in _INLINE and open_tags and open_tags[-1].tag in _SELF_CLOSING:
            open_tags.pop()
        if tag in _VOID or rest.endswith("/"):
            continue
        heading |= tag in _HEADINGS
        top |= tag == "h1"
        main = tag == "main" or bool(rest) and re.search(r"\brole\s*=\s*[\"']?main\b", rest, re.I) is not None
        outer = open_tags[-1] if open_tags else _PAGE
        boilerplate = _boilerplate(tag, rest, main or tag == "article" or outer.article is not None)
        article = (main or tag == "article") and not boilerplate
        if article or tag == "h1":
            title = tag == "h1" and not titled and all(b.name for b in outer.inside)
            titled |= title
            anchored |= not outer.inside
            for element in outer.inside:
                element.holds |= main or title and element.name
                element.article |= article
        if boilerplate or tag not in _INLINE | _SELF_CLOSING:
            part = outer.part if tag in _TEXT_BLOCKS | _INLINE else _Part(tag == "section", outer.part)
            open_tags.append(_Element(
                tag, outer.hidden or tag in _INLINE and boilerplate is not None,
                part if article and outer.article is None else outer.article, part,
                outer.inside + [boilerplate] if boilerplate else outer.inside))
    add(html[at:])
    close_line()

    total = sum(line.length for line in lines if not line.inside)
    anchored |= any(b.holds for line in lines for b in line.inside)

    def left_out(element: _Boilerplate) -> bool:
        """Without a title or article elsewhere, the article is where most of the text is."""
        return not (element.holds or not anchored and element.name and not element.comments
                    and (element.article or element.length > total))

    return [line for line in lines if not any(left_out(b) for b in line.inside)]


def _around(lines: list[_Line], strong: list[int]) -> set[_Part]:
    """All parts in the smallest element that holds the lines ``strong`` and the title before them."""
    titles = [at for at in range(strong[0]) if lines[at].title and not lines[at].marked]
    home, others, part = lines[(titles[-1:] or strong)[0]].part, set(), lines[strong[-1]].part
    while part:
        others.add(part)
        part = part.outer
    while home not in others or home.section and home.outer:
        home = home.outer
    found, known = {home}, {home, None}
    for line in lines:
        path, part = [], line.part
        while part not in known:
            path.append(part)
            part = part.outer
        known.update(path)
        if part in found:
            found.update(path)
    return found


def main_text(html: str | None, params: ExtractParams = ExtractParams()) -> str:
    """The blocks of a page's main text, joined by blank lines; empty if it has none."""
    lines = page_lines(html or "")
    parts: dict[_Part, list[int]] = {}
    for at, line in enumerate(lines):
        parts.setdefault(line.part, []).append(at)
    sums = {}
    for part, own in parts.items():
        lengths = [lines[at].length for at in own]
        highest = max(sum(lengths[i:i + params.window]) for i in range(len(own)))
        sums[part] = highest * (params.marked if lines[own[0]].marked else 1)
    highest = max(sums.values(), default=0)
    strong = [at for at, line in enumerate(lines) if line.length and sums[line.part] >= params.surge * highest]
    around = _around(lines, strong) if strong and not any(lines[at].marked for at in strong) else set()

    def belongs(part: _Part, own: list[int]) -> bool:
        if part not in around or sums[part] >= params.surge * highest:
            return sums[part] >= params.surge * highest
        return strong[0] < own[0] < strong[-1] or sums[part] >= params.beside * highest or any(lines[at].heading for at in own)

    kept = set()
    for part, own in parts.items():
        long = [at for at in own if lines[at].length]
        if long and belongs(part, own):
            kept.update(at for at in own if long[0] <= at <= long[-1])
    found = sorted(kept)
    for before, after in zip([-1, *found], found):
        between = range(before + 1, after)
        if lines[after].marked or before >= 0 and lines[before].marked:
            continue
        if before >= 0 and len(between) < params.window:  # too short for a dive
            kept.update(between)
        for at in reversed(between):  # titles often stand in a part of their own
            if not lines[at].heading:
                break
            kept.add(at)
    return "\n\n".join(lines[at].text for at in sorted(kept))


def extract_main_text(pages: DataFrame, params: ExtractParams = ExtractParams()) -> DataFrame:
    """Main text of every page (``page_id``, ``url``, ``html``) in a new column ``text``.

    A null or empty page, and one without an article, has an empty text. Character
    references are decoded and white space inside a block becomes one blank. Other
    columns are ignored.
    """

    def scan(batches):
        for batch in batches:
            texts = [main_text(html.as_py(), params) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        scan, "page_id long, url string, text string")
