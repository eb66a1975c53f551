"""Main text of web pages by the distribution of text over their lines.

Markup is stripped so that every block element leaves one line.  Menus,
notices, forms and link lists leave lines without text of their own.  Summed
over a sliding window, line lengths then surge where the article starts and
dive where it ends, and the text between the two points is kept.  Stretches of
one story that a removed advert, a list or a few short lines hold apart are
joined again.
"""

from __future__ import annotations

import re
from html import unescape
from itertools import groupby
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import DataFrame

from hirelens.llm.arrow import map_texts

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|title|iframe|object|button)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z!?][^<>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span "
    "strike strong sub sup td th time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text, and whole class names, ids and roles that say the same.
FURNITURE = frozenset("nav footer aside form menu dialog header".split())
FURNITURE_NAMES = re.compile(
    r"(?:(?:site|main|top|bottom|left|right|primary|secondary|global|mobile|social|cookie|gdpr|user|reader|visitor|post|google)[_-]?)?"
    r"(?:nav(?:bar|igation)?|menus?|breadcrumbs?|header|masthead|banner|footer|side-?bar|ads?|advert(?:isement|ising|s)?|promo(?:tion|s)?"
    r"|sponsor(?:ed|s)?|cookies?|consent|gdpr|notices?|alert|pop-?up|modal|newsletter|subscribe|subscription|share|sharing|social|related"
    r"|recommend(?:ed|ations?)|comments?|respond|disqus|login|search|pagination|complementary|contentinfo)"
    r"(?:[_-]?(?:area|articles|banner|bar|block|box|buttons?|container|form|icons|items|links|list|menu|notice|posts|section|signup|slot"
    r"|stories|thread|unit|widget|wrap(?:per)?))?(?:[_-]?\d+)?",
    re.IGNORECASE,
)
COMMENTS = re.compile(r"comment|disqus|respond", re.IGNORECASE)
NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
#: Elements whose names say nothing about the text in them.
UNJUDGED = frozenset("html body article main h1 h2 h3 h4 h5 h6".split())
WINDOW = 3
#: Characters of running text in a window from which on the text has surged.
SURGE = 80
#: So many blocks of links in a row are a list of links, not part of a story.
LINK_LIST = 3
#: Elements that hold the blocks of one story together.
BOXES = frozenset(("div", "article", "main", "td"))


class Line(NamedTuple):
    """What a block leaves: its text, the length outside links, the outermost article (0: none), in <main>, and open boxes."""

    text: str
    plain: int
    article: int
    main: bool
    boxes: tuple[int, ...]

    @property
    def place(self) -> tuple[int, bool]:
        return self.article, self.main


def _furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in FURNITURE:
        return not (in_article and tag == "header")
    if not attributes or tag in UNJUDGED:
        return False
    names = (name for m in NAMES.findall(attributes) for name in "".join(m).split())
    return any(FURNITURE_NAMES.fullmatch(name) and not (in_article and name.lower().endswith("header")) for name in names)


def page_lines(html: str, by_name: bool = True) -> list[Line]:
    """The lines that a page's blocks leave; removed furniture, also ``by_name``, leaves an empty one."""
    lines: list[Line] = []
    parts: list[str] = []
    boxes: list[tuple[str, int]] = []  # open boxes with their numbers
    plain = at = link = depth = opened = 0
    skipped = ""  # the element being skipped, with the number of its kind still open in depth
    comments = False

    def end_line() -> None:
        nonlocal plain
        text = " ".join(unescape("".join(parts)).split())
        if text:
            articles = [n for tag, n in boxes if tag == "article"]
            lines.append(Line(text, plain, articles[0] if articles else 0, any(tag == "main" for tag, _ in boxes), tuple(n for _, n in boxes)))
        parts.clear()
        plain = 0

    for m in TOKEN.finditer(html):
        if not skipped and m.start() > at:
            parts.append(text := html[at : m.start()])
            plain += 0 if link else len(text)
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        closing = m[2] == "/"
        if skipped:
            if tag == skipped:
                depth += -1 if closing else 1
            # An element left open ends where the article begins.
            if depth > 0 and not (tag in ("article", "main") and not closing and not comments):
                continue
            skipped = ""
            if depth == 0:
                continue
        if not closing and tag not in VOID and _furniture(tag, m[4] if by_name else "", any(t in ("article", "main") for t, _ in boxes)):
            end_line()
            lines.append(Line("", 0, 0, False, ()))
            skipped, depth, comments = tag, 1, bool(COMMENTS.search(m[4]))
            continue
        if tag == "a":
            link = 0 if closing else 1
        elif tag in INLINE:
            if tag in ("br", "td", "th"):
                parts.append(" ")
        else:
            end_line()
            link = 0
            if tag in BOXES and not closing:
                opened += 1
                boxes.append((tag, opened))
            elif tag in BOXES and (same := [i for i, (t, _) in enumerate(boxes) if t == tag]):
                del boxes[same[-1] :]
    if not skipped:
        parts.append(html[at:])
        plain += len(html) - at
    end_line()
    return lines


def _stretches(lines: list[Line]) -> list[tuple[int, int]]:
    """Where text surges and dives again.  Inside <article> or <main> any running text is a surge."""
    found, start = [], None
    for i, line in enumerate(lines):
        near = sum(x.plain for x in lines[max(0, i - WINDOW + 1) : i + WINDOW] if x.place == line.place)
        surged = line.text != "" and near >= (1 if any(line.place) else SURGE)
        if start is not None and not (surged and line.place == lines[start].place):
            found.append((start, i))
            start = None
        if surged and start is None:
            start = i
    return found if start is None else [*found, (start, len(lines))]


def _one_story(lines: list[Line], a: tuple[int, int], b: tuple[int, int]) -> bool:
    """Whether the text goes on from stretch ``a`` to ``b``, the next one of the same place."""
    if any(lines[a[0]].place):
        return True
    boxes = [tuple(commonprefix([x.boxes for x in lines[i:j] if x.plain])) for i, j in (a, b)]
    shared = commonprefix(boxes)
    if boxes[0] == boxes[1] or shared and shared in boxes:
        return True
    gap = [x for x in lines[a[1] : b[0]] if x.place == lines[a[0]].place]
    running = sum(x.plain for x in gap)
    return 2 * running >= sum(len(x.text) for x in gap) and all(sum(x.plain for x in lines[i:j]) >= SURGE for i, j in (a, b))


def _in_own_box(lines: list[Line], story: list[int]) -> list[int]:
    """An unmarked story's lines: up to the last one in the box of its long blocks, without lists of links."""
    long = [lines[i].boxes for i in story if lines[i].plain >= SURGE] or [lines[i].boxes for i in story if lines[i].plain]
    box = tuple(commonprefix(long))
    last = max(i for i in story if lines[i].boxes[: len(box)] == box)
    kept: list[int] = []
    for links, group in groupby((i for i in story if i <= last), lambda i: not lines[i].plain):
        run = list(group)
        if not links or len(run) < LINK_LIST and all(lines[i].boxes[: len(box)] == box for i in run):
            kept += run
    return kept


def main_text(html: str | None) -> str:
    """The story's blocks joined by an empty line; empty when the page has none.

    Where names make furniture of all text, the lengths of the lines decide alone.
    """
    if text := _story(page_lines(html or "")):
        return text
    lines = page_lines(html or "", by_name=False)
    return _story(lines) if _stretches(lines) else ""


def _story(lines: list[Line]) -> str:
    """The story among a page's lines.

    The story is the joined stretches with most text.  Where that is an
    <article>, the other marked stretches belong to it, since a story may be cut
    into several.  Beside a story outside, an <article> that is short or has a
    line of links only is a teaser.
    """
    places: dict[tuple[int, bool], list[list[tuple[int, int]]]] = {}
    for stretch in _stretches(lines):
        stories = places.setdefault(lines[stretch[0]].place, [])
        if stories and _one_story(lines, stories[-1][-1], stretch):
            stories[-1].append(stretch)
        else:
            stories.append([stretch])
    if not places:  # a page too short to surge: all its running text
        return "\n\n".join(x.text for x in lines if x.plain)

    found = []
    for place, stories in places.items():
        for story in stories:
            inside = [i for i in range(story[0][0], story[-1][1]) if lines[i].place == place and lines[i].text]
            if not any(place):
                inside = _in_own_box(lines, inside)
            found.append((place, sum(lines[i].plain for i in inside), inside))

    def teaser(size: int, inside: list[int]) -> bool:
        return size < SURGE or any(not lines[i].plain for i in inside)

    # Text that the page marks as its story never loses to longer text outside, such as comments.
    marked = [f for f in found if f[0][1] and f[1] or f[0][0] and not teaser(*f[1:])]
    (article, main), _, best = max(marked or found, key=lambda x: x[1])

    def belongs(place: tuple[int, bool], size: int, inside: list[int]) -> bool:
        if article:
            return any(place)
        return place[0] > 0 and not teaser(size, inside) and (main and place[1] or best[0] < inside[0] < best[-1])

    kept = sorted(i for place, size, inside in found if inside is best or belongs(place, size, inside) for i in inside)
    return "\n\n".join(lines[i].text for i in kept)


def extract_pages(pages: DataFrame, html_col: str = "html", keys: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The ``keys`` columns, ``text`` and ``n_chars`` (code points) for every page; null pages have no text."""

    def start():
        def apply(texts):
            found = [main_text(t) for t in texts]
            return found, list(map(len, found))

        return apply

    return map_texts(pages, html_col, keys, [("text", "string"), ("n_chars", "long")], start)
