"""A forgiving reader of HTML: the places of a page's elements, and its text blocks in page order."""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that do not break a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose content is no markup, and no text of the page either.
RAW = frozenset("iframe noembed noframes noscript script style template textarea title xmp".split())
#: Elements that a start tag of the same group ends when they are left open.
SELF_CLOSING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Where the search for an element left open ends.
SCOPES = frozenset("article aside body div dl footer form header html main nav ol section table ul".split())

#: Kinds of elements, by what their text is likely to be.
PLAIN, RUNNING, HEADING, ARTICLE, MAIN, HEADER, ASIDE = range(7)
TAGS = (dict.fromkeys("p li dt dd td th blockquote pre figcaption caption".split(), RUNNING) | dict.fromkeys("h1 h2 h3 h4 h5 h6".split(), HEADING)
        | dict.fromkeys("aside button dialog footer form menu nav object select svg".split(), ASIDE)
        | {"article": ARTICLE, "main": MAIN, "header": HEADER})
#: Words in a class or id that tell of menus, sidebars, notices, adverts and reader comments.
ASIDE_WORDS = ("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer login menu modal nav navbar "
               "navigation newsletter notice pager pagination popup promo promotion recommended related respond share sharing sidebar signup social sponsor sponsored "
               "subscribe toolbar widget").split()
NAMED_ASIDE = re.compile(rf"(?<![^\s])(?!(?:has|with|no|without)[-_])(?:[a-z0-9]+[-_]+)*(?:{'|'.join(ASIDE_WORDS)})(?:[-_]+[a-z0-9]+)*(?![^\s])")
NAMED_HEADER = re.compile(r"(?<![^\s])(?:[a-z0-9]+[-_]+)*(?:header|masthead)(?![^\s])")

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]|=\s*+"[^"]*"|=\s*+'[^']*'|=)*+)(?:>|\Z)|<[!?/][^>]*+>?""", re.S)
ATTRIBUTE = re.compile(r"""(?<![^\s"'/])(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def token(*parts: object) -> int:
    """A 64-bit name for a sequence of values."""
    return int.from_bytes(hashlib.blake2b("\0".join(map(str, parts)).encode("utf-8", "replace"), digest_size=8).digest(), signed=True)


@lru_cache(100_000)
def _describe(parent: int, name: str, attributes: str) -> tuple[int, int]:
    """The place of an element, which its ancestors, name, class and id make up, and its kind."""
    values = {a.lower(): (x or y or z).lower() for a, x, y, z in ATTRIBUTE.findall(attributes)}
    named, kind = f"{values.get('class', '')} {values.get('id', '')}", TAGS.get(name, PLAIN)
    if values.get("role") in ("navigation", "banner", "complementary", "contentinfo", "search"):
        kind = ASIDE
    elif values.get("role") == "main" or values.get("itemprop") == "articlebody":
        kind = ARTICLE if values.get("itemprop") else MAIN
    elif name not in ("html", "body", "main") and NAMED_ASIDE.search(named):
        kind = ASIDE
    elif kind == PLAIN and NAMED_HEADER.search(named):
        kind = HEADER
    return token(parent, name, re.sub(r"\d+", "", named)), kind


@dataclass
class Page:
    """``places`` maps each place to its parent and kind, parents first; ``blocks`` are (place, text, characters in links)."""

    places: dict[int, tuple[int, int]] = field(default_factory=lambda: {0: (0, PLAIN)})
    counts: dict[int, int] = field(default_factory=lambda: {0: 1})
    blocks: list[tuple[int, str, int]] = field(default_factory=list)


def read_page(html: str) -> Page:
    """Read a whole page.  Tags may be missing, unclosed or crossed; a comment or tag left open runs to the end."""
    page, open_elements, text, linked, at = Page(), [("", 0, False)], [], 0, 0  # open: (name, place, whether inline text there is dropped)

    def end_block() -> None:
        nonlocal linked
        if text and (joined := " ".join("".join(text).split())):
            page.blocks.append((place, joined, linked))
        text.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece and not open_elements[-1][2]:
            text.append(piece := unescape(piece) if "&" in piece else piece)
            linked += len(piece) if links else 0

    place, links = 0, 0
    while found := TAG.search(html, at):
        add(html[at:found.start()])
        at, (closing, name, attributes) = found.end(), found.groups()
        if not name:
            continue
        name = name.lower()
        inline = name in INLINE
        if not inline:
            end_block()
        if closing:
            for i in range(len(open_elements) - 1, 0, -1):
                if open_elements[i][0] == name:
                    links -= sum(e[0] == "a" for e in open_elements[i:])
                    del open_elements[i:]
                    break
                if inline and open_elements[i][0] not in INLINE or name == "p" and open_elements[i][0] in SCOPES:
                    break
        elif name in RAW:
            end = re.compile(f"</{re.escape(name)}(?=[\\s/>])", re.I).search(html, at)
            at = end.start() if end else len(html)
        elif name not in VOID:
            if not inline:
                ends = SELF_CLOSING.get(name, set()) | {"p"}
                for i in range(len(open_elements) - 1, 0, -1):
                    if open_elements[i][0] in ends:
                        links -= sum(e[0] == "a" for e in open_elements[i:])
                        del open_elements[i:]
                        if name != "tr":
                            break
                    elif open_elements[i][0] in SCOPES:
                        break
            parent, (own, kind) = open_elements[-1][1], _describe(open_elements[-1][1], name, attributes)
            if inline:
                links += name == "a"
                open_elements.append((name, parent, open_elements[-1][2] or kind == ASIDE))
            else:
                open_elements.append((name, own, False))
                page.places.setdefault(own, (parent, kind))
                page.counts[own] = page.counts.get(own, 0) + 1
        place = open_elements[-1][1]
    add(html[at:])
    end_block()
    return page
