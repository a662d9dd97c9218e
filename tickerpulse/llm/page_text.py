"""The main text of web pages, by the template that the pages of a host share.

A page's tokens are its elements, told apart by their place, and its pieces of text.  Tokens that occur
equally often on each page of a host form an equivalence class.  The vector of a token's counts may be as
long as the host has pages, so a sum of hashes over the pages stands for it.  A class that is frequent
enough and holds its texts within its own elements is valid: those texts are fixed.  The places of the
elements nest the classes into the host's template, and what the template leaves open are its slots.  The
slots that lie within the article, and not in a menu, advert or the like, hold the main text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.markup import ARTICLE, ASIDE, HEADER, HEADING, MAIN, PLAIN, RUNNING, read_page, token
from tickerpulse.llm.rows import flat_map
from tickerpulse.llm.storage import stored

#: Fewest pages that tell a template from chance, and the least share of a host's pages that a part of it is on.
#: The share bounds a template to ten times the tokens of an average page, however many pages a host has.
PAGES, SHARE = 3, 0.1
#: Without an article element, the article is the innermost element with this share of the text.
BULK = 2 / 3
#: Kind of the tokens that are pieces of text.
TEXT = -1


def _tokens(html: str | None) -> list[tuple[int, int, int, int, int]]:
    """(token, place it is in, kind, count, characters outside links) of a page."""
    page = read_page(html or "")
    size, texts = dict.fromkeys(page.places, 0), {}
    for place, text, linked in page.blocks:
        size[place] += len(text) - min(linked, len(text))
        # Paragraphs and headings belong to the article even where many pages repeat them.
        if page.places[place][1] not in (RUNNING, HEADING):
            name = token(place, text)
            texts[name] = (name, place, TEXT, texts.get(name, (0, 0, 0, 0))[3] + 1, len(text))
    return [(place, parent, kind, page.counts[place], size[place]) for place, (parent, kind) in page.places.items()] + list(texts.values())


def main_places(places: dict[int, tuple[int, int, int]]) -> set[int]:
    """The places of the main text among ``places``: (parent, kind, characters) by place, parents first."""

    def open_places(reset: bool) -> tuple[dict[int, int], dict[int, int]]:
        hidden, within = {}, {}
        for place, (parent, kind, _) in places.items():
            above, inside = hidden.get(parent, 0), within.get(parent, PLAIN)
            if reset and kind in (ARTICLE, MAIN):
                above = 0
            if kind == HEADING and above == 1:  # the title in an article's own header
                above = 0
            hidden[place] = max(above, 2 if kind == ASIDE else 0, (1 if inside == ARTICLE else 2) if kind == HEADER else 0)
            within[place] = ARTICLE if ARTICLE in (kind, inside) else MAIN if MAIN in (kind, inside) else PLAIN
        return hidden, within

    for reset in (False, True):  # an article within an aside counts only where no other has text
        hidden, within = open_places(reset)
        for wanted in (ARTICLE, MAIN):
            found = {p for p in places if not hidden[p] and within[p] in (ARTICLE, wanted)}
            if any(places[p][2] for p in found):
                return found
    hidden, _ = open_places(False)
    total = {p: 0 if hidden[p] else size for p, (_, _, size) in places.items()}
    inner = {}
    for place in reversed(places):
        parent = places[place][0]
        if place != parent and parent in total:
            total[parent] += total[place]
            inner.setdefault(parent, []).append(place)
    top = next(iter(places), 0)
    while place := next((p for p in inner.get(top, ()) if places[p][1] not in (RUNNING, HEADING) and total[p] >= BULK * total[top] > 0), None):
        top = place
    found = {top}
    for place, (parent, _, _) in places.items():
        if parent in found and not hidden[place]:
            found.add(place)
    return found


def _settle(host: str, tokens: list[dict]) -> Iterator[tuple]:
    """A host's template as three sets: places of the main text, its other places, and fixed texts."""
    fixed = {t["token"]: t for t in tokens if t["kind"] == TEXT}
    places, waiting = {}, {t["token"]: t for t in tokens if t["kind"] != TEXT}
    size = {p: t["characters"] for p, t in waiting.items()}
    for t in fixed.values():
        size[t["parent"]] -= t["characters"]
    inner: dict[int, list[int]] = {}
    for place, t in waiting.items():
        if place:
            inner.setdefault(t["parent"], []).append(place)
    queue = [0]
    for place in queue:  # parents first; a parent is on at least the pages of its children
        places[place] = (waiting[place]["parent"], waiting[place]["kind"], max(0, size[place]))
        queue.extend(sorted(inner.get(place, ())))
    main = main_places(places)
    yield host, sorted(main), sorted(set(places) - main), sorted(fixed)


def _extract() -> Callable[..., Iterator[tuple]]:
    known = lru_cache(1000)(lambda main, other, fixed: (frozenset(main), frozenset(other), frozenset(fixed)))

    def text_of(page_id: int, url: str, html: str | None, main: list[int] | None, other: list[int] | None, fixed: list[int] | None) -> Iterator[tuple]:
        page, blocks = read_page(html or ""), []
        if main is not None:
            slots, others, repeated = known(tuple(main), tuple(other), tuple(fixed))
            wanted = {}
            for place, (parent, kind) in page.places.items():  # places that the template lacks go with their parents
                wanted[place] = place in slots or place not in others and wanted.get(parent, False) and kind not in (ASIDE, HEADER)
            blocks = [t for p, t, _ in page.blocks if wanted[p] and token(p, t) not in repeated]
        if not blocks:  # the page has a layout of its own
            size = dict.fromkeys(page.places, 0)
            for place, text, linked in page.blocks:
                size[place] += len(text) - min(linked, len(text))
            slots = main_places({p: (parent, kind, size[p]) for p, (parent, kind) in page.places.items()})
            blocks = [t for p, t, _ in page.blocks if p in slots]
        text = " ".join(blocks)
        yield page_id, url, text, len(text)

    return text_of


def page_templates(pages: DataFrame, folder: str) -> DataFrame:
    """``host``, ``main``, ``other`` (places) and ``fixed`` (texts) of every host with enough pages."""
    rows = flat_map(pages.where("host is not null").select("host", "html", F.xxhash64("page_id", "html").alias("page")),
                    lambda: lambda host, html, page: ((host, page, *t) for t in _tokens(html)),
                    "host string, page long, token long, parent long, kind int, n long, characters long")
    # Equal vectors have equal sums.  Hashes of 32 bits cannot overflow a sum over two thousand million pages.
    counted = rows.groupBy("host", "token", "parent", "kind").agg(
        F.count("*").alias("pages"), F.sum(F.shiftrightunsigned(F.xxhash64("page", "n"), 32)).alias("vector"), F.sum("characters").alias("characters"))
    frequent = stored(counted.where(F.col("pages") >= PAGES), folder, "tokens")
    hosts = frequent.where("token = 0").select("host", F.col("pages").alias("all"))
    frequent = frequent.join(hosts, "host").where(F.col("pages") >= SHARE * F.col("all"))
    classes = frequent.groupBy("host", "pages", "vector").agg(F.collect_list(F.struct("token", "parent", "kind", "characters")).alias("members"))
    elements = F.transform(F.filter("members", lambda m: m["kind"] != TEXT), lambda m: m["token"])
    valid = classes.withColumn("elements", elements).withColumn("members", F.filter(
        "members", lambda m: (m["kind"] != TEXT) | F.array_contains("elements", m["parent"])))
    templates = valid.groupBy("host").agg(F.flatten(F.collect_list("members")).alias("members"))
    return flat_map(templates, lambda: _settle, "host string, main array<long>, other array<long>, fixed array<long>")


def page_text(pages: DataFrame, folder: str) -> DataFrame:
    """``page_id``, ``url``, ``text`` and its length ``n_chars`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    ``text`` is the article without menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    reader comments.  Character references are decoded, white space within a block becomes one space, and
    blocks are joined by one space in page order.  Nothing else is left out or cut.

    Pages of hosts with fewer than ``PAGES`` pages, pages without a host, and pages on which the host's
    template finds no text are judged by their own elements alone.  A null or empty page has an empty text.
    Repeated rows each keep their own result, and an empty table gives no rows.
    """
    pages = pages.select("page_id", "url", "html", F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)).alias("host"))
    pages = pages.withColumn("host", F.when(F.col("host") != "", F.col("host")))
    templates = stored(page_templates(pages, folder), folder, "templates")
    # Spark broadcasts the stored templates where they are small, and splits a hot host's pages where they are not.
    joined = pages.join(templates, "host", "left").select("page_id", "url", "html", "main", "other", "fixed")
    return flat_map(joined, _extract, "page_id long, url string, text string, n_chars long")
