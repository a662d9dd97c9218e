"""Benchmark decontamination: which documents repeat passages of test questions or answers.

All windows of the benchmark texts go into one Aho-Corasick automaton, and every
document is read once.  Normalising maps bytes to bytes, so a hit's place in the
normalised text leads straight back to the original text.
"""

from __future__ import annotations

from itertools import repeat

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.rows import flat_map

#: Bytes of benchmark text whose windows share one automaton; they hold fewer different words than there are characters.
BLOCK_BYTES = 3_000_000
#: Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words(text: str | None) -> tuple[bytes, list[bytes]]:
    """The text's normalised bytes, each in its original place, and their words."""
    same_length = (text or "").encode().translate(_NORMAL)
    return same_length, same_length.split()


def _scan(docs: DataFrame, items: list[tuple[str | None, str]], size: int) -> DataFrame:
    def prepare():
        # One character stands for each word, which takes far fewer states than letters; NUL is any word that no item has.
        signs: dict[bytes, str] = {}
        owners: dict[str, set] = {}
        for item, text in items:
            found = "".join([signs.setdefault(w, chr(len(signs) + 1)) for w in words(text)[1]])
            for i in range(max(1, len(found) - size + 1) if found else 0):
                owners.setdefault(found[i:i + size], set()).add(item)
        automaton = ahocorasick.Automaton()
        for window, of in owners.items():
            automaton.add_word(window, (len(window), of))
        automaton.make_automaton()
        known = bool(owners)
        del owners

        def scan(doc_id, row, text):
            same_length, found = words(text)
            hits = list(automaton.iter("".join(map(signs.get, found, repeat("\0"))))) if known else []
            spans, of = [], set()
            if hits:
                covered = np.zeros(len(found) + 1, np.int64)
                for end, (length, items_of) in hits:
                    covered[end - length + 1] += 1
                    covered[end + 1] -= 1
                    of |= items_of
                edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(covered) > 0, [0]]))).reshape(-1, 2)
                inside = np.frombuffer(same_length, np.uint8) != 32
                change = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
                raw = text.encode()
                for a, b in edges.tolist():
                    start, end = int(change[2 * a]), int(change[2 * b - 1])
                    at = len(raw[:start].decode())
                    spans.append({"start": at, "end": at + len(raw[start:end].decode()), "first_word": a, "words": b - a})
            yield doc_id, row, len(found), spans, sorted(x for x in of if x is not None)

        return scan

    return flat_map(docs.select("doc_id", F.xxhash64("text").alias("row"), "text"), prepare,
                    "doc_id long, row long, n_words long, spans array<struct<start:int,end:int,first_word:int,words:int>>, items array<string>")


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per document: its words, the spans that repeat benchmark windows, and the items they are from.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other
    columns are ignored.  Spans are in characters of the original text, end exclusive, and
    never overlap.  A null or empty text has no words and no spans; an item without words
    matches nothing.  Items without an id mark words but are not listed, repeated ids are
    listed once.  Without items, no document has spans.  Each row of ``docs`` gives one row, also
    where a doc_id repeats; an empty table gives none.

    Benchmarks are far smaller than corpora, but no size is assumed: beyond
    ``BLOCK_BYTES`` the items are scanned for in blocks, each with its own automaton.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where(F.col("text").isNotNull())
    blocks = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES))
    parts = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        parts.append(_scan(docs, [tuple(r) for r in own.collect()], window))
    if blocks == 1:
        return parts[0].drop("row")
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    # Rows that are equal in id and text meet here; each comes back as often as it went in.
    return found.groupBy("doc_id", "row").agg(
        F.count("*").alias("n"), F.max("n_words").alias("n_words"), _merged(F.sort_array(F.flatten(F.collect_list("spans")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")
    ).withColumn("copy", F.explode(F.array_repeat(F.lit(0), (F.col("n") / blocks).cast("int")))).select("doc_id", "n_words", "spans", "items")


def _merged(spans):
    """Sorted spans with those that touch or overlap in words joined to one."""
    kind = "array<struct<start:int,end:int,first_word:int,words:int>>"
    last = lambda a: F.element_at(a, -1)
    return F.aggregate(spans, F.array().cast(kind), lambda a, s: F.when(
        (F.size(a) > 0) & (F.get(a, F.size(a) - 1)["first_word"] + F.get(a, F.size(a) - 1)["words"] >= s["first_word"]),
        F.concat(F.slice(a, 1, F.greatest(F.size(a) - 1, F.lit(0))), F.array(F.struct(
            last(a)["start"].alias("start"), F.greatest(last(a)["end"], s["end"]).alias("end"),
            last(a)["first_word"].alias("first_word"),
            (F.greatest(last(a)["first_word"] + last(a)["words"], s["first_word"] + s["words"]) - last(a)["first_word"]).cast("int").alias("words")))),
    ).otherwise(F.concat(a, F.array(s))))
