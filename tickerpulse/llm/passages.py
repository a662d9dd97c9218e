"""Substring dedup: passages that an earlier document has already are removed from later ones.

Documents are streamed past suffix automata of reference shards.  So that equal passages meet
in one shard, every window of words is filed under its anchor, the run of a few words
inside it with the smallest hash.  Anchors that only one document has need no comparing.
Around each of the others its passage is cut out; passages of a shard make up its automaton,
which knows for every run of words the first document that has it.  Automata lie in the shared
folder, where any task can open them, so many tasks stream passages past one automaton.  A
passage that several documents have as it is counts as the first one's, and is streamed once.
"""

from __future__ import annotations

import pickle
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.rows import flat_map
from tickerpulse.llm.storage import Compressed, new_file, open_file, stored
from tickerpulse.llm.suffix_automaton import SuffixAutomaton
from tickerpulse.llm.words import bounds, run_hashes, word_hashes

#: Words of an anchor, and passages in a shard.
ANCHOR, SHARD = 10, 2000
#: Bits for each id in a bitmap of ids, and ids up to which tasks are given one (64 MB).
BITS, MARKED = 16, 32_000_000


def _anchored(text: str | None, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of windows with the same anchor: its hash, the first window and the last one."""
    words = word_hashes(text)
    if len(words) < window:
        none = np.empty(0, np.int64)
        return none, none, none
    runs = run_hashes(words, ANCHOR)
    inside = window - ANCHOR + 1
    # Minima over spans of doubling length, then two such spans that cover the window.
    least, span = runs, 1
    while span * 2 <= inside:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    least = np.minimum(least[:len(runs) - inside + 1], least[inside - span:])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return least[first].view(np.int64), first, np.concatenate([first[1:], [len(least)]]) - 1


def _marked(rows: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """``rows`` with ``marked``: true where ``ids`` has the value of column ``name``, and for few others.

    Texts are long, so only those of marked rows should be shuffled to a join with ``ids``.
    """
    count = ids.count()
    if count > MARKED:
        return rows.withColumn("marked", F.lit(True))
    place = F.pmod(F.xxhash64(name), F.lit(BITS * max(count, 1)))
    bitmaps = ids.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit")).groupBy("part").agg(
        F.bitmap_construct_agg("bit").alias("bits"))
    bit = F.bitmap_bit_position(place).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(byte.bitwiseAND(F.element_at(F.array(*(F.lit(1 << i) for i in range(8))), bit % 8 + 1)) != 0, F.lit(False))
    return rows.withColumn("part", F.bitmap_bucket_number(place)).join(F.broadcast(bitmaps), "part", "left").select(*rows.columns, marked.alias("marked"))


def _write_automata(reference: DataFrame, folder: str, window: int) -> None:
    """One file per ``shard``, with the automaton of its passages (``first`` document, ``words``)."""
    def write(table: pa.Table) -> pa.Table:
        automaton = SuffixAutomaton()
        for first, words in zip(table["first"].to_pylist(), table["words"].to_pylist(), strict=True):
            automaton.add(word_hashes(words).tolist(), first)
        with new_file(f"{folder}/automata/{table['shard'][0].as_py()}") as out:
            out.write(pickle.dumps(Compressed((automaton, automaton.smallest_sources(window)))))
        return table.select(["shard"]).slice(0, 1)

    stored(reference.select("shard", "first", "words").groupBy("shard").applyInArrow(write, "shard long"), folder, "automata-written")


def _streamed(passages: DataFrame, folder: str, window: int) -> DataFrame:
    """Parts of passages (``shard``, ``key``, ``first`` document, ``words``) that a document before the first one has.

    Gives ``key``, ``from`` and ``to``, in words.
    """
    def match():
        held: list = [None, None, None]

        def parts(shard, key, first, words):
            if held[0] != shard:
                with open_file(f"{folder}/automata/{shard}") as file:
                    held[:] = shard, *pickle.loads(file.read())
            at, out = 0, []
            for earliest, run in groupby(held[1].first_sources(word_hashes(words).tolist(), window, held[2])[window - 1:]):
                n = sum(1 for _ in run)
                if earliest is not None and earliest < first:
                    out.append((key, at, at + n + window - 1))
                at += n
            return out

        return parts

    # Neighbouring shards share a task, and a shard with many passages is dealt to several.
    dealt = passages.select("shard", "key", "first", "words").repartitionByRange("shard", "key").sortWithinPartitions("shard")
    return flat_map(dealt, match, "key binary, from int, to int")


def _common_anchors(passages: DataFrame, folder: str, window: int) -> tuple[DataFrame, DataFrame]:
    """For anchors with too many passages for one shard: reference passages and passages to stream.

    What other passages have earlier can only stand in documents that are the first to have some
    window of several passages.  However many documents share a text, these are few.  They are cut
    into shards of bounded size, and every passage of the anchor is streamed past each of its shards.
    """
    def windows():
        return lambda first, words: [(h, first) for h in np.unique(run_hashes(word_hashes(words), window)).view(np.int64).tolist()]

    repeated = flat_map(passages.select("first", "words"), windows, "window long, first long").groupBy("window").agg(
        F.min("first").alias("first"), F.max("first").alias("last")).where("first < last")
    holders = stored(passages.join(repeated.select("first").distinct(), "first").select(passages.columns), folder, "holders")
    blocks = holders.groupBy("anchor").agg(F.ceil(F.count("*") / SHARD).alias("blocks"))
    shard = F.xxhash64("anchor", "block").alias("shard")
    given = holders.join(blocks, "anchor").withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")))
    asked = passages.join(blocks, "anchor").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return given.select(shard, "first", "words"), asked.select(shard, "key", "first", "words")


def drop_repeated_passages(docs: DataFrame, folder: str, window: int = 50) -> DataFrame:
    """Remove every word inside ``window`` consecutive words that also stand in a smaller ``doc_id``.

    Gives ``doc_id``, ``text`` (the kept words, joined by one space), ``n_words`` (before) and
    ``n_removed``.  Windows are judged on the input, not on what is left of it.  Words are
    compared as they are.  A null or empty text, or one below ``window`` words, loses nothing.
    Other columns than ``doc_id`` and ``text`` are ignored.  Rows that repeat a doc_id each lose
    what smaller doc_ids have, and nothing to one another.  An empty table gives no rows.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("row"), "text")

    def anchors():
        return lambda doc_id, row, text: [(doc_id, a) for a in set(_anchored(text, window)[0].tolist())]

    filed = stored(flat_map(docs, anchors, "doc_id long, anchor long"), folder, "anchors")
    common = filed.groupBy("anchor").agg(F.min("doc_id").alias("x"), F.max("doc_id").alias("y")).where("x <> y").select("anchor")
    wanted = stored(filed.join(common, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")), folder, "wanted")

    def passages():
        def cut(doc_id, row, text, anchors):
            anchors, (data, edges), out = set(anchors), bounds(text), []
            for anchor, first, last in zip(*(x.tolist() for x in _anchored(text, window)), strict=True):
                if anchor in anchors:
                    words = b" ".join([data[a:b].tobytes() for a, b in edges[first:last + window].tolist()])
                    out.append((anchor, xxhash.xxh3_128_digest(words), doc_id, row, first, last + window, words.decode()))
            return out

        return cut

    cut = stored(flat_map(_marked(docs, wanted, "doc_id").where("marked").drop("marked").join(wanted.hint("merge"), "doc_id"), passages, "anchor long, key binary, doc_id long, row long, start int, end int, words string"), folder, "passages")
    distinct = stored(cut.groupBy("anchor", "key").agg(F.min("doc_id").alias("first")), folder, "distinct")
    # An anchor with a single passage has nothing to compare.
    several = stored(distinct.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), folder, "several")
    compared = stored(_marked(cut, several, "anchor").where("marked").groupBy("anchor", "key").agg(
        F.min("doc_id").alias("first"), F.any_value("words").alias("words")).join(several, "anchor"), folder, "compared")
    shards = max(1, -(-distinct.count() // SHARD))
    shard = F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")
    reference = asked = compared.where(F.col("n") <= SHARD).select(shard, "key", "first", "words")
    if not several.where(F.col("n") > SHARD).isEmpty():
        more = _common_anchors(compared.where(F.col("n") > SHARD).drop("n"), folder, window)
        reference, asked = reference.select("shard", "first", "words").unionByName(more[0]), asked.unionByName(more[1])
    _write_automata(reference, folder, window)
    earlier = stored(_streamed(asked, folder, window), folder, "earlier")

    # In its first document a passage loses what smaller documents have; in all others, everything.
    repeated = cut.select("key", "doc_id", "row", "start", "end").join(distinct.select("key", "first"), "key")
    whole = repeated.where("doc_id <> first").select("doc_id", "row", "start", "end")
    partly = repeated.where("doc_id = first").join(earlier, "key").select(
        "doc_id", "row", (F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to")).alias("end"))
    spans = stored(whole.unionByName(partly).groupBy("doc_id", "row").agg(F.collect_set(F.struct("start", "end")).alias("spans")), folder, "spans")

    def remove():
        def kept(doc_id, row, text, spans):
            data, edges = bounds(text)
            stay = np.ones(len(edges), bool)
            for span in spans or ():
                stay[span["start"]:span["end"]] = False
            words = b" ".join([data[a:b].tobytes() for a, b in edges[stay].tolist()]).decode()
            return [(doc_id, words, len(edges), int(len(edges) - stay.sum()))]

        return kept

    marked = _marked(docs, spans, "doc_id")
    untouched = marked.where("not marked").drop("marked").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    joined = marked.where("marked").drop("marked").join(spans.hint("merge"), ["doc_id", "row"], "left")
    return flat_map(joined.unionByName(untouched), remove, "doc_id long, text string, n_words long, n_removed long")
