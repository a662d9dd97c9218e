"""Line dedup that can be undone: lines that many documents share stay in one of them only.

An exact table counts, for every line, the documents that hold it.  Adding or deleting
documents adds or subtracts counts.  Cuckoo filters, one per shard of the key space,
hold the lines that are common enough to drop; lines that become common are inserted, and
lines that no longer are get deleted.  The filters let a scan over the texts pass by
nearly all lines; only those that a filter knows are looked up in the exact table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.cuckoo import CuckooFilter
from tickerpulse.llm.rows import flat_map
from tickerpulse.llm.storage import stored

BLANK = b" \t\n\v\f\r"
#: Common lines per filter, and bytes of filters that are sent to the tasks.
SHARD_KEYS, FILTER_BYTES = 100_000, 32_000_000


def _keys(text: str | None, least: int) -> list[tuple[int, bytes]]:
    """Number and 128-bit key of each line with ``least`` characters or more.

    Lines are compared without white space at the ends and with A-Z in lower case.
    """
    found = []
    for i, line in enumerate((text or "").encode().lower().split(b"\n")):
        line = line.strip(BLANK)
        if len(line) >= least and (line.isascii() or len(line.decode()) >= least):
            found.append((i, xxhash.xxh3_128_digest(line)))
    return found


def line_entries(docs: DataFrame, least: int = 40) -> DataFrame:
    """``doc_id`` and ``key``, once for each different line of each doc_id, also where rows repeat it."""
    def prepare():
        return lambda doc_id, text: [(doc_id, key) for key in {k for _, k in _keys(text, least)}]

    return flat_map(docs.select("doc_id", "text"), prepare, "doc_id long, key binary").distinct()


def count_lines(entries: DataFrame) -> DataFrame:
    """The exact table: ``key``, ``documents`` that hold it, and the largest ``doc_id`` among them."""
    return entries.groupBy("key").agg(F.count("*").alias("documents"), F.max("doc_id").alias("last"))


def add_documents(table: DataFrame, entries: DataFrame) -> DataFrame:
    """The table with the lines of further documents counted in."""
    return table.unionByName(count_lines(entries)).groupBy("key").agg(F.sum("documents").alias("documents"), F.max("last").alias("last"))


def delete_documents(table: DataFrame, deleted: DataFrame, remaining: DataFrame) -> DataFrame:
    """The table without the lines of ``deleted`` documents; both arguments after the first are line entries.

    Only lines whose largest doc_id goes are looked up in the ``remaining`` entries.
    """
    less = deleted.groupBy("key").agg(F.count("*").alias("gone"), F.max("doc_id").alias("gone_last"))
    left = table.join(less, "key", "left").withColumn("documents", F.col("documents") - F.coalesce("gone", F.lit(0))).where("documents > 0")
    lost = left.where("gone_last = last").select("key")
    found = remaining.join(lost, "key", "left_semi").groupBy("key").agg(F.max("doc_id").alias("new_last"))
    return left.join(found, "key", "left").select("key", "documents", F.coalesce("new_last", "last").alias("last"))


def update_filters(filters: DataFrame | None, before: DataFrame | None, after: DataFrame, documents: int = 5) -> DataFrame:
    """The filters of the lines that ``documents`` or more documents hold: ``shard``, ``shards`` and ``filter``.

    ``before`` and ``after`` are exact tables.  Lines that are common in the second only are
    added to their shard's filter, lines common in the first only are removed from it; nothing
    else is touched.  A shard whose filter is full gets a further one.  Without ``filters`` and
    ``before``, filters are made for all common lines of ``after``.
    """
    common = lambda table: table.where(F.col("documents") >= documents).select("key")
    if filters is None or before is None:
        changes, shards = common(after).withColumn("added", F.lit(True)), max(1, -(-common(after).count() // SHARD_KEYS))
    else:
        changes = common(after).join(common(before), "key", "left_anti").withColumn("added", F.lit(True)).unionByName(
            common(before).join(common(after), "key", "left_anti").withColumn("added", F.lit(False)))
        shards = filters.agg(F.max("shards")).first()[0] or 1
    rows = changes.select(F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard"), "key", "added", F.lit(None).cast("binary").alias("filter"))
    if filters is not None:
        rows = rows.unionByName(filters.select("shard", F.lit(None).cast("binary").alias("key"), F.lit(None).cast("boolean").alias("added"), "filter"))

    def change(group: pa.Table) -> pa.Table:
        own = [CuckooFilter.from_bytes(f) for f in group["filter"].drop_null().to_pylist()]
        short = lambda added: np.frombuffer(b"".join(k[:8] for k in group["key"].filter(pc.equal(group["added"], added)).to_pylist()), np.uint64)
        for key in short(False):
            any(f.remove(key) for f in own)
        new = short(True)
        for at, key in enumerate(new if own else ()):
            try:
                own[-1].add(key)
            except OverflowError:
                own.append(CuckooFilter.of(new[at:]))
                break
        own = own or [CuckooFilter.of(new)]
        return pa.table({"shard": pa.array([group["shard"][0].as_py()] * len(own), pa.int32()), "shards": pa.array([shards] * len(own), pa.int32()),
                         "filter": pa.array([f.to_bytes() for f in own], pa.binary())})

    return rows.groupBy("shard").applyInArrow(change, "shard int, shards int, filter binary")


def drop_common_lines(docs: DataFrame, table: DataFrame, folder: str, least: int = 40, documents: int = 5,
                      filters: DataFrame | None = None) -> DataFrame:
    """Drop lines that ``documents`` or more documents hold, except from the largest ``doc_id``.

    Gives ``doc_id``, ``text`` (the other lines), ``n_lines`` (before) and ``n_dropped``.
    ``table`` comes from ``count_lines``, and ``filters`` from ``update_filters`` for the same
    table; without them, new ones are made.  Filters above ``FILTER_BYTES`` are too large for every
    task to hold, and all lines are then looked up in the exact table.  Lines under ``least`` characters always stay.  A
    null or empty text is one empty line and gives an empty text.  In the largest doc_id
    all copies of a line stay.  Rows that repeat a doc_id count as one document, and each loses
    its own lines only.  Columns other than ``doc_id`` and ``text`` are ignored.  An empty table
    gives no rows.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("row"), "text")
    common = stored(table.where(F.col("documents") >= documents).select("key", "last"), folder, "common")
    held = stored(update_filters(None, None, table, documents) if filters is None else filters, folder, "filters")
    small = (held.agg(F.sum(F.octet_length("filter"))).first()[0] or 0) <= FILTER_BYTES
    sent = [r["filter"] for r in held.select("filter").collect()] if small else None

    def prepare():
        known = None if sent is None else [CuckooFilter.from_bytes(f) for f in sent]

        def look(doc_id, row, text):
            found = _keys(text, least)
            if found and known is not None:
                short = np.frombuffer(b"".join(k[:8] for _, k in found), np.uint64)
                maybe = np.any([f.contains(short) for f in known], axis=0) if known else np.zeros(len(found), bool)
                found = [x for x, y in zip(found, maybe.tolist(), strict=True) if y]
            return [(doc_id, row, line, key) for line, key in found]

        return look

    drops = flat_map(docs, prepare, "doc_id long, row long, line int, key binary").join(common, "key").where(
        "doc_id <> last").groupBy("doc_id", "row").agg(F.collect_set("line").alias("lines"))

    def cut():
        def kept(doc_id, row, text, lines):
            own, drop = (text or "").split("\n"), set(lines or ())
            return [(doc_id, "\n".join(x for i, x in enumerate(own) if i not in drop) if drop else text or "", len(own), len(drop))]

        return kept

    return flat_map(docs.join(drops, ["doc_id", "row"], "left"), cut, "doc_id long, text string, n_lines long, n_dropped long")
