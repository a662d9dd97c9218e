"""A trie of the openings that conversations share.

Its root is the empty opening; a node at depth d stands for one distinct sequence of d first turns.
Serving or training on such a trie handles each shared turn once, so its counts tell what sharing saves.

Sums over subtrees are rolled up in bands of a fixed number of depths.  Within a band, each node adds
to all its ancestors there at once.  The finished totals of a band's topmost nodes then enter the band
above.  A conversation of n turns therefore costs n / HEIGHT rounds, and no node more than HEIGHT rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.llm.rows import flat_map
from tickerpulse.llm.storage import stored

#: Depths in a band.
HEIGHT = 8
#: A parent with more than this share of all nodes as its children is looked up in a broadcast table of at most 1 / HEAVY rows.
HEAVY = 0.001
ROOT = bytes(16)
STEPS = "conv_id long, depth long, node binary, parent binary, path array<binary>, above array<binary>, bytes long, ends boolean"


def _walk(height: int) -> Callable[[], Callable[..., Iterator[tuple]]]:
    """Follow each conversation from the root down; its rows arrive in order, an optional row without a turn first."""

    def prepare() -> Callable[..., Iterator[tuple]]:
        current, depth, node, path = None, 0, ROOT, [ROOT]

        def step(conv_id: int, is_turn: bool, role: str, text: str, ends: bool) -> Iterator[tuple]:
            nonlocal current, depth, node, path
            if conv_id != current:
                current, depth, node, path = conv_id, 0, ROOT, [ROOT]
                yield conv_id, 0, ROOT, None, path, None, 0, ends and not is_turn
            if is_turn:
                speaker, said = role.encode(), text.encode()
                parent, above, depth = node, None, depth + 1
                node = hashlib.blake2b(b"%b%d:%b%b" % (parent, len(speaker), speaker, said), digest_size=16).digest()
                if depth % height:
                    path = [*path, node]
                else:
                    path, above = [node], path
                yield conv_id, depth, node, parent, path, above, len(said), ends

        return step

    return prepare


def _roll_up(nodes: DataFrame, bands: int, folder: str) -> DataFrame:
    """``node`` with its number of children and the sums of its subtree, from the lowest band to the root's."""
    sums, below, done = ["n_children", "n_leaves", "saved_tokens"], None, []
    for band in range(bands - 1, -1, -1):
        own = nodes.where(F.col("band") == band)
        rows = own.select(F.posexplode("path").alias("at", "node"), F.size("path").alias("size"), "n_leaves", "saved_tokens")
        if below is not None:
            rows = rows.unionByName(below.select(F.posexplode("above").alias("at", "node"), (F.size("above") + 1).alias("size"), "n_leaves", "saved_tokens"))
        rows = rows.withColumn("n_children", (F.col("at") == F.col("size") - 2).cast("long"))
        totals = rows.groupBy("node").agg(*(F.sum(c).alias(c) for c in sums))
        done.append(stored(own.drop("n_leaves", "saved_tokens", "band", "path").join(totals, "node"), folder, f"band-{band}"))
        below = done[-1].where(F.col("above").isNotNull())
    whole = done[0]
    for other in done[1:]:
        whole = whole.unionByName(other)
    return whole.drop("above")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``.  The few parents with very many children are broadcast, so none becomes a hot join key."""
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    heavy = parents.where(F.col("n_children") > HEAVY * nodes.count()).drop("n_children")
    marked = nodes.join(F.broadcast(heavy), "parent", "left")
    settled = F.col("parent_conv_id").isNotNull() | F.col("parent").isNull()
    return marked.where(settled).unionByName(marked.where(~settled).drop("parent_conv_id").join(parents.drop("n_children"), "parent"))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (node, conv_id) rows in; one comma-joined run of ids for each node and batch out."""
    for batch in batches:
        rows = zip(*(c.to_pylist() for c in batch.columns), strict=True)
        runs = [(node, [i for _, i in ids]) for node, ids in groupby(rows, lambda r: r[0])]
        yield pa.RecordBatch.from_arrays([pa.array([node for node, _ in runs], pa.binary()), pa.array([ids[0] for _, ids in runs], pa.int64()),
                                          pa.array([",".join(map(str, ids)) for _, ids in runs], pa.string())], names=["node", "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted runs in; each node's digest out, taken run by run."""
    rows = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(2).to_pylist(), strict=True))
    for node, runs in groupby(rows, lambda r: r[0]):
        digest = hashlib.sha256(next(runs)[1].encode())
        for _, ids in runs:
            digest.update(b"," + ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, folder: str, conversations: DataFrame | None = None, height: int = HEIGHT) -> DataFrame:
    """One row per node of the trie over ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``node`` and ``parent`` are digests; ``conv_id`` is the smallest conversation that starts with the
    node's turns, and ``parent_conv_id`` the parent's.  ``n_convs`` counts the conversations that start
    so, ``n_children`` the node's children and ``n_leaves`` the childless nodes in its subtree, itself
    included.  ``saved_tokens`` sums over the subtree the UTF-8 bytes of each node's last text, once for
    every conversation but the first.  ``ends_sha256`` is the digest of the comma-joined ids, ascending,
    of the conversations that end at the node.

    Turns are taken by ``turn``, null first, then by role and text.  A null role or text counts as
    empty, and a repeated row as a turn of its own.  Rows without a ``conv_id`` are left out.
    ``conversations`` may name further ids (``conv_id``); those without turns end at the root.  Without
    any conversation there is no row.  Memory is bounded for conversations of any length.
    """
    said = turns.where("conv_id is not null").select("conv_id", F.lit(True).alias("is_turn"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    if conversations is not None:
        said = said.unionByName(conversations.where("conv_id is not null").select(
            "conv_id", F.lit(False).alias("is_turn"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text")).distinct())
    order = Window.partitionBy("conv_id").orderBy("is_turn", F.asc_nulls_first("turn"), "role", "text")
    in_order = said.select("conv_id", "is_turn", "role", "text", F.lead("conv_id").over(order).isNull().alias("ends"))
    steps = stored(flat_map(in_order, _walk(height), STEPS), folder, "steps")

    ended = F.count_if("ends")
    nodes = steps.groupBy("node", "parent", "depth", "path", "above", "bytes").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), (ended == F.count("*")).cast("long").alias("n_leaves"))
    nodes = nodes.withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("bytes")).withColumn("band", F.floor(F.col("depth") / height)).drop("bytes")
    nodes.write.partitionBy("band").parquet(f"{folder}/nodes")
    nodes = turns.sparkSession.read.schema(nodes.schema).parquet(f"{folder}/nodes")
    deepest = nodes.agg(F.max("band")).first()[0]
    whole = _roll_up(nodes, 1 if deepest is None else deepest + 1, folder)

    ends = steps.where("ends").select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    runs = ends.mapInArrow(_joined, "node binary, first long, ids string").repartition("node").sortWithinPartitions("node", "first")
    digests = runs.mapInArrow(_digests, "node binary, ends_sha256 string")
    return _with_parents(whole).join(digests, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
