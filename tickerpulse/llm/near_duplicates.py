"""Near-duplicate groups by b-bit MinHash.

Documents are sets of word shingles.  Of each set's minima under many hash functions only
the low bits are kept, packed, and comparing two packed signatures takes a few bit counts.
Bands of full minima decide which documents are compared.  Whatever the signatures find
similar enough is confirmed on the full sets.

Equal sets are first reduced to one.  Within the buckets of a few bands, documents are then
joined along the most similar pairs, a tree and not all pairs.  A second pass over all bands
compares only what is still in different groups, by longer signatures, so a large group of
copies costs little more than its size.

Documents from one template can be alike without being near duplicates, and then fill large
buckets in which no group absorbs them.  Such crowds are compared on the full sets, in pairs
of blocks, and only links that join two groups come out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.components import components
from tickerpulse.llm.rows import flat_map
from tickerpulse.llm.storage import stored
from tickerpulse.llm.words import run_hashes, word_hashes

#: Hash functions, bits kept of each minimum, and the accepted chance to miss a link at the threshold.
HASHES, BITS, MISS = 256, 4, 1e-6
#: Hash functions of the second pass, whose estimates have to be sharper: it compares whole groups.
MORE_HASHES = 1024
#: Standard deviations by which an estimate may fall short before a pair is given up; 5 are as rare as ``MISS``.
MARGIN = 5
#: Documents of a bucket that are compared with each other at once, and of a crowd's block.
TOGETHER, BLOCK = 1000, 2000
#: Bands of the first pass.  They join nearly all of a group; the second pass uses every band.
FIRST_BANDS = 6
_DRAW = np.random.default_rng(20)
_FACTORS = _DRAW.integers(0, 1 << 31, MORE_HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _DRAW.integers(0, 1 << 32, MORE_HASHES, dtype=np.uint32)


def shingles(text: str | None, size: int) -> np.ndarray:
    """The sorted set of the text's shingles as 64-bit hashes; A-Z count as a-z."""
    return np.unique(run_hashes(word_hashes(text, lower=True), size))


def banding(threshold: float) -> tuple[int, int]:
    """Bands and minima per band: the longest bands that miss a link at the threshold rarely enough."""
    options = [(math.ceil(math.log(MISS) / math.log1p(-threshold ** rows)), rows) for rows in range(1, 20)]
    return max((x for x in options if x[0] * x[1] <= HASHES), key=lambda x: x[1])


def minima(own: np.ndarray, hashes: int = HASHES) -> np.ndarray:
    """The smallest value of a non-empty set under each of the first ``hashes`` hash functions."""
    least, short = np.full(hashes, 0xFFFFFFFF, np.uint32), (own >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 256):
        np.minimum(least, (short[at:at + 256, None] * _FACTORS[:hashes] + _OFFSETS[:hashes]).min(axis=0), out=least)
    return least


def pack(least: np.ndarray) -> np.ndarray:
    """The low 4 bits of each minimum, 16 to a 64-bit word."""
    low = (least & np.uint32(15)).astype(np.uint8)
    return (low[::2] | low[1::2] << 4).view(np.uint64)


def similarity(signature: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity: the share of equal minima, less what agrees by chance."""
    differ = signature ^ others
    differ |= differ >> np.uint64(2)
    differ |= differ >> np.uint64(1)
    equal = 1 - np.bitwise_count(differ & np.uint64(0x1111111111111111)).sum(axis=-1, dtype=np.int64) / (16 * signature.shape[-1])
    return (equal - 2.0 ** -BITS) / (1 - 2.0 ** -BITS)


def _least_estimate(threshold: float, hashes: int) -> float:
    equal = threshold + (1 - threshold) * 2.0 ** -BITS
    return threshold - MARGIN * math.sqrt(equal * (1 - equal) / hashes) / (1 - 2.0 ** -BITS)


def _sketches(docs: DataFrame, size: int, threshold: float) -> DataFrame:
    bands, rows = banding(threshold)

    def prepare():
        def sketch(doc_id, text):
            own = shingles(text, size)
            if not len(own):
                return [(doc_id, 0, None, None, None)]
            least = minima(own)
            keys = [xxhash.xxh3_64_intdigest(least[i * rows:(i + 1) * rows].tobytes(), i) - (1 << 63) for i in range(bands)]
            return [(doc_id, len(own), xxhash.xxh3_128_digest(own.tobytes()), keys, pack(least).tobytes())]

        return sketch

    return flat_map(docs, prepare, "doc_id long, n_shingles long, same binary, bands array<long>, signature binary")


def _longer_signatures(texts: DataFrame, size: int) -> DataFrame:
    """``id`` and the ``signature`` of the second pass."""
    return flat_map(texts.select("id", "text"), lambda: lambda id, text: [(id, pack(minima(shingles(text, size), MORE_HASHES)).tobytes())],
                    "id long, signature binary")


def _tree(ids: np.ndarray, signatures: np.ndarray, least: float) -> Iterator[tuple[int, int]]:
    """The most similar pairs that join all documents which similar pairs can join."""
    best, partner, rest = np.full(len(ids), -1.0), np.zeros(len(ids), np.int64), np.ones(len(ids), bool)
    at = 0
    for _ in range(len(ids) - 1):
        rest[at] = False
        near = similarity(signatures[at], signatures)
        closer = near > best
        best[closer], partner[closer] = near[closer], at
        at = int(np.where(rest, best, -2).argmax())
        if best[at] >= least:
            yield int(ids[partner[at]]), int(ids[at])


def _across(ids: np.ndarray, signatures: np.ndarray, groups: np.ndarray, crowds: np.ndarray, bands: np.ndarray, band: int, least: float) -> Iterator[tuple[int, int]]:
    """All similar pairs between different groups and crowds; the largest group is compared with the others only.

    A pair that shares several bands comes from the first of them alone.
    """
    place = int((bands[0] == band).argmax())
    names, sizes = np.unique(groups, return_counts=True)
    for at in np.flatnonzero(groups != names[sizes.argmax()]):
        near = np.flatnonzero((similarity(signatures[at], signatures) >= least) & (groups != groups[at]) & (crowds != crowds[at]))
        for other in ids[near[(bands[near] == bands[at]).argmax(axis=1) == place]].tolist():
            yield min(other, int(ids[at])), max(other, int(ids[at]))


def _candidates(members: DataFrame, least: float, across: bool) -> DataFrame:
    """Pairs ``a``, ``b`` from rows of ``band``, ``id``, ``component``, ``signature`` and, for ``across``, ``crowd`` and ``bands``."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def bucket() -> set:
            ids = np.array([x[1] for x in held])
            signatures = np.frombuffer(b"".join([x[3] for x in held]), np.uint64).reshape(len(held), -1)
            if across:
                return set(_across(ids, signatures, *(np.array([x[i] for x in held]) for i in (2, 4, 5)), held[0][0], least))
            return {(min(p), max(p)) for p in _tree(ids, signatures, least)}

        found: set = set()
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and (row[0] != held[0][0] or not across and len(held) >= TOGETHER):
                    if len(held) > 1:
                        found |= bucket()
                    held = held[:1] if row[0] == held[0][0] else []  # the first member ties the parts of a large bucket together
                held.append(row)
            if len(found) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], names=["a", "b"])
                found = set()
        if len(held) > 1:
            found |= bucket()
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], names=["a", "b"])

    return (members.select("band", "id", "component", "signature", *(["crowd", "bands"] if across else [])).repartition("band").sortWithinPartitions("band", "id")
            .mapInArrow(link, "a long, b long").distinct())


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    def prepare():
        last: list = [None, None]

        def check(a, b, text_a, text_b):
            if last[0] != a:
                last[:] = a, shingles(text_a, size)
            one, two = last[1], shingles(text_b, size)
            both = len(one) + len(two) - len(np.union1d(one, two))
            return [(a, b)] if 100 * both >= percent * (len(one) + len(two) - both) else []

        return check

    a, b = (texts.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    return flat_map(pairs.join(b, "b").join(a, "a").select("a", "b", "text_a", "text_b"), prepare, "a long, b long")


def _joining(ids: np.ndarray, groups: np.ndarray, sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links between documents of ``left`` and ``right`` (places in ``ids``) that join all groups which such links can join."""
    names, sizes = np.unique(groups, return_counts=True)
    largest = groups == names[sizes.argmax()]
    lengths = np.array([len(x) for x in sets])
    codes = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum(lengths)[:-1])
    own, groups = np.zeros(lengths.sum(), np.uint8), groups.copy()
    # The largest group is not compared with itself.
    for rows, others in ((left[~largest[left]], right), (right[~largest[right]], left[largest[left]])):
        if not len(rows) or not len(others):
            continue
        held, starts = np.concatenate([codes[i] for i in others]), np.concatenate([[0], np.cumsum(lengths[others])[:-1]])
        for at in rows:
            if (groups[others] == groups[at]).all():
                continue
            own[codes[at]] = 1
            both = np.add.reduceat(own[held], starts, dtype=np.int64)
            own[codes[at]] = 0
            for other in others[100 * both >= percent * (lengths[others] + lengths[at] - both)]:
                if groups[other] != groups[at]:
                    groups[groups == groups[other]] = groups[at]
                    yield int(ids[at]), int(ids[other])


def _crowd_links(members: DataFrame, texts: DataFrame, folder: str, size: int, percent: int) -> DataFrame:
    """True links between groups within each crowd, from rows of ``id``, ``component`` and ``crowd``."""
    def sets():
        return lambda id, component, crowd, text: [(id, component, crowd, shingles(text, size).tobytes())]

    held = stored(flat_map(members.join(texts, "id").select("id", "component", "crowd", "text"), sets, "id long, component long, crowd long, own binary"), folder, "crowd-sets")
    blocks = held.groupBy("crowd").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = (held.join(F.broadcast(blocks), "crowd").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("crowd", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "block", "id", "component", "own"))

    def compare(table: pa.Table) -> pa.Table:
        block, x, y = (table[c].to_numpy() for c in ("block", "x", "y"))
        found = list(_joining(table["id"].to_numpy(), table["component"].to_numpy(), [np.frombuffer(b.as_py(), np.uint64) for b in table["own"]],
                              np.flatnonzero(block == x), np.flatnonzero(block == y), percent))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return dealt.groupBy("crowd", "x", "y").applyInArrow(compare, "a long, b long")


def _with_repeated_ids(docs: DataFrame, folder: str, size: int, percent: int) -> DataFrame:
    """Rows are grouped under numbers of their own; rows of one doc_id then join their groups."""
    rows = stored(docs.withColumn("row", F.monotonically_increasing_id()), folder, "rows")
    found = stored(near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"), f"{folder}/by-row", size, percent)
                   .withColumnRenamed("doc_id", "row").join(rows.select("row", "doc_id"), "row"), folder, "row-groups")
    least = found.groupBy("component_id").agg(F.min("doc_id").alias("least"))
    groups = components(found.join(least, "component_id").select(F.col("doc_id").alias("a"), F.col("least").alias("b")), f"{folder}/by-id")
    return found.join(groups, F.col("doc_id") == F.col("id"), "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def near_duplicates(docs: DataFrame, folder: str, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that share at least ``percent`` % of the union of their shingles.

    Gives ``doc_id``, ``n_shingles`` (distinct runs of ``size`` words; a shorter text is one) and
    ``component_id``, the smallest doc_id that links lead to, for every row of ``docs``
    (``doc_id``, ``text``; other columns are ignored).  Texts without words are linked with
    nothing.  Rows that repeat a doc_id stay and count as one document, which links to whatever
    any of its texts links to.  An empty table gives no rows.  ``folder`` keeps the tables
    between steps.
    """
    docs = docs.select("doc_id", "text")
    sketches = stored(_sketches(docs, size, percent / 100), folder, "sketches")
    if not sketches.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").isEmpty():
        return _with_repeated_ids(docs, folder, size, percent)
    alike = sketches.where("same is not null").groupBy("same").agg(F.min("doc_id").alias("id"))
    heads = stored(sketches.join(alike, "same").where("doc_id = id").dropDuplicates(["same"]).select("id", "bands", "signature"), folder, "heads")

    banded = heads.select("id", F.posexplode("bands").alias("place", "band"))
    common = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    shared = stored(banded.join(common, "band"), folder, "shared")
    members = shared.where(F.col("place") < FIRST_BANDS).join(heads.select("id", "signature"), "id")
    tree = stored(_candidates(members.withColumn("component", F.col("id")), _least_estimate(percent / 100, HASHES), across=False), folder, "tree")
    involved = shared.select("id").distinct()
    texts = stored(docs.join(involved, docs["doc_id"] == involved["id"], "left_semi").select(F.col("doc_id").alias("id"), "text").dropDuplicates(["id"]), folder, "texts")
    links = stored(_confirmed(tree, texts, size, percent), folder, "links")
    groups = components(links, f"{folder}/first")

    placed = stored(shared.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")), folder, "placed")
    mixed = stored(placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.min("id").alias("head"), F.count("*").alias("n"))
                   .where("x <> y").select("band", "head", "n"), folder, "mixed")
    large, apart = mixed.where(F.col("n") > TOGETHER), placed.join(mixed.where(F.col("n") <= TOGETHER).select("band"), "band").withColumn("crowd", F.col("id"))
    if not large.isEmpty():
        # Documents that large buckets connect are a crowd.
        crowded = placed.join(F.broadcast(large), "band")
        crowds = components(crowded.select(F.col("id").alias("a"), F.col("head").alias("b")), f"{folder}/crowds").withColumnRenamed("component", "crowd")
        links = links.unionByName(stored(_crowd_links(crowded.select("id", "component").distinct().join(crowds, "id"), texts, folder, size, percent), folder, "crowd-links"))
        apart = apart.drop("crowd").join(crowds, "id", "left").withColumn("crowd", F.coalesce("crowd", "id"))
    longer = stored(_longer_signatures(texts.join(apart, "id", "left_semi"), size), folder, "longer")
    rest = _candidates(apart.join(heads.select("id", "bands"), "id").join(longer, "id"), _least_estimate(percent / 100, MORE_HASHES), across=True)
    more = stored(_confirmed(stored(rest.join(tree, ["a", "b"], "left_anti"), folder, "rest"), texts, size, percent), folder, "more")
    groups = components(links.unionByName(more), f"{folder}/second")

    return (sketches.select("doc_id", "n_shingles", "same").join(alike, "same", "left").join(groups, "id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "id", "doc_id").alias("component_id")))
