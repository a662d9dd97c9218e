"""Exact top-k search by inner product with M-trees.

Vectors are dealt to shards, and each shard is an M-tree in a file of its own: inner nodes
over pages of vectors, each around a routing vector, with its covering radius and its
distance to its parent.  A query opens nodes in the order of the best score they could
hold, and the triangle inequality spares it the nodes, and the vectors within pages, that
cannot reach its k-th score.  For points at distance d, 2 * q.x = |q|^2 + |x|^2 - d^2.
"""

from __future__ import annotations

import heapq
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.llm.storage import new_file, open_file, stored

#: Vectors in a shard and about as many in a page; queries that search a shard together.
SHARD, PAGE, BLOCK = 20_000, 250, 500
#: Rounding, as a share of the squared norms, that a bound must exceed before anything is left out.
SLACK = 1e-6


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of each row of ``a`` from each row of ``b``."""
    return np.sqrt(np.maximum((a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T, 0))


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> dict[str, np.ndarray]:
    """One shard's tree: inner nodes over pages over vectors, each level in the order of its parents.

    A node has its ``route``, covering ``radius``, ``longest`` norm below it and the end of its
    children (``ends``); names of inner nodes begin with ``top_``.  ``page_parent`` and ``parent``
    are the distances of pages and vectors from the routes of their parents.
    """
    count = max(1, len(ids) // PAGE)
    route = vectors[np.argsort(ids * 2654435761 % (1 << 32), kind="stable")[:count]]
    top = route[:max(1, int(count ** 0.5))]
    apart = _apart(route, top)
    above, page_parent = apart.argmin(axis=1), apart.min(axis=1)
    order = np.argsort(above, kind="stable")
    route, above, page_parent = route[order], above[order], page_parent[order]

    apart = _apart(vectors, route)
    page, parent = apart.argmin(axis=1), apart.min(axis=1)
    order, norms = np.lexsort((parent, page)), (vectors ** 2).sum(axis=1)
    sizes = np.bincount(page, minlength=count)
    held = np.flatnonzero(sizes)
    starts = np.concatenate([[0], np.cumsum(sizes[held])[:-1]]).astype(int)
    radius, longest = np.maximum.reduceat(parent[order], starts), np.sqrt(np.maximum.reduceat(norms[order], starts))

    inner, first = np.unique(above[held], return_index=True)
    return {"top_route": top[inner], "top_ends": np.append(first[1:], len(held)), "top_radius": np.maximum.reduceat(page_parent[held] + radius, first),
            "top_longest": np.maximum.reduceat(longest, first), "route": route[held], "page_parent": page_parent[held], "ends": np.cumsum(sizes[held]),
            "radius": radius, "longest": longest, "ids": ids[order], "vectors": vectors[order], "norms": norms[order], "parent": parent[order]}


def search_tree(tree: dict[str, np.ndarray], query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and scores of the k best vectors but the query's own, ties to the smaller id."""
    norm = float(query @ query)
    ids, scores, least = np.empty(0, np.int64), np.empty(0), -np.inf

    def best(distance, radius, longest):
        """The best score below nodes at these distances, rounding allowed for."""
        nearest = np.maximum(distance - radius, 0)
        return np.minimum((norm + longest ** 2 - nearest ** 2) / 2, np.sqrt(norm) * longest) + SLACK * (1 + norm + longest ** 2)

    away = _apart(query[None], tree["top_route"])[0]
    # Nodes still to open: negative bound, whether it is a page, its number, its route's distance.
    waiting = [(-b, False, i, d) for i, (b, d) in enumerate(zip(best(away, tree["top_radius"], tree["top_longest"]).tolist(), away.tolist(), strict=True))]
    heapq.heapify(waiting)
    while waiting and -waiting[0][0] >= least:
        _, is_page, at, distance = heapq.heappop(waiting)
        ends = tree["ends" if is_page else "top_ends"]
        own = slice(ends[at - 1] if at else 0, ends[at])
        if not is_page:
            # The stored distances tell which pages are out of reach before their routes are compared.
            radius, longest = tree["radius"][own], tree["longest"][own]
            near = np.flatnonzero(best(np.abs(distance - tree["page_parent"][own]), radius, longest) >= least)
            away = _apart(query[None], tree["route"][own][near])[0]
            for b, i, d in zip(best(away, radius[near], longest[near]).tolist(), near.tolist(), away.tolist(), strict=True):
                if b >= least:
                    heapq.heappush(waiting, (-b, True, own.start + i, d))
            continue
        reach = (norm + tree["norms"][own] - (distance - tree["parent"][own]) ** 2) / 2 + SLACK * (1 + norm + tree["norms"][own])
        some = np.flatnonzero((reach >= least) & (tree["ids"][own] != query_id))
        found = tree["vectors"][own][some] @ query
        good = found >= least
        ids, scores = np.concatenate([ids, tree["ids"][own][some[good]]]), np.concatenate([scores, found[good]])
        if len(ids) > k:
            top = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top], scores[top]
        if len(ids) == k:
            least = scores.min()
    return ids, scores


def top_k(vectors: DataFrame, queries: DataFrame, folder: str, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's k highest inner products.

    Both tables have ``vec_id`` and ``vector`` (array of double); other columns are ignored.
    Rows with a null vector, or with null or non-finite components, take no part.  Shorter
    vectors count as filled up with zeros.  A query meets no row with its own id.  Ties go to
    the smaller ``vec_id``.  Sums are exact as long as they stay below 2^53.  Queries with fewer
    than k partners get them all; an empty table gives no rows.  Rows that repeat an id are vectors of
    their own: each is found, and each query row has its own list.
    """
    usable = lambda df: df.select("vec_id", "vector").where(
        F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    vectors, queries = usable(vectors), usable(queries)
    count, width = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    width = max(width, queries.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0])
    shards, blocks = max(1, -(-count // SHARD)), max(1, -(-queries.count() // BLOCK))

    def matrix(batch) -> np.ndarray:
        lengths = np.array([len(v) for v in batch])
        made = np.zeros((len(batch), width))
        made[np.arange(width) < lengths[:, None]] = np.concatenate([np.asarray(v, dtype=float) for v in batch]) if len(batch) else []
        return made

    def write(name, build):
        def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            path = f"{folder}/{name}-{key[0].as_py()}.npz"
            with new_file(path) as out:
                held = io.BytesIO()
                np.savez(held, **build(table["vec_id"].to_numpy(), matrix(table["vector"].to_pylist())))
                out.write(held.getbuffer())
            return pa.table({name: pa.array([path])})
        return run

    def read(path: str) -> dict[str, np.ndarray]:
        with open_file(path) as held, np.load(io.BytesIO(held.read())) as data:
            return dict(data)

    deal = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    trees = stored(vectors.groupBy(deal(shards, 1).alias("shard")).applyInArrow(write("tree", build_tree), "tree string"), folder, "trees")
    asked = stored(queries.groupBy(deal(blocks, 2).alias("block")).applyInArrow(
        write("queries", lambda i, v: {"ids": i, "vectors": v}), "queries string"), folder, "queries")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, tree = None, {}
        for batch in batches:
            for wanted, block in zip(batch["tree"].to_pylist(), batch["queries"].to_pylist(), strict=True):
                if wanted != path:
                    path, tree = wanted, read(wanted)
                data = read(block)
                for i, (query_id, query) in enumerate(zip(data["ids"].tolist(), data["vectors"], strict=True)):
                    found, scores = search_tree(tree, query_id, query, k)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), query_id)), pa.array([f"{block}#{i}"] * len(found), pa.string()),
                                                      pa.array(found), pa.array(scores)], names=["query_id", "query", "vec_id", "score"])

    # Only paths are paired: a task opens a tree once and passes blocks of queries through it.
    tasks = max(shards, min(shards * blocks, 4 * vectors.sparkSession.sparkContext.defaultParallelism))
    names = asked.agg(F.sort_array(F.collect_list("queries")).alias("all")).first()["all"]
    pairs = trees.withColumn("queries", F.explode(F.lit(names) if names else F.array().cast("array<string>")))
    best = pairs.repartitionByRange(tasks, "tree", "queries").sortWithinPartitions("tree", "queries").mapInArrow(
        search, "query_id long, query string, vec_id long, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
