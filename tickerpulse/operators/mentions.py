"""Finding the listed tickers a post mentions.

A symbol is matched by its token sequence: ``BRK.B`` is the two tokens
``brk b`` and matches a post whose tokens hold ``brk`` then ``b``.  Each post
emits its distinct runs of 1..n consecutive tokens, where n is the longest
symbol, and those strings meet the symbols in an equi-join.  The symbol side
is the stock list, bounded in size, so it is broadcast and the join runs
map-side with no shuffle of the posts; only the matched pairs are shuffled,
to remove repeats.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.text import names_clearly, ngrams, symbol_tokens, ticker_tokens
from tickerpulse.sources.tables import spread

# Largest symbol table that is broadcast to every task; above it the planner
# picks the join itself.  The stock list is a small dimension (thousands of rows).
MAX_BROADCAST_SYMBOLS = 200_000


@dataclass
class SymbolKeys:
    """Symbols keyed by their joined token sequence, with size facts for planning."""
    keys: DataFrame
    count: int
    max_tokens: int


def symbol_keys(screener: DataFrame) -> SymbolKeys:
    """Symbols with at least one token, keyed by ``'tok1 tok2 ...'``.

    Collects two numbers (row count, longest token sequence) to the driver to
    size the broadcast and the n-gram length.
    """
    toks = symbol_tokens(F.col("Symbol"))
    keys = (screener.select("Symbol", toks.alias("toks"))
            .where(F.size("toks") > 0)
            .select("Symbol", F.array_join("toks", " ").alias("key"),
                    F.size("toks").alias("n_tokens")))
    stats = keys.agg(F.count(F.lit(1)).alias("c"), F.max("n_tokens").alias("m")).first()
    count = int(stats["c"] or 0)
    max_tokens = int(stats["m"] or 1)
    return SymbolKeys(keys.select("Symbol", "key"), count, max_tokens)


def bounded_broadcast(df: DataFrame, rows: int, limit: int = MAX_BROADCAST_SYMBOLS) -> DataFrame:
    """Mark ``df`` for broadcast when its known row count is within ``limit``.

    Above the limit the planner chooses the join, so a table that grows past
    its expected size turns into a shuffle join instead of flooding executors.
    """
    return F.broadcast(df) if rows <= limit else df


def _symbol_side(keys: SymbolKeys) -> DataFrame:
    return bounded_broadcast(keys.keys, keys.count)


def mention_pairs(posts: DataFrame, keys: SymbolKeys, extra_cols: tuple[str, ...] = ("created_at",)) -> DataFrame:
    """(id, Symbol, *extra_cols) for every post and listed ticker it mentions.

    Repeated posts give repeated pairs; callers remove them where needed.
    """
    toks = spread(posts.select("id", "text", *[c for c in extra_cols if c != "text"])).select(
        "id", *extra_cols, ticker_tokens(F.col("text")).alias("_toks"))
    grams = toks.select("id", *extra_cols, F.explode(ngrams(F.col("_toks"), keys.max_tokens)).alias("key"))
    return grams.join(_symbol_side(keys), "key").select("id", "Symbol", *extra_cols)


def clear_mention_pairs(posts: DataFrame, keys: SymbolKeys, extra_cols: tuple[str, ...] = ("created_at",)) -> DataFrame:
    """The ``mention_pairs`` whose text surely means the stock; the texts are not shuffled for it."""
    pairs = mention_pairs(posts, keys, tuple(dict.fromkeys(("text", *extra_cols))))
    return pairs.where(names_clearly(F.col("text"), F.col("Symbol"))).select("id", "Symbol", *extra_cols)


def ticker_mentions(posts: DataFrame, screener: DataFrame) -> DataFrame:
    """One row per distinct (id, Symbol) over all posts, with created_at."""
    return mention_pairs(posts, symbol_keys(screener)).dropDuplicates(["id", "Symbol"])


def daily_mention_counts(mentions_with_author: DataFrame) -> DataFrame:
    """Per (day, Symbol): distinct posts and distinct authors.

    Input rows are (id, Symbol, day, author_id) pairs, repeats allowed.  The
    pairs are first made distinct on (day, Symbol, id), then counted; a hot
    ticker is pre-aggregated in each map task before the shuffle.
    """
    pairs = mentions_with_author.dropDuplicates(["day", "Symbol", "id"])
    return (pairs.groupBy("day", "Symbol")
            .agg(F.count("id").alias("posts"), F.count_distinct("author_id").alias("authors")))
