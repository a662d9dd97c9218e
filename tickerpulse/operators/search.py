"""The search step as a table operator.

A run at ``as_of`` returns, for every listed ticker, its newest eligible posts
of one shared window.  Instead of one request per ticker, one scan of the
window serves all tickers: eligible posts meet the symbols in a broadcast
join and a per-ticker window keeps the k newest.  Spark plans that window with
a group limit before the shuffle, so a hot ticker ships at most k rows per
task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.numbers import id_number
from tickerpulse.operators.mentions import MAX_BROADCAST_SYMBOLS, SymbolKeys, mention_pairs, symbol_keys
from tickerpulse.operators.posts import (DEFAULT_LAG, DEFAULT_LANGUAGE, DEFAULT_LOOKBACK,
                                         window_posts)

DEFAULT_K = 10
# created_at of a bundled post, as the search service writes it.
BUNDLE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def newest_first(created_at: str = "created_at", post_id: str = "id"):
    """Ordering for 'newest first': created_at, then the id as an integer, descending."""
    return [F.col(created_at).desc(), id_number(F.col(post_id)).desc()]


def newest_k(pairs: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The k newest distinct posts per key, with ``pos`` 1..k (1 is the newest).

    ``pairs`` may hold repeated rows of a post.  Copies of one post share a
    ``dense_rank``, so the limit ``dense_rank <= k`` keeps every copy of the k
    newest posts and nothing else.  Spark applies that limit inside each task
    before the shuffle (a partial group limit), so a hot key ships at most k
    posts' copies per task instead of all its mentions.  Repeats are dropped
    after the shuffle, on at most k posts per key, and numbered.
    """
    order = newest_first()
    w = Window.partitionBy(*keys).orderBy(*order)
    limited = (pairs.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") <= k)
               .drop("_rank").dropDuplicates([*keys, "id"]))
    return limited.withColumn("pos", F.row_number().over(w).cast("bigint"))


def recent_posts_per_ticker(posts: DataFrame, screener: DataFrame, as_of,
                            lookback: dt.timedelta = DEFAULT_LOOKBACK,
                            lag: dt.timedelta = DEFAULT_LAG,
                            language: str = DEFAULT_LANGUAGE, k: int = DEFAULT_K,
                            keys: SymbolKeys | None = None) -> DataFrame:
    """(Symbol, id, created_at, pos) for the k newest eligible posts of each ticker."""
    keys = keys or symbol_keys(screener)
    candidates = mention_pairs(window_posts(posts, as_of, lookback, lag, language)
                               .select("id", "text", "created_at"), keys)
    return newest_k(candidates, ["Symbol"], k).select("Symbol", "id", "created_at", "pos")


def kept_posts_with_text(posts: DataFrame, kept: DataFrame, as_of,
                         lookback: dt.timedelta = DEFAULT_LOOKBACK,
                         lag: dt.timedelta = DEFAULT_LAG,
                         language: str = DEFAULT_LANGUAGE, k: int = DEFAULT_K,
                         n_symbols: int | None = None) -> DataFrame:
    """Attach text and edit history to the kept (Symbol, id) pairs.

    The kept set holds at most k rows per listed symbol, so it is broadcast
    when that bound is small, and the window's posts stream past it once.
    """
    window = (window_posts(posts, as_of, lookback, lag, language)
              .select("id", "text", "edit_history_tweet_ids"))
    side = kept
    if n_symbols is not None and n_symbols * k <= MAX_BROADCAST_SYMBOLS:
        side = F.broadcast(kept)
    return side.join(window, "id").dropDuplicates(["Symbol", "id"])


def bundle_posts(kept_text: DataFrame, run_keys: tuple[str, ...] = ()) -> DataFrame:
    """One bundle per ticker (and run): its kept posts as an array, newest first.

    Elements carry text, the edit history as JSON array text, created_at as
    UTC text with milliseconds, and id.  Each bundle holds at most k posts.
    """
    element = F.struct(
        F.col("text").alias("text"),
        F.to_json(F.col("edit_history_tweet_ids")).alias("edit_history_tweet_ids"),
        F.date_format(F.col("created_at"), BUNDLE_TIME_FORMAT).alias("created_at"),
        F.col("id").alias("id"))
    return (kept_text.groupBy(*run_keys, F.col("Symbol").alias("ticker"))
            .agg(F.sort_array(F.collect_list(F.struct(F.col("pos"), element.alias("post")))).alias("items"))
            .select(*run_keys, "ticker", F.transform("items", lambda x: x["post"]).alias("data")))


def collect_post_bundles(posts: DataFrame, screener: DataFrame, as_of,
                         lookback: dt.timedelta = DEFAULT_LOOKBACK,
                         lag: dt.timedelta = DEFAULT_LAG,
                         language: str = DEFAULT_LANGUAGE, k: int = DEFAULT_K) -> DataFrame:
    """Bundles (ticker, data) of every listed ticker with an eligible post."""
    keys = symbol_keys(screener)
    kept = recent_posts_per_ticker(posts, screener, as_of, lookback, lag, language, k, keys)
    return bundle_posts(kept_posts_with_text(posts, kept, as_of, lookback, lag, language, k, keys.count))


def unmatched_stocks(screener: DataFrame, matched_symbols: DataFrame) -> DataFrame:
    """Listed stocks (Symbol, Name with blank as NULL) with no matched post."""
    return (screener.select("Symbol", F.nullif(F.col("Name"), F.lit("")).alias("Name"))
            .join(matched_symbols.select("Symbol").distinct(), "Symbol", "left_anti"))
