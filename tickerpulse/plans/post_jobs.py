"""Jobs over posts and the stock list.

Each job takes the Spark session and the folder holding the input tables,
plus keyword parameters whose defaults are those of the daily run, and returns
a DataFrame.  ``as_of`` defaults to 00:00 UTC of the day of the newest post.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.functions.numbers import blank_to_null
from tickerpulse.functions.text import mask_text
from tickerpulse.operators import accounts
from tickerpulse.operators import posts as P
from tickerpulse.operators.influence import author_influence as influence_of
from tickerpulse.operators.mentions import (bounded_broadcast, clear_mention_pairs, daily_mention_counts as count_daily_mentions,
                                            mention_pairs, symbol_keys)
from tickerpulse.operators.search import (DEFAULT_K, recent_posts_per_ticker as recent_posts,
                                          unmatched_stocks)
from tickerpulse.operators.terms import daily_ticker_terms as terms_of
from tickerpulse.scoring import lexicon
from tickerpulse.session import use_utc, work_folder
from tickerpulse.sources import screener as S
from tickerpulse.sources import tables

# Precision of the distinct-author sketch: 2^14 buckets, about 0.8% standard error.
AUTHOR_SKETCH_LG_K = 14
# Likewise for posts per ticker; 2^16 counters keep the standard error at 0.4 %.
MENTION_SKETCH_LG_K = 16


def eligible_posts(spark: SparkSession, base_dir: str, as_of=None,
                   lookback: dt.timedelta = P.DEFAULT_LOOKBACK, lag: dt.timedelta = P.DEFAULT_LAG,
                   language: str = P.DEFAULT_LANGUAGE) -> DataFrame:
    """English original posts (quotes included) of one run window, once per id."""
    posts = tables.posts(spark, base_dir)
    return P.eligible_posts(posts, P.resolve_as_of(posts, as_of), lookback, lag, language)


def dedupe_posts(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """The posts table without redelivered repeats, written as a table and read back.

    ``output_path`` defaults to a fresh folder under the shared checkpoint folder.
    """
    out = P.dedupe_posts(tables.posts(spark, base_dir))
    path = output_path or f"{work_folder(spark, None, 'dedupe')}/posts"
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def latest_post_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest version of each edit chain."""
    return P.latest_post_versions(tables.posts(spark, base_dir))


def late_post_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts that arrived after the run of their creation day had read the table."""
    return P.late_post_report(tables.posts(spark, base_dir))


def resolve_quote_chains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Root post and hop count of every quote or repost chain."""
    return P.resolve_quote_chains(tables.posts(spark, base_dir))


def mask_post_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct post with mentions and links masked."""
    masked = tables.posts(spark, base_dir).select("id", mask_text(F.col("text")).alias("masked_text"))
    return P.distinct_posts(masked)


def lexicon_label_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct post labelled by the word-list scorer, with class probabilities.

    Copies of a post score the same, so each row is scored where it is read
    and repeats are removed afterwards: the shuffle carries an id, three
    numbers and a label instead of the text.
    """
    posts = tables.spread(tables.posts(spark, base_dir).select("id", "text"))
    masked = posts.select("id", mask_text(F.col("text")).alias("masked_text"))
    scored = lexicon.score_texts(masked, "masked_text").select(
        "id", "p_negative", "p_neutral", "p_positive", "label")
    return P.distinct_posts(scored)


def ticker_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (post, listed ticker) pair where the post mentions the ticker."""
    posts = tables.posts(spark, base_dir).select("id", "text", "created_at")
    return (mention_pairs(posts, symbol_keys(tables.screener(spark, base_dir)))
            .dropDuplicates(["id", "Symbol"]))


def recent_posts_per_ticker(spark: SparkSession, base_dir: str, as_of=None,
                            lookback: dt.timedelta = P.DEFAULT_LOOKBACK, lag: dt.timedelta = P.DEFAULT_LAG,
                            language: str = P.DEFAULT_LANGUAGE, k: int = DEFAULT_K) -> DataFrame:
    """The k newest eligible posts of each ticker for one run."""
    posts = tables.posts(spark, base_dir)
    return recent_posts(posts, tables.screener(spark, base_dir), P.resolve_as_of(posts, as_of),
                        lookback, lag, language, k)


def unmatched_basket_stocks(spark: SparkSession, base_dir: str, as_of=None,
                            lookback: dt.timedelta = P.DEFAULT_LOOKBACK, lag: dt.timedelta = P.DEFAULT_LAG,
                            language: str = P.DEFAULT_LANGUAGE) -> DataFrame:
    """Listed stocks without an eligible mentioning post in the run window."""
    posts = tables.posts(spark, base_dir)
    screener = tables.screener(spark, base_dir)
    window = (P.window_posts(posts, P.resolve_as_of(posts, as_of), lookback, lag, language)
              .select("id", "text", "created_at"))
    matched = mention_pairs(window, symbol_keys(screener)).select("Symbol")
    return unmatched_stocks(screener, matched)


def _qualifying_mentions(spark: SparkSession, base_dir: str, language: str, keys=None) -> DataFrame:
    posts = P.qualifying(tables.posts(spark, base_dir), language).select("id", "text", "created_at", "author_id")
    pairs = mention_pairs(posts, keys or symbol_keys(tables.screener(spark, base_dir)),
                          extra_cols=("created_at", "author_id"))
    return pairs.withColumn("day", P.utc_day(F.col("created_at")))


def daily_mention_counts(spark: SparkSession, base_dir: str, language: str = P.DEFAULT_LANGUAGE) -> DataFrame:
    """Per day and ticker: qualifying posts that mention it and their distinct authors."""
    return count_daily_mentions(_qualifying_mentions(spark, base_dir, language)).select(
        "day", "Symbol", F.col("posts").cast("bigint"), F.col("authors").cast("bigint"))


def mention_share_by_sector(spark: SparkSession, base_dir: str, language: str = P.DEFAULT_LANGUAGE) -> DataFrame:
    """Share of each day's ticker mentions that falls on each sector."""
    screener = tables.screener(spark, base_dir)
    keys = symbol_keys(screener)
    pairs = _qualifying_mentions(spark, base_dir, language, keys).dropDuplicates(["id", "Symbol"])
    sectors = screener.select("Symbol", blank_to_null(F.col("Sector")).alias("Sector"))
    per_sector = (pairs.join(bounded_broadcast(sectors, keys.count), "Symbol")
                  .groupBy("day", "Sector").agg(F.count(F.lit(1)).alias("mentions")))
    day_total = F.sum("mentions").over(Window.partitionBy("day"))
    return per_sector.select("day", "Sector", F.col("mentions").cast("bigint"),
                             (F.col("mentions") / day_total).cast("double").alias("share"))


def ticker_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many posts mention each unordered pair of different listed tickers.

    The pairs of a post come from its own sorted set of tickers, formed inside
    the row; the count per pair then combines map-side.
    """
    posts = tables.posts(spark, base_dir).select("id", "text")
    pairs = mention_pairs(posts, symbol_keys(tables.screener(spark, base_dir)), extra_cols=())
    per_post = pairs.groupBy("id").agg(F.array_sort(F.collect_set("Symbol")).alias("s"))
    n = F.size("s")
    combos = F.flatten(F.transform(
        F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0))),
        lambda i: F.transform(F.slice("s", i + 2, n),
                              lambda b: F.struct(F.col("s")[i].alias("symbol_a"), b.alias("symbol_b")))))
    return (per_post.where(n >= 2).select(F.explode(combos).alias("p"))
            .groupBy("p.symbol_a", "p.symbol_b").agg(F.count(F.lit(1)).alias("posts")))


def top_mentioned_tickers(spark: SparkSession, base_dir: str, start=None, end=None, k: int = 20) -> DataFrame:
    """The k tickers mentioned by the most distinct posts in ``[start, end)``.

    Without bounds, the whole table counts.
    """
    posts = tables.posts(spark, base_dir)
    if start is not None:
        posts = posts.where(F.col("created_at") >= F.lit(P.utc(start)))
    if end is not None:
        posts = posts.where(F.col("created_at") < F.lit(P.utc(end)))
    pairs = (mention_pairs(posts.select("id", "text"), symbol_keys(tables.screener(spark, base_dir)),
                           extra_cols=())
             .dropDuplicates(["id", "Symbol"]))
    counts = pairs.groupBy("Symbol").agg(F.count(F.lit(1)).alias("posts"))
    top = counts.orderBy(F.col("posts").desc(), F.col("Symbol")).limit(k)
    return top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("posts").desc(), F.col("Symbol"))).cast("bigint"))


def author_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of the conversation each account carries; all values sum to 1."""
    return influence_of(tables.posts(spark, base_dir))


def daily_ticker_terms(spark: SparkSession, base_dir: str, language: str = P.DEFAULT_LANGUAGE, k: int = 5) -> DataFrame:
    """What each day's posts about a ticker were about: the words that set them apart."""
    return terms_of(P.qualifying(tables.posts(spark, base_dir), language), symbol_keys(tables.screener(spark, base_dir)), k)


def coordinated_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of accounts that keep posting about the same stocks within minutes of each other."""
    use_utc(spark)
    posts = tables.posts(spark, base_dir).select("id", "text", "created_at", "author_id")
    return accounts.coordinated_accounts(clear_mention_pairs(posts, symbol_keys(tables.screener(spark, base_dir)), ("created_at", "author_id")))


def approx_distinct_authors_per_ticker(spark: SparkSession, base_dir: str,
                                       lg_k: int = AUTHOR_SKETCH_LG_K) -> DataFrame:
    """Distinct authors per ticker, estimated with a mergeable HLL sketch."""
    posts = tables.posts(spark, base_dir).select("id", "text", "author_id")
    pairs = mention_pairs(posts, symbol_keys(tables.screener(spark, base_dir)), extra_cols=("author_id",))
    return (pairs.groupBy("Symbol")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("author_id", lg_k)).cast("double").alias("authors")))


def approx_top_mentioned_tickers(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Tickers holding about ``share`` of all mentions or more, with estimated counts.

    One pass: each task keeps a distinct-count sketch of post ids for each ticker,
    and only the sketches are shuffled.  Repeated posts count once in them.  The
    standard error is 0.4 %, so a tenth below ``share`` still leaves no ticker out.
    """
    posts = tables.posts(spark, base_dir).select("id", "text")
    pairs = mention_pairs(posts, symbol_keys(tables.screener(spark, base_dir)), extra_cols=())
    counts = pairs.groupBy("Symbol").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", MENTION_SKETCH_LG_K)).cast("double").alias("mentions"))
    total = F.sum("mentions").over(Window.partitionBy())  # one row per listed ticker
    return (counts.withColumn("_total", total)
            .where(F.col("mentions") >= F.lit(0.9 * share) * F.col("_total"))
            .select("Symbol", "mentions"))


# --- the stock list ---------------------------------------------------------

def parse_screener(spark: SparkSession, base_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed stock-list rows with a validity flag; invalid rows are appended, raw, to a quarantine table.

    ``quarantine_path`` defaults to a fresh folder under the shared checkpoint folder.
    """
    raw = tables.screener(spark, base_dir)
    parsed = S.parse_screener(raw)
    S.quarantine_invalid(raw, parsed, quarantine_path or f"{work_folder(spark, None, 'screener')}/quarantine")
    return parsed


def select_stock_basket(spark: SparkSession, base_dir: str, n: int = 40, threshold: float = 50_000_000.0,
                        home_country: str = "United States") -> DataFrame:
    """The basket of foreign stocks above the cap threshold, topped up with home ones."""
    return S.select_stock_basket(tables.screener(spark, base_dir), n, threshold, home_country)
