"""The daily ranking, end to end, for one run or for a range of days.

Posts -> eligible window -> ticker mentions -> k newest per ticker -> masked ->
labelled -> plurality vote per ticker -> stock descriptors -> score -> rank.

A *run* is identified by key columns: none for a single ``as_of``, ``day``
for a backfill.  The backfill assigns each post to the days whose window
holds it and carries ``day`` through every shuffle key, so a whole month is
one job with one scan rather than thirty.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.functions.numbers import id_number, label_score
from tickerpulse.functions.text import mask_text, names_clearly
from tickerpulse.operators.mentions import (MAX_BROADCAST_SYMBOLS, SymbolKeys, bounded_broadcast, mention_pairs,
                                            symbol_keys)
from tickerpulse.operators.posts import (DAY, DEFAULT_LAG, DEFAULT_LANGUAGE, DEFAULT_LOOKBACK,
                                         day_start, qualifying, utc, utc_day, window_posts)
from tickerpulse.operators.search import DEFAULT_K, newest_first, newest_k
from tickerpulse.operators.votes import label_counts, plurality_vote, rank_rows
from tickerpulse.scoring.model import LexiconScorer
from tickerpulse.sources.days import replace_days
from tickerpulse.sources.screener import stock_descriptors

RANKING_SCHEMA = ("day date, Symbol string, Name string, Market_Cap_B double, Country string, Sector string, Indutry string, "
                  "data string, score bigint, R bigint")
RANKING_COLUMNS = ("Symbol", "Name", "Market_Cap_B", "Country", "Sector", "Indutry", "data", "score", "R")


def kept_posts(run_posts: DataFrame, keys: SymbolKeys, run_keys: list[str], k: int,
               carry: tuple[str, ...] = ()) -> DataFrame:
    """(run keys, Symbol, id, created_at, text, pos): the k newest posts per run and ticker.

    ``run_posts`` holds (run keys, id, text, created_at) of eligible posts,
    repeats allowed.  A single run keeps few posts: they are broadcast, and the
    texts are joined back to them.  Over many runs the texts go along instead.
    The limit applies within each task before the shuffle, so only the texts
    of posts that a task may keep are shuffled, never those of all posts.
    """
    if run_keys or keys.count * k > MAX_BROADCAST_SYMBOLS:
        whole = mention_pairs(run_posts, keys, extra_cols=(*run_keys, "created_at", "text", *carry))
        return newest_k(whole, [*run_keys, "Symbol"], k)
    pairs = mention_pairs(run_posts.select(*run_keys, "id", "text", "created_at"), keys,
                          extra_cols=(*run_keys, "created_at"))
    kept = newest_k(pairs, [*run_keys, "Symbol"], k)
    kept = F.broadcast(kept)  # at most k posts for each listed symbol
    texts = run_posts.select(*run_keys, "id", "text", *carry)
    return kept.join(texts, [*run_keys, "id"]).dropDuplicates([*run_keys, "Symbol", "id"])


def labelled_posts(kept: DataFrame, scorer=None) -> DataFrame:
    """Mask and label the kept posts."""
    scorer = scorer or LexiconScorer()
    return scorer.score(kept.withColumn("masked_text", mask_text(F.col("text"))), "masked_text")


def vote_per_ticker(labelled: DataFrame, run_keys: list[str]) -> DataFrame:
    """Plurality label per run and ticker; a tie goes to the newest tied post."""
    return plurality_vote(labelled, [*run_keys, "Symbol"], "label",
                          order=[F.col("created_at"), id_number(F.col("id"))])


def finish_ranking(votes: DataFrame, screener: DataFrame, run_keys: list[str],
                   n_stocks: int | None = None) -> DataFrame:
    """Descriptors, score and R (score descending, then Symbol) per run.

    The stock list is broadcast when its counted size is within bounds.
    """
    desc = stock_descriptors(screener)
    if n_stocks is not None:
        desc = bounded_broadcast(desc, n_stocks)
    scored = (votes.join(desc, "Symbol")
              .withColumn("score", label_score(F.col("data"))))
    ranked = rank_rows(scored, [F.col("score").desc(), F.col("Symbol")], run_keys or None)
    return ranked.select(*run_keys, *RANKING_COLUMNS)


def rank_runs(run_posts: DataFrame, screener: DataFrame, run_keys: list[str], k: int = DEFAULT_K,
              scorer=None, keys: SymbolKeys | None = None) -> DataFrame:
    """Rank every run in ``run_posts``: k newest per ticker, labels, vote, descriptors, score, R."""
    keys = keys or symbol_keys(screener)
    kept = kept_posts(run_posts, keys, run_keys, k)
    votes = vote_per_ticker(labelled_posts(kept, scorer), run_keys)
    return finish_ranking(votes, screener, run_keys, keys.count)


def sentiment_ranking(posts: DataFrame, screener: DataFrame, as_of,
                      lookback: dt.timedelta = DEFAULT_LOOKBACK, lag: dt.timedelta = DEFAULT_LAG,
                      language: str = DEFAULT_LANGUAGE, k: int = DEFAULT_K, scorer=None) -> DataFrame:
    """The ranking of one run at ``as_of``."""
    run_posts = window_posts(posts, as_of, lookback, lag, language).select("id", "text", "created_at")
    return rank_runs(run_posts, screener, [], k, scorer)


def label_counts_per_stock(posts: DataFrame, screener: DataFrame, as_of,
                           lookback: dt.timedelta = DEFAULT_LOOKBACK, lag: dt.timedelta = DEFAULT_LAG,
                           language: str = DEFAULT_LANGUAGE, k: int = DEFAULT_K, scorer=None) -> DataFrame:
    """Per ticker, the (label, n) pairs of its kept posts."""
    run_posts = window_posts(posts, as_of, lookback, lag, language).select("id", "text", "created_at")
    kept = kept_posts(run_posts, symbol_keys(screener), [], k)
    return label_counts(labelled_posts(kept, scorer), ["Symbol"])


# --- several days in one job ------------------------------------------------

def day_range_posts(posts: DataFrame, first_day: dt.date, last_day: dt.date,
                    lookback: dt.timedelta = DEFAULT_LOOKBACK, lag: dt.timedelta = DEFAULT_LAG,
                    language: str = DEFAULT_LANGUAGE, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """(day, id, text, created_at, *extra_cols) for each day D of the range whose run window
    ``[D+1 - lookback, D+1 - lag)`` holds the post.

    The time filter spans the whole range and is pushed into the scan; each
    post then lands on at most ``lookback`` days.
    """
    start = utc(dt.datetime.combine(first_day, dt.time())) + DAY - lookback
    end = utc(dt.datetime.combine(last_day, dt.time())) + DAY - lag
    scan = qualifying(posts.where((F.col("created_at") >= F.lit(start)) & (F.col("created_at") < F.lit(end))),
                      language)
    lag_us = int(lag.total_seconds() * 1_000_000)
    reach_us = int((lookback - DAY).total_seconds() * 1_000_000)
    t = F.unix_micros("created_at")
    lo = utc_day(F.timestamp_micros(t + F.lit(lag_us)))
    hi = utc_day(F.timestamp_micros(t + F.lit(reach_us)))
    days = F.filter(F.when(hi >= lo, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>")),
                    lambda d: (d >= F.lit(first_day)) & (d <= F.lit(last_day)))
    return scan.select(F.explode(days).alias("day"), "id", "text", "created_at", *extra_cols)


def daily_ranking(posts: DataFrame, screener: DataFrame, first_day: dt.date, last_day: dt.date,
                  lookback: dt.timedelta = DEFAULT_LOOKBACK, lag: dt.timedelta = DEFAULT_LAG,
                  language: str = DEFAULT_LANGUAGE, k: int = DEFAULT_K, scorer=None,
                  only_days: list[dt.date] | None = None) -> DataFrame:
    """One ranking per day of ``[first_day, last_day]`` (or of ``only_days`` in it); R restarts each day."""
    run_posts = day_range_posts(posts, first_day, last_day, lookback, lag, language)
    if only_days is not None:
        run_posts = run_posts.where(F.col("day").isin(list(only_days)))
    return rank_runs(run_posts, screener, ["day"], k, scorer)


def false_mention_effect(posts: DataFrame, screener: DataFrame, first_day: dt.date, last_day: dt.date,
                         lag: dt.timedelta = DEFAULT_LAG, language: str = DEFAULT_LANGUAGE, k: int = DEFAULT_K, scorer=None) -> DataFrame:
    """What each day's labels would be if only posts that surely mean the stock had a vote.

    One row per day and ticker of which a counted post is ``unclear``: their number, the label
    as it was (``old_data``) and the label from the ``k`` newest clear posts (``new_data``,
    NULL without any).  The ``k`` newest of clear and of unclear posts together hold both sets.
    """
    run = day_range_posts(posts, first_day, last_day, lag=lag, language=language)
    pairs = mention_pairs(run, symbol_keys(screener), ("day", "created_at", "text")).withColumn("clear", names_clearly(F.col("text"), F.col("Symbol")))
    newest = newest_k(pairs, ["day", "Symbol", "clear"], k)
    counted = F.row_number().over(Window.partitionBy("day", "Symbol").orderBy(*newest_first())) <= k
    labelled = labelled_posts(newest.withColumn("counted", counted), scorer)

    def votes(who):
        return F.struct(F.count_if(who).alias("n"), F.max(F.when(who, F.struct("created_at", id_number(F.col("id"))))).alias("newest"))

    per_label = labelled.groupBy("day", "Symbol", "label").agg(
        votes(F.col("counted")).alias("old"), votes(F.col("clear")).alias("new"), F.count_if(F.col("counted") & ~F.col("clear")).alias("unclear"))
    winner = lambda side: F.max_by(F.when(F.col(f"{side}.n") > 0, F.col("label")), F.when(F.col("label").isNotNull(), F.col(side)))
    return (per_label.groupBy("day", "Symbol").agg(F.sum("unclear").alias("unclear"), winner("old").alias("old_data"), winner("new").alias("new_data"))
            .where("unclear > 0"))


def write_days(ranking: DataFrame, path: str, days: list[dt.date]) -> None:
    """Write one partition per day, replacing exactly ``days``, also those without rows.

    The ranking has one row per stock and day, so it is kept while it is written.
    """
    ranking = ranking.persist()
    try:
        replace_days(ranking, path, days)
    finally:
        ranking.unpersist()


def read_days(spark: SparkSession, path: str) -> DataFrame:
    """The stored rankings of all days."""
    return spark.read.schema(RANKING_SCHEMA).parquet(path).select("day", *RANKING_COLUMNS)


def post_day_range(posts: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last UTC day with a post (one small aggregate)."""
    row = posts.select(F.min(utc_day(F.col("created_at"))).alias("a"),
                       F.max(utc_day(F.col("created_at"))).alias("b")).first()
    return row["a"], row["b"]


def late_posts_by_day(posts: DataFrame, screener: DataFrame, lookback: dt.timedelta = DEFAULT_LOOKBACK,
                      lag: dt.timedelta = DEFAULT_LAG, language: str = DEFAULT_LANGUAGE) -> DataFrame:
    """Per run day, eligible posts with a mention that arrived after the run read the table."""
    first, last = post_day_range(posts)
    if first is None:
        return posts.sparkSession.createDataFrame([], "day date, late_posts bigint, symbols bigint")
    late = (day_range_posts(posts, first, last, lookback, lag, language, extra_cols=("ingested_at",))
            .where(F.col("ingested_at") >= day_start(F.date_add(F.col("day"), 1))))
    pairs = mention_pairs(late.select("day", "id", "text"), symbol_keys(screener), extra_cols=("day",))
    return (pairs.dropDuplicates(["day", "id", "Symbol"])
            .groupBy("day").agg(F.count_distinct("id").alias("late_posts"),
                                F.count_distinct("Symbol").alias("symbols")))
