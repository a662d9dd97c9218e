"""Words that set the posts about a ticker apart from the day's other posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.text import symbol_tokens, ticker_tokens
from tickerpulse.operators.mentions import SymbolKeys, mention_pairs
from tickerpulse.operators.posts import distinct_posts, utc_day


def daily_ticker_terms(posts: DataFrame, keys: SymbolKeys, k: int = 5, least: int = 2) -> DataFrame:
    """Per day and ticker the ``k`` words with the greatest excess: ``pos``, ``word``, ``posts`` and ``excess``.

    A word's excess is the share of the ticker's posts that hold it, less the share of all posts
    of the day that do.  Words need ``least`` posts of the ticker and an excess above zero; the
    ticker's own tokens are left out.  Equal excess goes by word.

    A post's words travel with its mentions, so posts never meet one another.  Counts combine
    before each shuffle, which keeps a much discussed ticker or a common word small.
    """
    own = distinct_posts(posts.select("id", "text", "created_at")).select(
        "id", "text", utc_day(F.col("created_at")).alias("day"), F.array_distinct(ticker_tokens(F.col("text"))).alias("words"))
    of_day = own.groupBy("day").agg(F.count("*").alias("day_posts"))
    with_word = own.select("day", F.explode("words").alias("word")).groupBy("day", "word").agg(F.count("*").alias("day_with"))

    pairs = mention_pairs(own, keys, extra_cols=("day", "words"))
    of_ticker = pairs.groupBy("day", "Symbol").agg(F.count("*").alias("own_posts"))
    held = pairs.select("day", "Symbol", F.explode(F.array_except("words", symbol_tokens(F.col("Symbol")))).alias("word")).groupBy(
        "day", "Symbol", "word").agg(F.count("*").alias("posts")).where(F.col("posts") >= least)

    # Within a day and ticker the shares have one common denominator, so whole numbers give the exact order.
    lead = F.col("posts") * F.col("day_posts") - F.col("day_with") * F.col("own_posts")
    found = held.join(of_ticker, ["day", "Symbol"]).join(of_day, "day").join(with_word, ["day", "word"]).withColumn("lead", lead).where("lead > 0")
    order = Window.partitionBy("day", "Symbol").orderBy(F.desc("lead"), "word")
    return found.withColumn("pos", F.row_number().over(order)).where(F.col("pos") <= k).select(
        "day", "Symbol", F.col("pos").cast("bigint").alias("pos"), "word", "posts",
        (F.col("posts") / F.col("own_posts") - F.col("day_with") / F.col("day_posts")).alias("excess"))
