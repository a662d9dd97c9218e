"""Whether a ranking foretells prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.operators import posts as P
from tickerpulse.operators.accounts import track_record
from tickerpulse.operators.mentions import clear_mention_pairs, symbol_keys
from tickerpulse.plans.warehouse_jobs import day_scores
from tickerpulse.scoring.lexicon import lexicon_label
from tickerpulse.session import use_utc
from tickerpulse.sources import tables


def stock_returns(exports: DataFrame) -> DataFrame:
    """``trade_date``, ``Symbol`` and ``change``: each stock's return from a trading day to the next one.

    Trading days are the days with an export.  A stock without a price above 0 on either day has no return.
    """
    price = F.regexp_replace("Last_Sale", r"^\$", "").try_cast("double")
    prices = exports.select(F.col("export_date").alias("trade_date"), "Symbol", price.alias("price")).where("price > 0 and not isnan(price) and price < double('infinity')")
    days = exports.select(F.col("export_date").alias("trade_date")).distinct()  # a few hundred a year
    following = days.withColumn("next_date", F.lead("trade_date").over(Window.orderBy("trade_date"))).where("next_date is not null")
    later = prices.select(F.col("trade_date").alias("next_date"), "Symbol", F.col("price").alias("later"))
    return (prices.join(F.broadcast(following), "trade_date").join(later, ["next_date", "Symbol"])
            .select("trade_date", "Symbol", (F.col("later") / F.col("price") - 1).alias("change")))


def backtest_daily_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Returns of positive against negative stocks from each trading day to the next, with running growth.

    The signal is the day score of the calendar day before.  Growth multiplies up what holding the positive
    stocks against the negative ones would have earned so far.
    """
    use_utc(spark)
    signals = day_scores(tables.sentiment_loads(spark, base_dir)).where("score in (1, -1)").select(
        F.date_add("load_date", 1).alias("trade_date"), "Symbol", "score")
    held = stock_returns(tables.read_table(spark, base_dir, "screener_exports")).join(signals, ["trade_date", "Symbol"])
    long, short = F.col("score") == 1, F.col("score") == -1
    daily = held.groupBy("trade_date").agg(
        F.count_if(long).alias("longs"), F.count_if(short).alias("shorts"),
        F.avg(F.when(long, F.col("change"))).alias("long_return"), F.avg(F.when(short, F.col("change"))).alias("short_return"))
    spread = F.coalesce("long_return", F.lit(0.0)) - F.coalesce("short_return", F.lit(0.0))
    so_far = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)  # one row per trading day
    return daily.withColumn("spread", spread).withColumn("growth", F.product(1 + F.col("spread")).over(so_far))


def author_track_record(spark: SparkSession, base_dir: str, language: str = P.DEFAULT_LANGUAGE) -> DataFrame:
    """Accounts ranked by how often stocks rose after their praise and fell after their blame."""
    use_utc(spark)
    posts = P.qualifying(tables.posts(spark, base_dir), language).select("id", "text", "created_at", "author_id", lexicon_label(F.col("text")).alias("label"))
    calls = clear_mention_pairs(posts.where("label in ('Positive', 'Negative')"), symbol_keys(tables.screener(spark, base_dir)), ("created_at", "author_id", "label"))
    exports = tables.read_table(spark, base_dir, "screener_exports")
    return track_record(calls.withColumn("positive", F.col("label") == "Positive"), stock_returns(exports), exports.select(F.col("export_date").alias("trade_date")))
