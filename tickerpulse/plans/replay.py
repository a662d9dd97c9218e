"""Past rankings, rebuilt from archived topic messages.

Every daily run overwrites its tables, so the topics are the only history.  A bundle of posts is
ranked with the stock row that was published with it or next after it.  That is an as-of join:
bundles and stock rows of a ticker are put in one order, and each bundle takes the nearest stock
row that follows.  No bundle is ever joined with all stock rows of its ticker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.functions.numbers import cap_billions, label_score
from tickerpulse.operators.posts import utc_day
from tickerpulse.operators.votes import rank_rows
from tickerpulse.plans.ranking import RANKING_COLUMNS, write_days
from tickerpulse.plans.warehouse_jobs import text_vote
from tickerpulse.session import use_utc, work_folder
from tickerpulse.sources import tables
from tickerpulse.sources import topics as TP

STOCK_FIELDS = ("Name", "Market_Cap", "Country", "Sector", "Industry")


def first_bundles(records: DataFrame) -> DataFrame:
    """The first bundle published for each day and ticker; later ones are retries.

    ``day`` is the UTC date of a bundle's newest post.  Bundles without a readable date are left out.
    """
    newest = F.array_max(F.transform("m.data", lambda p: TP.bundle_time(p["created_at"])))
    bundles = TP.usable(records, TP.POST_TOPIC).select("timestamp", "partition", "offset", TP.parse_bundles(F.col("text")).alias("m"))
    dated = bundles.select("timestamp", "partition", "offset", F.col("m.ticker").alias("Symbol"), F.col("m.data.text").alias("texts"),
                           utc_day(newest).alias("day")).where("day is not null and Symbol is not null")
    first = F.min_by(F.struct("timestamp", "texts"), F.struct("timestamp", "partition", "offset"))
    return dated.groupBy("day", "Symbol").agg(first.alias("b")).select("day", "Symbol", "b.*")


def next_stock_rows(bundles: DataFrame, stocks: DataFrame) -> DataFrame:
    """``bundles`` with ``stock``, the first row of ``stocks`` for the same Symbol that is not older; those without one are left out.

    ``stocks`` has ``Symbol``, ``timestamp``, ``partition``, ``offset`` and ``stock``.  Rows run from the latest to
    the earliest, and each bundle takes the stock row seen last.  At one instant, bundles come after all stock rows.
    """
    both = bundles.withColumn("is_bundle", F.lit(True)).unionByName(stocks.withColumn("is_bundle", F.lit(False)), allowMissingColumns=True)
    back = (Window.partitionBy("Symbol").orderBy(F.desc("timestamp"), "is_bundle", F.desc("partition"), F.desc("offset"))
            .rowsBetween(Window.unboundedPreceding, 0))
    return both.withColumn("stock", F.last("stock", ignorenulls=True).over(back)).where("is_bundle and stock is not null").select(*bundles.columns, "stock")


def replay_rankings(records: DataFrame) -> DataFrame:
    """One ranking per day, from topic records alone.  Publishing a day again changes nothing in it."""
    usable = TP.usable(records, TP.STOCK_TOPIC).select("timestamp", "partition", "offset", *TP.stock_fields(F.col("text")))
    stocks = usable.where("Symbol is not null").select("Symbol", "timestamp", "partition", "offset", F.struct(*STOCK_FIELDS).alias("stock"))
    ranked = next_stock_rows(first_bundles(records), stocks).withColumn("data", text_vote(F.col("texts"))).where("data is not null")
    rows = ranked.select("day", "Symbol", "stock.Name", cap_billions(F.col("stock.Market_Cap")).alias("Market_Cap_B"), "stock.Country",
                         "stock.Sector", F.col("stock.Industry").alias("Indutry"), "data", label_score(F.col("data")).alias("score"))
    return rank_rows(rows, [F.desc("score"), F.col("Symbol")], ["day"]).select("day", *RANKING_COLUMNS)


def replay_topic_rankings(spark: SparkSession, base_dir: str, output_path: str | None = None,
                          quarantine_path: str | None = None) -> DataFrame:
    """Rebuild the ranking of every past day, one partition per day; values that do not parse are set aside."""
    use_utc(spark)
    root = work_folder(spark, None, "replay")
    path, records = output_path or f"{root}/daily_ranking", tables.topic_records(spark, base_dir)
    TP.quarantine_bad_messages(records).write.mode("append").parquet(quarantine_path or f"{root}/quarantine")
    ranking = replay_rankings(records)
    write_days(ranking, path, [])
    return spark.read.schema(ranking.schema).parquet(path).select(*ranking.columns)
