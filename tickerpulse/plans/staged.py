"""The daily run through its stages, as separate restartable steps.

1. Collect: publish one bundle per stock (its newest eligible posts) and then
   every stock-list row to the two topics.
2. Land: drain both topics with the run's consumer group, drop exact repeats
   of a message within the run, join bundles to stock rows and overwrite the
   lake snapshot.
3. Classify: label every text, vote per lake row and truncate-load the
   sentiment table.
4. Score: store the labelled rows with their score as a new scores table.
5. Rank: drop and recreate the ranking view over the scores table.

Every stage reads only what the stage before stored.  The drained positions are
committed after the last stage, so a run that died anywhere is resumed with
``publish=False``: it drains the same messages again and replaces the tables as a
whole.  Repeats of a message count once.  Messages published before the newest
run began are left from a run that died before its drain; they belong to another
day's ranking and are passed over.  A run whose drain finds no new message leaves
every table and the view as they were.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.operators import posts as P
from tickerpulse.operators.mentions import symbol_keys
from tickerpulse.operators.search import DEFAULT_K, bundle_posts, kept_posts_with_text
from tickerpulse.operators.search import recent_posts_per_ticker as recent_posts
from tickerpulse.plans import topic_jobs, warehouse_jobs
from tickerpulse.plans.ranking import RANKING_COLUMNS
from tickerpulse.plans.ranking_jobs import bundle_messages, publish_order, stock_messages
from tickerpulse.session import use_utc, work_folder
from tickerpulse.sources import tables
from tickerpulse.sources import topics as TP
from tickerpulse.sources.drain import _exists, commit_drain, drain_records
from tickerpulse.sources.screener import read_screener_csv, select_stock_basket

VIEW = "staged_sentiment_ranking_view"


def collect_stage(spark: SparkSession, posts: DataFrame, screener: DataFrame, root: str, as_of,
                  lookback: dt.timedelta, lag: dt.timedelta, language: str, k: int,
                  post_topic: str, stock_topic: str, kafka_servers: str | None = None) -> None:
    keys = symbol_keys(screener)
    kept = recent_posts(posts, screener, as_of, lookback, lag, language, k, keys)
    bundles = bundle_posts(kept_posts_with_text(posts, kept, as_of, lookback, lag, language, k, keys.count))
    order = publish_order(screener)
    TP.publish(bundle_messages(bundles, order), root, post_topic, kafka_servers=kafka_servers)
    TP.publish(stock_messages(screener, order), root, stock_topic, kafka_servers=kafka_servers)


def begin_run(spark: SparkSession, root: str, as_of: dt.datetime) -> None:
    """Note when a run starts to publish."""
    row = (dt.datetime.now(dt.timezone.utc), as_of)
    spark.createDataFrame([row], "started timestamp, as_of timestamp").coalesce(1).write.mode("append").parquet(f"{root}/runs")


def newest_run(spark: SparkSession, root: str) -> dt.datetime | None:
    """When the newest run started to publish; None before the first."""
    if not _exists(spark, f"{root}/runs"):
        return None
    return P.utc(spark.read.parquet(f"{root}/runs").agg(F.max("started")).first()[0])


def land_stage(spark: SparkSession, root: str, group: str, post_topic: str, stock_topic: str,
               kafka_servers: str | None = None) -> DataFrame | None:
    """Drain both topics into the lake snapshot.

    Returns the drained records, whose positions are still to be committed, or
    None when nothing new arrived and an earlier run's tables stand.  Records
    from before the newest run's start are drained but stay out of the snapshot.
    """
    records = None
    if not kafka_servers:
        records = TP.read_topic(spark, root, post_topic).unionByName(TP.read_topic(spark, root, stock_topic))
    landed, n, _ = drain_records(spark, records, root, group, (post_topic, stock_topic),
                                 kafka_servers=kafka_servers, commit=False)
    if n == 0 and _exists(spark, f"{root}/scores"):
        return None
    since = newest_run(spark, root)
    own = landed if since is None else landed.where(F.col("timestamp") >= F.lit(since))
    topic_jobs.land_snapshot_from(own, root, post_topic, stock_topic, drop_repeats=True)
    return landed


def classify_stage(spark: SparkSession, root: str, scorer) -> None:
    lake = warehouse_jobs.conform_lake(spark.read.parquet(f"{root}/lake_snapshot"))
    rows = (warehouse_jobs.classify_rows_lexicon(lake) if scorer is None
            else warehouse_jobs.classify_rows_with(lake, scorer))
    warehouse_jobs.load_sentiment_table(rows, f"{root}/sentiment")


def score_stage(spark: SparkSession, root: str) -> None:
    """Scores table from the sentiment table; rows without a vote are left out,
    so that silence never ranks as negative."""
    rows = spark.read.parquet(f"{root}/sentiment").where(F.col("data").isNotNull())
    (warehouse_jobs.scores_of(rows).orderBy(F.col("score").desc())
     .write.mode("overwrite").parquet(f"{root}/scores"))


def staged_ranking(spark: SparkSession, base_dir: str, as_of=None,
                   lookback: dt.timedelta = P.DEFAULT_LOOKBACK, lag: dt.timedelta = P.DEFAULT_LAG,
                   language: str = P.DEFAULT_LANGUAGE, k: int = DEFAULT_K, scorer=None,
                   work_dir: str | None = None, group: str = "staged",
                   post_topic: str = TP.POST_TOPIC, stock_topic: str = TP.STOCK_TOPIC,
                   publish: bool = True, kafka_servers: str | None = None,
                   stocks: DataFrame | None = None, view: str = VIEW) -> DataFrame:
    """Run the five stages for ``as_of`` and return the rows of the ranking view.

    ``work_dir`` holds topics, offsets, snapshot and tables; pass the same one
    to resume or re-run.  ``publish=False`` runs stages two to five only.
    With ``kafka_servers`` the two topics live on Kafka instead of in
    ``work_dir``; the brokers' clocks must agree with the driver's.  ``stocks``
    takes the place of the stock list in ``base_dir``.
    """
    use_utc(spark)
    root = work_folder(spark, work_dir, "staged")
    posts = tables.posts(spark, base_dir)
    screener = tables.screener(spark, base_dir) if stocks is None else stocks
    as_of = P.resolve_as_of(posts, as_of)
    if publish:
        begin_run(spark, root, as_of)
        collect_stage(spark, posts, screener, root, as_of, lookback, lag, language, k, post_topic, stock_topic,
                      kafka_servers)
    landed = land_stage(spark, root, group, post_topic, stock_topic, kafka_servers)
    if landed is not None:
        classify_stage(spark, root, scorer)
        score_stage(spark, root)
        commit_drain(landed, root, group)
    return warehouse_jobs.create_ranking_view(spark, f"{root}/scores", view, root).select(*RANKING_COLUMNS)


def published_basket_ranking(spark: SparkSession, base_dir: str, stock_list: str, as_of=None,
                             view: str = "basket_sentiment_ranking", **params) -> DataFrame:
    """The scheduled daily run: from a CSV stock list to a ranking that other sessions read.

    ``stock_list`` is the path of the day's CSV export.  The basket is chosen from it,
    and only the basket's stocks are searched for and ranked.  The rows are read back
    through the published view, as :func:`tickerpulse.sources.views.open_view` does in
    another application.  ``params`` as in :func:`staged_ranking`.
    """
    use_utc(spark)
    listed = read_screener_csv(spark, stock_list)
    basket = listed.join(F.broadcast(select_stock_basket(listed).select("Symbol")), "Symbol", "left_semi")
    staged_ranking(spark, base_dir, as_of, stocks=basket, view=view, **params)
    reader = spark.newSession()
    use_utc(reader)
    return reader.table(view).select(*RANKING_COLUMNS)


def staged_lexicon_ranking(spark: SparkSession, base_dir: str, as_of=None, **params) -> DataFrame:
    """The staged daily run labelled by the word-list scorer; ``params`` as in :func:`staged_ranking`."""
    return staged_ranking(spark, base_dir, as_of, **params)


def staged_sentiment_ranking(spark: SparkSession, base_dir: str, as_of=None, scorer=None,
                             model_path: str | None = None, **params) -> DataFrame:
    """The staged daily run labelled by a sentiment model (the trained classifier by default)."""
    from tickerpulse.scoring.training import sentiment_model
    return staged_ranking(spark, base_dir, as_of, scorer=sentiment_model(spark, base_dir, scorer, model_path),
                          **params)
