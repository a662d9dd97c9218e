"""Jobs that label posts and rank stocks: human labels, scorers, rankings, backfills."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions.numbers import id_number, label_score
from tickerpulse.functions.text import mask_text
from tickerpulse.operators import posts as P
from tickerpulse.operators.consensus import annotator_consensus as consensus_of
from tickerpulse.operators.labels import human_label_majority as majority_of
from tickerpulse.operators.mentions import bounded_broadcast, mention_pairs, symbol_keys
from tickerpulse.operators.numbering import number_rows
from tickerpulse.operators.search import DEFAULT_K, bundle_posts, kept_posts_with_text
from tickerpulse.operators.search import recent_posts_per_ticker as recent_posts
from tickerpulse.operators.votes import plurality_vote, rank_rows
from tickerpulse.plans import ranking as R
from tickerpulse.scoring.model import LexiconScorer
from tickerpulse.scoring.training import held_out, labelled_examples, sentiment_model, train_scorer
from tickerpulse.session import use_utc, work_folder
from tickerpulse.sources import tables
from tickerpulse.sources import topics as TP
from tickerpulse.sources.screener import stock_message_fields

def human_label_majority(spark: SparkSession, base_dir: str) -> DataFrame:
    """One majority label per annotated post, with votes and agreement."""
    return majority_of(tables.post_labels(spark, base_dir))


def annotator_consensus(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Each annotated post's label probabilities, with careful annotators weighing more.

    The annotators' reliability and number of votes are stored as the table ``annotators`` in the work folder.
    """
    posts, annotators = consensus_of(tables.post_labels(spark, base_dir))
    annotators.write.mode("overwrite").parquet(f"{work_folder(spark, work_dir, 'consensus')}/annotators")
    return posts


def fit_sentiment_scorer(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Train the stand-in classifier, save it, and report its held-out predictions."""
    model_path = model_path or f"{work_folder(spark, None, 'scorer')}/model"
    scorer = train_scorer(spark, base_dir, model_path)
    held = labelled_examples(spark, base_dir).where(held_out(F.col("id")))
    predicted = scorer.score(held.withColumnRenamed("label", "_human"), "masked_text")
    return predicted.select("id", F.col("_human").alias("label"), F.col("label").alias("predicted"))


def classify_posts(spark: SparkSession, base_dir: str, scorer=None, model_path: str | None = None) -> DataFrame:
    """Every distinct post labelled by the sentiment model after masking.

    The model is the one saved at ``model_path``; without it, the stand-in
    classifier is trained on the human labels first.
    """
    model = sentiment_model(spark, base_dir, scorer, model_path)
    posts = tables.spread(tables.posts(spark, base_dir).select("id", "text"))
    masked = posts.select("id", mask_text(F.col("text")).alias("masked_text"))
    scored = model.score(masked, "masked_text").select("id", "p_negative", "p_neutral", "p_positive", "label")
    # Copies of a post score the same; removing repeats after scoring shuffles
    # the scores instead of the texts.
    return P.distinct_posts(scored)


def evaluate_sentiment_scorer(spark: SparkSession, base_dir: str, scorer=None,
                              model_path: str | None = None) -> DataFrame:
    """Confusion table of the scorer's labels against the human majorities.

    The labels are those ``classify_posts`` gives; since a post's label
    depends only on its own text, only the annotated posts are scored, not
    the whole table.
    """
    model = sentiment_model(spark, base_dir, scorer, model_path)
    majority = (majority_of(tables.post_labels(spark, base_dir)).where(F.col("majority").isNotNull())
                .select(F.col("post_id").alias("id"), "majority"))
    posts = tables.posts(spark, base_dir).select("id", "text").join(majority.select("id"), "id", "left_semi")
    masked = posts.select("id", mask_text(F.col("text")).alias("masked_text"))
    labels = P.distinct_posts(model.score(masked, "masked_text").select("id", "label"))
    return (majority.join(labels, "id")
            .groupBy(F.col("majority").alias("label"), F.col("label").alias("predicted"))
            .agg(F.count(F.lit(1)).alias("n")))


def human_label_ranking(spark: SparkSession, base_dir: str, as_of=None,
                        lookback: dt.timedelta = P.DEFAULT_LOOKBACK, lag: dt.timedelta = P.DEFAULT_LAG,
                        language: str = P.DEFAULT_LANGUAGE) -> DataFrame:
    """Stocks ranked by the human majority labels of all their eligible posts."""
    posts = tables.posts(spark, base_dir)
    as_of = P.resolve_as_of(posts, as_of)
    window = P.window_posts(posts, as_of, lookback, lag, language).select("id", "text", "created_at")
    pairs = (mention_pairs(window, symbol_keys(tables.screener(spark, base_dir)))
             .dropDuplicates(["Symbol", "id"]))
    majority = (majority_of(tables.post_labels(spark, base_dir)).where(F.col("majority").isNotNull())
                .select(F.col("post_id").alias("id"), F.col("majority").alias("label")))
    labelled = pairs.join(majority, "id")
    votes = plurality_vote(labelled, ["Symbol"], "label", order=[F.col("created_at"), id_number(F.col("id"))],
                           total="posts")
    scored = votes.withColumn("score", label_score(F.col("data")))
    return rank_rows(scored, [F.col("score").desc(), F.col("Symbol")]).select(
        "Symbol", "data", F.col("posts").cast("bigint"), "score", "R")


def lexicon_sentiment_ranking(spark: SparkSession, base_dir: str, as_of=None,
                              lookback: dt.timedelta = P.DEFAULT_LOOKBACK, lag: dt.timedelta = P.DEFAULT_LAG,
                              language: str = P.DEFAULT_LANGUAGE, k: int = DEFAULT_K) -> DataFrame:
    """The end-to-end ranking for one run, labelled by the word-list scorer."""
    posts = tables.posts(spark, base_dir)
    return R.sentiment_ranking(posts, tables.screener(spark, base_dir), P.resolve_as_of(posts, as_of),
                               lookback, lag, language, k, LexiconScorer())


def sentiment_ranking(spark: SparkSession, base_dir: str, as_of=None,
                      lookback: dt.timedelta = P.DEFAULT_LOOKBACK, lag: dt.timedelta = P.DEFAULT_LAG,
                      language: str = P.DEFAULT_LANGUAGE, k: int = DEFAULT_K, scorer=None,
                      model_path: str | None = None) -> DataFrame:
    """The end-to-end ranking for one run, labelled by a sentiment model.

    ``scorer`` or a saved model at ``model_path`` labels the posts; without
    either, the classifier trained on the human labels does
    (:func:`tickerpulse.scoring.training.sentiment_model`).  Stocks without a
    vote are dropped.
    """
    posts = tables.posts(spark, base_dir)
    model = sentiment_model(spark, base_dir, scorer, model_path)
    return R.sentiment_ranking(posts, tables.screener(spark, base_dir), P.resolve_as_of(posts, as_of),
                               lookback, lag, language, k, model)


def label_counts_per_stock(spark: SparkSession, base_dir: str, as_of=None, k: int = DEFAULT_K) -> DataFrame:
    """Per stock, the (label, n) pairs of its kept posts under the word-list scorer."""
    posts = tables.posts(spark, base_dir)
    return R.label_counts_per_stock(posts, tables.screener(spark, base_dir), P.resolve_as_of(posts, as_of),
                                    k=k, scorer=LexiconScorer())


def author_engagement(posts: DataFrame, before: dt.datetime) -> DataFrame:
    """``author_id`` and ``engagement``: what an author's posts from before an instant drew, each post counted once."""
    drawn = sum((F.coalesce(f"public_metrics.{m}", F.lit(0)) for m in ("retweet_count", "reply_count", "like_count", "quote_count")), F.lit(0))
    own = posts.where(F.col("created_at") < F.lit(before)).select("id", "author_id", drawn.alias("drawn"))
    return P.distinct_posts(own).groupBy("author_id").agg(F.sum("drawn").alias("engagement"))


def author_weighted_ranking(spark: SparkSession, base_dir: str, as_of=None,
                            lookback: dt.timedelta = P.DEFAULT_LOOKBACK, lag: dt.timedelta = P.DEFAULT_LAG,
                            language: str = P.DEFAULT_LANGUAGE, k: int = DEFAULT_K) -> DataFrame:
    """Stocks ranked with each post's vote weighted by its author's engagement, next to one vote per post.

    A vote weighs 1 plus the author's engagement.  Engagement is summed only for
    authors with a kept post, of whom there are at most ``k`` for each listed stock.
    """
    use_utc(spark)
    posts = tables.posts(spark, base_dir)
    as_of, keys = P.resolve_as_of(posts, as_of), symbol_keys(tables.screener(spark, base_dir))
    window = P.window_posts(posts, as_of, lookback, lag, language).select("id", "text", "created_at", "author_id")
    labelled = R.labelled_posts(R.kept_posts(window, keys, [], k, carry=("author_id",)))
    authors = bounded_broadcast(labelled.select("author_id").distinct(), keys.count * k)
    engagement = author_engagement(posts.join(authors, "author_id", "left_semi"), as_of - lag)
    weighted = labelled.join(engagement, "author_id", "left").withColumn("weight", 1 + F.coalesce("engagement", F.lit(0)))
    per_label = weighted.groupBy("Symbol", "label").agg(
        F.count("*").alias("n"), F.sum("weight").alias("weight"), F.max(F.struct("created_at", id_number(F.col("id")))).alias("newest"))
    votes = per_label.groupBy("Symbol").agg(
        F.max_by("label", F.struct("weight", "newest")).alias("data"), F.sum("weight").alias("weight"),
        F.max_by("label", F.struct("n", "newest")).alias("plain_data"))
    scored = votes.withColumn("score", label_score(F.col("data"))).withColumn("plain_score", label_score(F.col("plain_data")))
    ranked = rank_rows(rank_rows(scored, [F.desc("score"), F.col("Symbol")]), [F.desc("plain_score"), F.col("Symbol")], out="plain_R")
    return ranked.select("Symbol", "data", "weight", "score", "R", "plain_data", "plain_R")


# --- stage one: bundles and stock messages ----------------------------------

def bundle_messages(bundles: DataFrame, order: DataFrame) -> DataFrame:
    """Bundles as JSON messages (value, seq); the edit history travels as a JSON array."""
    value = F.to_json(F.struct(F.col("ticker"), F.transform("data", lambda p: F.struct(
        p["text"].alias("text"),
        F.from_json(p["edit_history_tweet_ids"], "array<string>").alias("edit_history_tweet_ids"),
        p["created_at"].alias("created_at"), p["id"].alias("id"))).alias("data")))
    day_rank = (F.unix_date("day").cast("bigint") * F.lit(1_000_000_000) if "day" in bundles.columns
                else F.lit(0).cast("bigint"))
    return bundles.join(order, bundles["ticker"] == order["Symbol"]).select(
        value.alias("value"), (F.col("_i") * 2).alias("seq"), day_rank.alias("_day_rank"))


def stock_messages(screener: DataFrame, order: DataFrame) -> DataFrame:
    """Stock-list rows as JSON messages (value, seq), each after its ticker's bundle.

    A row with a blank Symbol is published as well, with a null Symbol.
    """
    ordered = screener.join(order, "Symbol")
    value = F.to_json(F.struct("message.*"), {"ignoreNullFields": "false"})
    fields = stock_message_fields(ordered, "_i")
    return fields.select(F.struct(*[c for c in fields.columns if c != "_i"]).alias("message"), "_i").select(
        value.alias("value"), (F.col("_i") * 2 + 1).alias("seq"))


def publish_order(screener: DataFrame) -> DataFrame:
    """The stock list's publish order: one number per distinct Symbol, by Symbol."""
    symbols = screener.select("Symbol").distinct()
    return number_rows(symbols, F.substring("Symbol", 1, 2), [F.col("Symbol")], "_i")


def collect_post_bundles(spark: SparkSession, base_dir: str, as_of=None,
                         lookback: dt.timedelta = P.DEFAULT_LOOKBACK, lag: dt.timedelta = P.DEFAULT_LAG,
                         language: str = P.DEFAULT_LANGUAGE, k: int = DEFAULT_K,
                         work_dir: str | None = None, post_topic: str = TP.POST_TOPIC) -> DataFrame:
    """Stage one: publish one bundle message per stock with eligible posts.

    Returns the published messages decoded again, one row per bundle.
    """
    use_utc(spark)
    posts = tables.posts(spark, base_dir)
    screener = tables.screener(spark, base_dir)
    as_of = P.resolve_as_of(posts, as_of)
    keys = symbol_keys(screener)
    kept = recent_posts(posts, screener, as_of, lookback, lag, language, k, keys)
    bundles = bundle_posts(kept_posts_with_text(posts, kept, as_of, lookback, lag, language, k, keys.count))
    root = work_folder(spark, work_dir, "collect")
    run_id = TP.publish(bundle_messages(bundles, publish_order(screener)), root, post_topic)
    published = TP.read_topic(spark, root, post_topic).where(F.col("run_id") == run_id)
    return (published.select(TP.parse_bundles(TP.value_text(F.col("value"))).alias("m"))
            .select("m.ticker", "m.data"))


def publish_stock_messages(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                           stock_topic: str = TP.STOCK_TOPIC) -> DataFrame:
    """Stage one, stock side: publish every stock-list row as one JSON message.

    Returns the published messages decoded again.
    """
    screener = tables.screener(spark, base_dir)
    root = work_folder(spark, work_dir, "collect")
    run_id = TP.publish(stock_messages(screener, publish_order(screener)), root, stock_topic)
    published = TP.read_topic(spark, root, stock_topic).where(F.col("run_id") == run_id)
    return published.select(*TP.stock_fields(TP.value_text(F.col("value"))))


# --- backfills ---------------------------------------------------------------

def _day_bounds(posts: DataFrame, first_day, last_day):
    if first_day is None or last_day is None:
        lo, hi = R.post_day_range(posts)
        first_day = first_day or lo
        last_day = last_day or hi
    return (dt.date.fromisoformat(str(first_day)), dt.date.fromisoformat(str(last_day)))


def daily_backfill(spark: SparkSession, base_dir: str, first_day=None, last_day=None,
                   lookback: dt.timedelta = P.DEFAULT_LOOKBACK, lag: dt.timedelta = P.DEFAULT_LAG,
                   language: str = P.DEFAULT_LANGUAGE, k: int = DEFAULT_K, scorer=None,
                   output_path: str | None = None) -> DataFrame:
    """One ranking per day of the range in one job, written one partition per day.

    Days default to the first and last day with posts.  A re-run replaces
    every day of its range, also those that have no rows any more.
    """
    use_utc(spark)
    posts = tables.posts(spark, base_dir)
    first_day, last_day = _day_bounds(posts, first_day, last_day)
    ranking = R.daily_ranking(posts, tables.screener(spark, base_dir), first_day, last_day,
                              lookback, lag, language, k, scorer or LexiconScorer())
    path = output_path or f"{work_folder(spark, None, 'backfill')}/daily_ranking"
    R.write_days(ranking, path, [first_day + dt.timedelta(days=i) for i in range((last_day - first_day).days + 1)])
    return R.read_days(spark, path).where((F.col("day") >= F.lit(first_day)) & (F.col("day") <= F.lit(last_day)))


def daily_lexicon_backfill(spark: SparkSession, base_dir: str, first_day=None, last_day=None,
                           lag: dt.timedelta = P.DEFAULT_LAG, output_path: str | None = None) -> DataFrame:
    """The daily backfill labelled by the word-list scorer."""
    return daily_backfill(spark, base_dir, first_day, last_day, lag=lag, scorer=LexiconScorer(),
                          output_path=output_path)


def false_mention_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days and tickers whose label rests on posts that may not mean the stock, with the label without them."""
    use_utc(spark)
    posts = tables.posts(spark, base_dir)
    first, last = R.post_day_range(posts)
    if first is None:
        first = last = dt.date(1970, 1, 1)
    return R.false_mention_effect(posts, tables.screener(spark, base_dir), first, last)


def daily_sentiment_backfill(spark: SparkSession, base_dir: str, first_day=None, last_day=None,
                             lag: dt.timedelta = P.DEFAULT_LAG, lookback: dt.timedelta = P.DEFAULT_LOOKBACK,
                             scorer=None, model_path: str | None = None,
                             output_path: str | None = None) -> DataFrame:
    """The daily backfill labelled by a sentiment model (the trained classifier by default)."""
    return daily_backfill(spark, base_dir, first_day, last_day, lookback, lag,
                          scorer=sentiment_model(spark, base_dir, scorer, model_path), output_path=output_path)


def refresh_late_days(spark: SparkSession, base_dir: str, ranking_path: str | None = None,
                      lag: dt.timedelta = P.DEFAULT_LAG, scorer=None) -> DataFrame:
    """Days whose run missed late eligible posts, and a recompute of just those days.

    The listed days of the daily ranking at ``ranking_path`` (a fresh folder
    under the shared checkpoint folder by default) are recomputed and
    replaced; other days are untouched.  The list of days is one row per day,
    small enough to bring to the driver.
    """
    ranking_path = ranking_path or f"{work_folder(spark, None, 'backfill')}/daily_ranking"
    use_utc(spark)
    posts = tables.posts(spark, base_dir)
    screener = tables.screener(spark, base_dir)
    report = R.late_posts_by_day(posts, screener, lag=lag).select(
        "day", F.col("late_posts").cast("bigint"), F.col("symbols").cast("bigint"))
    days = sorted(r["day"] for r in report.select("day").collect())
    if days:
        ranking = R.daily_ranking(posts, screener, days[0], days[-1], lag=lag, scorer=scorer or LexiconScorer(),
                                  only_days=days)
        R.write_days(ranking, ranking_path, days)
    return report


def ranking_label_agreement(spark: SparkSession, base_dir: str, as_of=None, scorer=None,
                            model_path: str | None = None) -> DataFrame:
    """How the model-based ranking of one run agrees with the human-label ranking.

    One row per Symbol ranked by either: the model's label and rank (from the
    ten newest eligible posts) next to the human majority's label and rank
    (from all eligible labelled posts), and whether the labels agree (NULL
    when one side has no label).  Both sides are one row per listed stock, so
    the full outer join is between two small tables.
    """
    posts = tables.posts(spark, base_dir)
    as_of = P.resolve_as_of(posts, as_of)
    model = sentiment_ranking(spark, base_dir, as_of=as_of, scorer=scorer, model_path=model_path).select(
        "Symbol", F.col("data").alias("model_label"), F.col("R").alias("model_R"))
    human = human_label_ranking(spark, base_dir, as_of=as_of).select(
        "Symbol", F.col("data").alias("human_label"), F.col("R").alias("human_R"), F.col("posts").alias("human_posts"))
    joined = model.join(human, "Symbol", "full")
    return joined.select("Symbol", "model_label", "human_label",
                         (F.col("model_label") == F.col("human_label")).alias("agree"),
                         "model_R", "human_R", "human_posts")
