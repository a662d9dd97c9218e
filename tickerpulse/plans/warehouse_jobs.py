"""Jobs over the lake snapshot and the warehouse sentiment loads.

Stage three turns lake rows into warehouse rows (one label per row by a vote
over its texts, cap in billions), stage four adds a score and stage five
publishes a ranking view.  The dashboard jobs summarise the daily loads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerpulse.functions.numbers import cap_billions, label_score, score_label, strict_label_score
from tickerpulse.functions.text import mask_text
from tickerpulse.operators.votes import array_plurality, rank_rows
from tickerpulse.scoring import lexicon
from tickerpulse.session import use_utc, work_folder
from tickerpulse.sources import tables
from tickerpulse.sources.days import replace_days
from tickerpulse.sources.drain import _exists
from tickerpulse.sources.views import publish_view

# The declared schema the classify stage binds snapshot columns to, by name.
LAKE_SCHEMA = T.StructType([
    T.StructField("Symbol", T.StringType()),
    T.StructField("data", T.ArrayType(T.StringType())),
    T.StructField("Name", T.StringType()),
    T.StructField("Market_Cap", T.DoubleType()),
    T.StructField("Country", T.StringType()),
    T.StructField("Sector", T.StringType()),
    T.StructField("Indutry", T.StringType()),
])
SENTIMENT_COLUMNS = ("Symbol", "Name", "Market_Cap_B", "Country", "Sector", "Indutry", "data")
LOAD_COLUMNS = ("load_date", "Symbol", "Name", "Market_Cap_B", "Country", "Sector", "Indutry", "data")


def conform_lake(lake: DataFrame) -> DataFrame:
    """Bind snapshot columns by name to the declared schema.

    Fails when a declared column is missing or has another type.
    """
    have = {f.name: f.dataType for f in lake.schema.fields}
    for f in LAKE_SCHEMA.fields:
        if f.name not in have:
            raise ValueError(f"lake snapshot lacks column {f.name}")
        if have[f.name] != f.dataType:
            raise ValueError(f"lake snapshot column {f.name} is {have[f.name].simpleString()}, "
                             f"expected {f.dataType.simpleString()}")
    return lake.select(*[F.col(f.name) for f in LAKE_SCHEMA.fields])


def masked_lake_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lake snapshot with every text masked in place."""
    lake = conform_lake(tables.lake_snapshot(spark, base_dir))
    return lake.withColumn("data", F.transform("data", lambda t: mask_text(t)))


def shape_rows(lake: DataFrame) -> DataFrame:
    """Lake rows as warehouse rows without texts: descriptors and cap in billions."""
    return lake.select("Symbol", "Name", cap_billions(F.col("Market_Cap")).alias("Market_Cap_B"),
                       "Country", "Sector", "Indutry")


def shape_warehouse_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every lake row shaped as a warehouse row, texts left out."""
    return shape_rows(conform_lake(tables.lake_snapshot(spark, base_dir)))


def validate_lake_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per Symbol and problem, how many lake rows the classifier cannot fully use."""
    lake = conform_lake(tables.lake_snapshot(spark, base_dir))
    problems = F.array(
        F.when(F.col("data").isNull(), F.lit("null_data")),
        F.when(F.size("data") == 0, F.lit("empty_data")),
        F.when(F.exists("data", lambda t: t.isNull()), F.lit("null_text")),
        F.when(F.col("Market_Cap").isNull() | F.isnan("Market_Cap"), F.lit("no_cap")),
        F.when(F.col("Name").isNull() | F.col("Country").isNull() | F.col("Sector").isNull()
               | F.col("Indutry").isNull(), F.lit("no_descriptor")))
    return (lake.select("Symbol", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"))
            .groupBy("Symbol", "problem").agg(F.count(F.lit(1)).alias("rows")))


def text_vote(texts: Column) -> Column:
    """The plurality label of an array of texts under the word-list scorer, inside the row; NULL without a text."""
    return array_plurality(F.transform(texts, lexicon.lexicon_label))


def classify_rows_lexicon(lake: DataFrame) -> DataFrame:
    """Label each text with the word-list scorer and vote inside the row (no shuffle)."""
    return (lake.withColumn("data", text_vote(F.col("data")))
            .select("Symbol", "Name", cap_billions(F.col("Market_Cap")).alias("Market_Cap_B"),
                    "Country", "Sector", "Indutry", "data"))


def classify_rows_with(lake: DataFrame, scorer) -> DataFrame:
    """Label each text with ``scorer`` and vote per row.

    The texts are exploded with their position (keeping NULL and empty
    arrays apart), labelled in one batch pass, and regrouped by a row key
    assigned once and materialised with the rows, so both branches agree.
    """
    keyed = lake.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    texts = (keyed.select("_row", F.posexplode("data").alias("pos", "text"))
             .where(F.col("text").isNotNull()))
    labelled = scorer.score(texts.withColumn("masked_text", mask_text(F.col("text"))), "masked_text")
    per_label = labelled.groupBy("_row", "label").agg(F.count(F.lit(1)).alias("n"), F.min("pos").alias("first"))
    votes = per_label.groupBy("_row").agg(
        F.max_by("label", F.struct(F.col("n"), (-F.col("first")).alias("f"))).alias("_label"))
    return (keyed.join(votes, "_row", "left")
            .select("Symbol", "Name", cap_billions(F.col("Market_Cap")).alias("Market_Cap_B"),
                    "Country", "Sector", "Indutry", F.col("_label").alias("data")))


def load_sentiment_table(rows: DataFrame, path: str) -> DataFrame:
    """Replace all rows of the sentiment table at ``path``, creating it if absent."""
    rows.select(*SENTIMENT_COLUMNS).write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)


def classify_lake_rows_lexicon(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                               load: bool = True) -> DataFrame:
    """Stage three with the word-list scorer; truncate-loads the sentiment table."""
    out = classify_rows_lexicon(conform_lake(tables.lake_snapshot(spark, base_dir)))
    if not load:
        return out
    return load_sentiment_table(out, f"{work_folder(spark, work_dir, 'sentiment')}/sentiment")


def classify_lake_rows(spark: SparkSession, base_dir: str, scorer=None, model_path: str | None = None,
                       work_dir: str | None = None, load: bool = True) -> DataFrame:
    """Stage three with a sentiment model; truncate-loads the sentiment table.

    The model is ``scorer``, or the one saved at ``model_path``, or else the
    classifier trained on the human labels found beside the snapshot.
    """
    from tickerpulse.scoring.training import sentiment_model
    lake = conform_lake(tables.lake_snapshot(spark, base_dir))
    out = classify_rows_with(lake, sentiment_model(spark, base_dir, scorer, model_path))
    if not load:
        return out
    return load_sentiment_table(out, f"{work_folder(spark, work_dir, 'sentiment')}/sentiment")


# --- stage four and five ----------------------------------------------------

def default_load_date(loads: DataFrame) -> dt.date:
    """The latest load date (one small aggregate)."""
    return loads.agg(F.max("load_date").alias("d")).first()["d"]


def scores_of(rows: DataFrame) -> DataFrame:
    """Sentiment rows with score 1, 0 or -1 (anything but Positive or Neutral is -1)."""
    return rows.withColumn("score", label_score(F.col("data")))


def score_sentiment_table(spark: SparkSession, base_dir: str, day=None, work_dir: str | None = None) -> DataFrame:
    """One day's sentiment rows with a score, stored as a new scores table, highest first."""
    loads = tables.sentiment_loads(spark, base_dir)
    day = day or default_load_date(loads)
    scored = scores_of(loads.where(F.col("load_date") == F.lit(day)).select(*LOAD_COLUMNS))
    path = f"{work_folder(spark, work_dir, 'scores')}/scores"
    scored.orderBy(F.col("score").desc()).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# After score and Symbol, the remaining columns order rows of one Symbol
# with equal score, so that R never depends on file or task order.
TIE_ORDER = ("Name", "Market_Cap_B", "Country", "Sector", "Indutry", "data")


def ranking_query(scores_path: str, order_extra: tuple[str, ...] = TIE_ORDER) -> str:
    """SQL that numbers the rows of a scores table 1..N by score, then Symbol.

    Rows are numbered within each score and first two characters of the Symbol.
    The counts of those groups, a few thousand at most, tell how many rows come
    before a group, so that the rows themselves never meet in one task.
    """
    source = "parquet.`" + scores_path.replace("`", "``") + "`"
    extra = "".join(f", {c}" for c in order_extra)
    return f"""
        SELECT s.*, CAST(g.earlier + ROW_NUMBER() OVER (PARTITION BY s.score, LEFT(s.Symbol, 2)
                                                        ORDER BY Symbol{extra}) AS BIGINT) AS R
        FROM {source} AS s
        JOIN (SELECT score, start, COALESCE(SUM(n) OVER (ORDER BY score DESC, start
                                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
              FROM (SELECT score, LEFT(Symbol, 2) AS start, COUNT(*) AS n FROM {source} GROUP BY ALL)) AS g
          ON s.score <=> g.score AND LEFT(s.Symbol, 2) <=> g.start"""


def create_ranking_view(spark: SparkSession, scores_path: str, view: str = "sentiment_ranking_view",
                        folder: str | None = None) -> DataFrame:
    """Drop the ranking view if present and create it over the scores table.

    The view keeps its query text and names the table's folder, so each query
    of the view lists the files anew and a later overwrite of the scores
    table shows through it.  Other sessions see it; with ``folder``, its query is
    stored there as well, for applications that share no catalog.
    """
    return publish_view(spark, view, ranking_query(scores_path), folder)


def rank_scores_view(spark: SparkSession, base_dir: str, day=None, work_dir: str | None = None) -> DataFrame:
    """Stage four for one day, then the ranking view over its scores table."""
    root = work_folder(spark, work_dir, "rank")
    score_sentiment_table(spark, base_dir, day, root)
    return create_ranking_view(spark, f"{root}/scores", "sentiment_ranking_view")


# --- dashboards over the daily loads ----------------------------------------

def day_scores(loads: DataFrame) -> DataFrame:
    """Per (load_date, Symbol) with a labelled row: the day score and descriptors.

    The day score is the best score among the rows with a label.  Sector and
    Country are those of the row holding it (ties to the greater value, NULL
    lowest); Market_Cap_B is the greatest cap among all the Symbol's rows of
    the day, labelled or not.  One aggregation, combined map-side.
    """
    labelled = F.col("data").isNotNull()
    s = F.when(labelled, strict_label_score(F.col("data")))
    pick = lambda c: F.max_by(F.when(labelled, F.col(c)),
                              F.when(labelled, F.struct(s, F.coalesce(F.col(c), F.lit("")))))
    return (loads.groupBy("load_date", "Symbol")
            .agg(F.max(s).alias("score"), pick("Sector").alias("Sector"), pick("Country").alias("Country"),
                 F.max("Market_Cap_B").alias("Market_Cap_B"),
                 F.max(labelled.cast("int")).alias("_labelled"))
            .where(F.col("_labelled") == 1).drop("_labelled"))


def sentiment_distribution_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and label: loaded rows and distinct stocks."""
    loads = tables.sentiment_loads(spark, base_dir)
    return (loads.groupBy("load_date", "data")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("Symbol").alias("n_symbols")))


def sector_sentiment_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and sector: scored stocks and their mean day score."""
    scores = day_scores(tables.sentiment_loads(spark, base_dir)).where(F.col("score").isNotNull())
    return (scores.groupBy("load_date", "Sector")
            .agg(F.count(F.lit(1)).alias("symbols"), F.avg("score").cast("double").alias("avg_score")))


def country_sentiment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country: positive, neutral and negative stock-days over the whole history."""
    scores = day_scores(tables.sentiment_loads(spark, base_dir)).where(F.col("score").isNotNull())
    return (scores.groupBy("Country")
            .agg(F.sum((F.col("score") == 1).cast("bigint")).alias("positive"),
                 F.sum((F.col("score") == 0).cast("bigint")).alias("neutral"),
                 F.sum((F.col("score") == -1).cast("bigint")).alias("negative")))


def daily_ranks(loads: DataFrame) -> DataFrame:
    scores = day_scores(loads).where(F.col("score").isNotNull())
    return rank_rows(scores, [F.col("score").desc(), F.col("Symbol")], ["load_date"])


def rank_changes_day_over_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stock's rank today against its rank on the calendar day before."""
    ranks = daily_ranks(tables.sentiment_loads(spark, base_dir)).select("load_date", "Symbol", "R")
    prev = ranks.select(F.date_add("load_date", 1).alias("load_date"), "Symbol", F.col("R").alias("prev_R"))
    return (ranks.join(prev, ["load_date", "Symbol"])
            .select("load_date", "Symbol", "R", "prev_R", (F.col("prev_R") - F.col("R")).alias("change")))


def top_ranked_per_day(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k best-ranked stocks of every day."""
    ranks = daily_ranks(tables.sentiment_loads(spark, base_dir))
    return ranks.where(F.col("R") <= k).select("load_date", "Symbol", F.col("score").cast("bigint"), "R")


HISTORY_SCHEMA = "load_date date, Symbol string, score bigint, data string, Market_Cap_B double"


def history_rows(loads: DataFrame) -> DataFrame:
    scores = day_scores(loads).where(F.col("score").isNotNull())
    return scores.select("load_date", "Symbol", F.col("score").cast("bigint"),
                         score_label(F.col("score")).alias("data"), "Market_Cap_B")


def upsert_daily_scores(spark: SparkSession, base_dir: str, history_path: str | None = None,
                        days: list | None = None) -> DataFrame:
    """The score history after merging the loads, keyed by (load_date, Symbol).

    The day scores of ``days`` (all load dates when None) are merged into
    the history at ``history_path`` (a fresh folder under the shared
    checkpoint folder by default): rows of the same (load_date, Symbol) are
    replaced, new ones inserted and every other row is left alone, so merging
    a day again changes nothing.  A stock loaded again without a label loses its row.  The history
    is filed by day, and only the merged days are written.  Returns the merged history.
    """
    loads = tables.sentiment_loads(spark, base_dir)
    if days is not None:
        loads = loads.where(F.col("load_date").isin(list(days)))
    rows = history_rows(loads)
    path = history_path or f"{work_folder(spark, None, 'history')}/daily_scores"
    merged = [r[0] for r in loads.select("load_date").distinct().collect()]
    if _exists(spark, path):
        stored = spark.read.schema(HISTORY_SCHEMA).parquet(path).where(F.col("load_date").isin(merged))
        rows = rows.unionByName(stored.join(loads.select("load_date", "Symbol"), ["load_date", "Symbol"], "left_anti"))
    replace_days(rows, path, merged, "load_date")
    return spark.read.schema(HISTORY_SCHEMA).parquet(path).select("load_date", "Symbol", "score", "data", "Market_Cap_B")


def rolling_sentiment_7d(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stock's mean day score over the 7 calendar days ending at each scored day."""
    use_utc(spark)
    scores = day_scores(tables.sentiment_loads(spark, base_dir)).where(F.col("score").isNotNull())
    w = Window.partitionBy("Symbol").orderBy(F.unix_date("load_date")).rangeBetween(-6, 0)
    return scores.select("Symbol", "load_date", F.col("score").cast("bigint"),
                         F.count("score").over(w).cast("bigint").alias("days"),
                         F.avg("score").over(w).cast("double").alias("avg_7d"))


def sentiment_flip_alerts(spark: SparkSession, base_dir: str, min_days: int = 3,
                          threshold: float = 0.5) -> DataFrame:
    """Stocks whose day score turns against their recent trend, for a dashboard alert list.

    For each scored (Symbol, load_date), the prior trend is the mean day score
    over the 7 calendar days before it (the day itself excluded, missing days
    skipped).  With at least ``min_days`` prior scored days, a Positive day
    after a trend at or below ``-threshold`` is an 'up' flip and a Negative day
    after a trend at or above ``threshold`` a 'down' flip.  The window runs per
    Symbol over its days, so its size is bounded by the calendar.
    """
    use_utc(spark)
    scores = day_scores(tables.sentiment_loads(spark, base_dir)).where(F.col("score").isNotNull())
    prior = Window.partitionBy("Symbol").orderBy(F.unix_date("load_date")).rangeBetween(-7, -1)
    trend = scores.select("Symbol", "load_date", F.col("score").cast("bigint"),
                          F.count("score").over(prior).cast("bigint").alias("prior_days"),
                          F.avg("score").over(prior).cast("double").alias("prior_avg"))
    direction = (F.when((F.col("score") == 1) & (F.col("prior_avg") <= -threshold), F.lit("up"))
                 .when((F.col("score") == -1) & (F.col("prior_avg") >= threshold), F.lit("down")))
    return (trend.where(F.col("prior_days") >= min_days).withColumn("direction", direction)
            .where(F.col("direction").isNotNull()))
