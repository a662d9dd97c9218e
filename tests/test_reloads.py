"""Stored results follow their inputs when a job runs again on changed tables."""

import datetime as dt
import glob
import os

from compare import bag, data_dir
from pyspark.sql import functions as F

from tickerpulse.plans import ranking_jobs, topic_jobs, warehouse_jobs
from tickerpulse.scoring.model import text_windows
from tickerpulse.sources import versioned

LOADS = ("load_date date, Symbol string, Name string, Market_Cap_B double, Country string, Sector string, "
         "Indutry string, data string")


def test_backfill_forgets_a_day_that_became_empty(spark, scratch):
    base, days, path = data_dir("sf0.001"), ("2026-12-01", "2026-12-03"), f"{scratch}/rankings"
    before = ranking_jobs.daily_lexicon_backfill(spark, base, *days, output_path=path).collect()
    gone = dt.date(2026, 12, 2)
    assert any(r["day"] == gone for r in before)

    spark.read.parquet(f"{base}/posts.parquet").where(F.to_date("created_at") != F.lit(gone)).write.parquet(f"{scratch}/posts.parquet")
    spark.read.parquet(f"{base}/screener.parquet").write.parquet(f"{scratch}/screener.parquet")
    after = ranking_jobs.daily_lexicon_backfill(spark, scratch, *days, output_path=path).collect()
    assert bag(after) == bag([r for r in before if r["day"] != gone])


def test_score_history_forgets_a_stock_that_lost_its_label(spark, scratch):
    day = dt.date(2026, 12, 1)

    def load(name, labels):
        rows = [(day, symbol, symbol, 1.0, "Peru", "Energy", "Oil", label) for symbol, label in labels.items()]
        spark.createDataFrame(rows, LOADS).write.parquet(f"{scratch}/{name}/sentiment_loads.parquet")
        history = warehouse_jobs.upsert_daily_scores(spark, f"{scratch}/{name}", f"{scratch}/history")
        return {r["Symbol"]: r["data"] for r in history.collect()}

    assert load("first", {"AB": "Positive", "CD": "Negative", "EF": "Neutral"}) == {"AB": "Positive", "CD": "Negative", "EF": "Neutral"}
    assert load("again", {"AB": None, "CD": "Positive"}) == {"CD": "Positive", "EF": "Neutral"}


def test_windows_cover_long_texts():
    from tokenizers import Tokenizer, models, pre_tokenizers

    tokenizer = Tokenizer(models.WordLevel({"[UNK]": 0, "up": 1, "down": 2}, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.enable_truncation(4)
    tokenizer.enable_padding()
    windows, owners = text_windows(tokenizer, ["up", "up " * 9 + "down", ""])
    assert owners.tolist() == [0, 1, 1, 1, 2]
    assert {len(w.ids) for w in windows} == {4}
    assert [sum(w.attention_mask) for w in windows] == [1, 4, 4, 2, 0]
    assert windows[3].ids[:2] == [1, 2]


def stock_message(symbol, cap, at, name="n"):
    """A stock row as its topic delivers it, made up for the test."""
    when = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=at)
    return (symbol, when, 0, at, f'{{"{symbol}": {cap}, "{name}": 0}}'.encode(), name, cap, None, None, "i")


MESSAGES = ("Symbol string, timestamp timestamp, partition int, offset long, value binary, Name string, Market_Cap double, "
            "Country string, Sector string, Industry string")


def test_stock_history_merges_new_messages_and_outlives_the_topic(spark, scratch):
    days = [[("A", 1.0), ("B", 5.0)], [("A", 1.0), ("B", 5.0), ("A", 2.0)], [("A", 1.0), ("A", 2.0), ("A", float("nan"))], [("B", 5.0)], [("A", float("nan")), ("A", 3.0), ("C", 1.0)]]
    messages, at = [], 0
    for day in days:
        messages.append([])
        for symbol, cap in day:
            messages[-1].append(stock_message(symbol, cap, at, name="n" if at != 5 else "m"))
            at += 1
    table = lambda rows: spark.createDataFrame(rows, MESSAGES)
    want = bag(topic_jobs.merge_stock_history(table(sum(messages, [])), None).drop("seen").collect())
    history = None
    for day in messages:  # the topic holds one day only
        history = versioned.write_version(topic_jobs.merge_stock_history(table(day), history), f"{scratch}/history")
    assert bag(history.drop("seen").collect()) == want
    again = topic_jobs.merge_stock_history(table(sum(messages, [])), history)
    assert bag(again.drop("seen").collect()) == want
    assert {r["Symbol"]: r["n"] for r in history.groupBy("Symbol").agg(F.count("*").alias("n")).collect()} == {"A": 5, "B": 1, "C": 1}


def test_merged_days_leave_other_days_files_alone(spark, scratch):
    rows = [(dt.date(2026, 12, d), "A", "a", 1.0, "Peru", "Energy", "Oil", "Positive") for d in (1, 2, 3)]
    spark.createDataFrame(rows, LOADS).write.parquet(f"{scratch}/sentiment_loads.parquet")
    warehouse_jobs.upsert_daily_scores(spark, scratch, f"{scratch}/history")
    files = lambda: {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{scratch}/history/load_date=*/*.parquet")}
    before = files()
    assert warehouse_jobs.upsert_daily_scores(spark, scratch, f"{scratch}/history", days=[dt.date(2026, 12, 2)]).count() == 3
    assert {f for f, t in before.items() if files().get(f) != t} == {f for f in before if "2026-12-02" in f}
