"""The staged run survives a stop after any stage, starts from a CSV stock list, and publishes a view that outlasts it."""

import datetime as dt
import subprocess
import sys

import pytest
from compare import bag, data_dir
from pyspark.sql import functions as F

from tickerpulse.operators.numbering import number_rows
from tickerpulse.plans import ranking, ranking_jobs, staged, topic_jobs, warehouse_jobs
from tickerpulse.sources import screener as S
from tickerpulse.sources import tables
from tickerpulse.sources import topics as TP

DAY = dt.datetime(2026, 12, 20, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("module,stage", [(topic_jobs, "land_snapshot_from"), (staged, "classify_stage"), (staged, "score_stage"), (staged, "commit_drain")])
def test_a_run_that_died_in_any_stage_is_resumed(spark, scratch, monkeypatch, module, stage):
    base = data_dir("sf0.001")
    staged.staged_lexicon_ranking(spark, base, as_of=DAY - dt.timedelta(days=1), work_dir=scratch)

    def die(*_, **__):
        raise RuntimeError("stopped here")

    with monkeypatch.context() as m:
        m.setattr(module, stage, die)
        with pytest.raises(RuntimeError):
            staged.staged_lexicon_ranking(spark, base, as_of=DAY, work_dir=scratch)
    resumed = staged.staged_lexicon_ranking(spark, base, as_of=DAY, work_dir=scratch, publish=False)
    want = bag(ranking_jobs.lexicon_sentiment_ranking(spark, base, as_of=DAY).collect())
    assert want and bag(resumed.collect()) == want
    assert bag(staged.staged_lexicon_ranking(spark, base, as_of=DAY, work_dir=scratch, publish=False).collect()) == want


@pytest.fixture()
def stock_list(spark, scratch):
    """The stock list as CSV, its rows in another order, with fields that need quoting (made up for the test)."""
    listed = tables.screener(spark, data_dir("sf0.001"))
    odd = F.when(F.length("Symbol") == 3, F.lit(' A "quoted", name\nover two lines')).otherwise(F.col("Name"))
    (listed.withColumn("Name", odd).orderBy(F.xxhash64("Symbol")).coalesce(1).write
     .options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{scratch}/list.csv"))
    return f"{scratch}/list.csv", listed.withColumn("Name", odd)


def test_stock_list_comes_through_csv_unchanged(spark, stock_list):
    path, listed = stock_list
    assert bag(S.read_screener_csv(spark, path).select(*listed.columns).collect()) == bag(listed.collect())


def test_basket_ranking_is_read_by_another_application(spark, scratch, stock_list):
    path, listed = stock_list
    got = staged.published_basket_ranking(spark, data_dir("sf0.001"), path, DAY, work_dir=f"{scratch}/run", post_topic="posts-a", stock_topic="stocks-b")
    basket = listed.join(S.select_stock_basket(listed).select("Symbol"), "Symbol", "left_semi")
    want = bag(ranking.sentiment_ranking(tables.posts(spark, data_dir("sf0.001")), basket, DAY).collect())
    assert want and bag(got.collect()) == want
    read = ("import sys; from tickerpulse.session import build_session; from tickerpulse.sources.views import open_view\n"
            "rows = open_view(build_session(master='local[1]'), 'basket_sentiment_ranking', sys.argv[1]).select('Symbol', 'data', 'R').collect()\n"
            "print('READ', sorted(map(tuple, rows)))")
    said = subprocess.run([sys.executable, "-c", read, f"{scratch}/run"], capture_output=True, text=True, timeout=300,
                          env={**__import__("os").environ, "PYTHONPATH": ":".join(sys.path)}, cwd=scratch)
    assert f"READ {sorted((r[0], r[6], r[8]) for r in want)}" in said.stdout, said.stderr[-2000:]


def test_an_empty_stock_list_gives_an_empty_view(spark, scratch):
    tables.screener(spark, data_dir("sf0.001")).limit(0).write.option("header", True).csv(f"{scratch}/list.csv")
    assert staged.published_basket_ranking(spark, data_dir("sf0.001"), f"{scratch}/list.csv", DAY, work_dir=f"{scratch}/run").count() == 0


def test_rows_are_numbered_over_many_tasks(spark, scratch):
    rows = spark.range(20_000).select(F.when(F.col("id") % 50 > 0, F.xxhash64("id").cast("string")).alias("name"), "id").repartition(7)
    found = number_rows(rows, F.substring("name", 1, 3), [F.asc_nulls_first("name"), F.col("id")])
    want = {r["id"]: i for i, r in enumerate(sorted(rows.collect(), key=lambda r: (r["name"] or "", r["id"])), 1)}
    assert {r["id"]: r["R"] for r in found.collect()} == want
    assert rows_per_task(found) < 15_000


def rows_per_task(df):
    return max(r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect())


def test_ranking_view_numbers_rows_of_any_score_and_symbol(spark, scratch):
    rows = [(s, None, None, None, None, None, d, n) for s in ("A", "AB", "ABC", "ABD", "B", None, "ABC", "Z/WS") for d, n in (("x", 1), ("y", -1))]
    spark.createDataFrame(rows, "Symbol string, Name string, Market_Cap_B double, Country string, Sector string, Indutry string, data string, score int").write.parquet(f"{scratch}/scores")
    found = warehouse_jobs.create_ranking_view(spark, f"{scratch}/scores", "numbering_test_view").orderBy("R").collect()
    assert [r["R"] for r in found] == list(range(1, 17))
    assert [(r["score"], r["Symbol"]) for r in found] == sorted(((r[7], r[0]) for r in rows), key=lambda x: (-x[0], x[1] or ""))


def test_every_stock_row_is_published(spark, scratch):
    listed = tables.screener(spark, data_dir("sf0.001")).limit(3)
    blank = listed.limit(1).withColumn("Symbol", F.lit(""))
    both = listed.unionByName(blank)
    TP.publish(ranking_jobs.stock_messages(both, ranking_jobs.publish_order(both)), scratch, TP.STOCK_TOPIC)
    found = TP.read_topic(spark, scratch, TP.STOCK_TOPIC).orderBy("offset").select("offset", *TP.stock_fields(TP.value_text(F.col("value")))).collect()
    assert [r["offset"] for r in found] == [0, 1, 2, 3] and found[0]["Symbol"] is None
    assert [r["Symbol"] for r in found[1:]] == sorted(r["Symbol"] for r in listed.collect())
