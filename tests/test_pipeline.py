"""End-to-end runs: staged equals direct, backfill days equal single runs, plans stay lean."""

import datetime as dt

from pyspark.sql import functions as F

from compare import bag, data_dir
from tickerpulse.operators.posts import latest_day_as_of
from tickerpulse.plans import ranking_jobs, staged
from tickerpulse.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staged_run_equals_direct_run_and_reruns_are_stable(spark, scratch):
    base = data_dir("sf0.01")
    direct = ranking_jobs.lexicon_sentiment_ranking(spark, base)
    first = staged.staged_lexicon_ranking(spark, base, work_dir=scratch)
    assert bag(first.collect()) == bag(direct.collect())
    again = staged.staged_lexicon_ranking(spark, base, work_dir=scratch)
    assert bag(again.collect()) == bag(direct.collect())
    idle = staged.staged_ranking(spark, base, work_dir=scratch, publish=False)
    assert bag(idle.collect()) == bag(direct.collect())


def test_backfill_days_equal_single_runs(spark, scratch):
    base = data_dir("sf0.01")
    as_of = latest_day_as_of(tables.posts(spark, base))
    last = as_of.date() - dt.timedelta(days=1)
    first = last - dt.timedelta(days=2)
    days = ranking_jobs.daily_lexicon_backfill(spark, base, first, last, output_path=f"{scratch}/daily")
    for i in range(3):
        day = first + dt.timedelta(days=i)
        single = ranking_jobs.lexicon_sentiment_ranking(
            spark, base, as_of=dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc))
        got = days.where(F.col("day") == F.lit(day)).drop("day")
        assert bag(got.collect()) == bag(single.collect())


def test_backfill_rerun_replaces_only_its_days(spark, scratch):
    base = data_dir("sf0.001")
    path = f"{scratch}/daily"
    ranking_jobs.daily_lexicon_backfill(spark, base, output_path=path)
    before = spark.read.parquet(path).count()
    lo, hi = spark.read.parquet(path).agg(F.min("day"), F.max("day")).first()
    ranking_jobs.daily_lexicon_backfill(spark, base, hi, hi, output_path=path)
    assert spark.read.parquet(path).count() == before
    assert lo < hi


def test_mentions_use_a_broadcast_hash_join(spark):
    df = ranking_jobs.lexicon_sentiment_ranking(spark, data_dir("sf0.001"))
    df.collect()
    plan = _plan(df)
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BroadcastHashJoin" in plan


def test_recent_posts_limit_before_the_shuffle(spark):
    from tickerpulse.plans import post_jobs
    df = post_jobs.recent_posts_per_ticker(spark, data_dir("sf0.001"))
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def test_window_filter_reaches_the_scan(spark):
    from tickerpulse.plans import post_jobs
    df = post_jobs.eligible_posts(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters" in plan and "created_at" in plan


def test_classifier_meets_accuracy_on_held_out_posts(spark):
    from tickerpulse.plans import ranking_jobs as R
    held = R.fit_sentiment_scorer(spark, data_dir("sf0.01"))
    rows = held.collect()
    assert rows and sum(r["label"] == r["predicted"] for r in rows) / len(rows) >= 0.65


def test_score_history_merge_is_idempotent_and_keyed(spark, scratch):
    from tickerpulse.plans import warehouse_jobs
    base = data_dir("sf0.001")
    path = f"{scratch}/history"
    full = warehouse_jobs.upsert_daily_scores(spark, base)
    days = sorted(r["load_date"] for r in full.select("load_date").distinct().collect())
    warehouse_jobs.upsert_daily_scores(spark, base, path, days=days[: len(days) // 2])
    warehouse_jobs.upsert_daily_scores(spark, base, path, days=days[len(days) // 2:])
    once = warehouse_jobs.upsert_daily_scores(spark, base, path, days=days[:1])
    assert bag(once.collect()) == bag(full.collect())


def test_stock_dimension_merge_in_any_order(spark, scratch):
    from tickerpulse.plans import topic_jobs
    base = data_dir("sf0.001")
    direct = topic_jobs.latest_stock_rows(spark, base)
    topic_jobs.latest_stock_rows(spark, base, f"{scratch}/dim")
    again = topic_jobs.latest_stock_rows(spark, base, f"{scratch}/dim")
    assert bag(again.collect()) == bag(direct.collect())


def test_model_rankings_fix_everything_but_the_labels(spark, scratch):
    from tickerpulse.plans import warehouse_jobs
    from tickerpulse.scoring.training import sentiment_model
    base = data_dir("sf0.01")
    model = sentiment_model(spark, base)
    fixed = ["Symbol", "Name", "Market_Cap_B", "Country", "Sector", "Indutry"]
    direct = ranking_jobs.sentiment_ranking(spark, base, scorer=model)
    lexicon = ranking_jobs.lexicon_sentiment_ranking(spark, base)
    assert bag(direct.select(*fixed).collect()) == bag(lexicon.select(*fixed).collect())
    assert {r["data"] for r in direct.collect()} <= {"Positive", "Neutral", "Negative"}
    staged_rows = staged.staged_sentiment_ranking(spark, base, scorer=model, work_dir=scratch)
    assert bag(staged_rows.collect()) == bag(direct.collect())
    lake_model = warehouse_jobs.classify_lake_rows(spark, base, scorer=model, load=False)
    lake_lexicon = warehouse_jobs.classify_lake_rows_lexicon(spark, base, load=False)
    assert bag(lake_model.select(*fixed).collect()) == bag(lake_lexicon.select(*fixed).collect())


def test_refresh_replaces_only_late_days(spark, scratch):
    base = data_dir("sf0.01")
    path = f"{scratch}/daily"
    full = ranking_jobs.daily_lexicon_backfill(spark, base, output_path=path)
    before = bag(full.collect())
    report = ranking_jobs.refresh_late_days(spark, base, ranking_path=path)
    late_days = {r["day"] for r in report.collect()}
    after = spark.read.parquet(path).select(*full.columns)
    assert late_days and bag(after.collect()) == before


def test_results_do_not_depend_on_partitioning(spark):
    base = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = bag(ranking_jobs.lexicon_sentiment_ranking(spark, base).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = bag(ranking_jobs.lexicon_sentiment_ranking(spark, base).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == seven


def test_no_python_in_the_native_pipeline(spark):
    df = ranking_jobs.lexicon_sentiment_ranking(spark, data_dir("sf0.001"))
    df.collect()
    plan = _plan(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_command_line_rank(spark, scratch):
    from tickerpulse.__main__ import main
    base = data_dir("sf0.001")
    main(["rank", "--tables", base, "--out", f"{scratch}/rank"])
    got = spark.read.parquet(f"{scratch}/rank")
    assert bag(got.collect()) == bag(ranking_jobs.lexicon_sentiment_ranking(spark, base).collect())


def test_label_agreement_lines_up_both_rankings(spark):
    from tickerpulse.scoring.model import LexiconScorer
    base = data_dir("sf0.01")
    got = ranking_jobs.ranking_label_agreement(spark, base, scorer=LexiconScorer()).collect()
    lexicon = {r["Symbol"]: (r["data"], r["R"]) for r in ranking_jobs.lexicon_sentiment_ranking(spark, base).collect()}
    human = {r["Symbol"]: (r["data"], r["R"]) for r in ranking_jobs.human_label_ranking(spark, base).collect()}
    assert {r["Symbol"] for r in got} == set(lexicon) | set(human)
    for r in got:
        m, h = lexicon.get(r["Symbol"], (None, None)), human.get(r["Symbol"], (None, None))
        assert (r["model_label"], r["model_R"], r["human_label"], r["human_R"]) == (m[0], m[1], h[0], h[1])
        assert r["agree"] == (None if m[0] is None or h[0] is None else m[0] == h[0])


def test_view_sees_a_later_overwrite_of_the_scores_table(spark, scratch):
    from tickerpulse.plans import warehouse_jobs
    path = f"{scratch}/scores"
    cols = "Symbol string, Name string, Market_Cap_B double, Country string, Sector string, Indutry string, " \
           "data string, score bigint"
    rows = [(f"S{i}", None, None, None, None, None, "Neutral", 0) for i in range(3)]
    spark.createDataFrame(rows, cols).write.mode("overwrite").parquet(path)
    warehouse_jobs.create_ranking_view(spark, path, "overwrite_test_view")
    assert spark.table("overwrite_test_view").count() == 3
    more = [(f"T{i}", None, None, None, None, None, "Positive", 1) for i in range(5)]
    spark.createDataFrame(more, cols).write.mode("overwrite").parquet(path)
    got = spark.table("overwrite_test_view").collect()
    assert sorted(r["R"] for r in got) == [1, 2, 3, 4, 5]
    assert all(r["Symbol"].startswith("T") for r in got)


def test_batch_udf_scorer_over_all_posts_equals_native_labels(spark):
    from tickerpulse.plans import post_jobs
    from tickerpulse.scoring.model import BatchUDFScorer, lexicon_batch_model
    base = data_dir("sf0.001")
    batch = ranking_jobs.classify_posts(spark, base, scorer=BatchUDFScorer(lexicon_batch_model, "lexicon-posts"))
    native = post_jobs.lexicon_label_probabilities(spark, base)
    assert bag(batch.collect()) == bag(native.collect())
    plan = _plan(batch)
    assert "ArrowEvalPython" in plan or "MapInPandas" in plan or "EvalPython" in plan


def test_trained_model_is_reused_within_a_session(spark):
    from tickerpulse.scoring import training
    base = data_dir("sf0.001")
    first = training.sentiment_model(spark, base)
    saved = dict(training._SAVED)
    second = training.sentiment_model(spark, base)
    assert saved == training._SAVED
    texts = spark.createDataFrame([("moon rally",), ("crash dump",), ("meh",)], "masked_text string")
    assert [r["label"] for r in first.score(texts).collect()] == [r["label"] for r in second.score(texts).collect()]


def test_model_backfill_days_equal_model_single_runs(spark, scratch):
    from tickerpulse.scoring.training import sentiment_model
    base = data_dir("sf0.01")
    model = sentiment_model(spark, base)
    as_of = latest_day_as_of(tables.posts(spark, base))
    last = as_of.date() - dt.timedelta(days=1)
    first = last - dt.timedelta(days=1)
    days = ranking_jobs.daily_sentiment_backfill(spark, base, first, last, scorer=model,
                                                 output_path=f"{scratch}/daily")
    for i in range(2):
        day = first + dt.timedelta(days=i)
        single = ranking_jobs.sentiment_ranking(
            spark, base, as_of=dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc),
            scorer=model)
        assert bag(days.where(F.col("day") == F.lit(day)).drop("day").collect()) == bag(single.collect())


def test_backfill_plan_limits_before_the_shuffle(spark):
    from tickerpulse.plans import ranking as R
    from tickerpulse.scoring.model import LexiconScorer
    posts = tables.posts(spark, data_dir("sf0.001"))
    first, last = R.post_day_range(posts)
    df = R.daily_ranking(posts, tables.screener(spark, data_dir("sf0.001")), first, last, scorer=LexiconScorer())
    df.collect()
    plan = _plan(df)
    assert "WindowGroupLimit" in plan and "BroadcastHashJoin" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_post_dedupe_is_a_hash_aggregation(spark):
    from tickerpulse.plans import post_jobs
    for df in (post_jobs.eligible_posts(spark, data_dir("sf0.001")),
               post_jobs.mask_post_text(spark, data_dir("sf0.001"))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "HashAggregate" in plan and "SortAggregate" not in plan
