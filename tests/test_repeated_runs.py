"""Jobs that are run again, or after a run that died, give what a single clean run gives."""

import datetime as dt

from compare import bag, data_dir
from pyspark.sql import functions as F

from tickerpulse.operators.labels import canonical_label
from tickerpulse.plans import staged, topic_jobs
from tickerpulse.sources import tables, versioned
from tickerpulse.sources import topics as TP


def test_staged_run_passes_over_messages_of_a_run_that_died(spark, scratch):
    base = data_dir("sf0.001")
    day = dt.datetime(2026, 12, 20, tzinfo=dt.timezone.utc)
    staged.collect_stage(spark, tables.posts(spark, base), tables.screener(spark, base), scratch, day - dt.timedelta(days=1),
                         dt.timedelta(days=1), dt.timedelta(seconds=30), "en", 10, TP.POST_TOPIC, TP.STOCK_TOPIC)
    got = bag(staged.staged_lexicon_ranking(spark, base, as_of=day, work_dir=scratch).collect())
    assert got == bag(staged.staged_lexicon_ranking(spark, base, as_of=day, work_dir=f"{scratch}/clean").collect())


def test_landing_again_without_new_records_keeps_the_snapshot(spark, scratch):
    base = data_dir("sf0.001")
    first = bag(topic_jobs.land_lake_snapshot(spark, base, work_dir=scratch).collect())
    assert first and bag(topic_jobs.land_lake_snapshot(spark, base, work_dir=scratch).collect()) == first


def test_exactly_one_json_object_is_usable(spark):
    # Values made up for the test.
    good = '{"ticker": "ABC", "data": []}'
    values = [good, good + "\n", f" {good}\t", good + good, good + ' junk}', f"{good},{good}", f"[{good}]", good[:-3]]
    rows = spark.createDataFrame([(TP.POST_TOPIC, 0, i, None, None, v.encode(), None) for i, v in enumerate(values)], TP.RECORD_SCHEMA)
    assert sorted(r["offset"] for r in TP.quarantine_bad_messages(rows).collect()) == [3, 4, 5, 6, 7]


def test_nan_is_a_missing_value_only_as_a_value(spark):
    value = '{"Symbol": "ABC", "Name": "Bread, NaN, Inc", "Sector": NaN, "Country": "a \\": NaN, b"}'  # made up for the test
    rows = spark.createDataFrame([(TP.STOCK_TOPIC, 0, 0, None, None, value.encode(), None)], TP.RECORD_SCHEMA)
    row = TP.decode_stock_messages(rows).first()
    assert (row["Name"], row["Sector"], row["Country"]) == ("Bread, NaN, Inc", None, 'a ": NaN, b')


def test_labels_lose_any_white_space_around_them(spark):
    rows = spark.createDataFrame([("Positive\t",), ("\n neutral ",), ("?",)], "label string")
    assert [r[0] for r in rows.select(canonical_label(F.col("label"))).collect()] == ["Positive", "Neutral", None]


def test_a_failed_write_leaves_the_previous_version(spark, scratch):
    path = f"{scratch}/table"
    for i in range(3):
        versioned.write_version(spark.range(i, i + 1), path)
    spark.range(9).write.parquet(f"{path}/v99999999999999999999")  # written, but never named
    assert [r["id"] for r in versioned.read_current(spark, path).collect()] == [2]
