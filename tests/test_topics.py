"""Topic records: validation, decoding and consumer-group drains."""

import datetime as dt

from pyspark.sql import functions as F

from tickerpulse.sources import topics as TP
from tickerpulse.sources.drain import drain_records

T0 = dt.datetime(2026, 11, 2, 6, 0, tzinfo=dt.timezone.utc)

# Messages made up for the test, including broken and odd ones.
MESSAGES = [
    ("twitter_topic", '{"ticker": "AB", "data": [{"text": "hi", "edit_history_tweet_ids": ["1", "2"], '
                      '"created_at": "2026-11-01T10:00:00.000Z", "id": "2"}], "meta": {"result_count": 1}}'),
    ("twitter_topic", '{"ticker": "AB", "data": [{"te'),
    ("twitter_topic", '{"ticker": 5, "data": []}'),
    ("twitter_topic", '{"ticker": "CD", "meta": {"result_count": 0}}'),
    ("twitter_topic", '{"ticker": "EF", "data": [null, {}]}'),
    ("nasdaq_topic", '{"Symbol": NaN, "Name": "X", "Market_Cap": NaN, "Volume": 5}'),
    ("nasdaq_topic", '{"Symbol": "AB", "Name": NaN, "Market_Cap": 5, "IPO_Year": NaN, "Volume": 7}'),
    ("nasdaq_topic", '[1, 2]'),
]


def records(spark):
    rows = [(t, 0, i, T0 + dt.timedelta(minutes=i), None, v.encode()) for i, (t, v) in enumerate(MESSAGES)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, "
                                       "key binary, value binary")


def test_quarantine_reasons(spark):
    got = {r["offset"]: r["reason"] for r in TP.quarantine_bad_messages(records(spark)).collect()}
    assert got == {1: "invalid_json", 2: "no_ticker", 5: "no_symbol", 7: "invalid_json"}


def test_decode_bundles(spark):
    got = {r["offset"]: r for r in TP.decode_post_bundles(records(spark)).collect()}
    assert set(got) == {0, 3, 4}
    assert got[0]["data"][0]["edit_history_tweet_ids"] == '["1","2"]'
    assert got[3]["data"] is None
    assert got[4]["data"][0] is None and got[4]["data"][1]["id"] is None


def test_decode_stock_messages_nan_rules(spark):
    row = TP.decode_stock_messages(records(spark)).where(F.col("offset") == 6).first()
    assert row["Symbol"] == "AB" and row["Name"] is None
    assert row["Market_Cap"] == 5.0 and row["IPO_Year"] != row["IPO_Year"]
    assert row["Volume"] == 7


def test_flatten_keeps_null_elements(spark):
    flat = TP.flatten_post_bundles(TP.decode_post_bundles(records(spark))).collect()
    by_offset = sorted((r["offset"], r["pos"]) for r in flat)
    assert by_offset == [(0, 1), (4, 1), (4, 2)]
    first = [r for r in flat if r["offset"] == 0][0]
    assert first["created_at"] == dt.datetime(2026, 11, 1, 10, 0)


def test_drain_resumes_and_new_group_sees_all(spark, scratch):
    recs = records(spark)
    cut = T0 + dt.timedelta(minutes=4)
    _, n1, _ = drain_records(spark, recs, scratch, "g", ("twitter_topic", "nasdaq_topic"), before=cut)
    landed, n2, _ = drain_records(spark, recs, scratch, "g", ("twitter_topic", "nasdaq_topic"))
    _, n3, _ = drain_records(spark, recs, scratch, "g", ("twitter_topic", "nasdaq_topic"))
    _, n_new, _ = drain_records(spark, recs, scratch, "other", ("twitter_topic", "nasdaq_topic"))
    assert (n1, n2, n3, n_new) == (4, 4, 0, 8)
    assert sorted(r["offset"] for r in landed.collect()) == [4, 5, 6, 7]


def test_drain_stopped_before_commit_lands_once(spark, scratch):
    recs = records(spark)
    _, n1, run1 = drain_records(spark, recs, scratch, "g", ("twitter_topic",), commit=False)
    _, n2, run2 = drain_records(spark, recs, scratch, "g", ("twitter_topic",))
    _, n3, _ = drain_records(spark, recs, scratch, "g", ("twitter_topic",))
    from tickerpulse.sources.drain import landed_records
    assert (n1, n2, n3) == (5, 5, 0) and run1 == run2
    assert landed_records(spark, scratch, "g").count() == 5


def test_publish_then_drain_lands_only_new_messages(spark, scratch):
    from tickerpulse.sources.drain import landed_records

    def publish(n, start):
        msgs = spark.createDataFrame([(f'{{"ticker": "T{start + i}"}}', i) for i in range(n)], "value string, seq int")
        TP.publish(msgs, scratch, "twitter_topic")

    def drain():
        return drain_records(spark, TP.read_topic(spark, scratch, "twitter_topic"), scratch, "g", ("twitter_topic",))[1]

    publish(3, 0)
    first = drain()
    publish(2, 3)
    second = drain()
    third = drain()
    assert (first, second, third) == (3, 2, 0)
    offsets = sorted(r["offset"] for r in landed_records(spark, scratch, "g").collect())
    assert offsets == [0, 1, 2, 3, 4]


def _stock(symbol, cap, minute, name="Co", volume=1):
    cap_text = "NaN" if cap != cap else repr(cap)
    return ("nasdaq_topic", f'{{"Symbol": "{symbol}", "Name": "{name}", "Market_Cap": {cap_text}, '
                            f'"Volume": {volume}}}', minute)


def test_stock_history_opens_versions_only_on_attribute_changes(spark, scratch):
    from tickerpulse.plans import topic_jobs
    msgs = [_stock("AB", 1.0, 0), _stock("AB", 1.0, 1, volume=2), _stock("AB", 2.0, 2),
            _stock("AB", 1.0, 3, volume=3), _stock("AB", 2.0, 4, volume=4), _stock("NN", float("nan"), 5),
            _stock("NN", float("nan"), 6, volume=9)]
    # A retry republishes the message of minute 2 later; it must not open a version.
    msgs.append(_stock("AB", 2.0, 9))
    rows = [(t, 0, i, T0 + dt.timedelta(minutes=m), None, v.encode()) for i, (t, v, m) in enumerate(msgs)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, "
                                     "key binary, value binary")
    path = f"{scratch}/topic_records.parquet"
    df.write.parquet(path)
    hist = topic_jobs.stock_dimension_history(spark, scratch, history_path=f"{scratch}/hist").collect()
    ab = sorted((r["valid_from"], r["Market_Cap"]) for r in hist if r["Symbol"] == "AB")
    assert [c for _, c in ab] == [1.0, 2.0, 1.0, 2.0]
    nn = [r for r in hist if r["Symbol"] == "NN"]
    assert len(nn) == 1 and nn[0]["valid_to"] is None
    opened = {r["valid_from"]: r["valid_to"] for r in hist if r["Symbol"] == "AB"}
    assert opened[dt.datetime(2026, 11, 2, 6, 0)] == dt.datetime(2026, 11, 2, 6, 2)


def test_audit_counts_empty_bundles_of_any_object(spark):
    got = {r["topic"]: r for r in TP.topic_run_audit(records(spark)).collect()}
    tw = got["twitter_topic"]
    assert (tw["records"], tw["bad"], tw["empty_bundles"]) == (5, 2, 2)
    assert got["nasdaq_topic"]["empty_bundles"] == 0


def test_snapshot_with_a_wrong_column_type_is_rejected(spark):
    import pytest
    from tickerpulse.plans.warehouse_jobs import conform_lake
    bad = spark.createDataFrame([("A", "not an array", "n", 1.0, "c", "s", "i")],
                                "Symbol string, data string, Name string, Market_Cap double, Country string, "
                                "Sector string, Indutry string")
    with pytest.raises(ValueError):
        conform_lake(bad)
    with pytest.raises(ValueError):
        conform_lake(bad.drop("Indutry").withColumn("data", F.array(F.lit("x"))))


def test_message_fields_that_differ_are_reported(spark):
    # Messages made up for the test.
    values = ['{"Symbol": "A", "Volume": 5, "Market_Cap": 1, "Name": NaN, "Country": 7, "New": [1], "Last_Sale": "$1.00"}',
              '{"Symbol": "B", "Volume": 1.5, "Market_Cap": 2.25, "Name": "b", "Country": null, "Other": {"a": "x"}}']
    rows = spark.createDataFrame([("nasdaq_topic", 0, i, None, None, v.encode(), None) for i, v in enumerate(values)], TP.RECORD_SCHEMA)
    found = {r["field"]: (r["declared"], (r["found"] or "").partition("<")[0].partition("(")[0]) for r in TP.stock_field_report(rows).collect()}
    assert found == {"Volume": ("bigint", "DECIMAL"), "Country": ("string", "BIGINT"), "New": (None, "ARRAY"), "Other": (None, "OBJECT"),
                     **{f: ("string", "") for f in ("Pct_Change", "Sector", "Industry")}, **{f: ("double", "") for f in ("Net_Change", "IPO_Year")}}
