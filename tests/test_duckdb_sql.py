"""Every job with DuckDB SQL returns the same bag of rows as DuckDB."""

import pytest

from compare import assert_same_bag, data_dir, duckdb_rows
from pyspark.sql import functions as F
from tickerpulse.plans import post_jobs, ranking_jobs, staged, topic_jobs, warehouse_jobs
from tickerpulse.plans.duckdb_sql import APPROX_TOP_MENTIONED_TICKERS_SQL, duckdb_queries

JOBS = {
    "eligible_posts": post_jobs.eligible_posts,
    "ticker_mentions": post_jobs.ticker_mentions,
    "recent_posts_per_ticker": post_jobs.recent_posts_per_ticker,
    "mask_post_text": post_jobs.mask_post_text,
    "lexicon_label_probabilities": post_jobs.lexicon_label_probabilities,
    "label_counts_per_stock": ranking_jobs.label_counts_per_stock,
    "lexicon_sentiment_ranking": ranking_jobs.lexicon_sentiment_ranking,
    "unmatched_basket_stocks": post_jobs.unmatched_basket_stocks,
    "daily_mention_counts": post_jobs.daily_mention_counts,
    "mention_share_by_sector": post_jobs.mention_share_by_sector,
    "ticker_cooccurrence": post_jobs.ticker_cooccurrence,
    "top_mentioned_tickers": post_jobs.top_mentioned_tickers,
    "dedupe_posts": post_jobs.dedupe_posts,
    "latest_post_versions": post_jobs.latest_post_versions,
    "late_post_report": post_jobs.late_post_report,
    "resolve_quote_chains": post_jobs.resolve_quote_chains,
    "parse_screener": post_jobs.parse_screener,
    "select_stock_basket": post_jobs.select_stock_basket,
    "human_label_majority": ranking_jobs.human_label_majority,
    "sentiment_distribution_by_day": warehouse_jobs.sentiment_distribution_by_day,
    "country_sentiment_summary": warehouse_jobs.country_sentiment_summary,
    "sector_sentiment_by_day": warehouse_jobs.sector_sentiment_by_day,
    "rank_changes_day_over_day": warehouse_jobs.rank_changes_day_over_day,
    "top_ranked_per_day": warehouse_jobs.top_ranked_per_day,
    "upsert_daily_scores": warehouse_jobs.upsert_daily_scores,
    "rolling_sentiment_7d": warehouse_jobs.rolling_sentiment_7d,
    "shape_warehouse_rows": warehouse_jobs.shape_warehouse_rows,
    "validate_lake_snapshot": warehouse_jobs.validate_lake_snapshot,
    "score_sentiment_table": warehouse_jobs.score_sentiment_table,
    "read_topic_values": topic_jobs.read_topic_values,
    "duplicate_message_report": topic_jobs.duplicate_message_report,
    "human_label_ranking": ranking_jobs.human_label_ranking,
    "masked_lake_texts": warehouse_jobs.masked_lake_texts,
    "classify_lake_rows_lexicon": warehouse_jobs.classify_lake_rows_lexicon,
    "publish_stock_messages": ranking_jobs.publish_stock_messages,
    "collect_post_bundles": ranking_jobs.collect_post_bundles,
    "refresh_late_days": ranking_jobs.refresh_late_days,
    "daily_lexicon_backfill": ranking_jobs.daily_lexicon_backfill,
    "staged_lexicon_ranking": staged.staged_lexicon_ranking,
    "rank_scores_view": warehouse_jobs.rank_scores_view,
    "quarantine_bad_messages": topic_jobs.quarantine_bad_messages,
    "decode_post_bundles": topic_jobs.decode_post_bundles,
    "decode_stock_messages": topic_jobs.decode_stock_messages,
    "flatten_post_bundles": topic_jobs.flatten_post_bundles,
    "topic_run_audit": topic_jobs.topic_run_audit,
    "latest_stock_rows": topic_jobs.latest_stock_rows,
    "stock_dimension_history": topic_jobs.stock_dimension_history,
    "land_lake_snapshot": topic_jobs.land_lake_snapshot,
    "resume_topic_drain": topic_jobs.resume_topic_drain,
    "sentiment_flip_alerts": warehouse_jobs.sentiment_flip_alerts,
}


def test_every_duckdb_query_has_a_job():
    streams = {"stream_ticker_mentions", "stream_daily_mention_counts", "stream_dedupe_posts",
               "stream_daily_post_bundles"}
    assert set(duckdb_queries()) == set(JOBS) | streams


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_duckdb_sql(spark, name, scale):
    base = data_dir(scale)
    assert_same_bag(JOBS[name](spark, base), base, duckdb_queries()[name])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_top_mention_estimates_within_tolerance(spark, scale):
    base = data_dir(scale)
    found = post_jobs.approx_top_mentioned_tickers(spark, base)
    plan = found._jdf.queryExecution().toString()
    assert "hll_sketch_agg" in plan.lower() and "id#" not in "".join(x for x in plan.splitlines() if "Exchange hashpartitioning" in x)
    got = {r["Symbol"]: r["mentions"] for r in found.collect()}
    exact = {r["Symbol"]: r["n"] for r in post_jobs.ticker_mentions(spark, base).groupBy("Symbol").agg(F.count("*").alias("n")).collect()}
    _, heavy = duckdb_rows(base, APPROX_TOP_MENTIONED_TICKERS_SQL)
    assert heavy and {r[0] for r in heavy} <= set(got)
    assert all(exact[s] >= 0.005 * sum(exact.values()) and abs(n - exact[s]) <= 0.02 * exact[s] for s, n in got.items())


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_distinct_author_estimates_within_tolerance(spark, scale):
    base = data_dir(scale)
    got = {r["Symbol"]: r["authors"] for r in post_jobs.approx_distinct_authors_per_ticker(spark, base).collect()}
    from compare import duckdb_rows as rows_of
    from tickerpulse.plans.duckdb_sql import SYMBOLS, _mentions
    sql = (f"WITH {SYMBOLS}, {_mentions('mentions', 'posts')} "
           "SELECT m.Symbol, count(DISTINCT p.author_id) FROM mentions m JOIN posts p ON m.id = p.id GROUP BY 1")
    _, exact = rows_of(base, sql)
    assert set(got) == {s for s, _ in exact}
    for symbol, n in exact:
        assert abs(got[symbol] - n) <= 0.05 * n, (symbol, got[symbol], n)
