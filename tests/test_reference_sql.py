"""Every query that has reference SQL returns exactly what the SQL returns."""

from __future__ import annotations

import pytest

from pairlens.operators import (
    bars_sql,
    leagues_sql,
    pairs_sql,
    profiles_sql,
    quality_sql,
    requests_sql,
    returns_sql,
    series_sql,
    yearly_sql,
)
from pairlens.plans import compare_sql, jobs
from tests.compare import assert_same_rows, duck

CASES = {
    "close_series": (jobs.close_series_job, bars_sql.CLOSE_SERIES_SQL),
    "since_date": (jobs.since_date_job, bars_sql.SINCE_DATE_SQL),
    "with_year": (jobs.with_year_job, bars_sql.WITH_YEAR_SQL),
    "select_tickers": (jobs.select_tickers_job, bars_sql.SELECT_TICKERS_SQL),
    "yearly_endpoints": (jobs.yearly_endpoints_job, yearly_sql.YEARLY_ENDPOINTS_SQL),
    "yearly_return": (jobs.yearly_return_job, yearly_sql.YEARLY_RETURN_SQL),
    "best_worst_year": (jobs.best_worst_year_job, yearly_sql.BEST_WORST_YEAR_SQL),
    "yearly_return_ranks": (jobs.yearly_return_ranks_job, yearly_sql.YEARLY_RETURN_RANKS_SQL),
    "comparison_grid": (jobs.comparison_grid_job, pairs_sql.COMPARISON_GRID_SQL),
    "yearly_winner": (jobs.yearly_winner_job, pairs_sql.YEARLY_WINNER_SQL),
    "return_direction": (jobs.return_direction_job, pairs_sql.RETURN_DIRECTION_SQL),
    "scoreboard": (jobs.scoreboard_job, pairs_sql.SCOREBOARD_SQL),
    "yearly_overlay": (jobs.yearly_overlay_job, pairs_sql.YEARLY_OVERLAY_SQL),
    "pair_status": (jobs.pair_status_job, pairs_sql.PAIR_STATUS_SQL),
    "investment_growth": (jobs.investment_growth_job, series_sql.INVESTMENT_GROWTH_SQL),
    "growth_top_k": (jobs.growth_top_k_job, series_sql.GROWTH_TOP_K_SQL),
    "cumulative_return": (jobs.cumulative_return_job, series_sql.CUMULATIVE_RETURN_SQL),
    "effective_start": (jobs.effective_start_job, series_sql.EFFECTIVE_START_SQL),
    "pair_base_price": (jobs.pair_base_price_job, series_sql.PAIR_BASE_PRICE_SQL),
    "normalized_prices": (jobs.normalized_prices_job, series_sql.NORMALIZED_PRICES_SQL),
    "normalized_overlay": (jobs.normalized_overlay_job, series_sql.NORMALIZED_OVERLAY_SQL),
    "price_overlay": (jobs.price_overlay_job, series_sql.PRICE_OVERLAY_SQL),
    "align_pair_history": (jobs.align_pair_history_job, series_sql.ALIGN_PAIR_HISTORY_SQL),
    "ingest_price_history": (jobs.ingest_price_history_job, bars_sql.INGEST_PRICE_HISTORY_SQL),
    "corporate_actions": (jobs.corporate_actions_job, quality_sql.CORPORATE_ACTIONS_SQL),
    "price_revisions": (jobs.price_revisions_job, quality_sql.PRICE_REVISIONS_SQL),
    "price_quality_report": (jobs.price_quality_report_job, quality_sql.PRICE_QUALITY_REPORT_SQL),
    "missing_trading_days": (jobs.missing_trading_days_job, quality_sql.MISSING_TRADING_DAYS_SQL),
    "delisted_tickers": (jobs.delisted_tickers_job, quality_sql.DELISTED_TICKERS_SQL),
    "clean_comparison_requests": (jobs.clean_comparison_requests_job,
                                  requests_sql.CLEAN_COMPARISON_REQUESTS_SQL),
    "pair_demand": (jobs.pair_demand_job, requests_sql.PAIR_DEMAND_SQL),
    "top_requested_pairs": (jobs.top_requested_pairs_job, requests_sql.TOP_REQUESTED_PAIRS_SQL),
    "ticker_demand": (jobs.ticker_demand_job, requests_sql.TICKER_DEMAND_SQL),
    "approx_hot_tickers": (jobs.approx_hot_tickers_job, requests_sql.APPROX_HOT_TICKERS_SQL),
    "requests_daily_summary": (jobs.requests_daily_summary_job, requests_sql.REQUESTS_DAILY_SUMMARY_SQL),
    "ingest_profiles": (jobs.ingest_profiles_job, profiles_sql.INGEST_PROFILES_SQL),
    "pair_names": (jobs.pair_names_job, profiles_sql.PAIR_NAMES_SQL),
    "profile_history": (jobs.profile_history_job, profiles_sql.PROFILE_HISTORY_SQL),
    "profile_52w_check": (jobs.profile_52w_check_job, profiles_sql.PROFILE_52W_CHECK_SQL),
    "profile_card": (jobs.profile_card_job, profiles_sql.PROFILE_CARD_SQL),
    "ingest_news_feeds": (jobs.ingest_news_feeds_job, profiles_sql.INGEST_NEWS_FEEDS_SQL),
    "top_news": (jobs.top_news_job, profiles_sql.TOP_NEWS_SQL),
    "news_digest": (jobs.news_digest_job, profiles_sql.NEWS_DIGEST_SQL),
    "news_article_archive": (jobs.news_article_archive_job, profiles_sql.NEWS_ARTICLE_ARCHIVE_SQL),
    "payload_quarantine": (jobs.payload_quarantine_job, profiles_sql.PAYLOAD_QUARANTINE_SQL),
    "benchmark_scoreboard": (jobs.benchmark_scoreboard_job, leagues_sql.BENCHMARK_SCOREBOARD_SQL),
    "ticker_leaderboard": (jobs.ticker_leaderboard_job, leagues_sql.TICKER_LEADERBOARD_SQL),
    "sector_yearly_leaders": (jobs.sector_yearly_leaders_job, leagues_sql.SECTOR_YEARLY_LEADERS_SQL),
    "formatted_grid": (jobs.formatted_grid_job, leagues_sql.FORMATTED_GRID_SQL),
    "comparison_summary": (jobs.comparison_summary_job, leagues_sql.COMPARISON_SUMMARY_SQL),
    "answer_comparison_requests": (jobs.answer_comparison_requests_job,
                                   compare_sql.ANSWER_COMPARISON_REQUESTS_SQL),
    "price_scan": (jobs.price_scan_job, returns_sql.PRICE_SCAN_SQL),
    "dollar_comparison": (jobs.dollar_comparison_job, returns_sql.DOLLAR_COMPARISON_SQL),
    "news_price_reaction": (jobs.news_price_reaction_job, returns_sql.NEWS_PRICE_REACTION_SQL),
    "total_return_prices": (jobs.total_return_prices_job, returns_sql.TOTAL_RETURN_PRICES_SQL),
    "merge_price_batches_by_fetch": (jobs.merge_price_batches_by_fetch_job, returns_sql.MERGE_LOG_SQL),
    "pair_return_correlation": (jobs.pair_return_correlation_job, returns_sql.PAIR_RETURN_CORRELATION_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, small_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, small_dir), duck(small_dir), sql)


ODD_CASES = ["scoreboard", "pair_status", "yearly_overlay", "close_series", "best_worst_year",
             "normalized_overlay", "ingest_price_history", "price_quality_report", "price_revisions",
             "clean_comparison_requests", "ticker_demand", "ingest_profiles", "profile_card",
             "ingest_news_feeds", "news_article_archive", "payload_quarantine", "profile_history",
             "answer_comparison_requests", "missing_trading_days", "price_scan", "dollar_comparison",
             "news_price_reaction", "total_return_prices", "merge_price_batches_by_fetch", "pair_return_correlation"]


@pytest.mark.parametrize("name", ODD_CASES)
def test_query_matches_reference_sql_on_odd_rows(spark, name):
    from tests.conftest import data_root
    import os
    odd = os.path.join(data_root(), "..", "odd") if not os.path.isdir(
        os.path.join(data_root(), "odd")) else os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), duck(odd), sql)
