"""Whole jobs over a folder of tables, one function per report.

Every function takes ``(spark, base)``, where ``base`` is a folder holding the
raw tables as ``<table>.parquet``, reads what it needs and returns a lazy
DataFrame; nothing runs until the caller acts on it. The operators they compose
live in :mod:`pairlens.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlens.functions.columns import DEFAULT_START_DATE
from pairlens.operators import (
    bars,
    dollars,
    leagues,
    models,
    news,
    pairs as pr,
    profiles as pf,
    quality,
    reports,
    requests as rq,
    returns,
    series,
    yearly as yr,
)
from pairlens.plans import compare, ingest
from pairlens.session import Materializer, scratch_folder
from pairlens.streaming import payloads as stream_payloads, prices as stream_prices, requests as stream_requests
from pairlens.sources.tables import price_scan, read_table, write_prices


def _prices(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "price_history")


def _requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "comparison_requests")


def _profile_rows(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "profile_payloads")


def _news_rows(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "news_payloads")


def _profiles(spark: SparkSession, base: str) -> DataFrame:
    return pf.latest_profiles(_profile_rows(spark, base))


def _closes(spark: SparkSession, base: str, start_date=DEFAULT_START_DATE) -> DataFrame:
    return bars.clean_closes(_prices(spark, base), start_date)


def _yearly(spark: SparkSession, base: str, start_date=DEFAULT_START_DATE) -> DataFrame:
    return yr.yearly_return(_closes(spark, base, start_date))


def _stored_yearly(spark: SparkSession, base: str) -> DataFrame:
    """Yearly returns written once, for models that read them many times."""
    return Materializer(spark, "yearly-returns")(_yearly(spark, base))


def _pairs(spark: SparkSession, base: str) -> DataFrame:
    return pr.requested_pairs(_requests(spark, base))


def _grid(spark: SparkSession, base: str, start_date=DEFAULT_START_DATE) -> DataFrame:
    return pr.comparison_grid(_yearly(spark, base, start_date), _pairs(spark, base))


# --- clean closes ------------------------------------------------------------

def close_series_job(spark: SparkSession, base: str) -> DataFrame:
    """Usable close series of every ticker over the whole history."""
    return bars.close_series(_prices(spark, base))


def since_date_job(spark: SparkSession, base: str, start_date=DEFAULT_START_DATE) -> DataFrame:
    """Usable closes on or after the start date."""
    return bars.close_series(_prices(spark, base), start_date)


def with_year_job(spark: SparkSession, base: str, start_date=DEFAULT_START_DATE) -> DataFrame:
    """Usable closes since the start date, labelled with their calendar year."""
    return bars.with_year(_closes(spark, base, start_date)).withColumn(
        "year", F.col("year").cast("int"))


def select_tickers_job(spark: SparkSession, base: str) -> DataFrame:
    """Usable closes of the tickers users have requested."""
    return bars.select_tickers(bars.close_series(_prices(spark, base)),
                               pr.requested_tickers(_requests(spark, base)))


# --- yearly ------------------------------------------------------------------

def yearly_endpoints_job(spark: SparkSession, base: str, start_date=DEFAULT_START_DATE) -> DataFrame:
    """First and last close of every ticker in every year since the start date."""
    ends = yr.yearly_endpoints(_closes(spark, base, start_date))
    return ends.select("ticker", F.col("year").cast("int").alias("year"),
                       "first_date", "first_close", "last_date", "last_close")


def yearly_return_job(spark: SparkSession, base: str, start_date=DEFAULT_START_DATE) -> DataFrame:
    """Each ticker's percent change within every calendar year."""
    return _yearly(spark, base, start_date).withColumn("year", F.col("year").cast("int"))


def best_worst_year_job(spark: SparkSession, base: str) -> DataFrame:
    """Each ticker's best and worst calendar year."""
    return yr.best_worst_year(_yearly(spark, base))


def yearly_return_ranks_job(spark: SparkSession, base: str) -> DataFrame:
    """All tickers ranked against each other by yearly return."""
    return yr.yearly_return_ranks(_yearly(spark, base)).withColumn(
        "year", F.col("year").cast("int"))


def approx_return_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of yearly returns per year."""
    return yr.approx_return_quantiles(_yearly(spark, base))


# --- pairs -------------------------------------------------------------------

def comparison_grid_job(spark: SparkSession, base: str) -> DataFrame:
    """Both sides' yearly returns for every requested pair and common year."""
    return _grid(spark, base)


def yearly_winner_job(spark: SparkSession, base: str) -> DataFrame:
    """The winner of every requested pair in every common year."""
    return pr.yearly_winner(_grid(spark, base))


def return_direction_job(spark: SparkSession, base: str) -> DataFrame:
    """Gain or no gain for each side of each pair and year."""
    return pr.return_direction(_grid(spark, base))


def scoreboard_job(spark: SparkSession, base: str) -> DataFrame:
    """Years won by each side of every requested pair, and the ties."""
    return pr.scoreboard(_grid(spark, base))


def yearly_overlay_job(spark: SparkSession, base: str) -> DataFrame:
    """Both sides' yearly returns on one year axis per comparable pair."""
    closes = _closes(spark, base)
    return pr.yearly_overlay(yr.yearly_return(closes), _pairs(spark, base), closes)


def pair_status_job(spark: SparkSession, base: str) -> DataFrame:
    """Comparability and year alignment of every requested pair."""
    closes = _closes(spark, base)
    return pr.pair_status(_pairs(spark, base), closes, yr.yearly_return(closes))


# --- daily series ------------------------------------------------------------

def price_overlay_job(spark: SparkSession, base: str) -> DataFrame:
    """Both sides' closes on one date axis per comparable pair."""
    return series.price_overlay(_pairs(spark, base), _closes(spark, base))


def pair_base_price_job(spark: SparkSession, base: str) -> DataFrame:
    """The base price that rebases both sides of each pair."""
    return series.pair_base_price(_pairs(spark, base), _closes(spark, base))


def normalized_prices_job(spark: SparkSession, base: str) -> DataFrame:
    """Both sides of each comparable pair rebased to the pair's base price."""
    return series.normalized_prices(_pairs(spark, base), _closes(spark, base))


def normalized_overlay_job(spark: SparkSession, base: str) -> DataFrame:
    """Both rebased series of each comparable pair on one date axis."""
    return series.normalized_overlay(_pairs(spark, base), _closes(spark, base))


def align_pair_history_job(spark: SparkSession, base: str) -> DataFrame:
    """Both sides of each pair cut to start when the younger one starts."""
    return series.align_pair_history(_pairs(spark, base), _closes(spark, base))


def effective_start_job(spark: SparkSession, base: str, start_date=DEFAULT_START_DATE) -> DataFrame:
    """The date each ticker's comparison really starts."""
    return series.effective_start(bars.close_series(_prices(spark, base)), start_date)


def investment_growth_job(spark: SparkSession, base: str) -> DataFrame:
    """What 100 invested at each ticker's first close since the start is worth."""
    return series.investment_growth(_closes(spark, base))


def cumulative_return_job(spark: SparkSession, base: str) -> DataFrame:
    """Percent change of every close since the ticker's first close."""
    return series.cumulative_return(_closes(spark, base))


def growth_top_k_job(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ten tickers where 100 grew the most."""
    return series.growth_top_k(_closes(spark, base), k)


# --- bars and feed audits ----------------------------------------------------

def ingest_price_history_job(spark: SparkSession, base: str) -> DataFrame:
    """Writes the clean daily price table, one row per ticker and trading date, and reads it back."""
    table = scratch_folder(spark, "prices") + "/prices"
    ingest.ingest_price_history(_prices(spark, base), table)
    return spark.read.parquet(table).select(*bars.CLEAN_BAR_COLUMNS)


def price_scan_job(spark: SparkSession, base: str) -> DataFrame:
    """Stores the clean daily prices as Parquet, CSV and JSON and loads them back from each."""
    folder = scratch_folder(spark, "price-scan")
    write_prices(bars.winning_closes(_prices(spark, base)), f"{folder}/parquet")
    stored = price_scan(spark, f"{folder}/parquet")
    loaded = stored.select(F.lit("parquet").alias("format"), "*")
    for fmt in ("csv", "json"):
        write_prices(stored, f"{folder}/{fmt}", fmt)
        loaded = loaded.unionByName(price_scan(spark, f"{folder}/{fmt}", fmt).select(F.lit(fmt).alias("format"), "*"))
    return loaded


def total_return_prices_job(spark: SparkSession, base: str) -> DataFrame:
    """The dividend-adjusted price series of every ticker."""
    return returns.total_return_prices(Materializer(spark, "bars")(bars.latest_bars(_prices(spark, base))))


def corporate_actions_job(spark: SparkSession, base: str) -> DataFrame:
    """Every split and dividend of the winning bars."""
    return quality.corporate_actions(bars.latest_bars(_prices(spark, base)))


def price_revisions_job(spark: SparkSession, base: str) -> DataFrame:
    """Bars whose delivered copies disagree on the close."""
    return quality.price_revisions(_prices(spark, base))


def price_quality_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Per ticker counts of dirt in the raw bar feed."""
    return quality.price_quality_report(_prices(spark, base))


def missing_trading_days_job(spark: SparkSession, base: str) -> DataFrame:
    """Weekdays inside each ticker's history without a usable close."""
    return quality.missing_trading_days(bars.winning_closes(_prices(spark, base)))


def delisted_tickers_job(spark: SparkSession, base: str) -> DataFrame:
    """Tickers whose bars stopped well before the rest of the market."""
    return quality.delisted_tickers(bars.close_series(_prices(spark, base)))


# --- profiles and news -------------------------------------------------------

def ingest_profiles_job(spark: SparkSession, base: str) -> DataFrame:
    """Writes the latest valid profile of every ticker, and unusable rows apart; returns the profiles."""
    folder = scratch_folder(spark, "profiles")
    ingest.ingest_profiles(_profile_rows(spark, base), f"{folder}/profiles", f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/profiles")


# The profile history is brought up to date in two steps, the snapshots since this day first.
HISTORY_SPLIT = "2020-01-01"


def profile_history_job(spark: SparkSession, base: str) -> DataFrame:
    """Validity intervals of each ticker's name, sector and industry, stored and then updated in place.

    The older snapshots arrive last, as after an outage, and change intervals that are already stored.
    """
    folder, rows = scratch_folder(spark, "profile-history"), _profile_rows(spark, base)
    newer = F.col("fetched_at") >= F.lit(HISTORY_SPLIT).cast("timestamp")
    ingest.update_profile_history(spark, folder, rows.where(newer))
    return ingest.update_profile_history(spark, folder, rows.where(~newer))


def pair_names_job(spark: SparkSession, base: str) -> DataFrame:
    """Display names of both sides of every requested pair."""
    return pf.pair_names(_pairs(spark, base), _profiles(spark, base))


def profile_card_job(spark: SparkSession, base: str) -> DataFrame:
    """The eight profile fields of every requested ticker as display text."""
    return pf.profile_card(pr.requested_tickers(_requests(spark, base)), _profiles(spark, base))


def profile_52w_check_job(spark: SparkSession, base: str) -> DataFrame:
    """Latest profiles' 52-week high and low against the closes."""
    return pf.profile_52w_check(_profiles(spark, base), bars.close_series(_prices(spark, base)))


def ingest_news_feeds_job(spark: SparkSession, base: str) -> DataFrame:
    """Writes each ticker's current news feed, and unusable rows apart; returns the feeds."""
    folder = scratch_folder(spark, "news-feeds")
    ingest.ingest_news_feeds(_news_rows(spark, base), f"{folder}/feeds", f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/feeds")


def top_news_job(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The first five articles of every ticker's current feed."""
    return news.top_news(news.current_feeds(_news_rows(spark, base)), k)


def news_digest_job(spark: SparkSession, base: str) -> DataFrame:
    """Each ticker's top five headlines as Markdown."""
    return news.news_digest(news.top_news(news.current_feeds(_news_rows(spark, base)), 5))


def news_article_archive_job(spark: SparkSession, base: str) -> DataFrame:
    """Appends the articles of all snapshots to an archive and returns one row per article."""
    return ingest.append_article_sightings(_news_rows(spark, base), scratch_folder(spark, "news-archive") + "/sightings")


def news_price_reaction_job(spark: SparkSession, base: str) -> DataFrame:
    """How each ticker's price moved across the publication of the articles in its feed."""
    closes = Materializer(spark, "dated-closes")(news.dated_closes(_prices(spark, base)))
    return news.news_price_reaction(news.news_article_archive(_news_rows(spark, base)), closes)


def payload_quarantine_job(spark: SparkSession, base: str) -> DataFrame:
    """Every profile or news row whose payload cannot be used, with the reason."""
    return (pf.profile_quarantine(_profile_rows(spark, base))
            .unionByName(news.news_quarantine(_news_rows(spark, base))))


def approx_articles_per_ticker_job(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct articles per ticker over all snapshots."""
    return news.approx_articles_per_ticker(_news_rows(spark, base))


# --- whole comparisons ---------------------------------------------------------

def compare_job(spark: SparkSession, base: str) -> DataFrame:
    """The finished page of every comparable requested pair; also writes the series of its charts."""
    keep = Materializer(spark, "comparison")
    closes, pairs = keep(_closes(spark, base)), keep(_pairs(spark, base))
    compare.write_charts(closes, pairs, f"{keep.folder}/charts")
    return compare.comparison_pages(closes, _profile_rows(spark, base), _news_rows(spark, base), pairs)


def dollar_comparison_job(spark: SparkSession, base: str) -> DataFrame:
    """Requested pairs compared in dollars."""
    closes = dollars.dollar_closes(_closes(spark, base), read_table(spark, base, "listings"), read_table(spark, base, "fx_rates"))
    return dollars.dollar_comparison(_pairs(spark, base), Materializer(spark, "dollar-closes")(closes))


def pair_return_correlation_job(spark: SparkSession, base: str) -> DataFrame:
    """How closely the daily returns of each requested pair move together."""
    return returns.pair_return_correlation(_pairs(spark, base), Materializer(spark, "closes")(_closes(spark, base)))


# --- requests ----------------------------------------------------------------

def clean_comparison_requests_job(spark: SparkSession, base: str) -> DataFrame:
    """Writes valid requests, and rejected ones with their reason apart; returns both."""
    folder = scratch_folder(spark, "requests")
    ingest.write_clean_requests(_requests(spark, base), _prices(spark, base), f"{folder}/valid", f"{folder}/rejected")
    return spark.read.parquet(f"{folder}/valid").unionByName(spark.read.parquet(f"{folder}/rejected"))


def answer_comparison_requests_job(spark: SparkSession, base: str) -> DataFrame:
    """The whole comparison for every distinct valid request.

    Also writes, per request, its yearly grid and price overlays, and the profile
    cards and headlines of its tickers.
    """
    keep = Materializer(spark, "answers")
    clean = keep(rq.clean_requests(_requests(spark, base), _prices(spark, base)))
    history = keep(bars.close_series(_prices(spark, base)))
    outputs = compare.request_outputs(clean, history, _profile_rows(spark, base), _news_rows(spark, base))
    compare.write_request_outputs(outputs, f"{keep.folder}/outputs")
    return compare.answer_requests(clean, history, _profiles(spark, base))


def requests_daily_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Requests, valid requests, sessions and top-pair share per day."""
    return rq.requests_daily_summary(rq.clean_requests(_requests(spark, base), _prices(spark, base)))


def approx_daily_sessions_job(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct sessions per day."""
    return rq.approx_daily_sessions(_requests(spark, base))


def approx_hot_tickers_job(spark: SparkSession, base: str) -> DataFrame:
    """Tickers named in at least one percent of all requests."""
    return rq.approx_hot_tickers(_requests(spark, base))


def pair_demand_job(spark: SparkSession, base: str) -> DataFrame:
    """Requests, sessions and first and last request time per ordered pair."""
    return rq.pair_demand(_requests(spark, base))


def top_requested_pairs_job(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The twenty most requested unordered pairs."""
    return rq.top_requested_pairs(_requests(spark, base), k)


def ticker_demand_job(spark: SparkSession, base: str) -> DataFrame:
    """Requests and sessions naming each ticker on either side."""
    return rq.ticker_demand(_requests(spark, base))


def late_request_audit_job(spark: SparkSession, base: str) -> DataFrame:
    """Request log rows that arrived more than an hour late."""
    return rq.late_request_audit(_requests(spark, base))


# --- leagues and reports -----------------------------------------------------

def benchmark_scoreboard_job(spark: SparkSession, base: str) -> DataFrame:
    """Every ticker scored against the most requested second ticker."""
    return leagues.benchmark_scoreboard(_yearly(spark, base), leagues.benchmark_ticker(_requests(spark, base)))


def ticker_leaderboard_job(spark: SparkSession, base: str) -> DataFrame:
    """Tickers ranked by yearly wins over all distinct requested pairs."""
    return leagues.ticker_leaderboard(_yearly(spark, base), _pairs(spark, base))


def sector_yearly_leaders_job(spark: SparkSession, base: str) -> DataFrame:
    """The best ticker of each sector in each year."""
    return leagues.sector_yearly_leaders(_yearly(spark, base), leagues.ticker_sectors(_profiles(spark, base)))


def head_to_head_ratings_job(spark: SparkSession, base: str) -> DataFrame:
    """Bradley-Terry ratings from all yearly head-to-head results."""
    return models.head_to_head_ratings(_stored_yearly(spark, base), _pairs(spark, base))


def return_profile_clusters_job(spark: SparkSession, base: str) -> DataFrame:
    """Tickers grouped by how their yearly returns behave."""
    return models.return_profile_clusters(_stored_yearly(spark, base))


def yearly_winner_forecast_job(spark: SparkSession, base: str) -> DataFrame:
    """A forecast of next year's winner for every requested pair."""
    return models.yearly_winner_forecast(_stored_yearly(spark, base), _pairs(spark, base))


def formatted_grid_job(spark: SparkSession, base: str) -> DataFrame:
    """The yearly grid printed as text with the winner."""
    return reports.formatted_grid(pr.yearly_winner(_grid(spark, base)))


def comparison_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """One summary line per scored pair."""
    closes = _closes(spark, base)
    grid = pr.comparison_grid(yr.yearly_return(closes), _pairs(spark, base))
    names = pf.pair_names(_pairs(spark, base), _profiles(spark, base))
    return reports.comparison_summary(pr.scoreboard(grid), names, closes)


# --- maintained tables and streams ----------------------------------------------
# These jobs write tables; they keep them in a new folder under the session's
# checkpoint root and return the resulting table.

# Delivery eras used to split the bar feed into two merge batches.
MERGE_SPLIT = "2020-01-01"


def merge_price_batches_job(spark: SparkSession, base: str) -> DataFrame:
    """The stored clean price table after merging the feed in batches.

    The feed is split by delivery time into an older and a newer batch; the
    newer one is applied first, then the older (late copies must not win),
    then the newer again (a replay changes nothing).
    """
    raw = _prices(spark, base)
    newer = raw.where(F.col("fetched_at") >= F.lit(MERGE_SPLIT).cast("timestamp"))
    older = raw.where(F.col("fetched_at") < F.lit(MERGE_SPLIT).cast("timestamp"))
    table = scratch_folder(spark, "merge_price_batches") + "/prices"
    return ingest.merge_price_batches(spark, table, [newer, older, newer])


def merge_price_batches_by_fetch_job(spark: SparkSession, base: str) -> DataFrame:
    """What each collection run changes when the runs are merged one after the other; also writes the resulting price table."""
    ingest.ingest_price_history(_prices(spark, base), scratch_folder(spark, "merged-runs") + "/prices")
    return ingest.merge_log(_prices(spark, base))


def stream_price_history_job(spark: SparkSession, base: str) -> DataFrame:
    """The clean price table kept current from the raw bar stream."""
    return stream_prices.stream_price_history(spark, base, scratch_folder(spark, "stream_price_history"))


def stream_profile_latest_job(spark: SparkSession, base: str) -> DataFrame:
    """The latest profiles kept current from the snapshot stream."""
    return stream_payloads.stream_profile_latest(spark, base, scratch_folder(spark, "stream_profile_latest"))


def stream_news_articles_job(spark: SparkSession, base: str) -> DataFrame:
    """News articles deduplicated by uuid from the feed stream."""
    return stream_payloads.stream_news_articles(spark, base, scratch_folder(spark, "stream_news_articles"))


def stream_request_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Requests and sessions per clock hour from the request log stream."""
    return stream_requests.stream_request_counts(spark, base, scratch_folder(spark, "stream_request_counts"))


def stream_pair_demand_job(spark: SparkSession, base: str) -> DataFrame:
    """Running demand per pair from the request log stream."""
    return stream_requests.stream_pair_demand(spark, base, scratch_folder(spark, "stream_pair_demand"))


def stream_scoreboard_job(spark: SparkSession, base: str) -> DataFrame:
    """Pair scoreboards kept current while bars and requests stream in."""
    return stream_prices.stream_scoreboard(spark, base, scratch_folder(spark, "stream_scoreboard"))
