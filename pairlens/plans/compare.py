"""Answering submitted comparison requests, each with its own start date.

A request compares two tickers from its own start date. Rather than filtering
the price history once per request, the work is keyed by
``(ticker, start_date)``: years after the start year are the ticker's ordinary
calendar-year results, and only the start year needs its first close
recomputed from the start date on. That join touches at most one year of
closes per key, so the cost grows with the number of distinct keys, not with
requests x history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlens.functions.columns import DEFAULT_STAKE, fixed2, pct_change, scaled_ratio
from pairlens.operators.axis import side_by_side
from pairlens.operators.pairs import PAIR
from pairlens.operators.profiles import pair_names
from pairlens.operators.series import first_closes
from pairlens.operators.yearly import yearly_endpoints

REQUEST_KEY = ("ticker1", "ticker2", "start_date")


def valid_request_keys(clean: DataFrame) -> DataFrame:
    """Distinct ``(ticker1, ticker2, start_date)`` of the valid requests."""
    return clean.where(F.col("valid")).select(*REQUEST_KEY).distinct()


def start_keys(requests: DataFrame) -> DataFrame:
    """Distinct ``(ticker, start_date)`` named by the requests on either side."""
    return (requests.select(F.explode(F.array(
        F.struct(F.col("ticker1").alias("ticker"), F.col("start_date")),
        F.struct(F.col("ticker2").alias("ticker"), F.col("start_date")))).alias("k"))
        .select("k.*").distinct())


def yearly_since(history: DataFrame, keys: DataFrame) -> DataFrame:
    """Per ``(ticker, start_date)`` and year: first and last kept close.

    ``history`` is the usable close series without a start filter.
    """
    ends = yearly_endpoints(history)
    later = (keys.join(ends, "ticker")
             .where(F.col("year") > F.year("start_date"))
             .select("ticker", "start_date", "year", "first_date", "first_close", "last_close"))
    closes_by_year = history.select("ticker", F.year("trade_date").alias("year"), "trade_date", "close")
    start_year = (keys.withColumn("year", F.year("start_date"))
                  .join(closes_by_year, ["ticker", "year"])
                  .where(F.col("trade_date") >= F.col("start_date"))
                  .groupBy("ticker", "start_date", "year")
                  .agg(F.min("trade_date").alias("first_date"),
                       F.min_by("close", "trade_date").alias("first_close"),
                       F.max_by("close", "trade_date").alias("last_close"))
                  .select("ticker", "start_date", "year", "first_date", "first_close", "last_close"))
    return later.unionByName(start_year)


def answer_requests(clean: DataFrame, history: DataFrame, profiles: DataFrame,
                    stake: float = DEFAULT_STAKE) -> DataFrame:
    """The whole comparison for every distinct valid request.

    Score line (years won by each side and ties, over common years since the
    request's start date), names, each side's first kept date and the value
    its stake grew to. When a side has no closes on or after the start date
    the request is not comparable and its numbers are null.
    """
    reqs = valid_request_keys(clean)
    keys = start_keys(reqs)
    years = yearly_since(history, keys)
    returns = (years.where(F.col("first_close") != 0)
               .select("ticker", "start_date", "year",
                       pct_change(F.col("first_close"), F.col("last_close")).alias("r")))
    last = first_closes(history).select("ticker", "last_date", F.col("last_close").alias("final_close"))
    per_key = (years.groupBy("ticker", "start_date")
               .agg(F.min("first_date").alias("start"),
                    F.min_by("first_close", "first_date").alias("first_close"))
               .join(last, "ticker")
               .select("ticker", "start_date", "start",
                       scaled_ratio(F.col("final_close"), F.col("first_close"), stake).alias("final_value")))

    r1 = returns.select(F.col("ticker").alias("ticker1"), "start_date", "year", F.col("r").alias("r1"))
    r2 = returns.select(F.col("ticker").alias("ticker2"), "start_date", "year", F.col("r").alias("r2"))
    scores = (reqs.join(r1, ["ticker1", "start_date"]).join(r2, ["ticker2", "start_date", "year"])
              .groupBy(*REQUEST_KEY)
              .agg(F.count_if(F.col("r1") > F.col("r2")).alias("wins1"),
                   F.count_if(F.col("r2") > F.col("r1")).alias("wins2"),
                   F.count_if(F.col("r1") == F.col("r2")).alias("ties")))
    k1 = per_key.select(F.col("ticker").alias("ticker1"), "start_date",
                        F.col("start").alias("start1"), F.col("final_value").alias("final_value1"))
    k2 = per_key.select(F.col("ticker").alias("ticker2"), "start_date",
                        F.col("start").alias("start2"), F.col("final_value").alias("final_value2"))
    names = pair_names(reqs.select(*PAIR).distinct(), profiles)
    out = (reqs.join(k1, ["ticker1", "start_date"], "left")
           .join(k2, ["ticker2", "start_date"], "left")
           .join(scores, list(REQUEST_KEY), "left")
           .join(names, list(PAIR), "left"))
    comparable = F.col("start1").isNotNull() & F.col("start2").isNotNull()

    def only_if(c: str, zero_default: bool = False):
        value = F.coalesce(F.col(c), F.lit(0).cast("bigint")) if zero_default else F.col(c)
        return F.when(comparable, value).alias(c)

    return out.select(
        "ticker1", "ticker2", "start_date", "name1", "name2", comparable.alias("comparable"),
        only_if("wins1", True), only_if("wins2", True), only_if("ties", True),
        only_if("start1"), only_if("start2"), only_if("final_value1"), only_if("final_value2"))


def compare(prices_raw: DataFrame, profile_raw: DataFrame, news_raw: DataFrame, pairs_df: DataFrame,
            start_date=None) -> dict[str, DataFrame]:
    """The whole head-to-head comparison for every pair of ``pairs_df`` from one
    start date, as named lazy DataFrames.

    ``status`` tells which pairs can be compared; ``summary`` is one line per
    scored pair; ``grid`` the printed yearly grid; the three overlays hold the
    chart data; ``profiles`` and ``news`` the display cards and headlines of the
    tickers named. All of them share one scan and one pick of the latest bars.
    """
    from pairlens.functions.columns import DEFAULT_START_DATE
    from pairlens.operators import bars, news, pairs as pr, profiles as pf, reports, series, yearly

    start = start_date or DEFAULT_START_DATE
    closes = bars.clean_closes(prices_raw, start)
    yearly_df = yearly.yearly_return(closes)
    pair_list = pairs_df.select(*PAIR).distinct()
    winners = pr.yearly_winner(pr.comparison_grid(yearly_df, pair_list))
    latest = pf.latest_profiles(profile_raw)
    tickers = (pair_list.select(F.col("ticker1").alias("ticker"))
               .union(pair_list.select(F.col("ticker2").alias("ticker"))).distinct())
    headlines = news.news_digest(news.top_news(news.current_feeds(news_raw), 5))
    return {
        "status": pr.pair_status(pair_list, closes, yearly_df),
        "summary": reports.comparison_summary(pr.scoreboard(winners), pf.pair_names(pair_list, latest), closes),
        "grid": reports.formatted_grid(winners),
        "yearly_overlay": pr.yearly_overlay(yearly_df, pair_list, closes),
        "price_overlay": series.price_overlay(pair_list, closes),
        "normalized_overlay": series.normalized_overlay(pair_list, closes),
        "profiles": pf.profile_card(tickers, latest),
        "news": headlines.join(tickers, "ticker", "left_semi"),
    }


def comparison_pages(closes: DataFrame, profile_raw: DataFrame, news_raw: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """One row per pair whose sides both have closes, with everything its page shows.

    Names, score, printed yearly grid in order of years, what 100 became, profile card and top five headlines in feed
    order. Each ticker's part is put together once and then joined to its pairs. A missing profile shows as ``N/A``, a missing feed
    as an empty list. ``closes`` start at the comparison's start date and are read several times, so store them first.
    """
    from pairlens.operators import news, pairs as pr, profiles as pf, reports, series, yearly

    latest = pf.latest_profiles(profile_raw)
    growth = series.investment_growth(closes).select("ticker", fixed2(F.col("final_value")).alias("growth"))
    cards = pf.profile_card(growth, latest)
    cards = cards.select("ticker", F.struct(*[c for c in cards.columns if c != "ticker"]).alias("profile"))
    digest = news.news_digest(news.top_news(news.current_feeds(news_raw), 5))
    feeds = digest.groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct("feed_pos", "headline_md", "link_md"))).alias("news"))
    sides = (growth.join(cards, "ticker").join(feeds, "ticker", "left")
             .join(latest.select("ticker", "long_name"), "ticker", "left")
             .select("ticker", F.coalesce("long_name", "ticker").alias("name"), "growth", "profile",
                     F.transform(F.coalesce("news", F.array()), lambda a: F.struct(a["headline_md"], a["link_md"])).alias("news")))

    winners = pr.yearly_winner(pr.comparison_grid(yearly.yearly_return(closes), pairs_df))
    years = F.sort_array(F.collect_list(F.struct("year", "return1_text", "return2_text", "winner")))
    grids = reports.formatted_grid(winners).groupBy(*PAIR).agg(years.alias("grid"))
    pages = pairs_df.select(*PAIR)
    for n in (1, 2):
        pages = pages.join(pr.side_values(sides, n, {c: f"{c}{n}" for c in ("name", "growth", "profile", "news")}), f"ticker{n}")
    pages = pages.join(grids, list(PAIR), "left").join(pr.scoreboard(winners), list(PAIR), "left")
    wins = (F.coalesce(f"wins{n}", F.lit(0).cast("bigint")).alias(f"wins{n}") for n in (1, 2))
    return pages.select(*PAIR, "name1", "name2", *wins, F.coalesce("grid", F.array()).alias("grid"),
                        "growth1", "growth2", "profile1", "profile2", "news1", "news2")


def write_charts(closes: DataFrame, pairs_df: DataFrame, folder: str) -> None:
    """Write the chart series of every comparable pair to ``folder``.

    ``yearly_overlay`` has both sides' yearly returns; ``daily_overlay`` has their closes and their rebased prices on one
    date axis, which are made in one go. Many pairs share a ticker, and Zstandard finds its closes again over longer distances than Snappy.
    """
    from pairlens.operators import pairs as pr, series, yearly

    pr.yearly_overlay(yearly.yearly_return(closes), pairs_df, closes).write.parquet(f"{folder}/yearly_overlay", compression="zstd")
    series.daily_overlay(pairs_df, closes).write.parquet(f"{folder}/daily_overlay", compression="zstd")


def request_outputs(clean: DataFrame, history: DataFrame, profile_raw: DataFrame,
                    news_raw: DataFrame) -> dict[str, DataFrame]:
    """Per distinct valid request: its yearly grid, both price overlays, and the
    profile cards and top headlines of its tickers, each from the request's own
    start date.

    Every output is keyed by ``(ticker1, ticker2, start_date)`` and computed for
    all requests at once, so one request's data never holds up another.
    """
    from pairlens.operators import news, profiles as pf

    reqs = valid_request_keys(clean)
    keys = start_keys(reqs)
    years = yearly_since(history, keys)
    returns = (years.where(F.col("first_close") != 0)
               .select("ticker", "start_date", "year",
                       pct_change(F.col("first_close"), F.col("last_close")).alias("r")))
    r1 = returns.select(F.col("ticker").alias("ticker1"), "start_date", "year", F.col("r").alias("return1"))
    r2 = returns.select(F.col("ticker").alias("ticker2"), "start_date", "year", F.col("r").alias("return2"))
    grid = (reqs.join(r1, ["ticker1", "start_date"]).join(r2, ["ticker2", "start_date", "year"])
            .select(*REQUEST_KEY, F.col("year").cast("int").alias("year"), "return1", "return2",
                    F.when(F.col("return1") >= F.col("return2"), F.col("ticker1"))
                    .otherwise(F.col("ticker2")).alias("winner")))

    firsts = (years.groupBy("ticker", "start_date")
              .agg(F.min_by("first_close", "first_date").alias("first_close"), F.max("year").alias("last_year")))
    f1, f2 = (firsts.select(F.col("ticker").alias(f"ticker{n}"), "start_date", F.col("first_close").alias(f"first{n}"),
                            F.col("last_year").alias(f"last_year{n}")) for n in (1, 2))
    based = reqs.join(f1, ["ticker1", "start_date"]).join(f2, ["ticker2", "start_date"]).select(
        "*", F.least("first1", "first2").alias("base_price"),
        F.sequence(F.year("start_date"), F.greatest("last_year1", "last_year2")).alias("years"))
    based = based.select(*REQUEST_KEY, "first1", "first2", "base_price", "years")
    per_day = side_by_side(based, history, ["close"]).where(F.col("trade_date") >= F.col("start_date"))
    rebased = [(F.try_divide(F.col(f"close{n}"), F.col(f"first{n}")) * F.col("base_price")).alias(f"normalized{n}")
               for n in (1, 2)]

    tickers = keys.select("ticker").distinct()
    latest = pf.latest_profiles(profile_raw)
    return {
        "grid": grid,
        "price_overlay": per_day.select(*REQUEST_KEY, "trade_date", "close1", "close2"),
        "normalized_overlay": per_day.select(*REQUEST_KEY, "trade_date", *rebased),
        "profile_cards": pf.profile_card(tickers, latest),
        "headlines": news.news_digest(news.top_news(news.current_feeds(news_raw), 5))
        .join(tickers, "ticker", "left_semi"),
    }


def write_request_outputs(outputs: dict[str, DataFrame], out_dir: str) -> list[str]:
    """Write each output of :func:`request_outputs` under ``out_dir``, replacing
    earlier runs; returns the written folders."""
    written = []
    for name, df in outputs.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        written.append(path)
    return written
