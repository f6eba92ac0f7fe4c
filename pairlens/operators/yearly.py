"""Calendar-year performance of every ticker.

A yearly return is the percent change from the year's first to its last close,
within the year, not from the previous year's end. These tables are small
(tickers x years), so everything downstream of them joins cheaply; the work is
the single ``(ticker, year)`` aggregation over the daily closes, which Spark
performs in two phases (partial per map task, final after the shuffle).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairlens.functions.columns import pct_change


def yearly_endpoints(closes: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """First and last usable close of every series in every calendar year.

    ``closes`` holds ``*keys, trade_date, close`` with one row per series and
    date. A year with one bar has equal endpoints; partial years count.
    """
    keys = list(keys)
    return (
        closes.groupBy(*keys, F.year("trade_date").alias("year"))
        .agg(
            F.min("trade_date").alias("first_date"),
            F.min_by("close", "trade_date").alias("first_close"),
            F.max("trade_date").alias("last_date"),
            F.max_by("close", "trade_date").alias("last_close"),
        )
    )


def yearly_return(closes: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """``(last - first) / first * 100`` per series and year.

    A year whose first close is 0 has no return and no row; a one-bar year
    gives 0.
    """
    keys = list(keys)
    ends = yearly_endpoints(closes, keys)
    return (
        ends.where(F.col("first_close") != 0)
        .select(*keys, "year",
                pct_change(F.col("first_close"), F.col("last_close")).alias("return_pct"))
    )


def best_worst_year(yearly: DataFrame) -> DataFrame:
    """Each ticker's best and worst year; ties go to the earliest year."""
    best = F.max(F.struct(F.col("return_pct"), (-F.col("year")).alias("neg_year")))
    worst = F.min(F.struct(F.col("return_pct"), F.col("year")))
    return (
        yearly.groupBy("ticker")
        .agg(F.count("*").alias("years"), best.alias("b"), worst.alias("w"))
        .select(
            "ticker", "years",
            (-F.col("b.neg_year")).cast("int").alias("best_year"),
            F.col("b.return_pct").alias("best_return"),
            F.col("w.year").cast("int").alias("worst_year"),
            F.col("w.return_pct").alias("worst_return"),
        )
    )


def yearly_return_ranks(yearly: DataFrame) -> DataFrame:
    """Rank tickers against each other within each year; equal returns share
    a rank. ``percentile`` is 100 for the best and 0 for the worst.

    Tickers are first counted per year and whole percent of return. A ticker's
    rank is the number of tickers in higher percents plus its rank inside its own, so
    no task sorts all tickers of a year.
    """
    rows = yearly.select("ticker", "year", "return_pct", F.floor("return_pct").alias("whole"))
    by_year = Window.partitionBy("year")
    higher = by_year.orderBy(F.col("whole").desc()).rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("year", "whole").agg(F.count("*").alias("n")).select(
        "year", "whole", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("higher"),
        F.sum("n").over(by_year).alias("tickers"))
    inside = F.rank().over(Window.partitionBy("year", "whole").orderBy(F.col("return_pct").desc()))
    ranked = rows.join(counts, ["year", "whole"]).select(
        "ticker", "year", "return_pct", (F.col("higher") + inside).cast("int").alias("rank"), "tickers")
    pct = F.when(F.col("tickers") == 1, F.lit(100.0)).otherwise(
        (F.col("tickers") - F.col("rank")) / (F.col("tickers") - 1) * 100.0)
    return ranked.withColumn("percentile", pct)


def approx_return_quantiles(yearly: DataFrame, quantiles=(0.1, 0.5, 0.9),
                            accuracy: int = 10000) -> DataFrame:
    """The 10th, 50th and 90th percentile of yearly returns, per year.

    ``percentile_approx`` keeps a bounded summary per group and merges partial
    summaries across tasks; each answer is one of the inputs and its rank is
    off by at most ``n / accuracy``.
    """
    q = F.percentile_approx("return_pct", list(quantiles), accuracy)
    return (
        yearly.groupBy("year")
        .agg(F.count("*").alias("n"), q.alias("q"))
        .select(F.col("year").cast("int").alias("year"), "n",
                F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))
    )
