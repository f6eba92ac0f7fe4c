"""Daily returns: dividends reinvested, and how closely two tickers move together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairlens.functions.columns import usable
from pairlens.operators.asof import latest_at_or_before
from pairlens.operators.axis import side_by_side
from pairlens.operators.pairs import PAIR, comparable_pairs

# Trading days of a ticker that are searched together for the next usable bar.
BAR_DAYS = 64


def tradable(closes: DataFrame) -> DataFrame:
    """Closes from which a return can be computed: neither null, NaN nor 0."""
    return closes.where(usable("close") & (F.col("close") != 0))


def total_return_prices(bars: DataFrame) -> DataFrame:
    """The dividend-adjusted close of every usable bar, as if each dividend bought more at that bar's close.

    ``bars`` holds the winning copies (``ticker, trade_date, close, dividends``). A dividend on an unusable bar counts for the
    ticker's next usable one; dividends after the last are ignored. The product of all later growth is
    taken within each year first and then over the years, so a long series is spread over its years.
    """
    bars = bars.select("ticker", "trade_date", "close", F.coalesce("dividends", F.lit(0.0)).alias("dividends"))
    good = tradable(bars)
    stranded = bars.where(~F.coalesce(usable("close") & (F.col("close") != 0), F.lit(False)) & (F.col("dividends") != 0))
    # the next bar is the latest one at or before a date when dates run backwards
    back = (-F.unix_date("trade_date")).alias("back")
    moved = (latest_at_or_before(stranded.select("ticker", back, "dividends"),
                                 good.select("ticker", back, F.col("trade_date").alias("entry")), "ticker", "back", BAR_DAYS)
             .where("found IS NOT NULL").groupBy("ticker", F.col("found").alias("trade_date")).agg(F.sum("dividends").alias("moved")))
    dividend = F.col("dividends") + F.coalesce("moved", F.lit(0.0))
    rows = good.join(moved, ["ticker", "trade_date"], "left").select(
        "ticker", "trade_date", "close", dividend.alias("dividend"), (1 + dividend / F.col("close")).alias("growth"),
        F.year("trade_date").alias("year"))
    after = Window.partitionBy("ticker").orderBy(F.col("year").desc()).rowsBetween(Window.unboundedPreceding, -1)
    years = rows.groupBy("ticker", "year").agg(F.product("growth").alias("growth")).select(
        "ticker", "year", F.coalesce(F.product("growth").over(after), F.lit(1.0)).alias("later_years"))
    later = Window.partitionBy("ticker", "year").orderBy(F.col("trade_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("later", F.coalesce(F.product("growth").over(later), F.lit(1.0))).join(years, ["ticker", "year"])
            .select("ticker", "trade_date", "close", "dividend", (F.col("close") / (F.col("later") * F.col("later_years"))).alias("adjusted_close")))


def daily_returns(closes: DataFrame) -> DataFrame:
    """``ticker, trade_date, previous, ret``: each tradable close over the ticker's previous one, less 1, and that one's date.

    The first close of a ticker has no return and no row. A ticker has one row per trading day at most, whatever its number of deliveries.
    """
    order = Window.partitionBy("ticker").orderBy("trade_date")
    return (tradable(closes).select("ticker", "trade_date", F.lag("trade_date").over(order).alias("previous"),
                                    (F.col("close") / F.lag("close").over(order) - 1).alias("ret"))
            .where("previous IS NOT NULL"))


def pair_return_correlation(pairs: DataFrame, closes: DataFrame) -> DataFrame:
    """Pearson correlation of both sides' daily returns, over the days on which both span the same dates.

    Null with fewer than two such days, or if the returns of a side are all equal. The days of a pair are folded into sums
    around their means where they are laid out; such sums can be merged and stay exact for small returns.
    """
    returns = daily_returns(closes).select("ticker", "trade_date", "ret", F.unix_date("previous").cast("double").alias("previous"))
    years = returns.groupBy("ticker").agg(F.collect_set(F.year("trade_date")).alias("years"))
    met = pairs.select(*PAIR)
    for n in (1, 2):
        met = met.join(years.select(F.col("ticker").alias(f"ticker{n}"), F.col("years").alias(f"years{n}")), f"ticker{n}")
    met = met.select(*PAIR, F.array_intersect("years1", "years2").alias("years"))
    days = side_by_side(met, returns, ["ret", "previous"]).where("previous1 = previous2")
    x, y = F.col("ret1"), F.col("ret2")
    sums = days.groupBy(*PAIR).agg(
        F.count("*").alias("days"), F.covar_pop(x, y).alias("both"), F.var_pop(x).alias("one"), F.var_pop(y).alias("two"),
        ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("varied"))
    correlation = F.when(F.col("varied"), F.try_divide("both", F.sqrt(F.col("one") * F.col("two"))))
    return comparable_pairs(pairs, tradable(closes)).join(sums, list(PAIR), "left").select(
        *PAIR, F.coalesce("days", F.lit(0).cast("bigint")).alias("days"), correlation.alias("correlation"))
