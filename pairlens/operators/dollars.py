"""Comparing tickers of different currencies in dollars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlens.functions.columns import DEFAULT_STAKE, scaled_ratio, usable
from pairlens.operators.asof import latest_at_or_before
from pairlens.operators.pairs import PAIR, comparison_grid, scoreboard, side_values
from pairlens.operators.series import first_closes
from pairlens.operators.yearly import yearly_return

# Days of exchange rates that are searched together.
RATE_DAYS = 64


def dollar_closes(closes: DataFrame, listings: DataFrame, rates: DataFrame) -> DataFrame:
    """``ticker, currency, trade_date, close`` with the close in dollars.

    A close is multiplied by the latest known rate of its currency on or before its date; closes without a
    currency or such a rate are dropped. Each currency and date is looked up once, whatever the number of tickers.
    """
    listed = listings.where("currency IS NOT NULL").groupBy("ticker").agg(F.max("currency").alias("currency"))
    priced = closes.select("ticker", "trade_date", "close").join(listed, "ticker")
    known = (rates.where(usable("usd_per_unit")).groupBy("currency", "rate_date").agg(F.max("usd_per_unit").alias("entry"))
             .select("currency", F.unix_date("rate_date").alias("day"), "entry"))
    days = priced.where("currency != 'USD'").select("currency", F.unix_date("trade_date").alias("day")).distinct()
    found = latest_at_or_before(days, known, "currency", "day", RATE_DAYS).select(
        "currency", F.date_from_unix_date("day").alias("trade_date"), F.col("found").alias("rate"))
    rate = F.when(F.col("currency") == "USD", F.lit(1.0)).otherwise(F.col("rate"))
    return (priced.join(found, ["currency", "trade_date"], "left").withColumn("rate", rate).where("rate IS NOT NULL")
            .select("ticker", "currency", "trade_date", (F.col("close") * F.col("rate")).alias("close")))


def dollar_comparison(pairs: DataFrame, in_dollars: DataFrame, stake: float = DEFAULT_STAKE) -> DataFrame:
    """Per pair whose sides both have dollar closes: currencies, first dates, what ``stake`` became, and the score of years.

    ``in_dollars`` comes from :func:`dollar_closes`; it is read several times, so store it first.
    """
    ends = first_closes(in_dollars).join(in_dollars.groupBy("ticker").agg(F.max("currency").alias("currency")), "ticker").select(
        "ticker", "currency", "first_date", scaled_ratio(F.col("last_close"), F.col("first_close"), stake).alias("final_value"))
    scores = scoreboard(comparison_grid(yearly_return(in_dollars), pairs))
    out = pairs.select(*PAIR)
    for n in (1, 2):
        out = out.join(side_values(ends, n, {"currency": f"currency{n}", "first_date": f"start{n}", "final_value": f"final_value{n}"}), f"ticker{n}")
    return out.join(scores, list(PAIR), "left").select(
        *PAIR, "currency1", "currency2", "start1", "start2", "final_value1", "final_value2",
        *(F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("wins1", "wins2", "ties")))
