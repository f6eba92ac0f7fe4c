"""From delivered bars to clean daily closes.

The market-data feed delivers the same (ticker, trading date) many times: the
daily run, re-fetches of a window and full re-deliveries after a split, plus
exact retries. The copy with the greatest ``(fetched_at, fetch_id)`` is the
truth for that bar.

The pick is one aggregation keyed by ``(ticker, trade_date)`` over the greatest
struct, so Spark combines copies on the map side before the shuffle: a ticker
that is re-fetched hundreds of times per day still ships one row per bar and
map task. The key is fine grained (one bar), so a hot ticker spreads over as
many shuffle keys as it has trading days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlens.functions.columns import (
    DEFAULT_START_DATE,
    bar_time_on_or_after,
    trade_date,
    usable,
)
from pairlens.sources.tables import require_columns

# Columns the bar pick cannot do without.
REQUIRED_BAR_COLUMNS = ("ticker", "bar_time", "close", "fetch_id", "fetched_at")

BAR_VALUE_COLUMNS = ("open", "high", "low", "close", "volume", "dividends", "stock_splits")

CLEAN_BAR_COLUMNS = ("ticker", "trade_date", *BAR_VALUE_COLUMNS, "fetch_id", "fetched_at")


def _restricted(raw: DataFrame, start_date) -> DataFrame:
    require_columns(raw, REQUIRED_BAR_COLUMNS, "price history")
    if start_date is None:
        return raw
    # A filter on the key commutes with the per-key pick; written on the raw
    # text column it reaches the Parquet scan as a pushed filter.
    return raw.where(bar_time_on_or_after(start_date))


def latest_bars(raw: DataFrame, start_date=None) -> DataFrame:
    """One row per (ticker, trade_date): the winning copy, values as delivered.

    Null, NaN and zero closes are kept; later analyses drop what they cannot
    use. Exact duplicates and arrival order do not matter. When two different
    copies tie on ``(fetched_at, fetch_id)`` the struct order falls through to
    the bar text and the values, so the result is still deterministic.
    """
    raw = _restricted(raw, start_date)
    winner = F.max(F.struct(
        F.col("fetched_at"), F.col("fetch_id"), F.col("bar_time"),
        *[F.col(c) for c in BAR_VALUE_COLUMNS],
    )).alias("w")
    picked = raw.groupBy(F.col("ticker"), trade_date().alias("trade_date")).agg(winner)
    return picked.select(
        "ticker", "trade_date",
        *[F.col(f"w.{c}").alias(c) for c in BAR_VALUE_COLUMNS],
        F.col("w.fetch_id").alias("fetch_id"), F.col("w.fetched_at").alias("fetched_at"),
    )


def winning_closes(raw: DataFrame, start_date=None) -> DataFrame:
    """``ticker, trade_date, close`` of every bar's winning copy, any close.

    The narrow form of :func:`latest_bars`: only the columns the close needs
    are read and shuffled. The delivery order is one number, the time in microseconds
    and then the whole range of ``fetch_id``, because a maximum over numbers runs as a hash
    aggregate and one over structs has to sort the feed first.
    """
    raw = _restricted(raw, start_date)
    time = F.unix_micros("fetched_at").cast("decimal(17,0)") * F.lit(str(10**20)).cast("decimal(21,0)")
    place = F.col("fetch_id").cast("decimal(20,0)") + F.lit(str(2**63)).cast("decimal(19,0)")
    latest = F.max_by("close", (time + place).cast("decimal(38,0)")).alias("close")
    return raw.groupBy(F.col("ticker"), trade_date().alias("trade_date")).agg(latest)


def close_series(raw: DataFrame, start_date=None) -> DataFrame:
    """The usable close series of every ticker: one valid close per trading date.

    A bar whose winning copy has a null or NaN close is left out, even when an
    older copy had a number; a zero close is kept. With ``start_date`` only
    bars on or after it are kept (inclusive, no end bound).
    """
    return winning_closes(raw, start_date).where(usable("close"))


def since_date(closes: DataFrame, start_date=DEFAULT_START_DATE) -> DataFrame:
    """Keep closes on or after ``start_date``; the bound is inclusive."""
    return closes.where(F.col("trade_date") >= F.lit(start_date).cast("date"))


def with_year(closes: DataFrame) -> DataFrame:
    """Add the calendar year of the exchange-local trading date."""
    return closes.withColumn("year", F.year("trade_date"))


def select_tickers(closes: DataFrame, tickers: DataFrame, column: str = "ticker") -> DataFrame:
    """Keep the closes of the tickers listed in ``tickers[column]``.

    A left semi join: a ticker listed many times still yields each close once,
    and the planner may broadcast the ticker list when its measured size allows.
    """
    wanted = tickers.select(F.col(column).alias("ticker")).where(F.col("ticker").isNotNull())
    return closes.join(wanted, "ticker", "left_semi")


def clean_closes(raw: DataFrame, start_date=DEFAULT_START_DATE) -> DataFrame:
    """The closes every analysis starts from: winning copies, usable closes,
    on or after ``start_date``."""
    return close_series(raw, start_date)
