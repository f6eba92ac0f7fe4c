"""Pairs of tickers compared head to head, year by year.

Tickers and pairs are rows: every per-ticker result is computed once and then
joined to the pair table, so a ticker that appears in thousands of pairs is
aggregated only once. The per-ticker yearly table is small (tickers x years);
the planner broadcasts it when its measured size is under the broadcast
threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlens.functions.columns import normalized_ticker

PAIR = ("ticker1", "ticker2")


def normalized_requests(requests: DataFrame) -> DataFrame:
    """Requests with both typed symbols normalised (trimmed, upper cased,
    empty as null)."""
    return (requests
            .withColumn("ticker1", normalized_ticker("ticker1"))
            .withColumn("ticker2", normalized_ticker("ticker2")))


def requested_pairs(requests: DataFrame) -> DataFrame:
    """Distinct ordered ``(ticker1, ticker2)`` that users asked about.

    Rows with a null or empty side are dropped; self-pairs stay. The distinct
    is a two-phase aggregation, so the default pair that a tenth of all
    requests repeat collapses on the map side before the shuffle.
    """
    return (normalized_requests(requests)
            .select(*PAIR)
            .where(F.col("ticker1").isNotNull() & F.col("ticker2").isNotNull())
            .distinct())


def requested_tickers(requests: DataFrame) -> DataFrame:
    """Distinct normalised symbols named on either side of any request."""
    sides = normalized_requests(requests)
    named = sides.select(F.explode(F.array("ticker1", "ticker2")).alias("ticker"))
    return named.where(F.col("ticker").isNotNull()).distinct()


def side_values(per_ticker: DataFrame, side: int, renames: dict[str, str]) -> DataFrame:
    """``per_ticker`` keyed by ``ticker{side}`` with its columns renamed."""
    cols = [F.col("ticker").alias(f"ticker{side}")]
    cols += [F.col(src).alias(dst) for src, dst in renames.items()]
    return per_ticker.select(*cols)


def comparison_grid(yearly: DataFrame, pairs: DataFrame) -> DataFrame:
    """Both sides' yearly returns for every pair and every year both have."""
    y1 = side_values(yearly, 1, {"year": "year", "return_pct": "return1"})
    y2 = side_values(yearly, 2, {"year": "year", "return_pct": "return2"})
    return (pairs.select(*PAIR)
            .join(y1, "ticker1")
            .join(y2, ["ticker2", "year"])
            .select("ticker1", "ticker2", F.col("year").cast("int").alias("year"),
                    "return1", "return2"))


def yearly_winner(grid: DataFrame) -> DataFrame:
    """Winner of each common year on unrounded returns; a tie goes to ticker1
    and is flagged."""
    r1, r2 = F.col("return1"), F.col("return2")
    return grid.select(
        "ticker1", "ticker2", "year", "return1", "return2",
        F.when(r1 >= r2, F.col("ticker1")).otherwise(F.col("ticker2")).alias("winner"),
        (r1 == r2).alias("is_tie"),
    )


def direction(value) -> F.Column:
    """``gain`` when the return printed to two decimals is above zero, which is
    the same as ``value >= 0.005``."""
    return F.when(value >= 0.005, F.lit("gain")).otherwise(F.lit("no_gain"))


def return_direction(grid: DataFrame) -> DataFrame:
    """Mark each side's yearly return as a gain or not."""
    return grid.select("ticker1", "ticker2", "year",
                       direction(F.col("return1")).alias("direction1"),
                       direction(F.col("return2")).alias("direction2"))


def scoreboard(grid: DataFrame) -> DataFrame:
    """Years each side was strictly ahead, and the ties, per pair."""
    r1, r2 = F.col("return1"), F.col("return2")
    return grid.groupBy(*PAIR).agg(
        F.count_if(r1 > r2).alias("wins1"),
        F.count_if(r2 > r1).alias("wins2"),
        F.count_if(r1 == r2).alias("ties"),
    )


def tickers_with_data(closes: DataFrame) -> DataFrame:
    """Distinct tickers that have at least one usable close."""
    return closes.select("ticker").distinct()


def comparable_pairs(pairs: DataFrame, closes: DataFrame) -> DataFrame:
    """Pairs whose two sides both have usable closes."""
    present = tickers_with_data(closes)
    return (pairs.select(*PAIR)
            .join(present.withColumnRenamed("ticker", "ticker1"), "ticker1", "left_semi")
            .join(present.withColumnRenamed("ticker", "ticker2"), "ticker2", "left_semi"))


def pair_sides(pairs: DataFrame) -> DataFrame:
    """Each pair twice, once per side, with ``side`` and ``ticker`` added; other
    columns are carried along.

    Joining per-ticker rows to this long form feeds both sides through one
    join instead of two.
    """
    keep = [c for c in pairs.columns if c not in ("side", "ticker")]
    return pairs.select(*keep, F.explode(F.array(
        F.struct(F.lit(1).alias("side"), F.col("ticker1").alias("ticker")),
        F.struct(F.lit(2).alias("side"), F.col("ticker2").alias("ticker")),
    )).alias("s")).select(*keep, "s.side", "s.ticker")


def side_overlay(per_side: DataFrame, axis: str, value: str, names=("value1", "value2")) -> DataFrame:
    """Put side 1 and side 2 of ``per_side`` on one axis.

    ``per_side`` holds ``ticker1, ticker2, side, <axis>, <value>``. One
    aggregation by ``(pair, axis)`` equals a full outer join of the two sides,
    with a partial aggregation before the shuffle instead of two shuffled
    inputs. Values missing on one side stay null; nothing is carried forward.
    """
    v1 = F.max(F.when(F.col("side") == 1, F.col(value))).alias(names[0])
    v2 = F.max(F.when(F.col("side") == 2, F.col(value))).alias(names[1])
    return per_side.groupBy(*PAIR, axis).agg(v1, v2)


def yearly_overlay(yearly: DataFrame, pairs: DataFrame, closes: DataFrame) -> DataFrame:
    """Both sides' yearly returns on one year axis, each side with its own
    years, for pairs whose sides both have usable closes."""
    sides = pair_sides(comparable_pairs(pairs, closes))
    per_side = sides.join(yearly.select("ticker", "year", "return_pct"), "ticker")
    return (side_overlay(per_side, "year", "return_pct", ("return1", "return2"))
            .select("ticker1", "ticker2", F.col("year").cast("int").alias("year"),
                    "return1", "return2"))


def pair_status(pairs: DataFrame, closes: DataFrame, yearly: DataFrame) -> DataFrame:
    """Whether each requested pair can be compared, and how well its years line up.

    Unknown tickers are included with zero rows. The year sets are bounded by
    the calendar (one entry per year), not by the data volume.
    """
    rows = closes.groupBy("ticker").agg(F.count("*").alias("rows"))
    years = yearly.groupBy("ticker").agg(F.sort_array(F.collect_set("year")).alias("years"))
    stats = rows.join(years, "ticker", "left")
    s1 = side_values(stats, 1, {"rows": "rows1", "years": "years1"})
    s2 = side_values(stats, 2, {"rows": "rows2", "years": "years2"})
    joined = pairs.select(*PAIR).join(s1, "ticker1", "left").join(s2, "ticker2", "left")
    empty = F.array().cast("array<int>")
    y1 = F.coalesce(F.col("years1"), empty)
    y2 = F.coalesce(F.col("years2"), empty)
    rows1 = F.coalesce(F.col("rows1"), F.lit(0)).cast("bigint")
    rows2 = F.coalesce(F.col("rows2"), F.lit(0)).cast("bigint")
    return joined.select(
        "ticker1", "ticker2",
        rows1.alias("rows1"), rows2.alias("rows2"),
        ((rows1 > 0) & (rows2 > 0)).alias("comparable"),
        F.size(F.array_intersect(y1, y2)).cast("int").alias("common_years"),
        ((F.size(y1) > 0) & (y1 == y2)).alias("aligned"),
    )
