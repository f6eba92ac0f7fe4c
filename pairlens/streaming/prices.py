"""Streaming maintenance of the clean price table and of the pair scoreboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlens.functions.columns import DEFAULT_START_DATE, trade_date, usable
from pairlens.operators.bars import BAR_VALUE_COLUMNS
from pairlens.operators.pairs import PAIR, comparison_grid, requested_pairs, scoreboard
from pairlens.operators.yearly import yearly_return
from pairlens.plans import maintained as mt
from pairlens.streaming.sources import run_to_end, stream_table

BAR_KEYS = ("ticker", "trade_date")
BAR_ORDER = ("fetched_at", "fetch_id", "bar_time")


def bar_versions(raw: DataFrame) -> DataFrame:
    """Raw bars in the maintained clean table's row form, with its partition."""
    return raw.select(
        "ticker", trade_date().alias("trade_date"), *BAR_ORDER, *BAR_VALUE_COLUMNS
    ).withColumn(mt.PART, mt.month_part("trade_date"))


def merge_bars(spark: SparkSession, table: str, raw: DataFrame) -> int:
    """Upsert a batch of raw bars into the clean price table at ``table``.

    A copy replaces the stored bar only if its ``(fetched_at, fetch_id)`` is
    greater; copies inside the batch resolve the same way; nothing is deleted.
    """
    return mt.merge_greatest(spark, table, bar_versions(raw), BAR_KEYS, BAR_ORDER)


def clean_price_table(spark: SparkSession, table: str) -> DataFrame:
    """The clean price table in its published columns."""
    return mt.read_table(spark, table).select(
        "ticker", "trade_date", *BAR_VALUE_COLUMNS, "fetch_id", "fetched_at")


def stream_price_history(spark: SparkSession, base: str, target: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep ``target/prices`` current from the raw bar stream of ``base``.

    Progress lives in ``target/_progress``; running the job again after a stop
    resumes from there, and a replayed micro-batch merges to the same table.
    """
    table = f"{target}/prices"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        merge_bars(spark, table, batch)
        batch.unpersist()

    query = (stream_table(spark, base, "price_history", max_files_per_trigger)
             .writeStream.foreachBatch(upsert)
             .option("checkpointLocation", f"{target}/_progress/prices")
             .trigger(availableNow=True).start())
    run_to_end(query)
    return clean_price_table(spark, table)


# --- scoreboard --------------------------------------------------------------

def _yearly_for(spark: SparkSession, prices_table: str, tickers: DataFrame,
                start_date=DEFAULT_START_DATE) -> DataFrame:
    """Yearly returns of ``tickers`` from the maintained clean price table."""
    bars = mt.read_table(spark, prices_table).join(tickers, "ticker", "left_semi")
    closes = (bars.where(usable("close") & (F.col("trade_date") >= F.lit(start_date).cast("date")))
              .select("ticker", "trade_date", "close"))
    return yearly_return(closes)


def _rescore(spark: SparkSession, target: str, pairs: DataFrame) -> None:
    """Recompute and store the scoreboard rows of ``pairs``.

    Pairs that lost all common years get a tombstone (``live = false``).
    """
    prices_table = f"{target}/prices"
    if not mt.table_exists(spark, prices_table):
        return
    pairs = pairs.select(*PAIR).distinct().persist()
    tickers = (pairs.select(F.col("ticker1").alias("ticker"))
               .union(pairs.select(F.col("ticker2").alias("ticker"))).distinct())
    yearly = _yearly_for(spark, prices_table, tickers)
    scores = scoreboard(comparison_grid(yearly, pairs))
    rows = (pairs.join(scores, list(PAIR), "left")
            .select(*PAIR, "wins1", "wins2", "ties", F.col("wins1").isNotNull().alias("live"))
            .withColumn(mt.PART, mt.bucket_part(*PAIR)))
    mt.replace_keys(spark, f"{target}/scoreboard", rows, PAIR)
    pairs.unpersist()


def stream_scoreboard(spark: SparkSession, base: str, target: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep every requested pair's scoreboard current while bars and requests stream in.

    A bar batch is merged into the clean price table, then the scoreboards of
    the pairs that name any ticker of the batch are recomputed, so a late or
    revised bar revises past years. A request batch adds its new pairs to the
    pair table and scores them.
    """
    pairs_table = f"{target}/pairs"

    def on_requests(batch: DataFrame, batch_id: int) -> None:
        new_pairs = requested_pairs(batch).withColumn(mt.PART, mt.bucket_part(*PAIR)).persist()
        mt.merge_greatest(spark, pairs_table, new_pairs, PAIR, [])
        _rescore(spark, target, new_pairs)
        new_pairs.unpersist()

    def on_bars(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        merge_bars(spark, f"{target}/prices", batch)
        if mt.table_exists(spark, pairs_table):
            touched = batch.select("ticker").distinct()
            pairs = mt.read_table(spark, pairs_table)
            affected = (pairs.join(touched.withColumnRenamed("ticker", "ticker1"), "ticker1", "left_semi")
                        .unionByName(pairs.join(touched.withColumnRenamed("ticker", "ticker2"),
                                                "ticker2", "left_semi")))
            _rescore(spark, target, affected)
        batch.unpersist()

    for name, handler in (("comparison_requests", on_requests), ("price_history", on_bars)):
        query = (stream_table(spark, base, name, max_files_per_trigger)
                 .writeStream.foreachBatch(handler)
                 .option("checkpointLocation", f"{target}/_progress/{name}")
                 .trigger(availableNow=True).start())
        run_to_end(query)
    if not mt.table_exists(spark, f"{target}/scoreboard"):
        return spark.createDataFrame([], "ticker1 string, ticker2 string, wins1 bigint, wins2 bigint, ties bigint")
    return (mt.read_table(spark, f"{target}/scoreboard").where("live")
            .select(*PAIR, "wins1", "wins2", "ties"))
