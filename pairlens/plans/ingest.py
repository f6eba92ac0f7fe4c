"""Jobs that write the service's tables: ingestion, merges, quarantines, archives.

Each job checks its input columns from the schema alone, before any row is
read, writes its tables with Spark's writers and returns a small report.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairlens.functions.columns import trade_date
from pairlens.functions.payloads import utc_date
from pairlens.operators.bars import REQUIRED_BAR_COLUMNS, latest_bars
from pairlens.operators.news import article_sightings, current_feeds, fold_sightings, news_quarantine
from pairlens.operators.profiles import latest_profiles, profile_history, profile_quarantine, valid_profile_rows
from pairlens.operators.requests import clean_requests
from pairlens.plans import maintained as mt
from pairlens.session import Materializer
from pairlens.sources.tables import require_columns
from pairlens.streaming.prices import clean_price_table, merge_bars


def ingest_price_history(raw: DataFrame, out_path: str) -> dict:
    """Write the clean daily price table to ``out_path``, replacing it, and report
    raw rows, bars and bars with a null, NaN or zero close.

    The table is partitioned by trade year and sorted by ticker inside each
    file, so scans by date prune folders and scans by ticker skip row groups.
    """
    require_columns(raw, REQUIRED_BAR_COLUMNS, "price history")
    clean = latest_bars(raw).withColumn(mt.PART, F.year("trade_date"))
    (mt.spread_by_part(clean, "ticker", "trade_date")
     .write.mode("overwrite").partitionBy(mt.PART).parquet(out_path))
    stored = raw.sparkSession.read.parquet(out_path)
    counts = stored.agg(
        F.count("*").alias("bars"),
        F.count_if(F.col("close").isNull()).alias("null_close"),
        F.count_if(F.isnan("close")).alias("nan_close"),
        F.count_if(F.col("close") == 0).alias("zero_close"),
    ).first().asDict()
    counts["raw_rows"] = raw.count()
    return counts


def merge_price_batches(spark: SparkSession, table: str, batches: Iterable[DataFrame]) -> DataFrame:
    """Upsert each batch of raw bars into the stored clean table at ``table``.

    A batch row replaces the stored bar only if its ``(fetched_at, fetch_id)``
    is greater; new bars are inserted; nothing is deleted; applying a batch
    twice changes nothing. The result equals a full rebuild whatever the split
    and order of the batches.
    """
    for batch in batches:
        merge_bars(spark, table, batch)
    return clean_price_table(spark, table)


def merge_log(raw: DataFrame) -> DataFrame:
    """What each collection run would change if the runs were merged into an empty price table one after the other.

    Runs are merged in the order in which they were completed (their greatest ``fetched_at``, then ``fetch_id``). A bar a run delivers
    is inserted if the table lacks it, replaces the stored copy if its ``(fetched_at, fetch_id)`` is greater, and is stale otherwise.
    Returns per run ``fetch_id, completed_at, bars, inserted, replaced, stale`` and ``table_bars``, the bars in the table after it.

    Nothing is merged to find this out. The stored copy of a bar before a run is the greatest of the earlier runs', so one
    pass over the deliveries of each bar tells what happened to all of them.
    """
    require_columns(raw, REQUIRED_BAR_COLUMNS, "price history")
    copies = raw.groupBy("fetch_id", "ticker", trade_date().alias("trade_date")).agg(F.max("fetched_at").alias("fetched_at"))
    runs = raw.groupBy("fetch_id").agg(F.max("fetched_at").alias("completed_at"))
    earlier = (Window.partitionBy("ticker", "trade_date").orderBy("completed_at", "fetch_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    copy = F.struct("fetched_at", "fetch_id")
    judged = copies.join(runs, "fetch_id").select("fetch_id", "completed_at", copy.alias("copy"), F.max(copy).over(earlier).alias("stored"))
    log = judged.groupBy("fetch_id", "completed_at").agg(
        F.count("*").alias("bars"), F.count_if(F.col("stored").isNull()).alias("inserted"),
        F.count_if(F.col("copy") > F.col("stored")).alias("replaced"), F.count_if(F.col("copy") < F.col("stored")).alias("stale"))
    # the table's size is summed up within each day and over the days before it, so no task orders all runs
    log = log.withColumn("day", utc_date("completed_at"))
    days = log.groupBy("day").agg(F.sum("inserted").alias("n"))
    before = days.select("day", (F.sum("n").over(Window.orderBy("day")) - F.col("n")).alias("before"))
    within = Window.partitionBy("day").orderBy("completed_at", "fetch_id").rowsBetween(Window.unboundedPreceding, 0)
    return log.join(before, "day").select("fetch_id", "completed_at", "bars", "inserted", "replaced", "stale",
                                          (F.col("before") + F.sum("inserted").over(within)).alias("table_bars"))


def update_profile_history(spark: SparkSession, folder: str, snapshots: DataFrame, buckets: int = 16) -> DataFrame:
    """Bring the stored validity intervals of profiles up to date with new snapshots, and return them.

    ``folder`` holds the snapshots seen so far and the intervals that follow from them, both by ticker. New snapshots are
    added, and the intervals of the tickers they name are worked out again: the open interval is closed, and a
    snapshot that arrives late splits or joins older ones. Snapshots may come in any order and more than once.
    Use the same number of ``buckets`` for all updates of a folder, more for more tickers.
    """
    seen, history = f"{folder}/snapshots", f"{folder}/intervals"
    new = (valid_profile_rows(snapshots).select("ticker", "fetched_at", "payload")
           .withColumn(mt.PART, mt.bucket_part("ticker", buckets=buckets)))
    new = Materializer(spark, "profile-snapshots")(new)
    mt.merge_greatest(spark, seen, new, ["ticker", "fetched_at"], ["payload"])
    named = new.select("ticker", mt.PART).distinct()
    parts = [r[0] for r in named.select(mt.PART).distinct().collect()]
    if parts:
        known = mt.read_table(spark, seen, parts).join(named.select("ticker"), "ticker", "left_semi")
        changed = profile_history(known).withColumn(mt.PART, mt.bucket_part("ticker", buckets=buckets))
        mt.replace_keys(spark, history, changed, ["ticker"])
    elif not mt.table_exists(spark, history):
        return profile_history(snapshots)
    return mt.read_table(spark, history)


def ingest_profiles(raw: DataFrame, profiles_path: str, quarantine_path: str) -> dict:
    """Write the latest valid profile per ticker and the quarantined rows."""
    require_columns(raw, ("ticker", "fetched_at", "payload"), "profile payloads")
    latest_profiles(raw).write.mode("overwrite").parquet(profiles_path)
    profile_quarantine(raw).write.mode("overwrite").parquet(quarantine_path)
    spark = raw.sparkSession
    return {"profiles": spark.read.parquet(profiles_path).count(),
            "quarantined": spark.read.parquet(quarantine_path).count()}


def ingest_news_feeds(raw: DataFrame, feeds_path: str, quarantine_path: str) -> dict:
    """Write each ticker's current feed and the quarantined rows."""
    require_columns(raw, ("ticker", "fetched_at", "payload"), "news payloads")
    current_feeds(raw).write.mode("overwrite").parquet(feeds_path)
    news_quarantine(raw).write.mode("overwrite").parquet(quarantine_path)
    spark = raw.sparkSession
    return {"articles": spark.read.parquet(feeds_path).count(),
            "quarantined": spark.read.parquet(quarantine_path).count()}


def append_article_sightings(raw: DataFrame, archive_path: str) -> DataFrame:
    """Append the article sightings of new snapshots and return the archive, one row per article.

    Stored rows are never rewritten: the archive keeps one row per article,
    ticker and snapshot, and is folded when it is read. A snapshot delivered again
    adds rows that the fold ignores, so a repeated run changes no result.
    """
    article_sightings(raw).write.mode("append").parquet(archive_path)
    return fold_sightings(raw.sparkSession.read.parquet(archive_path))


def write_clean_requests(requests: DataFrame, prices: DataFrame, valid_path: str, rejected_path: str) -> dict:
    """Write valid requests and, separately, rejected ones with their reason."""
    clean = clean_requests(requests, prices)
    clean.where("valid").write.mode("overwrite").parquet(valid_path)
    clean.where("NOT valid").write.mode("overwrite").parquet(rejected_path)
    spark = requests.sparkSession
    return {"valid": spark.read.parquet(valid_path).count(), "rejected": spark.read.parquet(rejected_path).count()}
