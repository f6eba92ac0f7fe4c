"""Streaming maintenance of the latest profiles and of the news article log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlens.operators.news import articles, valid_feed_rows
from pairlens.operators.profiles import profile_fields, profile_quarantine, valid_profile_rows
from pairlens.plans import maintained as mt
from pairlens.streaming.sources import run_to_end, stream_table

BUCKETS = 16


def _quarantine(rows: DataFrame, batch_id: int, table: str) -> None:
    """Write this micro-batch's unusable rows to its own partition of ``table``;
    a replayed batch overwrites its earlier attempt."""
    (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table))


def stream_profile_latest(spark: SparkSession, base: str, target: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the latest valid profile of every ticker current from the snapshot stream.

    A held profile is replaced only by a valid snapshot with a greater
    ``(fetched_at, payload)``, so late snapshots never overwrite newer ones.
    Unusable rows go to ``target/quarantine``.
    """
    table = f"{target}/profiles"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        winners = (valid_profile_rows(batch)
                   .select("ticker", "fetched_at", "payload")
                   .withColumn(mt.PART, mt.bucket_part("ticker", buckets=BUCKETS)))
        mt.merge_greatest(spark, table, winners, ["ticker"], ["fetched_at", "payload"])
        _quarantine(profile_quarantine(batch), batch_id, f"{target}/quarantine")
        batch.unpersist()

    query = (stream_table(spark, base, "profile_payloads", max_files_per_trigger)
             .writeStream.foreachBatch(upsert)
             .option("checkpointLocation", f"{target}/_progress/profiles")
             .trigger(availableNow=True).start())
    run_to_end(query)
    if not mt.table_exists(spark, table):
        return profile_fields(spark.createDataFrame([], "ticker string, fetched_at timestamp, payload string"))
    return profile_fields(mt.read_table(spark, table))


def stream_news_articles(spark: SparkSession, base: str, target: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Deduplicate news articles by uuid as feed snapshots stream in.

    Each uuid keeps the snapshot where it was first seen (least ``fetched_at``,
    then least ticker). A copy that arrives later but was fetched earlier
    corrects the row; any other copy changes nothing.
    """
    table = f"{target}/articles"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        arts = (articles(valid_feed_rows(batch)).where(F.col("uuid").isNotNull())
                .select("uuid", F.col("fetched_at").alias("first_seen"), F.col("ticker").alias("first_ticker"),
                        "title", "link")
                .withColumn(mt.PART, mt.bucket_part("uuid", buckets=BUCKETS)))
        mt.merge_greatest(spark, table, arts, ["uuid"], ["first_seen", "first_ticker"], keep="min")

    query = (stream_table(spark, base, "news_payloads", max_files_per_trigger)
             .writeStream.foreachBatch(upsert)
             .option("checkpointLocation", f"{target}/_progress/articles")
             .trigger(availableNow=True).start())
    run_to_end(query)
    if not mt.table_exists(spark, table):
        return spark.createDataFrame(
            [], "uuid string, first_seen timestamp, first_ticker string, title string, link string")
    return mt.read_table(spark, table).select("uuid", "first_seen", "first_ticker", "title", "link")
