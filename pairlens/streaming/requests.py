"""Streaming request counts: demand per pair and requests per clock hour.

Both jobs let Spark's state store do the deduplication (by ``request_id``)
and the running aggregation. Demand per pair runs in update mode: every micro-batch emits the
current value of each changed key, which is then written over the stored row. Hours are
appended once, when they can no longer change.
A replayed micro-batch writes the same values again, so the tables stay
exact across restarts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairlens.operators.pairs import PAIR
from pairlens.operators.requests import pair_requests
from pairlens.plans import maintained as mt
from pairlens.sources.tables import read_table
from pairlens.streaming.sources import run_to_end, stream_table

BUCKETS = 16

# Event-time lateness the hourly counts accept: 7 days. The watermark is kept on the
# hour's end, which is up to an hour after the request, and stays just short of a full hour,
# so an hour is closed only when a request more than the lateness past its end has been seen.
HOUR_MICROS = 3_600_000_000
WATERMARK_DELAY = "7 days 1 hour 1 millisecond"


def _demand_for_buckets(spark: SparkSession, sessions_table: str, buckets: list) -> DataFrame:
    rows = mt.read_table(spark, sessions_table, buckets)
    return (rows.groupBy(*PAIR)
            .agg(F.sum("n").alias("requests"), F.count("*").alias("sessions"),
                 F.min("first_requested").alias("first_requested"),
                 F.max("last_requested").alias("last_requested"))
            .withColumn(mt.PART, mt.bucket_part(*PAIR, buckets=BUCKETS)))


def stream_pair_demand(spark: SparkSession, base: str, target: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Running requests, sessions and first/last request time per normalised pair.

    The state store remembers every counted ``request_id``, so a retried log
    row in a later micro-batch is not counted again. Per (pair, session) the
    running count is kept in ``target/pair_sessions``; the pair demand table
    ``target/pair_demand`` is recomputed for the pair buckets a batch touches.
    """
    sessions_table, demand_table = f"{target}/pair_sessions", f"{target}/pair_demand"
    rows = pair_requests(stream_table(spark, base, "comparison_requests", max_files_per_trigger))
    per_session = (rows.dropDuplicates(["request_id"])
                   .groupBy(*PAIR, "session_id")
                   .agg(F.count("*").alias("n"), F.min("requested_at").alias("first_requested"),
                        F.max("requested_at").alias("last_requested")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn(mt.PART, mt.bucket_part(*PAIR, buckets=BUCKETS)).persist()
        buckets = [r[0] for r in batch.select(mt.PART).distinct().collect()]
        mt.replace_keys(spark, sessions_table, batch, [*PAIR, "session_id"])
        if buckets:
            mt.replace_keys(spark, demand_table, _demand_for_buckets(spark, sessions_table, buckets), PAIR)
        batch.unpersist()

    query = (per_session.writeStream.outputMode("update").foreachBatch(upsert)
             .option("checkpointLocation", f"{target}/_progress/pair_demand")
             .trigger(availableNow=True).start())
    run_to_end(query)
    if not mt.table_exists(spark, demand_table):
        return spark.createDataFrame([], "ticker1 string, ticker2 string, requests bigint, sessions bigint, "
                                         "first_requested timestamp, last_requested timestamp")
    return mt.read_table(spark, demand_table).select(
        *PAIR, "requests", "sessions", "first_requested", "last_requested")


def _append_hours(per_session: DataFrame, batch_id: int, folder: str) -> None:
    """Store the hours that one micro-batch closed; a repeated micro-batch writes the same folder again."""
    (per_session.groupBy("window_end").agg(F.sum("n").alias("requests"), F.count("*").alias("sessions"))
     .write.mode("overwrite").parquet(f"{folder}/batch={batch_id}"))


def _end_of_hour() -> Column:
    """The end of the UTC clock hour of a request."""
    return F.timestamp_micros((F.floor(F.unix_micros("requested_at") / F.lit(HOUR_MICROS)) + 1) * F.lit(HOUR_MICROS))


def stream_request_counts(spark: SparkSession, base: str, target: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Requests and sessions per UTC clock hour of request time, from the log stream.

    An hour is closed when a request more than the allowed lateness past its end has been read. It is then appended
    once to ``target/final_hours`` and never changed. Repeated ``request_id`` are ignored. What the stream remembers of an hour is
    dropped when the hour is closed, so state is bounded by the allowed lateness.

    The hours still open when the log has been read to its end are not stored: a later run may add to them. They
    are counted from the log itself and returned together with the closed ones.
    """
    folder = f"{target}/final_hours"
    raw = stream_table(spark, base, "comparison_requests", max_files_per_trigger)
    per_session = (raw.select("request_id", "session_id", _end_of_hour().alias("window_end"))
                   .withWatermark("window_end", WATERMARK_DELAY)
                   .dropDuplicates(["request_id", "window_end"])
                   .groupBy("window_end", "session_id").agg(F.count("*").alias("n")))
    query = (per_session.writeStream.outputMode("append").foreachBatch(lambda batch, number: _append_hours(batch, number, folder))
             .option("checkpointLocation", f"{target}/_progress/hourly")
             .trigger(availableNow=True).start())
    run_to_end(query)
    closed = spark.read.schema("window_end timestamp, requests long, sessions long, batch long").parquet(folder).drop("batch")
    last = closed.agg(F.max("window_end")).first()[0]
    log = read_table(spark, base, "comparison_requests")
    # the last closed hour ends where the first open one may begin
    rest = log if last is None else log.where(F.col("requested_at") >= F.lit(last))
    still_open = rest.groupBy(_end_of_hour().alias("window_end")).agg(
        F.count_distinct("request_id").alias("requests"), F.count_distinct("session_id").alias("sessions"))
    return closed.unionByName(still_open).select(
        (F.col("window_end") - F.expr("INTERVAL 1 HOUR")).alias("window_start"), "window_end", "requests", "sessions")
