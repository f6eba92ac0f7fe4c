"""Jobs that write tables: what they write and what they report."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pairlens.operators import bars
from pairlens.plans import ingest, jobs, maintained as mt
from tests.compare import assert_same_frames


def _raw(spark, base, name):
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


def test_ingest_price_history_writes_and_reports(spark, tiny_dir, scratch_dir):
    raw = _raw(spark, tiny_dir, "price_history")
    out = os.path.join(scratch_dir, "prices")
    report = ingest.ingest_price_history(raw, out)
    stored = spark.read.parquet(out).drop("part")
    assert_same_frames(stored, bars.latest_bars(raw))
    rows = stored.count()
    assert report["raw_rows"] == raw.count() and report["bars"] == rows
    assert report["null_close"] == stored.where(F.col("close").isNull()).count()
    # writing again replaces the previous output instead of adding to it
    ingest.ingest_price_history(raw, out)
    assert spark.read.parquet(out).count() == rows


def test_clean_requests_split_valid_and_rejected(spark, small_dir, scratch_dir):
    counts = ingest.write_clean_requests(_raw(spark, small_dir, "comparison_requests"),
                                         _raw(spark, small_dir, "price_history"),
                                         os.path.join(scratch_dir, "valid"), os.path.join(scratch_dir, "rejected"))
    clean = jobs.clean_comparison_requests_job(spark, small_dir)
    assert counts["valid"] == clean.where("valid").count()
    rejected = spark.read.parquet(os.path.join(scratch_dir, "rejected"))
    assert rejected.count() == counts["rejected"] and rejected.where(F.col("reason").isNull()).count() == 0


def test_compare_outputs_agree_with_the_single_reports(spark, small_dir):
    from pairlens.plans.compare import compare
    out = compare(_raw(spark, small_dir, "price_history"), _raw(spark, small_dir, "profile_payloads"),
                  _raw(spark, small_dir, "news_payloads"), jobs._pairs(spark, small_dir))
    assert_same_frames(out["grid"], jobs.formatted_grid_job(spark, small_dir))
    assert_same_frames(out["summary"], jobs.comparison_summary_job(spark, small_dir))
    assert_same_frames(out["status"], jobs.pair_status_job(spark, small_dir))


def test_a_batch_for_an_empty_table_is_read_once(spark, scratch_dir):
    read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(k):
        read.add(1)
        return True

    rows = spark.createDataFrame([("A", 1, 0), ("A", 2, 0), ("B", None, 1), ("B", None, 1), (None, 3, None)], "k string, v long, part int")
    for name, merge in {"greatest": lambda path, df: mt.merge_greatest(spark, path, df, ["k"], ["v"]),
                        "replaced": lambda path, df: mt.replace_keys(spark, path, df, ["k"])}.items():
        before, path = read.value, f"{scratch_dir}/{name}"
        assert merge(path, rows.where("false")) == 0 and not mt.table_exists(spark, path)
        assert merge(path, rows.where(counted("k"))) == 3 and read.value - before == 5
        stored = mt.read_table(spark, path)
        kept = sorted(map(tuple, stored.collect()), key=str)
        assert kept == ([("A", 2), ("B", None), (None, 3)] if name == "greatest" else [("A", 1), ("A", 2), ("B", None), ("B", None), (None, 3)])
        # later batches, empty or repeated, leave the rows as they are
        assert merge(path, rows.where("false")) == 0 and merge(path, rows.where("part = 0")) == 1
        assert sorted(map(tuple, mt.read_table(spark, path).collect()), key=str) == kept
