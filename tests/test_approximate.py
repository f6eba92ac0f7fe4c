"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from pairlens.functions.payloads import utc_date
from pairlens.plans import jobs


def test_daily_sessions_estimate_is_close(spark, small_dir):
    reqs = spark.read.parquet(os.path.join(small_dir, "comparison_requests.parquet"))
    exact = dict(reqs.groupBy(utc_date("requested_at").alias("day"))
                 .agg(F.count_distinct("session_id")).collect())
    est = dict(jobs.approx_daily_sessions_job(spark, small_dir).collect())
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= (2 if n <= 100 else 0.05 * n)


def test_return_quantiles_rank_error(spark, small_dir):
    yearly = jobs.yearly_return_job(spark, small_dir)
    by_year = {}
    for r in yearly.collect():
        by_year.setdefault(r.year, []).append(r.return_pct)
    got = {r.year: r for r in jobs.approx_return_quantiles_job(spark, small_dir).collect()}
    assert set(got) == set(by_year)
    for year, values in by_year.items():
        values.sort()
        n = len(values)
        assert got[year].n == n
        for q, v in ((0.1, got[year].p10), (0.5, got[year].p50), (0.9, got[year].p90)):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target = math.ceil(q * n)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_hot_tickers_cover_every_heavy_ticker(spark, small_dir):
    demand = {r.ticker: r.requests for r in jobs.ticker_demand_job(spark, small_dir).collect()}
    total = spark.read.parquet(os.path.join(small_dir, "comparison_requests.parquet")) \
        .select("request_id").distinct().count()
    hot = {r.ticker: r for r in jobs.approx_hot_tickers_job(spark, small_dir).collect()}
    for t, n in demand.items():
        if n >= 0.01 * total:
            assert t in hot and abs(hot[t].requests_estimate - n) <= 0.001 * total
        if n < 0.005 * total:
            assert t not in hot


def test_late_request_audit_matches_a_sequential_scan(spark, small_dir):
    import pyarrow.parquet as pq
    table = pq.read_table(os.path.join(small_dir, "comparison_requests.parquet"),
                          columns=["request_id", "requested_at"]).to_pylist()
    expected, high = [], None
    for row in table:
        ts = row["requested_at"]
        if high is not None and (high - ts).total_seconds() > 3600:
            expected.append((row["request_id"], int((high - ts).total_seconds() // 1)))
        high = ts if high is None or ts > high else high
    got = sorted((r.request_id, r.delay_seconds) for r in jobs.late_request_audit_job(spark, small_dir).collect())
    assert got == sorted(expected)
