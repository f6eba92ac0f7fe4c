"""Whole comparisons, stored prices, returns and the search behind them, on small and odd rows."""

from __future__ import annotations

import datetime as dt
import math
import random
import struct
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pairlens.operators import bars, dollars, returns
from pairlens.operators.asof import latest_at_or_before
from pairlens.plans import compare, ingest, jobs
from pairlens.sources.tables import price_scan, write_prices
from tests.compare import assert_same_frames

DAY = dt.date(2020, 1, 1)


def bits(x):
    return None if x is None else "NaN" if math.isnan(x) else struct.pack("<d", x)


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_stored_prices_come_back_exactly(spark, scratch_dir, fmt):
    tickers = ["A", "a", "", " A ", 'q"x', '"', "l\nb", "c\r\nd", "\r", "back\\", '\\"', ",", "null", "#x", "\\N", "é ", "NaN", "\t"]
    closes = [0.1 + 0.2, 5e-324, -0.0, 0.0, 1.7976931348623157e308, float("nan"), None, 1e22, 123456.789]
    rows = [(t, DAY + dt.timedelta(days=k), c) for t in tickers for k, c in enumerate(closes)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for k, name in enumerate(("Asia/Tokyo", "America/New_York")):
            spark.conf.set("spark.sql.session.timeZone", name)
            frame = spark.createDataFrame(rows, "ticker string, trade_date date, close double")
            write_prices(frame, f"{scratch_dir}/{k}", fmt)
            spark.conf.set("spark.sql.session.timeZone", "UTC")
            found = price_scan(spark, f"{scratch_dir}/{k}", fmt, validate=True).collect()
            assert sorted(((r.ticker, r.trade_date, str(bits(r.close))) for r in found)) == sorted((t, d, str(bits(c))) for t, d, c in rows)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_prices_without_a_column_are_refused(spark, scratch_dir, fmt):
    writer = spark.createDataFrame([("A", 1.0)], "ticker string, close double").write
    (writer.option("header", "true") if fmt == "csv" else writer).format(fmt).save(f"{scratch_dir}/x")
    with pytest.raises(ValueError, match="trade_date"):
        price_scan(spark, f"{scratch_dir}/x", fmt)


def test_latest_entry_at_or_before_equals_brute_force(spark):
    rng = random.Random(2)
    entries = sorted({(rng.choice("ab"), rng.randrange(-300, 300)) for _ in range(60)} | {("c", 5)})
    rows = [(rng.choice(["a", "b", "c", "d", None]), rng.choice([None, *range(-400, 400)]), k) for k in range(400)]
    found = latest_at_or_before(spark.createDataFrame(rows, "key string, at long, id long"),
                                spark.createDataFrame([(k, a, a * 10) for k, a in entries], "key string, at long, entry long"), "key", "at", 16)
    want = {i: max((a * 10 for e, a in entries if e == k and at is not None and a <= at), default=None) for k, at, i in rows}
    assert {r.id: r.found for r in found.collect()} == want


def test_dollar_closes_use_the_last_known_rate(spark):
    day = [DAY + dt.timedelta(days=k) for k in range(200)]
    closes = spark.createDataFrame([(t, day[k], 2.0) for t in ("G", "U", "N", "X") for k in (0, 1, 2, 3, 150)],
                                   "ticker string, trade_date date, close double")
    listings = spark.createDataFrame([("G", "GBP"), ("G", "GBP"), ("U", "USD"), ("N", None)], "ticker string, currency string")
    rates = spark.createDataFrame([("GBP", day[1], 1.5), ("GBP", day[1], 1.5), ("GBP", day[2], None), ("GBP", day[3], float("nan"))],
                                  "currency string, rate_date date, usd_per_unit double")
    found = dollars.dollar_closes(closes, listings, rates).collect()
    assert sorted((r.ticker, r.trade_date, r.close) for r in found) == sorted(
        [("U", day[k], 2.0) for k in (0, 1, 2, 3, 150)] + [("G", day[k], 3.0) for k in (1, 2, 3, 150)])


def test_dividends_on_unusable_bars_move_to_the_next_usable_one(spark):
    rng, rows, want = random.Random(6), [], []
    for ticker in "ab":
        waiting, series = 0.0, []
        for k in range(900):
            close = rng.choice([None, float("nan"), 0.0, 7.5, 8.25, 9.0]) if not 300 < k < 720 else None
            dividend = rng.choice([0.0, 0.0, 0.5])
            rows.append((ticker, DAY + dt.timedelta(days=k), close, dividend))
            waiting += dividend
            if close and not math.isnan(close):
                series.append((ticker, DAY + dt.timedelta(days=k), close, waiting))
                waiting = 0.0
        growth = 1.0
        for row in reversed(series):
            want.append((*row, row[2] / growth))
            growth *= 1 + row[3] / row[2]
    found = returns.total_return_prices(spark.createDataFrame(rows, "ticker string, trade_date date, close double, dividends double"))
    assert_same_frames(found, spark.createDataFrame(want, found.schema))


def test_correlation_of_odd_pairs(spark):
    rng = random.Random(1)
    series = {"A": [10 + rng.random() for _ in range(500)], "flat": [1.0] * 500, "one": [3.0]}
    series["B"] = [2 * x for x in series["A"]]
    closes = spark.createDataFrame([(t, DAY + dt.timedelta(days=k), c) for t, s in series.items() for k, c in enumerate(s)],
                                   "ticker string, trade_date date, close double")
    pairs = [("A", "A"), ("A", "B"), ("B", "A"), ("A", "flat"), ("flat", "flat"), ("A", "one"), ("A", "unknown")]
    found = {(r.ticker1, r.ticker2): (r.days, r.correlation) for r in returns.pair_return_correlation(
        spark.createDataFrame(pairs, "ticker1 string, ticker2 string"), closes).collect()}
    assert set(found) == set(pairs[:-1])
    assert all(found[p][0] == 499 and found[p][1] == pytest.approx(1, abs=1e-12) for p in pairs[:3])
    assert found["A", "flat"] == found["flat", "flat"] == (499, None) and found["A", "one"] == (0, None)


def test_news_reaction_is_the_same_in_every_time_zone(spark, small_dir):
    want = jobs.news_price_reaction_job(spark, small_dir).collect()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert sorted(jobs.news_price_reaction_job(spark, small_dir).collect()) == sorted(want)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_merge_log_equals_merging_run_by_run(spark):
    rng, start = random.Random(3), dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    # runs that overlap in time, so that a later one may bring older copies
    rows = [(rng.choice("abc"), f"2020-01-1{rng.randrange(5)} 00:00:00-05:00", 1.0, run, start + dt.timedelta(hours=7 * run + rng.randrange(60)))
            for run in range(50) for _ in range(9)]
    raw = spark.createDataFrame(rows + rows[::5], "ticker string, bar_time string, close double, fetch_id long, fetched_at timestamp")
    runs: dict = {}
    for r in raw.collect():
        run = runs.setdefault(r.fetch_id, {})
        bar = (r.ticker, r.bar_time[:10])
        run[bar] = max(run.get(bar, r.fetched_at), r.fetched_at)
    table, want = {}, []
    for fetch_id, run in sorted(runs.items(), key=lambda x: (max(x[1].values()), x[0])):
        counts = {"inserted": 0, "replaced": 0, "stale": 0}
        for bar, fetched_at in run.items():
            what = "inserted" if bar not in table else "replaced" if (fetched_at, fetch_id) > table[bar] else "stale"
            counts[what] += 1
            if what != "stale":
                table[bar] = (fetched_at, fetch_id)
        want.append((fetch_id, len(run), *counts.values(), len(table)))
    found = ingest.merge_log(raw).orderBy("completed_at", "fetch_id").collect()
    assert [(r.fetch_id, r.bars, r.inserted, r.replaced, r.stale, r.table_bars) for r in found] == want
    assert any(w[4] for w in want) and any(w[3] for w in want)


def test_pages_agree_with_the_single_reports(spark, small_dir):
    pages = jobs.compare_job(spark, small_dir).persist()
    status = jobs.pair_status_job(spark, small_dir).where("comparable")
    assert_same_frames(pages.select("ticker1", "ticker2"), status.select("ticker1", "ticker2"))
    assert_same_frames(pages.select("ticker1", "ticker2", F.inline("grid")), jobs.formatted_grid_job(spark, small_dir))
    assert_same_frames(pages.where("size(grid) > 0").select("ticker1", "ticker2", "wins1", "wins2"),
                       jobs.scoreboard_job(spark, small_dir).drop("ties"))
    names = jobs.pair_names_job(spark, small_dir).join(pages.select("ticker1", "ticker2"), ["ticker1", "ticker2"])
    assert_same_frames(pages.select("ticker1", "ticker2", "name1", "name2"), names)
    cards = pages.select(F.col("ticker2").alias("ticker"), "profile2.*").distinct()
    assert_same_frames(cards, jobs.profile_card_job(spark, small_dir).join(cards.select("ticker"), "ticker", "left_semi"))
    told = pages.select(F.col("ticker1").alias("ticker"), F.posexplode("news1")).select("ticker", F.col("pos").alias("feed_pos"), "col.*").distinct()
    digest = jobs.news_digest_job(spark, small_dir).join(pages.select(F.col("ticker1").alias("ticker")), "ticker", "left_semi")
    assert_same_frames(told, digest)
    swapped = pages.select(F.col("ticker2").alias("ticker1"), F.col("ticker1").alias("ticker2"), F.col("growth2").alias("growth1"))
    assert swapped.join(pages.select("ticker1", "ticker2", "growth1"), ["ticker1", "ticker2"]).count() > 0
    pages.unpersist()


def test_charts_are_compressed_over_long_distances(spark, scratch_dir):
    closes = spark.createDataFrame([(t, DAY + dt.timedelta(days=d), d + 1.0) for t in "AB" for d in range(7)],
                                   "ticker string, trade_date date, close double")
    compare.write_charts(closes, spark.createDataFrame([("A", "B")], "ticker1 string, ticker2 string"), scratch_dir)
    for name, rows in (("yearly_overlay", 1), ("daily_overlay", 7)):
        assert spark.read.parquet(f"{scratch_dir}/{name}").count() == rows
        files = [pq.ParquetFile(f).metadata for f in Path(scratch_dir, name).glob("*.parquet")]
        assert {f.row_group(0).column(0).compression for f in files if f.num_row_groups} == {"ZSTD"}
