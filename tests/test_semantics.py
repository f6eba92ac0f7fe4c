"""Hand-computed cases and edge cases on small tables the tests build.

All tickers, prices and payloads below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pairlens.functions.columns import fixed2, normalized_ticker, plain_decimal
from pairlens.operators import bars, pairs, yearly
from pairlens.sources.tables import PRICE_HISTORY_SCHEMA, require_columns

D = dt.date
TS = dt.datetime(2024, 1, 1, 12, 0, 0)


def bar_rows(spec, fetched=TS, fetch_id=1):
    """(ticker, 'YYYY-MM-DD', close) -> raw price_history rows."""
    return [(t, f"{d} 00:00:00-05:00", c, c, c, c, 100, 0.0, 0.0, fetch_id, fetched) for t, d, c in spec]


def raw_prices(spark, rows):
    return spark.createDataFrame(rows, PRICE_HISTORY_SCHEMA)


GOLDEN = [
    ("AAA", "2019-12-31", 999.0), ("BBB", "2019-12-31", 1.0),
    ("AAA", "2020-01-02", 100.0), ("BBB", "2020-01-02", 50.0),
    ("AAA", "2020-06-15", 400.0),
    ("AAA", "2020-12-31", 150.0), ("BBB", "2020-12-31", 62.5),
    ("AAA", "2021-01-04", 200.0), ("BBB", "2021-01-04", 50.0),
    ("AAA", "2021-12-31", 150.0), ("BBB", "2021-12-31", 100.0),
    ("AAA", "2022-01-03", 100.0), ("BBB", "2022-01-03", 100.0),
    ("AAA", "2022-12-30", 125.0), ("BBB", "2022-12-30", 125.0),
    ("AAA", "2023-01-03", 250.0), ("BBB", "2023-01-03", 75.0),
]


@pytest.fixture()
def golden(spark):
    closes = bars.clean_closes(raw_prices(spark, bar_rows(GOLDEN)), "2020-01-01")
    the_pair = spark.createDataFrame([("AAA", "BBB")], "ticker1 string, ticker2 string")
    return closes, the_pair


def test_golden_grid_scoreboard_and_winners(golden):
    closes, the_pair = golden
    grid = pairs.comparison_grid(yearly.yearly_return(closes), the_pair)
    got = {r.year: (r.return1, r.return2, r.winner, r.is_tie)
           for r in pairs.yearly_winner(grid).collect()}
    assert got == {2020: (50.0, 25.0, "AAA", False), 2021: (-25.0, 100.0, "BBB", False),
                   2022: (25.0, 25.0, "AAA", True), 2023: (0.0, 0.0, "AAA", True)}
    score = pairs.scoreboard(grid).first()
    assert (score.wins1, score.wins2, score.ties) == (1, 1, 2)
    dirs = {r.year: (r.direction1, r.direction2) for r in pairs.return_direction(grid).collect()}
    assert dirs[2021] == ("no_gain", "gain") and dirs[2023] == ("no_gain", "no_gain")


def test_trade_date_ignores_offset_and_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        rows = [("X", "2020-12-31 23:00:00-05:00", 1.0, 1.0, 1.0, 1.0, 1, 0.0, 0.0, 1, TS),
                ("X", "2021-01-01 00:00:00+09:00", 2.0, 2.0, 2.0, 2.0, 1, 0.0, 0.0, 1, TS)]
        got = [(r.trade_date, r.year) for r in
               bars.with_year(bars.close_series(raw_prices(spark, rows))).orderBy("trade_date").collect()]
        assert got == [(D(2020, 12, 31), 2020), (D(2021, 1, 1), 2021)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_latest_delivery_wins_even_when_its_close_is_missing(spark):
    old = bar_rows([("X", "2020-01-02", 10.0)], fetched=TS, fetch_id=1)
    new = bar_rows([("X", "2020-01-02", None)], fetched=TS + dt.timedelta(days=1), fetch_id=2)
    same_time_greater_id = bar_rows([("Y", "2020-01-02", 7.0)], fetched=TS, fetch_id=5)
    lower_id = bar_rows([("Y", "2020-01-02", 3.0)], fetched=TS, fetch_id=4)
    raw = raw_prices(spark, old + new + old + same_time_greater_id + lower_id)
    latest = {r.ticker: r.close for r in bars.latest_bars(raw).collect()}
    assert latest == {"X": None, "Y": 7.0}
    assert {r.ticker for r in bars.close_series(raw).collect()} == {"Y"}


def test_missing_column_fails_before_reading(spark):
    raw = raw_prices(spark, bar_rows([("X", "2020-01-02", 1.0)])).drop("close")
    with pytest.raises(ValueError):
        bars.close_series(raw)
    with pytest.raises(ValueError):
        require_columns(raw, ["close"])


def test_misaligned_years_and_unknown_ticker(spark):
    rows = bar_rows([("A", "2020-01-02", 1.0), ("A", "2021-01-04", 1.0), ("A", "2022-01-03", 1.0),
                     ("B", "2021-01-04", 1.0), ("B", "2022-01-03", 1.0), ("C", "2020-01-02", 1.0),
                     ("D", "2022-01-03", 1.0)])
    closes = bars.clean_closes(raw_prices(spark, rows))
    yr = yearly.yearly_return(closes)
    the_pairs = spark.createDataFrame([("A", "B"), ("C", "D"), ("A", "NOPE"), ("A", "A")],
                                      "ticker1 string, ticker2 string")
    grid = pairs.comparison_grid(yr, the_pairs)
    assert grid.where("ticker1 = 'A' AND ticker2 = 'B'").count() == 2
    assert pairs.yearly_overlay(yr, the_pairs, closes).where("ticker1 = 'A' AND ticker2 = 'B'").count() == 3
    status = {(r.ticker1, r.ticker2): r for r in pairs.pair_status(the_pairs, closes, yr).collect()}
    assert status[("A", "B")].aligned is False and status[("A", "B")].common_years == 2
    assert status[("C", "D")].common_years == 0
    assert status[("A", "NOPE")].comparable is False and status[("A", "NOPE")].rows2 == 0
    assert status[("A", "A")].aligned is True
    self_score = pairs.scoreboard(grid).where("ticker1 = 'A' AND ticker2 = 'A'").first()
    assert (self_score.wins1, self_score.wins2, self_score.ties) == (0, 0, 3)


def test_two_decimal_text_rounds_half_even_on_the_binary_value(spark):
    df = spark.createDataFrame([(0.004,), (0.005,), (-0.004,), (0.125,), (2.675,), (1234.5,), (10.001,)], "x double")
    got = [r[0] for r in df.select(fixed2(F.col("x"))).collect()]
    assert got == [f"{v:.2f}" for v in (0.004, 0.005, -0.004, 0.125, 2.675, 1234.5, 10.001)]


def test_plain_decimal_matches_python_without_exponent(spark):
    values = [12.0, 1e7, 1.2345e-5, 0.1, 123456789.125, 3.0e-7, 24.2751, 1e22, -0.0005]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(plain_decimal(F.col("x"))).collect()]
    for text, v in zip(got, values):
        assert "E" not in text and "e" not in text and "." in text
        assert float(text) == v


def test_ticker_normalisation(spark):
    # typed symbols with ordinary, no-break and ideographic spaces
    df = spark.createDataFrame([("  aapl ",), (" msft　",), ("",), (None,), ("   ",)], "t string")
    got = [r[0] for r in df.select(normalized_ticker("t")).collect()]
    assert got == ["AAPL", "MSFT", None, None, None]


def profile_rows(spark, rows):
    return spark.createDataFrame(rows, "ticker string, fetched_at timestamp, payload string")


def test_price_scan_reads_csv_json_parquet_and_validates(spark, tmp_path):
    from pairlens.sources.tables import price_scan
    csv_path = tmp_path / "prices.csv"
    csv_path.write_text("ticker,trade_date,close\nX,2020-12-31 23:00:00-05:00,1.5\nX,2021-01-04,2\n")
    got = [(r.ticker, r.trade_date, r.close) for r in price_scan(spark, str(csv_path), "csv").collect()]
    assert got == [("X", D(2020, 12, 31), 1.5), ("X", D(2021, 1, 4), 2.0)]
    json_path = tmp_path / "prices.json"
    json_path.write_text('{"ticker":"X","trade_date":"2020-12-31","close":1.5}\n'
                         '{"ticker":"X","trade_date":"2020-12-31","close":1.6}\n')
    assert price_scan(spark, str(json_path), "json").count() == 2
    with pytest.raises(ValueError):
        price_scan(spark, str(json_path), "json", validate=True)
    pq_path = str(tmp_path / "p.parquet")
    spark.createDataFrame([("X", D(2020, 1, 2), 3.0)], "ticker string, trade_date date, close double") \
        .write.parquet(pq_path)
    assert price_scan(spark, pq_path, validate=True).first().close == 3.0
    spark.createDataFrame([("X", D(2020, 1, 2))], "ticker string, trade_date date").write.parquet(pq_path + "2")
    with pytest.raises(ValueError):
        price_scan(spark, pq_path + "2")
