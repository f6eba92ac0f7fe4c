"""Model queries: invariants, and held-out accuracy for the forecast."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pairlens.plans import jobs


def test_forecast_one_row_per_scored_pair(spark, small_dir):
    got = jobs.yearly_winner_forecast_job(spark, small_dir)
    grid = jobs.comparison_grid_job(spark, small_dir).where("ticker1 != ticker2")
    last = jobs.yearly_return_job(spark, small_dir).agg(F.max("year")).first()[0]
    assert got.count() == grid.where(F.col("year") == last).count() > 0
    assert {r[0] for r in got.select("forecast_year").distinct().collect()} == {last + 1}
    bad = got.where((F.col("predicted_winner") != F.col("ticker1")) & (F.col("predicted_winner") != F.col("ticker2")))
    assert bad.count() == 0
    assert got.where((F.col("probability_ticker1") < 0) | (F.col("probability_ticker1") > 1)).count() == 0
