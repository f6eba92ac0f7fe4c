"""Reference SQL (DuckDB dialect) for the yearly operators."""

from pairlens.operators.bars_sql import CLOSES_CTE

ENDPOINTS_CTE = CLOSES_CTE + """,
endpoints AS (
  SELECT ticker, CAST(year(trade_date) AS INTEGER) AS year,
         min(trade_date) AS first_date, arg_min(close, trade_date) AS first_close,
         max(trade_date) AS last_date, arg_max(close, trade_date) AS last_close
  FROM closes GROUP BY 1, 2
)"""

# Yearly returns: (last - first) / first * 100, none when the first close is 0.
YEARLY_CTE = ENDPOINTS_CTE + """,
yearly AS (
  SELECT ticker, year, (last_close - first_close) / first_close * 100.0::DOUBLE AS return_pct
  FROM endpoints WHERE first_close <> 0
)"""

YEARLY_ENDPOINTS_SQL = "WITH" + ENDPOINTS_CTE + "\nSELECT * FROM endpoints"

YEARLY_RETURN_SQL = "WITH" + YEARLY_CTE + "\nSELECT * FROM yearly"

BEST_WORST_YEAR_SQL = "WITH" + YEARLY_CTE + """
SELECT ticker, count(*) AS years,
       arg_max(year, (return_pct, -year)) AS best_year, max(return_pct) AS best_return,
       arg_min(year, (return_pct, year)) AS worst_year, min(return_pct) AS worst_return
FROM yearly GROUP BY ticker"""

YEARLY_RETURN_RANKS_SQL = "WITH" + YEARLY_CTE + """
SELECT ticker, year, return_pct,
       CAST(rank() OVER (PARTITION BY year ORDER BY return_pct DESC) AS INTEGER) AS rank,
       count(*) OVER (PARTITION BY year) AS tickers,
       CASE WHEN count(*) OVER (PARTITION BY year) = 1 THEN 100.0::DOUBLE
            ELSE (count(*) OVER (PARTITION BY year) - rank() OVER (PARTITION BY year ORDER BY return_pct DESC))
                 / (count(*) OVER (PARTITION BY year) - 1) * 100.0::DOUBLE END AS percentile
FROM yearly"""
