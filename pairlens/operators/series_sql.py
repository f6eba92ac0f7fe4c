"""Reference SQL (DuckDB dialect) for the daily-series operators."""

from pairlens.operators.bars_sql import ALL_CLOSES_CTE, CLOSES_CTE, PAIRS_CTE
from pairlens.operators.pairs_sql import COMPARABLE_CTE

ANCHORS_CTE = CLOSES_CTE + """,
anchors AS (
  SELECT ticker, min(trade_date) AS first_date, arg_min(close, trade_date) AS first_close,
         max(trade_date) AS last_date, arg_max(close, trade_date) AS last_close
  FROM closes GROUP BY 1
)"""

INVESTMENT_GROWTH_SQL = "WITH" + ANCHORS_CTE + """
SELECT ticker, first_close, last_close, last_close / nullif(first_close, 0) * 100.0::DOUBLE AS final_value
FROM anchors"""

GROWTH_TOP_K_SQL = "WITH" + ANCHORS_CTE + """,
growth AS (SELECT ticker, last_close / nullif(first_close, 0) * 100.0::DOUBLE AS final_value FROM anchors)
SELECT CAST(row_number() OVER (ORDER BY final_value DESC, ticker) AS INTEGER) AS rank, ticker, final_value
FROM growth WHERE final_value IS NOT NULL
ORDER BY final_value DESC, ticker LIMIT 10"""

CUMULATIVE_RETURN_SQL = "WITH" + ANCHORS_CTE + """
SELECT c.ticker, c.trade_date, (c.close / nullif(a.first_close, 0) - 1) * 100.0::DOUBLE AS cumulative_pct
FROM closes c JOIN anchors a USING (ticker)"""

EFFECTIVE_START_SQL = "WITH" + ALL_CLOSES_CTE + """
SELECT ticker, min(trade_date) AS first_date,
       min(trade_date) FILTER (WHERE trade_date >= DATE '2015-01-01') AS effective_start
FROM all_closes GROUP BY 1
HAVING min(trade_date) FILTER (WHERE trade_date >= DATE '2015-01-01') IS NOT NULL"""

BASE_CTE = ANCHORS_CTE + "," + PAIRS_CTE + """,
base AS (
  SELECT p.ticker1, p.ticker2, a.first_close AS first_close1, b.first_close AS first_close2,
         least(a.first_close, b.first_close) AS base_price
  FROM pairs p JOIN anchors a ON a.ticker = p.ticker1 JOIN anchors b ON b.ticker = p.ticker2
)"""

PAIR_BASE_PRICE_SQL = "WITH" + BASE_CTE + "\nSELECT * FROM base"

NORMALIZED_CTE = BASE_CTE + """,
normalized AS (
  SELECT b.ticker1, b.ticker2, 1 AS side, c.trade_date,
         c.close / nullif(b.first_close1, 0) * b.base_price AS normalized_price
  FROM base b JOIN closes c ON c.ticker = b.ticker1
  UNION ALL
  SELECT b.ticker1, b.ticker2, 2 AS side, c.trade_date,
         c.close / nullif(b.first_close2, 0) * b.base_price
  FROM base b JOIN closes c ON c.ticker = b.ticker2
)"""

NORMALIZED_PRICES_SQL = "WITH" + NORMALIZED_CTE + "\nSELECT * FROM normalized"

NORMALIZED_OVERLAY_SQL = "WITH" + NORMALIZED_CTE + """
SELECT ticker1, ticker2, trade_date,
       max(normalized_price) FILTER (WHERE side = 1) AS normalized1,
       max(normalized_price) FILTER (WHERE side = 2) AS normalized2
FROM normalized GROUP BY 1, 2, 3"""

PRICE_OVERLAY_SQL = "WITH" + CLOSES_CTE + "," + PAIRS_CTE + "," + COMPARABLE_CTE + """
SELECT ticker1, ticker2, trade_date, max(close1) AS close1, max(close2) AS close2 FROM (
  SELECT p.ticker1, p.ticker2, c.trade_date, c.close AS close1, NULL::DOUBLE AS close2
  FROM comparable p JOIN closes c ON c.ticker = p.ticker1
  UNION ALL
  SELECT p.ticker1, p.ticker2, c.trade_date, NULL::DOUBLE, c.close
  FROM comparable p JOIN closes c ON c.ticker = p.ticker2)
GROUP BY 1, 2, 3"""

ALIGN_PAIR_HISTORY_SQL = "WITH" + ANCHORS_CTE + "," + PAIRS_CTE + """,
starts AS (
  SELECT p.ticker1, p.ticker2, greatest(a.first_date, b.first_date) AS common_start
  FROM pairs p JOIN anchors a ON a.ticker = p.ticker1 JOIN anchors b ON b.ticker = p.ticker2
)
SELECT s.ticker1, s.ticker2, 1 AS side, s.common_start, c.trade_date, c.close
FROM starts s JOIN closes c ON c.ticker = s.ticker1 AND c.trade_date >= s.common_start
UNION ALL
SELECT s.ticker1, s.ticker2, 2, s.common_start, c.trade_date, c.close
FROM starts s JOIN closes c ON c.ticker = s.ticker2 AND c.trade_date >= s.common_start"""
