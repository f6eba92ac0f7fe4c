"""Reference SQL (DuckDB dialect) for the pair operators."""

from pairlens.operators.bars_sql import PAIRS_CTE
from pairlens.operators.yearly_sql import YEARLY_CTE

GRID_CTE = YEARLY_CTE + "," + PAIRS_CTE + """,
grid AS (
  SELECT p.ticker1, p.ticker2, a.year, a.return_pct AS return1, b.return_pct AS return2
  FROM pairs p JOIN yearly a ON a.ticker = p.ticker1
               JOIN yearly b ON b.ticker = p.ticker2 AND b.year = a.year
)"""

COMPARISON_GRID_SQL = "WITH" + GRID_CTE + "\nSELECT * FROM grid"

YEARLY_WINNER_SQL = "WITH" + GRID_CTE + """
SELECT *, CASE WHEN return1 >= return2 THEN ticker1 ELSE ticker2 END AS winner,
       return1 = return2 AS is_tie
FROM grid"""

RETURN_DIRECTION_SQL = "WITH" + GRID_CTE + """
SELECT ticker1, ticker2, year,
       CASE WHEN return1 >= 0.005 THEN 'gain' ELSE 'no_gain' END AS direction1,
       CASE WHEN return2 >= 0.005 THEN 'gain' ELSE 'no_gain' END AS direction2
FROM grid"""

SCOREBOARD_CTE = GRID_CTE + """,
scores AS (
  SELECT ticker1, ticker2,
         CAST(count(*) FILTER (WHERE return1 > return2) AS BIGINT) AS wins1,
         CAST(count(*) FILTER (WHERE return2 > return1) AS BIGINT) AS wins2,
         CAST(count(*) FILTER (WHERE return1 = return2) AS BIGINT) AS ties
  FROM grid GROUP BY 1, 2
)"""

SCOREBOARD_SQL = "WITH" + SCOREBOARD_CTE + "\nSELECT * FROM scores"

COMPARABLE_CTE = """
comparable AS (
  SELECT * FROM pairs
  WHERE ticker1 IN (SELECT ticker FROM closes) AND ticker2 IN (SELECT ticker FROM closes)
)"""

YEARLY_OVERLAY_SQL = "WITH" + YEARLY_CTE + "," + PAIRS_CTE + "," + COMPARABLE_CTE + """
SELECT c.ticker1, c.ticker2, coalesce(a.year, b.year) AS year,
       a.return_pct AS return1, b.return_pct AS return2
FROM comparable c
JOIN (SELECT c2.ticker1, c2.ticker2, y.year FROM comparable c2 JOIN yearly y ON y.ticker = c2.ticker1
      UNION SELECT c3.ticker1, c3.ticker2, y.year FROM comparable c3 JOIN yearly y ON y.ticker = c3.ticker2) ys
  ON ys.ticker1 = c.ticker1 AND ys.ticker2 = c.ticker2
LEFT JOIN yearly a ON a.ticker = c.ticker1 AND a.year = ys.year
LEFT JOIN yearly b ON b.ticker = c.ticker2 AND b.year = ys.year"""

PAIR_STATUS_SQL = "WITH" + YEARLY_CTE + "," + PAIRS_CTE + """,
rows_per AS (SELECT ticker, count(*) AS n FROM closes GROUP BY 1),
common AS (
  SELECT p.ticker1, p.ticker2, count(*) AS n
  FROM pairs p JOIN yearly a ON a.ticker = p.ticker1 JOIN yearly b ON b.ticker = p.ticker2 AND a.year = b.year
  GROUP BY 1, 2),
years_per AS (SELECT ticker, count(*) AS n FROM yearly GROUP BY 1)
SELECT p.ticker1, p.ticker2,
       CAST(coalesce(r1.n, 0) AS BIGINT) AS rows1, CAST(coalesce(r2.n, 0) AS BIGINT) AS rows2,
       coalesce(r1.n, 0) > 0 AND coalesce(r2.n, 0) > 0 AS comparable,
       CAST(coalesce(c.n, 0) AS INTEGER) AS common_years,
       coalesce(y1.n, 0) > 0 AND coalesce(y1.n, 0) = coalesce(c.n, 0) AND coalesce(y2.n, 0) = coalesce(c.n, 0)
         AS aligned
FROM pairs p
LEFT JOIN rows_per r1 ON r1.ticker = p.ticker1 LEFT JOIN rows_per r2 ON r2.ticker = p.ticker2
LEFT JOIN years_per y1 ON y1.ticker = p.ticker1 LEFT JOIN years_per y2 ON y2.ticker = p.ticker2
LEFT JOIN common c ON c.ticker1 = p.ticker1 AND c.ticker2 = p.ticker2"""
