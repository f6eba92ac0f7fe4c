"""Reference SQL (DuckDB dialect) for the league and report operators."""

from pairlens.operators.bars_sql import normalized_sql
from pairlens.operators.pairs_sql import GRID_CTE, SCOREBOARD_CTE
from pairlens.operators.profiles_sql import LATEST_PROFILES_CTE
from pairlens.operators.yearly_sql import YEARLY_CTE

BENCHMARK_SCOREBOARD_SQL = "WITH" + YEARLY_CTE + f""",
bench AS (
  SELECT t AS benchmark FROM (SELECT {normalized_sql('ticker2')} AS t, request_id FROM comparison_requests)
  WHERE t IS NOT NULL GROUP BY t ORDER BY count(DISTINCT request_id) DESC, t LIMIT 1)
SELECT y.ticker, b.benchmark,
       count(*) FILTER (WHERE y.return_pct > bm.return_pct) AS wins,
       count(*) FILTER (WHERE y.return_pct < bm.return_pct) AS losses,
       count(*) FILTER (WHERE y.return_pct = bm.return_pct) AS ties
FROM bench b JOIN yearly bm ON bm.ticker = b.benchmark
JOIN yearly y ON y.year = bm.year AND y.ticker <> b.benchmark
GROUP BY 1, 2"""

TICKER_LEADERBOARD_SQL = "WITH" + GRID_CTE.replace("FROM pairs p JOIN", "FROM upairs p JOIN").replace(
    "grid AS (", """upairs AS (SELECT DISTINCT least(ticker1, ticker2) AS ticker1, greatest(ticker1, ticker2) AS ticker2
           FROM pairs WHERE ticker1 <> ticker2),
grid AS (""") + """,
results AS (
  SELECT ticker1 AS ticker, ticker2 AS opponent, CASE WHEN return1 > return2 THEN 1.0
         WHEN return1 = return2 THEN 0.5 ELSE 0.0 END AS score FROM grid
  UNION ALL
  SELECT ticker2, ticker1, CASE WHEN return2 > return1 THEN 1.0
         WHEN return1 = return2 THEN 0.5 ELSE 0.0 END FROM grid),
totals AS (
  SELECT ticker, count(DISTINCT opponent) AS pairs, count(*) FILTER (WHERE score = 1.0) AS wins,
         count(*) FILTER (WHERE score = 0.0) AS losses, count(*) FILTER (WHERE score = 0.5) AS ties
  FROM results GROUP BY 1)
SELECT ticker, pairs, wins, losses, ties, CAST(rank() OVER (ORDER BY wins DESC) AS INTEGER) AS rank FROM totals"""

SECTOR_YEARLY_LEADERS_SQL = "WITH" + YEARLY_CTE + "," + LATEST_PROFILES_CTE + """
SELECT p.sector, y.year, arg_min(y.ticker, (-y.return_pct, y.ticker)) AS ticker,
       max(y.return_pct) AS return_pct, count(*) AS tickers
FROM yearly y JOIN profiles p ON p.ticker = y.ticker
WHERE p.sector IS NOT NULL GROUP BY 1, 2"""

FORMATTED_GRID_SQL = "WITH" + GRID_CTE + """
SELECT ticker1, ticker2, year, printf('%.2f', return1) || '%' AS return1_text,
       printf('%.2f', return2) || '%' AS return2_text,
       CASE WHEN return1 >= return2 THEN ticker1 ELSE ticker2 END AS winner
FROM grid"""

COMPARISON_SUMMARY_SQL = "WITH" + SCOREBOARD_CTE + "," + LATEST_PROFILES_CTE + """,
anchors AS (
  SELECT ticker, min(trade_date) AS first_date,
         arg_max(close, trade_date) / nullif(arg_min(close, trade_date), 0) * 100.0::DOUBLE AS final_value
  FROM closes GROUP BY 1)
SELECT s.ticker1, s.ticker2, coalesce(p1.long_name, s.ticker1) AS name1, coalesce(p2.long_name, s.ticker2) AS name2,
       s.wins1, s.wins2, s.ties, a1.first_date AS start1, a2.first_date AS start2,
       a1.final_value AS final_value1, a2.final_value AS final_value2
FROM scores s JOIN anchors a1 ON a1.ticker = s.ticker1 JOIN anchors a2 ON a2.ticker = s.ticker2
LEFT JOIN profiles p1 ON p1.ticker = s.ticker1 LEFT JOIN profiles p2 ON p2.ticker = s.ticker2"""
