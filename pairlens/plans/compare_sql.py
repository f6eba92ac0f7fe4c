"""Reference SQL (DuckDB dialect) for answering comparison requests."""

from pairlens.operators.bars_sql import ALL_CLOSES_CTE
from pairlens.operators.profiles_sql import LATEST_PROFILES_CTE
from pairlens.operators.requests_sql import CLEAN_CTE

ANSWER_COMPARISON_REQUESTS_SQL = "WITH" + ALL_CLOSES_CTE + "," + CLEAN_CTE + "," + LATEST_PROFILES_CTE + """,
keys AS (SELECT DISTINCT ticker1, ticker2, start_date FROM clean WHERE valid),
side_keys AS (SELECT DISTINCT ticker1 AS ticker, start_date FROM keys
              UNION SELECT DISTINCT ticker2, start_date FROM keys),
kept AS (SELECT k.ticker, k.start_date, c.trade_date, c.close
         FROM side_keys k JOIN all_closes c ON c.ticker = k.ticker AND c.trade_date >= k.start_date),
yr AS (SELECT ticker, start_date, year(trade_date) AS year,
              arg_min(close, trade_date) AS f, arg_max(close, trade_date) AS l
       FROM kept GROUP BY 1, 2, 3),
ret AS (SELECT ticker, start_date, year, (l - f) / f * 100.0::DOUBLE AS r FROM yr WHERE f <> 0),
per AS (SELECT ticker, start_date, min(trade_date) AS start,
               arg_max(close, trade_date) / nullif(arg_min(close, trade_date), 0) * 100.0::DOUBLE AS fv
        FROM kept GROUP BY 1, 2),
sc AS (SELECT k.ticker1, k.ticker2, k.start_date,
              count(*) FILTER (WHERE a.r > b.r) AS w1, count(*) FILTER (WHERE b.r > a.r) AS w2,
              count(*) FILTER (WHERE a.r = b.r) AS t
       FROM keys k JOIN ret a ON a.ticker = k.ticker1 AND a.start_date = k.start_date
       JOIN ret b ON b.ticker = k.ticker2 AND b.start_date = k.start_date AND b.year = a.year
       GROUP BY 1, 2, 3)
SELECT k.ticker1, k.ticker2, k.start_date, coalesce(n1.long_name, k.ticker1) AS name1,
       coalesce(n2.long_name, k.ticker2) AS name2,
       p1.start IS NOT NULL AND p2.start IS NOT NULL AS comparable,
       CASE WHEN p1.start IS NOT NULL AND p2.start IS NOT NULL THEN coalesce(sc.w1, 0) END AS wins1,
       CASE WHEN p1.start IS NOT NULL AND p2.start IS NOT NULL THEN coalesce(sc.w2, 0) END AS wins2,
       CASE WHEN p1.start IS NOT NULL AND p2.start IS NOT NULL THEN coalesce(sc.t, 0) END AS ties,
       CASE WHEN p1.start IS NOT NULL AND p2.start IS NOT NULL THEN p1.start END AS start1,
       CASE WHEN p1.start IS NOT NULL AND p2.start IS NOT NULL THEN p2.start END AS start2,
       CASE WHEN p1.start IS NOT NULL AND p2.start IS NOT NULL THEN p1.fv END AS final_value1,
       CASE WHEN p1.start IS NOT NULL AND p2.start IS NOT NULL THEN p2.fv END AS final_value2
FROM keys k
LEFT JOIN per p1 ON p1.ticker = k.ticker1 AND p1.start_date = k.start_date
LEFT JOIN per p2 ON p2.ticker = k.ticker2 AND p2.start_date = k.start_date
LEFT JOIN sc ON sc.ticker1 = k.ticker1 AND sc.ticker2 = k.ticker2 AND sc.start_date = k.start_date
LEFT JOIN profiles n1 ON n1.ticker = k.ticker1 LEFT JOIN profiles n2 ON n2.ticker = k.ticker2"""
