"""Reference SQL (DuckDB dialect) for price storage, total returns, correlation, dollars, merges and news reactions."""

from pairlens.operators.bars_sql import CLOSES_CTE, LATEST_BARS_CTE, PAIRS_CTE
from pairlens.operators.profiles_sql import NEWS_ARTICLE_ARCHIVE_SQL

PRICE_SCAN_SQL = "WITH" + LATEST_BARS_CTE + """
SELECT format, ticker, trade_date, close FROM latest_bars, (VALUES ('parquet'), ('csv'), ('json')) f(format)"""

TOTAL_RETURN_PRICES_SQL = "WITH" + LATEST_BARS_CTE + """,
marked AS (
  SELECT *, coalesce(close IS NOT NULL AND NOT isnan(close) AND close <> 0, false) AS good FROM latest_bars),
runs AS (
  SELECT *, coalesce(sum(CASE WHEN good THEN 1 ELSE 0 END) OVER (PARTITION BY ticker ORDER BY trade_date
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run FROM marked),
usable AS (
  SELECT ticker, max(trade_date) FILTER (WHERE good) AS trade_date, max(close) FILTER (WHERE good) AS close,
         sum(dividends) AS dividend
  FROM runs GROUP BY ticker, run HAVING count(*) FILTER (WHERE good) > 0)
SELECT ticker, trade_date, close, dividend,
       close / exp(coalesce(sum(ln(1 + dividend / close)) OVER (PARTITION BY ticker ORDER BY trade_date DESC
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS adjusted_close
FROM usable"""

PAIR_RETURN_CORRELATION_SQL = "WITH" + CLOSES_CTE + "," + PAIRS_CTE + """,
kept AS (SELECT * FROM closes WHERE close <> 0),
returns AS (
  SELECT ticker, trade_date, lag(trade_date) OVER w AS previous, close / lag(close) OVER w - 1 AS ret
  FROM kept WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)),
sums AS (
  SELECT ticker1, ticker2, count(*) AS days,
         CASE WHEN min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret) THEN corr(a.ret, b.ret) END AS correlation
  FROM pairs JOIN returns a ON a.ticker = ticker1
             JOIN returns b ON b.ticker = ticker2 AND b.trade_date = a.trade_date AND b.previous = a.previous
  GROUP BY ALL)
SELECT ticker1, ticker2, coalesce(days, 0) AS days, correlation FROM pairs LEFT JOIN sums USING (ticker1, ticker2)
WHERE ticker1 IN (SELECT ticker FROM kept) AND ticker2 IN (SELECT ticker FROM kept)"""

DOLLAR_COMPARISON_SQL = "WITH" + CLOSES_CTE + "," + PAIRS_CTE + """,
listed AS (SELECT DISTINCT ticker, currency FROM listings WHERE currency IS NOT NULL),
rates AS (
  SELECT DISTINCT currency, rate_date, usd_per_unit FROM fx_rates
  WHERE usd_per_unit IS NOT NULL AND NOT isnan(usd_per_unit)),
priced AS (
  SELECT ticker, c.currency, trade_date, close * CASE WHEN c.currency = 'USD' THEN 1 ELSE usd_per_unit END AS close
  FROM (SELECT * FROM closes JOIN listed USING (ticker)) c ASOF LEFT JOIN rates r
    ON r.currency = c.currency AND c.trade_date >= r.rate_date
  WHERE c.currency = 'USD' OR usd_per_unit IS NOT NULL),
ends AS (
  SELECT ticker, min(currency) AS currency, min(trade_date) AS start,
         arg_max(close, trade_date) / nullif(arg_min(close, trade_date), 0) * 100.0::DOUBLE AS final_value
  FROM priced GROUP BY ticker),
years AS (
  SELECT ticker, year(trade_date) AS year, arg_min(close, trade_date) AS f, arg_max(close, trade_date) AS l
  FROM priced GROUP BY ALL),
yearly AS (SELECT ticker, year, (l - f) / f * 100.0::DOUBLE AS r FROM years WHERE f <> 0),
scores AS (
  SELECT ticker1, ticker2, count(*) FILTER (WHERE a.r > b.r) AS wins1, count(*) FILTER (WHERE b.r > a.r) AS wins2,
         count(*) FILTER (WHERE a.r = b.r) AS ties
  FROM pairs JOIN yearly a ON a.ticker = ticker1 JOIN yearly b ON b.ticker = ticker2 AND b.year = a.year GROUP BY ALL)
SELECT ticker1, ticker2, a.currency AS currency1, b.currency AS currency2, a.start AS start1, b.start AS start2,
       a.final_value AS final_value1, b.final_value AS final_value2,
       coalesce(wins1, 0) AS wins1, coalesce(wins2, 0) AS wins2, coalesce(ties, 0) AS ties
FROM pairs JOIN ends a ON a.ticker = ticker1 JOIN ends b ON b.ticker = ticker2 LEFT JOIN scores USING (ticker1, ticker2)"""

# A bar's stored copy before a run is the greatest of the runs completed earlier.
MERGE_LOG_SQL = """
WITH runs AS (SELECT fetch_id, max(fetched_at) AS completed_at FROM price_history GROUP BY fetch_id),
copies AS (
  SELECT fetch_id, completed_at, ticker, substr(bar_time, 1, 10) AS day, max(fetched_at) AS fetched_at
  FROM price_history JOIN runs USING (fetch_id) GROUP BY ALL),
judged AS (
  SELECT *, max(row(fetched_at, fetch_id)) OVER (PARTITION BY ticker, day ORDER BY completed_at, fetch_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stored FROM copies),
log AS (
  SELECT fetch_id, completed_at, count(*) AS bars, count(*) FILTER (WHERE stored IS NULL) AS inserted,
         count(*) FILTER (WHERE row(fetched_at, fetch_id) > stored) AS replaced,
         count(*) FILTER (WHERE row(fetched_at, fetch_id) < stored) AS stale
  FROM judged GROUP BY ALL)
SELECT *, CAST(sum(inserted) OVER (ORDER BY completed_at, fetch_id) AS BIGINT) AS table_bars FROM log"""

NEWS_PRICE_REACTION_SQL = "WITH archive AS (" + NEWS_ARTICLE_ARCHIVE_SQL + """),
told AS (SELECT uuid, unnest(feed_tickers) AS ticker, published_at, title FROM archive WHERE published_at IS NOT NULL),
bars AS (
  SELECT ticker, CAST(substr(bar_time, 1, 10) AS DATE) AS trade_date, close, CAST(bar_time AS TIMESTAMPTZ) AS begins
  FROM price_history
  QUALIFY row_number() OVER (PARTITION BY ticker, substr(bar_time, 1, 10) ORDER BY fetched_at DESC, fetch_id DESC) = 1),
priced AS (SELECT * FROM bars WHERE close IS NOT NULL AND NOT isnan(close)),
sides AS (
  SELECT uuid, t.ticker, published_at, title,
         max(trade_date) FILTER (WHERE begins + INTERVAL 24 HOUR <= published_at) AS date_before,
         arg_max(close, begins) FILTER (WHERE begins + INTERVAL 24 HOUR <= published_at) AS close_before,
         min(trade_date) FILTER (WHERE begins > published_at) AS date_after,
         arg_min(close, begins) FILTER (WHERE begins > published_at) AS close_after
  FROM told t JOIN priced p ON p.ticker = t.ticker GROUP BY ALL)
SELECT *, (close_after - close_before) / nullif(close_before, 0) * 100.0::DOUBLE AS reaction_pct
FROM sides WHERE date_before IS NOT NULL AND date_after IS NOT NULL"""
