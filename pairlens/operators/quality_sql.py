"""Reference SQL (DuckDB dialect) for the feed audits."""

from pairlens.operators.bars_sql import ALL_CLOSES_CTE, LATEST_BARS_CTE

CORPORATE_ACTIONS_SQL = "WITH" + LATEST_BARS_CTE + """
SELECT ticker, trade_date,
       CASE WHEN stock_splits <> 0 THEN stock_splits END AS split_ratio,
       CASE WHEN dividends <> 0 THEN dividends END AS dividend
FROM latest_bars WHERE stock_splits <> 0 OR dividends <> 0"""

DISTINCT_ROWS_CTE = """
distinct_rows AS (
  SELECT DISTINCT ticker, CAST(substr(bar_time, 1, 10) AS DATE) AS trade_date, bar_time, open, high, low,
         close, volume, dividends, stock_splits, fetch_id, fetched_at,
         CASE WHEN close IS NULL THEN 'null' WHEN isnan(close) THEN 'NaN' ELSE CAST(close + 0.0 AS VARCHAR) END
           AS close_key
  FROM price_history
)"""

PRICE_REVISIONS_SQL = "WITH" + DISTINCT_ROWS_CTE + """,
bars AS (
  SELECT ticker, trade_date, count(*) AS copies, count(DISTINCT close_key) AS closes,
         arg_min(struct_pack(c := close), (fetched_at, fetch_id)).c AS first_close,
         arg_max(struct_pack(c := close), (fetched_at, fetch_id)).c AS final_close
  FROM distinct_rows GROUP BY 1, 2 HAVING count(DISTINCT close_key) >= 2)
SELECT *, CASE WHEN first_close IS NOT NULL AND NOT isnan(first_close) AND final_close IS NOT NULL
                AND NOT isnan(final_close) AND final_close <> 0 THEN first_close / final_close END AS ratio
FROM bars"""

PRICE_QUALITY_REPORT_SQL = "WITH" + LATEST_BARS_CTE + "," + DISTINCT_ROWS_CTE + """,
raw AS (SELECT ticker, count(*) AS raw_rows FROM price_history GROUP BY 1),
dist AS (SELECT ticker, count(*) AS n FROM distinct_rows GROUP BY 1),
revised AS (SELECT ticker, count(*) AS n FROM (
  SELECT ticker, trade_date FROM distinct_rows GROUP BY 1, 2 HAVING count(DISTINCT close_key) >= 2) GROUP BY 1),
winners AS (
  SELECT ticker, count(*) AS bars,
         count(*) FILTER (WHERE close IS NULL) AS null_close,
         count(*) FILTER (WHERE isnan(close)) AS nan_close,
         count(*) FILTER (WHERE close = 0) AS zero_close,
         min(trade_date) AS first_date, max(trade_date) AS last_date
  FROM latest_bars GROUP BY 1)
SELECT w.ticker, r.raw_rows, r.raw_rows - d.n AS duplicate_rows, w.bars,
       coalesce(v.n, 0) AS revised_bars, w.null_close, w.nan_close, w.zero_close, w.first_date, w.last_date
FROM winners w JOIN raw r USING (ticker) JOIN dist d USING (ticker) LEFT JOIN revised v USING (ticker)"""

MISSING_TRADING_DAYS_SQL = "WITH" + LATEST_BARS_CTE + """,
usable AS (SELECT ticker, trade_date FROM latest_bars WHERE close IS NOT NULL AND NOT isnan(close)),
span AS (SELECT ticker, min(trade_date) AS lo, max(trade_date) AS hi FROM usable GROUP BY 1),
days AS (
  SELECT ticker, CAST(d AS DATE) AS missing_date
  FROM span, generate_series(lo + 1, hi - 1, INTERVAL 1 DAY) AS g(d)
  WHERE hi - lo >= 2 AND isodow(CAST(d AS DATE)) <= 5)
SELECT d.ticker, d.missing_date, b.ticker IS NOT NULL AS has_bar
FROM days d
LEFT JOIN latest_bars b ON b.ticker = d.ticker AND b.trade_date = d.missing_date
WHERE NOT EXISTS (SELECT 1 FROM usable u WHERE u.ticker = d.ticker AND u.trade_date = d.missing_date)"""

DELISTED_TICKERS_SQL = "WITH" + ALL_CLOSES_CTE + """,
last AS (SELECT ticker, max(trade_date) AS last_date, arg_max(close, trade_date) AS last_close
         FROM all_closes GROUP BY 1),
market AS (SELECT max(trade_date) AS market_last FROM all_closes)
SELECT ticker, last_date, last_close, CAST(market_last - last_date AS INTEGER) AS days_silent
FROM last, market WHERE market_last - last_date > 10"""
