"""Reference SQL (DuckDB dialect) for the request-log operators."""

from pairlens.operators.bars_sql import WHITE_SPACE, normalized_sql


def _trim_upper(column: str) -> str:
    return f"upper(regexp_replace({column}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g'))"


DISTINCT_REQUESTS_CTE = """
reqs AS (SELECT DISTINCT * FROM comparison_requests)"""

CLEAN_CTE = DISTINCT_REQUESTS_CTE + f""",
known AS (SELECT DISTINCT ticker FROM price_history),
trimmed AS (
  SELECT request_id, requested_at, session_id, {_trim_upper('ticker1')} AS ticker1,
         {_trim_upper('ticker2')} AS ticker2, start_date FROM reqs),
clean AS (
  SELECT *, reason IS NULL AS valid FROM (
    SELECT t.*,
      CASE WHEN coalesce(ticker1, '') = '' OR coalesce(ticker2, '') = '' THEN 'missing_ticker'
           WHEN ticker1 NOT IN (SELECT ticker FROM known) OR ticker2 NOT IN (SELECT ticker FROM known)
             THEN 'unknown_ticker'
           WHEN start_date IS NULL THEN 'missing_start_date' END AS reason
    FROM trimmed t))"""

CLEAN_COMPARISON_REQUESTS_SQL = "WITH" + CLEAN_CTE + """
SELECT request_id, requested_at, session_id, ticker1, ticker2, start_date, valid, reason FROM clean"""

PAIR_ROWS_CTE = f"""
pair_rows AS (
  SELECT * FROM (SELECT request_id, requested_at, session_id, {normalized_sql('ticker1')} AS ticker1,
                        {normalized_sql('ticker2')} AS ticker2 FROM comparison_requests)
  WHERE ticker1 IS NOT NULL AND ticker2 IS NOT NULL)"""

PAIR_DEMAND_SQL = "WITH" + PAIR_ROWS_CTE + """
SELECT ticker1, ticker2, count(DISTINCT request_id) AS requests, count(DISTINCT session_id) AS sessions,
       min(requested_at) AS first_requested, max(requested_at) AS last_requested
FROM pair_rows GROUP BY 1, 2"""

TOP_REQUESTED_PAIRS_SQL = "WITH" + PAIR_ROWS_CTE + """,
counts AS (SELECT least(ticker1, ticker2) AS ticker_a, greatest(ticker1, ticker2) AS ticker_b,
                  count(DISTINCT request_id) AS requests FROM pair_rows GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, ticker_a, ticker_b) AS INTEGER) AS rank,
       ticker_a, ticker_b, requests
FROM counts ORDER BY requests DESC, ticker_a, ticker_b LIMIT 20"""

MENTIONS_CTE = DISTINCT_REQUESTS_CTE + f""",
named AS (SELECT request_id, session_id, {normalized_sql('ticker1')} AS t1, {normalized_sql('ticker2')} AS t2
          FROM reqs),
mentions AS (
  SELECT request_id, session_id, t1 AS ticker, true AS first, coalesce(t2 = t1, false) AS second
  FROM named WHERE t1 IS NOT NULL
  UNION ALL
  SELECT request_id, session_id, t2, false, true FROM named WHERE t2 IS NOT NULL AND t2 IS DISTINCT FROM t1)"""

TICKER_DEMAND_SQL = "WITH" + MENTIONS_CTE + """
SELECT ticker, count(*) AS requests, count(*) FILTER (WHERE first) AS as_first,
       count(*) FILTER (WHERE second) AS as_second, count(DISTINCT session_id) AS sessions
FROM mentions GROUP BY 1"""

APPROX_HOT_TICKERS_SQL = "WITH" + MENTIONS_CTE + """,
total AS (SELECT count(*) AS n FROM reqs)
SELECT ticker, count(*) AS requests_estimate, count(*) / any_value(n) AS share
FROM mentions, total GROUP BY ticker HAVING count(*) >= 0.01 * any_value(n)"""

REQUESTS_DAILY_SUMMARY_SQL = "WITH" + CLEAN_CTE + """,
named AS (SELECT *, nullif(ticker1, '') AS n1, nullif(ticker2, '') AS n2,
                 CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day FROM clean),
top AS (SELECT n1, n2 FROM named WHERE n1 IS NOT NULL AND n2 IS NOT NULL
        GROUP BY 1, 2 ORDER BY count(*) DESC, n1, n2 LIMIT 1)
SELECT day, count(*) AS requests, count(*) FILTER (WHERE valid) AS valid_requests,
       count(DISTINCT session_id) AS sessions,
       count(*) FILTER (WHERE named.n1 = top.n1 AND named.n2 = top.n2) / count(*) AS top_pair_share
FROM named, top GROUP BY day"""

LATE_REQUEST_AUDIT_SQL = """
WITH rows AS (
  SELECT request_id, requested_at, file_row_number AS pos
  FROM read_parquet('{path}', file_row_number = true)),
seen AS (
  SELECT *, max(requested_at) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max
  FROM rows)
SELECT request_id, requested_at, seen_max,
       CAST(floor((epoch_us(seen_max) - epoch_us(requested_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM seen WHERE requested_at < seen_max - INTERVAL 1 HOUR"""
