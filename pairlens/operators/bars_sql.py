"""Reference SQL (DuckDB dialect) for the clean-close operators.

Each statement states what the matching operator returns, over the raw tables
registered as views under their own names. The test suite runs them in DuckDB
and compares the results with the Spark operators. The fragments below are
shared common table expressions.
"""

# Unicode white space as a regular-expression class (same list as the Spark side).
WHITE_SPACE = (
    r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def normalized_sql(column: str) -> str:
    """A typed symbol trimmed of Unicode white space and upper cased; '' as NULL."""
    return (f"nullif(upper(regexp_replace({column}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')), '')")


# The winning copy of every bar, all columns as delivered.
LATEST_BARS_CTE = """
latest_bars AS (
  SELECT ticker, CAST(substr(bar_time, 1, 10) AS DATE) AS trade_date,
         open, high, low, close, volume, dividends, stock_splits, fetch_id, fetched_at
  FROM price_history
  QUALIFY row_number() OVER (PARTITION BY ticker, substr(bar_time, 1, 10)
                             ORDER BY fetched_at DESC, fetch_id DESC) = 1
)"""

# Usable closes over the whole history.
ALL_CLOSES_CTE = LATEST_BARS_CTE + """,
all_closes AS (
  SELECT ticker, trade_date, close FROM latest_bars
  WHERE close IS NOT NULL AND NOT isnan(close)
)"""

# Usable closes since the default start date.
CLOSES_CTE = ALL_CLOSES_CTE + """,
closes AS (SELECT * FROM all_closes WHERE trade_date >= DATE '2015-01-01')"""

# Requested pairs, normalised and distinct.
PAIRS_CTE = f"""
pairs AS (
  SELECT DISTINCT {normalized_sql('ticker1')} AS ticker1, {normalized_sql('ticker2')} AS ticker2
  FROM comparison_requests
  WHERE {normalized_sql('ticker1')} IS NOT NULL AND {normalized_sql('ticker2')} IS NOT NULL
)"""

# Tickers named on either side of a request.
REQUESTED_TICKERS_CTE = f"""
requested_tickers AS (
  SELECT DISTINCT t AS ticker FROM (
    SELECT {normalized_sql('ticker1')} AS t FROM comparison_requests
    UNION ALL SELECT {normalized_sql('ticker2')} FROM comparison_requests)
  WHERE t IS NOT NULL
)"""

CLOSE_SERIES_SQL = "WITH" + ALL_CLOSES_CTE + "\nSELECT * FROM all_closes"

SINCE_DATE_SQL = "WITH" + CLOSES_CTE + "\nSELECT * FROM closes"

WITH_YEAR_SQL = ("WITH" + CLOSES_CTE +
                 "\nSELECT ticker, trade_date, close, CAST(year(trade_date) AS INTEGER) AS year FROM closes")

SELECT_TICKERS_SQL = ("WITH" + ALL_CLOSES_CTE + "," + REQUESTED_TICKERS_CTE +
                      "\nSELECT * FROM all_closes WHERE ticker IN (SELECT ticker FROM requested_tickers)")

INGEST_PRICE_HISTORY_SQL = "WITH" + LATEST_BARS_CTE + "\nSELECT * FROM latest_bars"
