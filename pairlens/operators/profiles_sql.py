"""Reference SQL (DuckDB dialect) for the profile and news operators."""

from pairlens.operators.bars_sql import ALL_CLOSES_CTE, PAIRS_CTE, REQUESTED_TICKERS_CTE


def text_sql(doc: str, key: str) -> str:
    """A JSON string value, else NULL."""
    return f"CASE WHEN json_type({doc}, '$.{key}') = 'VARCHAR' THEN {doc}->>'$.{key}' END"


def double_sql(doc: str, key: str) -> str:
    """A JSON number as DOUBLE, else NULL."""
    return (f"CASE WHEN json_type({doc}, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST({doc}->>'$.{key}' AS DOUBLE) END")


def whole_sql(doc: str, key: str) -> str:
    """A JSON number as BIGINT, fractions truncated, else NULL."""
    return (f"CASE WHEN json_type({doc}, '$.{key}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST({doc}->>'$.{key}' AS BIGINT) "
            f"WHEN json_type({doc}, '$.{key}') = 'DOUBLE' "
            f"THEN TRY_CAST(trunc(CAST({doc}->>'$.{key}' AS DOUBLE)) AS BIGINT) END")


LATEST_PROFILES_CTE = f"""
valid_profiles AS (
  SELECT * FROM profile_payloads WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
profiles AS (
  SELECT ticker, fetched_at,
         {text_sql('payload', 'longName')} AS long_name,
         {text_sql('payload', 'sector')} AS sector,
         {text_sql('payload', 'industry')} AS industry,
         {whole_sql('payload', 'marketCap')} AS market_cap,
         {double_sql('payload', 'forwardPE')} AS forward_pe,
         {double_sql('payload', 'dividendYield')} AS dividend_yield,
         {double_sql('payload', 'fiftyTwoWeekHigh')} AS high_52w,
         {double_sql('payload', 'fiftyTwoWeekLow')} AS low_52w
  FROM valid_profiles
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, payload DESC) = 1)"""

INGEST_PROFILES_SQL = "WITH" + LATEST_PROFILES_CTE + "\nSELECT * FROM profiles"

PAIR_NAMES_SQL = "WITH" + LATEST_PROFILES_CTE + "," + PAIRS_CTE + """
SELECT p.ticker1, p.ticker2, coalesce(a.long_name, p.ticker1) AS name1, coalesce(b.long_name, p.ticker2) AS name2
FROM pairs p LEFT JOIN profiles a ON a.ticker = p.ticker1 LEFT JOIN profiles b ON b.ticker = p.ticker2"""

PROFILE_HISTORY_SQL = f"""
WITH snaps AS (
  SELECT ticker, fetched_at, max(payload) AS payload FROM profile_payloads
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' GROUP BY 1, 2),
tracked AS (
  SELECT ticker, fetched_at, {text_sql('payload', 'longName')} AS long_name,
         {text_sql('payload', 'sector')} AS sector, {text_sql('payload', 'industry')} AS industry
  FROM snaps),
flagged AS (
  SELECT *, lag(fetched_at) OVER w IS NULL
            OR lag(long_name) OVER w IS DISTINCT FROM long_name
            OR lag(sector) OVER w IS DISTINCT FROM sector
            OR lag(industry) OVER w IS DISTINCT FROM industry AS starts
  FROM tracked WINDOW w AS (PARTITION BY ticker ORDER BY fetched_at)),
versions AS (SELECT * FROM flagged WHERE starts)
SELECT ticker, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY ticker ORDER BY fetched_at) AS valid_to,
       lead(fetched_at) OVER (PARTITION BY ticker ORDER BY fetched_at) IS NULL AS is_current,
       long_name, sector, industry
FROM versions"""

PROFILE_52W_CHECK_SQL = "WITH" + LATEST_PROFILES_CTE + "," + ALL_CLOSES_CTE + """,
checked AS (
  SELECT p.ticker, CAST(p.fetched_at AT TIME ZONE 'UTC' AS DATE) AS as_of,
         max(c.close) AS high_close, min(c.close) AS low_close,
         any_value(p.high_52w) AS high_52w, any_value(p.low_52w) AS low_52w
  FROM profiles p JOIN all_closes c ON c.ticker = p.ticker
   AND c.trade_date BETWEEN CAST(p.fetched_at AT TIME ZONE 'UTC' AS DATE) - 364
                        AND CAST(p.fetched_at AT TIME ZONE 'UTC' AS DATE)
  GROUP BY 1, 2)
SELECT ticker, as_of, high_close, low_close, high_52w, low_52w,
       (high_52w - high_close) / nullif(high_close, 0) * 100.0::DOUBLE AS high_gap_pct,
       (low_52w - low_close) / nullif(low_close, 0) * 100.0::DOUBLE AS low_gap_pct
FROM checked"""

PROFILE_CARD_SQL = "WITH" + LATEST_PROFILES_CTE + "," + REQUESTED_TICKERS_CTE + """
SELECT t.ticker, coalesce(long_name, 'N/A') AS name, coalesce(sector, 'N/A') AS sector,
       coalesce(industry, 'N/A') AS industry,
       coalesce('$' || format('{:,}', market_cap), 'N/A') AS market_cap,
       coalesce(CASE WHEN forward_pe IS NOT NULL THEN forward_pe::VARCHAR END, 'N/A') AS pe_ratio,
       coalesce(printf('%.2f', dividend_yield * 100.0::DOUBLE) || '%', 'N/A') AS dividend_yield,
       coalesce('$' || high_52w::VARCHAR, 'N/A') AS high_52w,
       coalesce('$' || low_52w::VARCHAR, 'N/A') AS low_52w
FROM requested_tickers t LEFT JOIN profiles p ON p.ticker = t.ticker"""

ARTICLES_CTE = """
articles AS (
  SELECT ticker, fetched_at, CAST(i AS INTEGER) AS feed_pos, json_extract(payload, '$[' || i || ']') AS a
  FROM rows, range(CAST(json_array_length(payload) AS BIGINT)) t(i))"""


def article_fields_sql() -> str:
    return f"""ticker, feed_pos, {text_sql('a', 'uuid')} AS uuid, {text_sql('a', 'title')} AS title,
       {text_sql('a', 'publisher')} AS publisher, {text_sql('a', 'link')} AS link,
       CASE WHEN json_type(a, '$.providerPublishTime') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN to_timestamp(CAST(a->>'$.providerPublishTime' AS DOUBLE)) END AS published_at,
       fetched_at"""


CURRENT_FEEDS_CTE = """
valid_feeds AS (SELECT * FROM news_payloads WHERE json_valid(payload) AND json_type(payload) = 'ARRAY'),
rows AS (SELECT * FROM valid_feeds
         QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, payload DESC) = 1),""" + \
    ARTICLES_CTE + f""",
feeds AS (SELECT {article_fields_sql()} FROM articles)"""

INGEST_NEWS_FEEDS_SQL = "WITH" + CURRENT_FEEDS_CTE + "\nSELECT * FROM feeds"

TOP_NEWS_SQL = "WITH" + CURRENT_FEEDS_CTE + "\nSELECT ticker, feed_pos, title, link FROM feeds WHERE feed_pos < 5"

NEWS_DIGEST_SQL = "WITH" + CURRENT_FEEDS_CTE + """
SELECT ticker, feed_pos, '**' || title || '**' AS headline_md, '[Read more](' || link || ')' AS link_md
FROM feeds WHERE feed_pos < 5"""

NEWS_ARTICLE_ARCHIVE_SQL = """
WITH rows AS (SELECT DISTINCT * FROM news_payloads WHERE json_valid(payload) AND json_type(payload) = 'ARRAY'),""" + \
    ARTICLES_CTE + f""",
arts AS (SELECT * FROM (SELECT {article_fields_sql()} FROM articles) WHERE uuid IS NOT NULL)
SELECT uuid, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(DISTINCT (ticker, fetched_at)) AS snapshots, list_sort(list(DISTINCT ticker)) AS feed_tickers,
       arg_min(struct_pack(v := title), (-epoch_us(fetched_at), ticker, title, publisher, link, published_at)).v
         AS title,
       arg_min(struct_pack(v := publisher), (-epoch_us(fetched_at), ticker, title, publisher, link,
               published_at)).v AS publisher,
       arg_min(struct_pack(v := link), (-epoch_us(fetched_at), ticker, title, publisher, link, published_at)).v
         AS link,
       arg_min(struct_pack(v := published_at), (-epoch_us(fetched_at), ticker, title, publisher, link,
               published_at)).v AS published_at
FROM arts GROUP BY uuid"""

PAYLOAD_QUARANTINE_SQL = """
SELECT DISTINCT 'profile' AS source, ticker, fetched_at,
       CASE WHEN payload IS NULL THEN 'null' WHEN NOT json_valid(payload) THEN 'invalid_json'
            ELSE 'wrong_shape' END AS reason, payload
FROM profile_payloads
WHERE payload IS NULL OR NOT json_valid(payload) OR json_type(payload) <> 'OBJECT'
UNION ALL
SELECT DISTINCT 'news', ticker, fetched_at,
       CASE WHEN payload IS NULL THEN 'null' WHEN NOT json_valid(payload) THEN 'invalid_json'
            ELSE 'wrong_shape' END, payload
FROM news_payloads
WHERE payload IS NULL OR NOT json_valid(payload) OR json_type(payload) <> 'ARRAY'"""
