"""The raw tables of the comparison service and how they are read.

A folder of tables holds one Parquet dataset per table, named
``<table>.parquet`` (a file or a folder of part files). The schemas below are
declared so that streaming reads and CSV/JSON reads need no inference.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRICE_HISTORY_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("bar_time", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("dividends", T.DoubleType()),
    T.StructField("stock_splits", T.DoubleType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

PROFILE_PAYLOADS_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

NEWS_PAYLOADS_SCHEMA = PROFILE_PAYLOADS_SCHEMA

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("ticker1", T.StringType()),
    T.StructField("ticker2", T.StringType()),
    T.StructField("start_date", T.DateType()),
])

LISTINGS_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("currency", T.StringType()),
])

FX_RATES_SCHEMA = T.StructType([
    T.StructField("currency", T.StringType()),
    T.StructField("rate_date", T.DateType()),
    T.StructField("usd_per_unit", T.DoubleType()),
])

SCHEMAS = {
    "price_history": PRICE_HISTORY_SCHEMA,
    "profile_payloads": PROFILE_PAYLOADS_SCHEMA,
    "news_payloads": NEWS_PAYLOADS_SCHEMA,
    "comparison_requests": REQUESTS_SCHEMA,
    "listings": LISTINGS_SCHEMA,
    "fx_rates": FX_RATES_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    """Where table ``name`` lives under the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of a folder of tables. Nothing is scanned until an action."""
    return spark.read.parquet(table_path(base, name))


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> DataFrame:
    """Fail before any Spark job when ``df`` lacks one of ``columns``.

    The check reads only the schema, so a misnamed input stops the job before
    a single row is scanned.
    """
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")
    return df


# Columns of a stored clean close series.
PRICE_SCAN_COLUMNS = ("ticker", "trade_date", "close")


# A quoted empty text in a CSV file is empty, a field without anything is null. The reader
# would take both for null if null were written as nothing, so it looks for this instead.
_CSV_NULL = "\x00null"

_CSV_QUOTES = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_prices(closes: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Store a close series so that :func:`price_scan` gives the same rows, to the last bit of a close.

    In CSV and JSON, dates are written as ``YYYY-MM-DD`` and closes with the fewest digits that read
    back to the same double, NaN as ``NaN``. A null close is an empty CSV field or a JSON null.
    """
    rows = closes.select("ticker", "trade_date", "close")
    if fmt == "parquet":
        rows.write.parquet(path)
        return
    text = rows.select("ticker", *(F.col(c).cast("string").alias(c) for c in ("trade_date", "close")))
    options = _CSV_QUOTES if fmt == "csv" else {"ignoreNullFields": "false"}
    text.write.format(fmt).options(**options).save(path)


def price_scan(spark: SparkSession, path: str, fmt: str = "parquet", validate: bool = False,
               options: dict | None = None) -> DataFrame:
    """Read a stored close series (``ticker, trade_date, close``) in Parquet,
    CSV or JSON.

    The columns are checked from the schema before any row is read; for JSON that takes
    a first pass over the files. CSV and JSON are read as text and cast, so a trading date written with a time and
    an offset (``2020-12-31 23:00:00-05:00``) keeps its own calendar date. Quoted CSV
    fields may hold line breaks, so a CSV file is read by one task: store large tables in many files. With
    ``validate`` one aggregation checks that ``(ticker, trade_date)`` is unique
    and raises otherwise.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**_CSV_QUOTES, multiLine="true", nullValue=_CSV_NULL)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if fmt in ("csv", "json"):
        reader = reader.option("inferSchema", "false").option("primitivesAsString", "true")
    df = require_columns(reader.load(path), PRICE_SCAN_COLUMNS, f"prices at {path}")
    date_col, close_col = F.col("trade_date"), F.col("close")
    if dict(df.dtypes)["trade_date"] == "string":
        date_col = F.to_date(F.substring(date_col, 1, 10), "yyyy-MM-dd")
    if dict(df.dtypes)["close"] == "string":
        close_col = F.when(F.trim(close_col) != "", close_col)
    out = df.select(F.col("ticker").cast("string").alias("ticker"),
                    date_col.cast("date").alias("trade_date"),
                    close_col.cast("double").alias("close"))
    if validate:
        dupes = out.groupBy("ticker", "trade_date").count().where("count > 1").limit(1).collect()
        if dupes:
            raise ValueError(f"prices at {path} repeat (ticker, trade_date), e.g. {tuple(dupes[0])[:2]}")
    return out
