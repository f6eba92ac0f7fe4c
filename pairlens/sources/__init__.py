"""Reading the raw tables: declared schemas, column checks and table layout."""

from pairlens.sources.tables import (
    NEWS_PAYLOADS_SCHEMA,
    PRICE_HISTORY_SCHEMA,
    PROFILE_PAYLOADS_SCHEMA,
    REQUESTS_SCHEMA,
    price_scan,
    require_columns,
    read_table,
    table_path,
)

__all__ = [
    "NEWS_PAYLOADS_SCHEMA",
    "PRICE_HISTORY_SCHEMA",
    "PROFILE_PAYLOADS_SCHEMA",
    "REQUESTS_SCHEMA",
    "price_scan",
    "require_columns",
    "read_table",
    "table_path",
]
