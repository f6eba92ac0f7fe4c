"""pairlens: head-to-head comparison of listed securities on Spark.

Everything is a plain function from DataFrames to DataFrames built from Spark's
built-in expressions, so Catalyst can push filters into the Parquet scans, prune
columns and pick join strategies at run time.

Subpackages:

* ``sources``    reading the raw tables with column checks and declared schemas
* ``functions``  column expressions shared by the operators (dates, tickers,
                 JSON payload fields, display formatting)
* ``operators``  the analytic operators (bars, yearly returns, pairs, series,
                 profiles, news, requests, leagues, quality audits)
* ``plans``      whole jobs over a folder of tables, including the ones that
                 write tables
* ``streaming``  Structured Streaming versions of the maintained tables
"""

from pairlens.functions.columns import DEFAULT_START_DATE

__all__ = ["DEFAULT_START_DATE"]
