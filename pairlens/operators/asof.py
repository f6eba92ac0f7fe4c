"""The latest entry at or before a moment, for every row of a table.

Moments are whole numbers (days, microseconds), so the earliest entry after a
moment is found by the same search over negated numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_at_or_before(rows: DataFrame, entries: DataFrame, key: str, at: str, width: int) -> DataFrame:
    """``rows`` with ``found``, the struct ``entry`` of the latest of ``entries`` whose ``at`` is no greater than
    the row's; null without one. Rows without a key or moment find nothing.

    ``entries`` holds ``key, at, entry``. Both sides meet in stretches of ``width``: a stretch has its own entries as a sorted
    array and the last entry of all earlier ones. So a long series is spread over many tasks, and only the
    short list of a key's stretches is walked through in order. Choose ``width`` so that few entries fall in one stretch.
    """
    stretch = F.floor(F.col(at) / F.lit(width)).alias("stretch")
    lists = entries.where(F.col(at).isNotNull()).groupBy(key, stretch).agg(
        F.sort_array(F.collect_list(F.struct(F.col(at).alias("since"), F.col("entry")))).alias("own"))
    # a row may fall in a stretch without entries
    asked = rows.where(F.col(at).isNotNull()).select(key, stretch).distinct()
    earlier = Window.partitionBy(key).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    lists = asked.join(lists, [key, "stretch"], "full").select(
        key, "stretch", "own", F.last(F.get("own", F.size("own") - 1), ignorenulls=True).over(earlier).alias("carried"))
    held = F.filter("own", lambda e: e["since"] <= F.col(at))
    found = F.coalesce(F.get(held, F.size(held) - 1), F.col("carried"))["entry"]
    return (rows.withColumn("stretch", F.floor(F.col(at) / F.lit(width))).join(lists, [key, "stretch"], "left")
            .select(*(F.col(c) for c in rows.columns), found.alias("found")))
