"""Tables kept current by merging batches into them, on plain Parquet.

A maintained table is a folder of Parquet files, partitioned by a coarse column
``part`` (a trade month, or a hash bucket of the key). A merge reads only the
partitions the batch touches and writes them anew to a folder of its own,
``version=<id>``. Then it publishes, in one rename, a small list that names the
current folder of every partition. Readers follow the newest list, so a merge
that stops anywhere before the rename changes nothing, and its batch can simply
be applied again. Files that are no longer listed stay until somebody removes them, so
running readers keep what they read.

Two merge rules cover every table here:

* ``merge_greatest``: per key, keep the row with the greatest (or least)
  ordering struct. Replaying a batch, or applying batches in any order,
  gives the same table.
* ``replace_keys``: the batch carries the current value of each key it
  names (for example a streaming aggregate in update mode); those keys are
  replaced and the others are kept. Replaying a batch is again a no-op.

The list of partitions passes through the Spark driver; it is bounded by
the partitioning (months in the calendar, or the bucket count), not by data.
A table has one writer at a time; a second one fails when it publishes.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PART = "part"
LISTS = "_published"


def month_part(date_col: str = "trade_date") -> Column:
    """Partition by calendar month of a date: ``YYYY-MM``."""
    return F.date_format(F.col(date_col), "yyyy-MM")


def bucket_part(*cols: str, buckets: int = 16) -> Column:
    """Partition by a stable hash bucket of the key columns."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")


def spread_by_part(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Rows dealt by partition for a partitioned write; adaptive execution splits
    a large partition over several tasks and puts small ones together."""
    return df.hint("rebalance", F.col(PART)).sortWithinPartitions(PART, *sort_cols)


def _files(spark: SparkSession, path: str):
    """The file system of ``path`` and a function that makes its path objects."""
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return new_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), new_path


def _names(spark: SparkSession, path: str) -> list[str]:
    fs, new_path = _files(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(new_path(path))] if fs.exists(new_path(path)) else []


def _published(spark: SparkSession, path: str) -> tuple[int, dict[str, str]]:
    """Number of the newest list (0: none yet), and the version folder of each partition folder."""
    number = max((int(n) for n in _names(spark, f"{path}/{LISTS}") if n.isdigit()), default=0)
    if not number:
        return 0, {}
    return number, json.loads(spark.read.text(f"{path}/{LISTS}/{number:010d}", wholetext=True).first()[0])


def _publish(spark: SparkSession, path: str, number: int, folders: dict[str, str]) -> None:
    """Make ``folders`` the table's content; fails if another writer was faster."""
    fs, new_path = _files(spark, path)
    draft = new_path(f"{path}/{LISTS}/_draft-{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(bytearray(json.dumps(folders, sort_keys=True).encode()))
    out.close()
    final = new_path(f"{path}/{LISTS}/{number:010d}")
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"another writer changed the table at {path}")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a maintained table with published rows."""
    return bool(_published(spark, path)[1])


def _folder(value) -> str:
    return f"{PART}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def read_table(spark: SparkSession, path: str, parts: Sequence | None = None) -> DataFrame:
    """The maintained table without its partition column, or only its partitions ``parts``."""
    _, folders = _published(spark, path)
    wanted = set(folders) if parts is None else {_folder(p) for p in parts} & set(folders)
    # without any wanted partition, one is read for its columns alone
    read = spark.read.parquet(*[f"{path}/{folders[f]}/{f}" for f in sorted(wanted or folders)])
    return read if wanted else read.where(F.lit(False))


def _touched(incoming: DataFrame, folders: dict[str, str]) -> list | None:
    """The partitions ``incoming`` has rows for, which takes a pass over it; None if the table has no rows to merge them with."""
    return [r[0] for r in incoming.select(PART).distinct().collect()] if folders else None


def _with_stored(path: str, folders: dict[str, str], parts: list | None, incoming: DataFrame) -> DataFrame | None:
    """The stored rows of the touched partitions, or None if there are none."""
    found = [f"{path}/{folders[f]}/{f}" for f in map(_folder, parts or []) if f in folders]
    if not found:
        return None
    return (incoming.sparkSession.read.schema(incoming.schema).option("basePath", path).parquet(*found)
            .select(*incoming.columns))


def _write(merged: DataFrame, path: str, sort_cols: Sequence[str], number: int, folders: dict[str, str]) -> int:
    """Write whole partitions to a new version folder, then publish them after list ``number``; returns how many there are."""
    spark = merged.sparkSession
    version = f"version=v{uuid.uuid4().hex}"
    spread_by_part(merged, *sort_cols).write.partitionBy(PART).parquet(f"{path}/{version}")
    written = [n for n in _names(spark, f"{path}/{version}") if n.startswith(f"{PART}=")]
    if written:
        _publish(spark, path, number + 1, folders | dict.fromkeys(written, version))
    return len(written)


def merge_greatest(spark: SparkSession, path: str, incoming: DataFrame, keys: Sequence[str],
                   order: Sequence[str], keep: str = "max") -> int:
    """Merge ``incoming`` into the table at ``path`` keeping, per key, the row
    whose ``order`` columns (then the remaining columns) are greatest, or least
    with ``keep="min"``. ``incoming`` must carry the ``part`` column. Returns
    the number of partitions rewritten."""
    keys, order = list(keys), list(order)
    rest = [c for c in incoming.columns if c not in keys and c not in order and c != PART]
    number, folders = _published(spark, path)
    parts = _touched(incoming, folders)
    if parts == []:
        return 0
    stored = _with_stored(path, folders, parts, incoming)
    both = incoming if stored is None else incoming.unionByName(stored)
    if not order + rest:
        return _write(both.select(*keys, PART).distinct().select(*incoming.columns), path, keys, number, folders)
    pick = F.max if keep == "max" else F.min
    merged = (both.groupBy(*keys, PART)
              .agg(pick(F.struct(*[F.col(c) for c in order + rest])).alias("_w"))
              .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in order + rest], PART)
              .select(*incoming.columns))
    return _write(merged, path, keys, number, folders)


def replace_keys(spark: SparkSession, path: str, incoming: DataFrame, keys: Sequence[str]) -> int:
    """Replace the rows of the keys in ``incoming``; other rows are kept.

    A key that should disappear is replaced by a tombstone row (for example a
    ``live = false`` flag that readers filter out), so a merge never has to
    delete a partition. ``incoming`` must carry the ``part`` column.
    """
    keys = list(keys)
    number, folders = _published(spark, path)
    parts = _touched(incoming, folders)
    if parts == []:
        return 0
    stored = _with_stored(path, folders, parts, incoming)
    if stored is not None:
        incoming = stored.join(incoming.select(*keys).distinct(), keys, "left_anti").unionByName(incoming)
    return _write(incoming, path, keys, number, folders)
