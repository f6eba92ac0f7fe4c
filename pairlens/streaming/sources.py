"""File streams over the raw tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from pairlens.sources.tables import SCHEMAS, table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of folder ``base`` as a stream with its declared schema.

    A table stored as a folder of part files streams file by file in arrival
    order; a table stored as one file streams that file from its folder.
    """
    path = table_path(base, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, file_name = posixpath.split(path)
    return reader.option("pathGlobFilter", file_name).parquet(folder)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to drain its input, surfacing errors."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
