"""Session settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the running context, else from ``spark.checkpoint.dir``. Only a
    local-mode session with neither gets a fresh temporary folder; on a cluster
    the folder must be shared by all executors, so its absence is an error.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="pairlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


#: Python workers hold a few batches at once, so rows with long texts are sent to them in batches of so many bytes.
BATCH_BYTES = 4 << 20


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold for a while."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Materializer:
    """Writes intermediate DataFrames as Parquet under one new run folder.

    Reading the written files back cuts the lineage like ``checkpoint()``,
    survives the loss of an executor, and, unlike a checkpoint, gives the
    planner real sizes for the data, so small intermediates are joined by
    broadcast rather than by shuffle.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = scratch_folder(spark, purpose)
        self.count = 0
        self.written: list[tuple[DataFrame, str]] = []

    def __call__(self, df):
        self.count += 1
        path = f"{self.folder}/{self.count:05d}"
        # what was shuffled to make the frame is of no use once it is written
        with _settings(self.spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
                                    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}):
            df.write.parquet(path)
        frame = self.spark.read.parquet(path)
        self.written.append((frame, path))
        return frame

    def drop(self, frame: DataFrame) -> None:
        """Removes a frame that this object wrote and returned; it cannot be read afterwards."""
        self._remove(next(path for known, path in self.written if known is frame))

    def clear(self) -> None:
        """Removes the run folder, which this object made, with every frame in it; none of them can be read afterwards."""
        self._remove(self.folder)

    def _remove(self, path: str) -> None:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
