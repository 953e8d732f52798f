"""Storage for intermediate results that survives executor loss.

All data is written under the shared directory configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from spate.sources.filesystem import FileSystem

_folders_by_application: dict[str, list[str]] = defaultdict(list)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions may leave it unconfigured."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spate-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory and register it for cleanup."""
    folder = f"{shared_folder(spark)}/spate/{label}-{uuid.uuid4().hex}"
    _folders_by_application[spark.sparkContext.applicationId].append(folder)
    return folder


def release(spark: SparkSession) -> None:
    """Delete the directories `new_folder` registered for this application, invalidating DataFrames that read them."""
    for folder in _folders_by_application.pop(spark.sparkContext.applicationId, []):
        FileSystem(spark).remove(folder)


def materialize(frame: DataFrame, label: str, **options: str) -> DataFrame:
    """Write to Parquet to truncate lineage and give Spark accurate size statistics. ``options`` are writer options."""
    return _stored(frame, new_folder(frame.sparkSession, label), **options)


@contextmanager
def staged(frame: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on exit so that long-running jobs do not accumulate temporary data."""
    spark = frame.sparkSession
    folder = new_folder(spark, label)
    try:
        yield _stored(frame, folder)
    finally:
        _folders_by_application[spark.sparkContext.applicationId].remove(folder)
        FileSystem(spark).remove(folder)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions in a ``with`` block. Lost blocks are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _stored(frame: DataFrame, folder: str, **options: str) -> DataFrame:
    frame.write.options(**options).parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
