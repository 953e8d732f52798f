"""Read and write directories of raw files on the executors, with one row per file."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    timestamp_micros,
    unix_micros,
    url_decode,
)

from spate.functions.text import null_if_empty
from spate.operators.frames import stack
from spate.session import shipped
from spate.sources.filesystem import FileSystem
from spate.sources.task_storage import resolve
from spate.workspace import staged

_OBJECT_PATH_PATTERN = r".*/([^/]+)/date_str=([^/]+)/"

_LISTING_SCHEMA = "file_path string, n_bytes bigint"
_BYTES_PER_TASK = 128 * 2**20
_BYTES_PER_BATCH = 8 * 2**20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 16 * 2**10


def scan_files(spark: SparkSession, folder: str) -> DataFrame:
    """Scan a directory recursively with Spark, which skips empty files. Files are opened only if ``body`` is read."""
    scan = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return scan.withColumnsRenamed(
        {"path": "file_path", "length": "n_bytes", "content": "body"}
    )


def list_empty_files(scan: DataFrame) -> DataFrame:
    """Return the ``file_path`` and percent-encoded ``uri`` of the empty files that `scan_files` lists but skips.

    Paths are sent from Spark's file listing to the executors without passing through Python.
    """
    spark = scan.sparkSession
    uris = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(scan._jdf.inputFiles())
        .toSeq()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    listing = DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")
    decoded_uri = url_decode(replace("uri", lit("+"), lit("%2B")))
    return listing.withColumn(
        "file_path", regexp_replace(decoded_uri, ":///", ":/")
    ).join(scan, "file_path", "anti")


def read_files(
    spark: SparkSession, folder: str, seen: DataFrame | None = None
) -> DataFrame:
    """Read files recursively as ``file_path``, ``n_bytes`` and binary ``body``, including empty files.

    Files that match ``seen`` on path and size are excluded, and are not opened if they predate every unseen file.
    """
    files = scan_files(spark, folder)
    empty_files = list_empty_files(files).select(
        "file_path", lit(0).alias("n_bytes"), lit(b"").alias("body")
    )
    if seen is not None:
        files, empty_files = (
            df.join(seen, ["file_path", "n_bytes"], "anti")
            for df in (files, empty_files)
        )
        min_mtime = files.agg(F.min(unix_micros("modificationTime"))).first()[0]
        files = files.filter(
            col("modificationTime") >= timestamp_micros(lit(min_mtime).cast("long"))
        )
    return stack([files.drop("modificationTime"), empty_files])


@contextmanager
def unseen_files(
    spark: SparkSession, folder: str, seen: DataFrame
) -> Iterator[DataFrame]:
    """Like `read_files`, but for a growing directory, using a snapshot of its listing taken on entering the context.

    Spark's built-in scan collects the full listing on the driver and schedules a task for every few dozen files, even
    those already processed. Here, executors list the subdirectories and open only unseen files. Glob patterns and
    storage accessible only through Hadoop fall back to Spark's scan.
    """
    root = FileSystem(spark).absolute(folder)
    if not _is_arrow_folder(root):
        yield read_files(spark, folder, seen)
        return
    parallelism = spark.sparkContext.defaultParallelism
    root_entry = spark.range(1, numPartitions=1).select(
        lit(root), lit(None).cast("long")
    )
    entries = root_entry.mapInArrow(
        partial(_list_folders, root, False), _LISTING_SCHEMA
    ).repartition(parallelism, "file_path")
    listing = entries.mapInArrow(partial(_list_folders, root, True), _LISTING_SCHEMA)
    with staged(
        listing.join(seen.hint("merge"), ["file_path", "n_bytes"], "anti"), "unseen"
    ) as unseen:
        read_cost_bytes = (
            unseen.agg(F.sum(col("n_bytes") + _FILE_OPEN_COST_BYTES)).first()[0] or 0
        )
        repartitioned = unseen.repartition(
            max(parallelism, read_cost_bytes // _BYTES_PER_TASK), "file_path"
        )
        yield repartitioned.mapInArrow(
            partial(_read_file_contents, root), f"{_LISTING_SCHEMA}, body binary"
        )


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row of ``file_path`` and ``body`` as a separate file, for example to replay archived responses.

    Each parent path maps to one subdirectory. Directory and file names are percent-encoded to prevent path traversal.
    """
    root = FileSystem(files.sparkSession).absolute(folder)
    FileSystem(files.sparkSession).make_folder(root)

    @shipped
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve(root)
        for batch in batches:
            for path, body in zip(*batch.columns):
                parent, _, name = (
                    quote(part, safe="") for part in path.as_py().rpartition("/")
                )
                filesystem.create_dir(f"{base_path}/from-{parent}")
                target_path = f"{base_path}/from-{parent}/{name if name.strip('.') else 'unnamed' + name}"
                with filesystem.open_output_stream(
                    target_path, compression=None
                ) as file:
                    file.write(body.as_py() or b"")
            yield batch.select(["file_path"])

    written_paths = files.select("file_path", col("body").cast("binary")).mapInArrow(
        write_partition, "file_path string"
    )
    written_paths.write.format("noop").mode("append").save()


def read_stored_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Read bronze files copied from an object store's disks, under paths like ``TOPIC/date_str=DATE/...``."""
    topic, date = (
        null_if_empty(regexp_extract("file_path", _OBJECT_PATH_PATTERN, group))
        for group in (1, 2)
    )
    return read_files(spark, folder).select(
        "file_path", topic.alias("topic"), date.alias("date_str"), "body"
    )


def _is_arrow_folder(root: str) -> bool:
    try:
        filesystem, base_path = resolve(root)
        return filesystem.get_file_info(base_path).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _is_hidden(name: str) -> bool:
    """Return whether Spark's file sources would ignore a file or directory with this name."""
    return (
        name.startswith(".")
        or (name.startswith("_") and "=" not in name)
        or name.endswith("._COPYING_")
    )


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    fields = [
        ("file_path", pa.string()),
        ("n_bytes", pa.int64()),
        ("body", pa.binary()),
    ]
    return pa.record_batch(list(zip(*rows)), schema=pa.schema(fields[: len(rows[0])]))


@shipped
def _list_folders(
    root: str, descend: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand the directories in a listing (rows with a null size) into their entries, recursively if ``descend``."""
    filesystem, base_path = resolve(root)
    for batch in batches:
        if (files := batch.drop_null()).num_rows:
            yield files
        pending_dirs = batch[0].filter(batch[1].is_null()).to_pylist()
        while pending_dirs:
            rows = []
            for entry in filesystem.get_file_info(
                fs.FileSelector(base_path + pending_dirs.pop().removeprefix(root))
            ):
                path = root + entry.path.removeprefix(base_path)
                is_dir = entry.type == fs.FileType.Directory
                if _is_hidden(entry.base_name):
                    continue
                if is_dir and descend:
                    pending_dirs.append(path)
                elif is_dir or entry.is_file:
                    rows.append((path, None if is_dir else entry.size))
            if rows:
                yield _to_record_batch(rows)


@shipped
def _read_file_contents(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = resolve(root)
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path in batch["file_path"].to_pylist():
            with filesystem.open_input_file(
                base_path + path.removeprefix(root)
            ) as file:
                body = file.read()
            rows.append((path, len(body), body))
            buffered_bytes += len(path) + len(body)
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield _to_record_batch(rows)
                rows, buffered_bytes = [], 0
    if rows:
        yield _to_record_batch(rows)
