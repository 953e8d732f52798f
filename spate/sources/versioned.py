"""Versioned tables with atomic commits and time travel, built on plain Parquet or ORC.

Each write goes to a new segment directory under ``data``. It becomes visible when a small commit file, listing the
directories and files of the new version, is published under ``commits``. Until then readers see the previous version,
and a failed job leaves only orphan files. Updates, deletes and merges are copy-on-write and rewrite only the affected
files. Data files are never modified or deleted.
"""

import json
import uuid
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.types import DataType, StructType

from spate.functions.times import as_utc, utc_now
from spate.operators import edits
from spate.operators.frames import stack
from spate.operators.ranking import greatest_per_key
from spate.operators.sieve import split_by_bloom_filter
from spate.sources.filesystem import FileSystem
from spate.workspace import staged

_SEGMENT_COLUMN = "segment_id"
_ROW_METADATA_COLUMNS = ("_action", "_version")


class ConcurrentCommit(RuntimeError):
    """Raised when another writer commits the next version first. The change was not applied and can be retried."""


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version, including the operation that created it and its paths under ``data``."""

    version: int = -1
    committed_at: str = datetime.min.isoformat()
    operation: str = ""
    metrics: dict[str, int] = field(default_factory=dict)
    row_count: int = 0
    notes: dict[str, int] = field(default_factory=dict)
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()
    columns: dict | None = None
    paths: Sequence[str] = ()

    @property
    def schema(self) -> StructType:
        """The table schema at this version."""
        return StructType.fromJson(self.columns)

    @property
    def time(self) -> datetime:
        """The commit timestamp in UTC, strictly increasing across versions."""
        return datetime.fromisoformat(self.committed_at)


class VersionedTable:
    """A versioned table stored in a directory. The file format and partitioning are fixed by the first write.

    ``write_options`` are passed to the DataFrameWriter on every write made through this instance.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        write_options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._files = FileSystem(spark)
        self._write_options = dict(write_options or {})
        self._unborn = Commit(file_format=file_format, partition_by=list(partition_by))

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._files.exists(self._commit_file(0))

    def commit(self, version: int | None = None, at: datetime | None = None) -> Commit:
        """Return the commit for ``version`` or as of the timestamp ``at``, defaulting to the latest."""
        if version is not None and at is not None:
            raise ValueError("Give a version or a moment, not both.")
        if at is not None:
            versions = range(self._version_count())
            version = (
                bisect_right(versions, as_utc(at), key=lambda v: self.commit(v).time)
                - 1
            )
        elif version is None:
            version = self._version_count() - 1
        if not self._files.exists(self._commit_file(version)):
            raise LookupError(f"The table {self.path} has no such version.")
        return Commit(**json.loads(self._files.read_text(self._commit_file(version))))

    def head(self) -> Commit:
        """Return the latest commit, or an empty placeholder with version -1 if the table does not exist yet."""
        return self.commit() if self.exists() else self._unborn

    def read(self, version: int | None = None, at: datetime | None = None) -> DataFrame:
        """Read a snapshot, resolved as in `commit`. Later commits do not affect the returned DataFrame."""
        commit = self.commit(version, at)
        return self._scan(commit, commit.paths).select(*commit.schema.names)

    def cache(self) -> DataFrame:
        """Cache and return the current snapshot. Reads of that version use the cache until it is unpersisted."""
        return self.read().cache()

    def read_with_actions(self, version: int | None = None) -> DataFrame:
        """Read a snapshot with the ``action`` that its commit applied to each row: inserted, updated or kept."""
        commit = self.commit(version)
        action = when(col("_version") == commit.version, col("_action")).otherwise(
            "kept"
        )
        return self._scan(commit, commit.paths).select(
            *commit.schema.names, action.alias("action")
        )

    def read_appended(self, version: int) -> DataFrame:
        """Read the rows written by the `append` or `overwrite` at ``version``, scanning only the files it added."""
        commit = self.commit(version)
        previous_paths = self.commit(version - 1).paths if version else ()
        return self._scan(
            commit, sorted(set(commit.paths) - set(previous_paths))
        ).select(*commit.schema.names)

    def read_all_versions(self) -> DataFrame:
        """Union all snapshots, tagged with ``table_version``. Columns missing from a version are null."""
        versions = range(self._version_count())
        return stack(
            self.read(version).select(lit(version).alias("table_version"), "*")
            for version in versions
        )

    def history(self) -> DataFrame:
        """Return one row per version with its commit timestamp, operation, change metrics and row count."""
        schema = "version int, committed_at timestamp_ntz, operation string, metrics map<string,long>, row_count long"
        return self.spark.read.schema(schema).json(f"{self.path}/commits")

    def expired_folders(self, keep_versions: int) -> list[str]:
        """List data directories used only by versions older than the latest ``keep_versions``, for manual cleanup."""
        if keep_versions < 1:
            raise ValueError("At least the current version must be kept.")
        versions = range(self._version_count())

        def get_segments(version_range: range) -> set[str]:
            return {
                path.partition("/")[0]
                for version in version_range
                for path in self.commit(version).paths
            }

        expired = get_segments(versions[:-keep_versions]) - get_segments(
            versions[-keep_versions:]
        )
        return [f"{self.path}/data/{segment}" for segment in sorted(expired)]

    def overwrite(self, df: DataFrame, evolve: bool = False, **notes: int) -> Commit:
        """Create the table or replace all its rows. Changing the schema requires ``evolve``.

        In this and other write methods, ``notes`` are integer metadata committed atomically with the change. They
        carry over to later versions until overwritten.
        """
        base = self.head()
        if base.columns is None or evolve:
            base = replace(base, columns=df.schema.toNullable().jsonValue())
        return self._change(
            replace(base, paths=[], row_count=0),
            "overwrite",
            _mark_as_inserted(df, base),
            notes=notes,
        )

    def append(self, df: DataFrame, **notes: int) -> Commit:
        """Append rows, or raise `edits.SchemaMismatch` without committing if their schema is incompatible."""
        base = self.commit()
        return self._change(base, "append", _mark_as_inserted(df, base), notes=notes)

    def insert_new(self, df: DataFrame, keys: Sequence[str]) -> Commit:
        """Append only the rows whose keys are not already in the table."""
        base = self.commit()
        new_df = edits.conform_to_schema(df, base.schema).join(
            self.read(base.version), list(keys), "anti"
        )
        return self._change(base, "append", _mark_as_inserted(new_df, base))

    def add_column(self, name: str, data_type: DataType | str) -> Commit:
        """Add a column without rewriting any file; it reads as null in existing rows."""
        base = self.commit()
        new_schema = edits.add_column(self.read(base.version), name, data_type).schema
        return self._publish(
            replace(base, columns=new_schema.jsonValue()), "add_column", {}
        )

    def update(self, predicate: Column, assignments: Mapping[str, Any]) -> Commit:
        """Apply ``assignments`` to the rows matching the predicate."""
        base = self.commit()
        files, metrics = self._matches(base, predicate, "updated")
        all_assignments = {
            **assignments,
            "_action": "updated",
            "_version": base.version + 1,
        }
        rewritten_df = edits.update_where(
            self._scan(base, files), predicate, all_assignments
        )
        return self._change(
            base, "update", rewritten_df if files else None, files, metrics
        )

    def delete(self, predicate: Column) -> Commit:
        """Delete the rows matching the predicate."""
        base = self.commit()
        files, metrics = self._matches(base, predicate, "deleted")
        retained_df = edits.delete_where(self._scan(base, files), predicate)
        return self._change(
            base, "delete", retained_df if files else None, files, metrics
        )

    def replace_where(self, predicate: Column, df: DataFrame) -> Commit:
        """Run `delete` and `append` in one commit. A predicate on partition columns rewrites no existing rows."""
        base = self.commit()
        files, metrics = self._matches(base, predicate, "deleted")
        retained_df = edits.delete_where(self._scan(base, files), predicate)
        return self._change(
            base,
            "replace",
            stack([retained_df, _mark_as_inserted(df, base)]),
            files,
            metrics,
        )

    def merge(
        self,
        source: DataFrame,
        keys: Sequence[str],
        precedence: Sequence[str],
        delete_when: Column | None = None,
        **notes: int,
    ) -> Commit:
        """Insert, update and delete by non-null keys in one commit, following `edits.merge_changes`.

        The source is deduplicated by key, keeping the row with the highest ``precedence``. The result is staged so
        that Spark knows its size: a small source is broadcast, which avoids shuffling the target. For a larger
        source, only target rows that pass a Bloom filter on the source keys are shuffled.
        """
        base = self.commit()
        target = self._scan(base, base.paths).drop(*_ROW_METADATA_COLUMNS)

        def compute_changes(latest_df: DataFrame) -> DataFrame:
            candidates, _ = split_by_bloom_filter(target, latest_df, keys)
            return edits.merge_changes(
                candidates, latest_df, keys, precedence, delete_when
            )

        with (
            staged(
                greatest_per_key(
                    edits.conform_to_schema(source, base.schema), keys, precedence
                ),
                "merge",
            ) as latest_df,
            staged(compute_changes(latest_df), "changes") as changes,
        ):
            files, metrics = _summarize_changes(changes)
            changed_keys = changes.filter(col("_action") != "inserted").select(*keys)
            possible_matches, unmatched_df = split_by_bloom_filter(
                self._scan(base, files), changed_keys, keys
            )
            retained_df = stack(
                [unmatched_df, possible_matches.join(changed_keys, list(keys), "anti")]
            )
            upserts = changes.filter(col("_action") != "deleted").withColumn(
                "_version", lit(base.version + 1)
            )
            return self._change(
                base,
                "merge",
                stack([retained_df, upserts]) if metrics else None,
                files,
                metrics,
                notes,
            )

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/commits/{version:012d}.json"

    def _version_count(self) -> int:
        """Count versions by exponential search. Numbering is contiguous, so the growing log need not be listed."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _scan(self, commit: Commit, paths: Sequence[str]) -> DataFrame:
        """Read ``paths``, including each row's ``_file`` and the ``_action`` and ``_version`` of its last change."""
        storage_schema = commit.schema.add("_action", "string").add(
            "_version", "integer"
        )
        if not paths:
            return self.spark.createDataFrame(
                [], storage_schema.add("_file", "string")
            ).limit(0)
        reader = self.spark.read.format(commit.file_format).option(
            "basePath", f"{self.path}/data"
        )
        df = reader.schema(storage_schema).load(
            [f"{self.path}/data/{path}" for path in paths]
        )
        return df.select(
            *storage_schema.names, col("_metadata.file_path").alias("_file")
        )

    def _matches(
        self, base: Commit, predicate: Column, action: str
    ) -> tuple[list[str], dict[str, int]]:
        return _summarize_changes(
            self._scan(base, base.paths)
            .filter(predicate)
            .withColumn("_action", lit(action))
        )

    def _change(
        self,
        base: Commit,
        operation: str,
        output_df: DataFrame | None,
        replaced_files: Sequence[str] = (),
        metrics: Mapping[str, int] | None = None,
        notes: Mapping[str, int] | None = None,
    ) -> Commit:
        """Write ``output_df``, if given, to a new segment and commit a version that excludes ``replaced_files``."""
        paths = self._paths_without(base, replaced_files)
        metrics = dict(metrics or {})
        if output_df is not None:
            segment = f"{_SEGMENT_COLUMN}=s{uuid.uuid4().hex}"
            observation = Observation()
            is_new = (col("_version") == base.version + 1) & (
                col("_action") == "inserted"
            )
            df = output_df.select(*base.schema.names, *_ROW_METADATA_COLUMNS)
            df = df.observe(
                observation,
                F.count("*").alias("rows"),
                count_if(is_new).alias("inserted"),
            )
            writer = df.write.format(base.file_format).options(**self._write_options)
            writer.partitionBy(*base.partition_by).save(f"{self.path}/data/{segment}")
            metrics["inserted"] = observation.get["inserted"]
            paths = [*paths, segment] if observation.get["rows"] else paths
        return self._publish(replace(base, paths=paths), operation, metrics, notes)

    def _paths_without(self, base: Commit, files: Sequence[str]) -> list[str]:
        """Return the commit's paths excluding ``files``. Only affected segments are expanded into individual files."""
        affected_segments = {file.partition("/")[0] for file in files} & set(base.paths)
        segment_files = (
            map(
                _to_relative_path,
                self._scan(base, sorted(affected_segments)).inputFiles(),
            )
            if affected_segments
            else ()
        )
        return sorted({*base.paths, *segment_files} - affected_segments - set(files))

    def _publish(
        self,
        base: Commit,
        operation: str,
        metrics: Mapping[str, int],
        notes: Mapping[str, int] | None = None,
    ) -> Commit:
        metrics = {"inserted": 0, "updated": 0, "deleted": 0, **metrics}
        commit = replace(
            base,
            version=base.version + 1,
            committed_at=max(
                utc_now(), base.time + timedelta(microseconds=1)
            ).isoformat(),
            operation=operation,
            metrics=metrics,
            row_count=base.row_count + metrics["inserted"] - metrics["deleted"],
            notes={**base.notes, **(notes or {})},
        )
        try:
            self._files.publish_text(
                self._commit_file(commit.version), json.dumps(asdict(commit))
            )
        except FileExistsError as exc:
            raise ConcurrentCommit(
                f"Version {commit.version} of {self.path} was made by another writer."
            ) from exc
        return commit


def _mark_as_inserted(df: DataFrame, base: Commit) -> DataFrame:
    metadata_columns = {"_action": lit("inserted"), "_version": lit(base.version + 1)}
    return edits.conform_to_schema(df, base.schema).withColumns(metadata_columns)


def _to_relative_path(file_uri: str) -> str:
    return unquote(file_uri[file_uri.rindex(f"/{_SEGMENT_COLUMN}=") + 1 :])


def _summarize_changes(changes: DataFrame) -> tuple[list[str], dict[str, int]]:
    """Return the affected data files and the row counts by action. Only file names and counts reach the driver."""
    files, metrics = set(), Counter()
    for file_uri, action, count in (
        changes.groupBy("_file", "_action").count().collect()
    ):
        metrics[action] += count
        if file_uri is not None:
            files.add(_to_relative_path(file_uri))
    return sorted(files), dict(metrics)
