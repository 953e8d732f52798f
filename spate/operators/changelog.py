"""Time travel over a table stored as a row-level change log."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from spate.functions.times import time_literal
from spate.operators.ranking import first_per_key

_ORDER = ("commit_version", "change_id")
_LOG_COLUMNS = (*_ORDER, "committed_at", "change_type")


@dataclass(frozen=True)
class ChangeLog:
    """A log with ``commit_version``, ``committed_at``, ``change_id``, ``change_type``, a key and the row's values.

    A key's state is its latest change, ordered by version and then id. The key is absent if that change is a delete.
    """

    changes: DataFrame
    key: str

    @property
    def value_columns(self) -> list[str]:
        """The non-key columns of the logged table."""
        return [
            name
            for name in self.changes.columns
            if name not in (self.key, *_LOG_COLUMNS)
        ]

    def as_of_version(self, version: int | None) -> DataFrame:
        """Return the snapshot at ``version``, with the version that wrote each row. Empty if ``version`` is None."""
        applied = self.changes.filter(col("commit_version") <= lit(version))
        latest = first_per_key(applied, [self.key], [desc(name) for name in _ORDER])
        return latest.filter(col("change_type") != "delete").select(
            self.key, *self.value_columns, "commit_version"
        )

    def version_at(self, timestamp: datetime) -> int | None:
        """Return the highest version committed at or before ``timestamp``, or None if there is none."""
        committed = self.changes.filter(col("committed_at") <= time_literal(timestamp))
        return committed.agg(F.max("commit_version")).first()[0]

    def as_of_timestamp(self, timestamp: datetime) -> DataFrame:
        """Return the snapshot at ``timestamp``. The version is resolved first so the scan can skip later versions."""
        return self.as_of_version(self.version_at(timestamp))

    def history(self) -> DataFrame:
        """Return each version's commit time, change counts by type, ``keys_changed`` and resulting ``live_rows``.

        No snapshots are rebuilt: ``live_rows`` is a running sum of +1 for each added key and -1 for each removed key.
        Both windows process at most one row per version in each partition.
        """
        change_types = {"inserts": "insert", "updates": "update", "deletes": "delete"}
        per_key = self.changes.groupBy(self.key, "commit_version").agg(
            F.max("committed_at").alias("committed_at"),
            *[
                count_if(col("change_type") == value).alias(name)
                for name, value in change_types.items()
            ],
            max_by((col("change_type") != "delete").cast("int"), "change_id").alias(
                "present"
            ),
        )
        was_present = lag("present", default=0).over(
            Window.partitionBy(self.key).orderBy("commit_version")
        )
        versions = (
            per_key.withColumn("growth", col("present") - was_present)
            .groupBy("commit_version")
            .agg(
                F.max("committed_at").alias("committed_at"),
                *[F.sum(name).alias(name) for name in change_types],
                count("*").alias("keys_changed"),
                F.sum("growth").alias("growth"),
            )
        )
        return versions.withColumn(
            "live_rows", F.sum("growth").over(Window.orderBy("commit_version"))
        ).drop("growth")

    def diff(self, old_version: int, new_version: int | None = None) -> DataFrame:
        """Return the keys ``added``, ``removed`` or ``changed`` between two versions, computed in one pass.

        ``new_version`` defaults to the latest version.
        """

        def get_state_at(version: int | None) -> Column:
            is_applied = (
                lit(True) if version is None else col("commit_version") <= version
            )
            row = when(col("change_type") != "delete", struct(*self.value_columns))
            return max_by(row, when(is_applied, struct(*_ORDER)))

        states = self.changes.groupBy(self.key).agg(
            get_state_at(old_version).alias("old"),
            get_state_at(new_version).alias("new"),
        )
        old, new = col("old"), col("new")
        return states.filter(~old.eqNullSafe(new)).select(
            self.key,
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("difference"),
            *[
                col(side)[name].alias(f"{side}_{name}")
                for name in self.value_columns
                for side in ("old", "new")
            ],
        )
