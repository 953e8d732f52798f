"""A streaming upsert table whose write cost scales with batch size rather than table size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from spate.operators.ranking import first_per_key
from spate.operators.skew import skew_join
from spate.sources.versioned import VersionedTable


class UpsertTable:
    """A merge-on-read table: each batch appends its changed rows in one commit, and reads deduplicate by key.

    Deduplication keeps the first row by ``order``, which defaults to the row from the latest batch. Compaction removes
    superseded rows once the table has doubled since the last compaction, so amortized write amplification is constant.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[Column] = (),
        partition_by: Sequence[str] = (),
        min_batches_per_compaction: int = 16,
        write_options: Mapping[str, str] | None = None,
    ):
        self.log = VersionedTable(
            spark, path, partition_by=partition_by, write_options=write_options
        )
        self._keys = [*keys, *partition_by]
        self._order = [*order, desc("batch")]
        self._min_batches = min_batches_per_compaction

    def has_applied(self, batch_id: int) -> bool:
        """Return whether the batch is already committed, e.g. when it is replayed after a restart."""
        return self.log.head().notes.get("batch", -1) >= batch_id

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch exactly once. If it contains duplicate keys, ``order`` must break the tie."""
        if self.has_applied(batch_id):
            # Stateful operators commit their state only when the batch is computed, so run it and discard the output.
            batch_df.write.format("noop").mode("append").save()
            return
        version = self.log.head().version + 1
        write = self.log.append if version else self.log.overwrite
        commit = write(
            batch_df.withColumn("batch", lit(batch_id).cast("long")),
            batch=batch_id,
            batch_version=version,
        )
        if len(
            commit.paths
        ) > self._min_batches and commit.row_count >= 2 * self._rows_after_compaction(
            commit.notes
        ):
            self.compact()

    def read(
        self, predicate: Column | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the table deduplicated by key.

        ``predicate`` and ``among`` (distinct values of a subset of the key columns) filter rows before deduplication.
        The predicate must evaluate to the same result for all rows with the same key.
        """
        df = self.log.read() if predicate is None else self.log.read().filter(predicate)
        return self._winners(
            df if among is None else skew_join(df, among, among.columns, "semi")
        ).drop("batch")

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows of a committed batch, scanning only the files it wrote."""
        commit = self.log.commit()
        while commit.notes["batch"] > batch_id:
            commit = self.log.commit(commit.version - 1)
        return self.log.read_appended(commit.notes["batch_version"]).drop("batch")

    def compact(self) -> None:
        """Rewrite the table into well-sized files, dropping superseded rows."""
        self.log.overwrite(
            self._winners(self.log.read()),
            compacted_version=self.log.head().version + 1,
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self._keys, self._order)

    def _rows_after_compaction(self, commit_metadata: dict[str, int]) -> int:
        return self.log.commit(commit_metadata.get("compacted_version", 0)).row_count
