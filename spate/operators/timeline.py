"""Window functions over skewed time series, where one key may hold a third of all rows.

``Window.partitionBy(key)`` would send such a key to one task, so a `Timeline` uses that plain window for regular keys
only. Hot keys are split into 15-minute time buckets (*slices*). Anything a row needs from outside its slice (the
previous value, a running total, a rolling aggregate, a percentile) is aggregated separately and joined back.

Rows are shuffled once, by key and slice. The regular path, the hot path and all separate aggregates reuse that shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from spate.functions.stats import Summary
from spate.functions.times import MICROSECOND, microseconds, time_bucket_index
from spate.operators.frames import shared
from spate.operators.percentiles import exact_percentiles, percentile_of_small_group
from spate.operators.skew import skew_join, repartition_across_cores
from spate.operators.trailing import trailing_summaries

SLICE_WIDTH = timedelta(minutes=15)

_SLICE = "_slice"
_TICK = "_tick"
_CARRIED = "_carried"
_IS_HOT = "_is_hot"
_UNSLICED = -1
_NULL_TIME_SENTINEL = 2**62

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key by time (nulls last) and then by tie-breaking columns.

    Build one with `Timeline.of` from only the required columns, chain steps to add columns and read the result
    from `rows`. Steps that depend on the tie-breaking order are cheapest when applied before `with_trailing`.
    """

    key: str
    time: str
    ties: tuple[str, ...]
    ordinary: DataFrame
    hot: DataFrame | None = None
    hot_source: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        time_col: str,
        tiebreakers: Sequence[str] = (),
        *,
        hot: DataFrame,
    ) -> Timeline:
        """Build a timeline from rows with non-null keys; ``hot`` holds the keys to slice, from `skew.find_hot_keys`.

        ``hot`` is read twice and may be any size. If it is materialized, Spark knows whether it can be broadcast.
        """
        time_micros = microseconds(col(time_col))
        if hot.isEmpty():
            return cls(
                key, time_col, tuple(tiebreakers), df.withColumn(_TICK, time_micros)
            )
        flagged_df = df.join(hot.withColumn(_IS_HOT, lit(True)), key, "left")
        slice_index = when(
            col(_IS_HOT),
            coalesce(
                time_bucket_index(col(time_col), SLICE_WIDTH), lit(_NULL_TIME_SENTINEL)
            ),
        )
        sliced_df = flagged_df.select(
            *df.columns, slice_index.otherwise(_UNSLICED).alias(_SLICE)
        )
        shuffled_df = shared(
            repartition_across_cores(sliced_df, key, _SLICE)
        ).withColumn(_TICK, time_micros)
        regular_df = shuffled_df.filter(col(_SLICE) == _UNSLICED)
        hot_df = shuffled_df.filter(col(_SLICE) != _UNSLICED)
        return cls(key, time_col, tuple(tiebreakers), regular_df, hot_df, hot_df)

    @property
    def rows(self) -> DataFrame:
        """All rows, with every column added so far."""
        combined_df = (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )
        return combined_df.drop(_SLICE, _TICK)

    def with_columns(self, **columns: Column) -> Timeline:
        """Add columns that depend only on the current row."""

        def add_columns(df: DataFrame) -> DataFrame:
            return df.withColumns(columns)

        return self._then(add_columns, add_columns)

    def with_previous(self, name: str, columns: Sequence[str]) -> Timeline:
        """Add a struct of the previous row's ``columns``, which must be source columns; null in a key's first row."""
        values = struct(*columns)

        def lag_within_slice(df: DataFrame) -> DataFrame:
            return df.withColumn(name, lag(values).over(self._in_order()))

        def lag_across_slices(df: DataFrame) -> DataFrame:
            last_values = self._per_slice(
                self.hot_source, max_by(values, struct(self.time, *self.ties))
            )
            previous_values = last_values.withColumn(
                _CARRIED, lag(_CARRIED).over(self._slices_in_order())
            )
            return self._carry(
                lag_within_slice(df), previous_values, name, coalesce(name, _CARRIED)
            )

        return self._then(lag_within_slice, lag_across_slices)

    def with_running_total(self, name: str, amount: Column) -> Timeline:
        """Add the cumulative sum of a non-null ``amount`` for each key, including the current row."""
        cumulative_window = self._in_order().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

        def sum_within_slice(df: DataFrame) -> DataFrame:
            return df.withColumn(name, F.sum(amount).over(cumulative_window))

        def sum_across_slices(df: DataFrame) -> DataFrame:
            preceding_total = F.sum(_CARRIED).over(self._slices_in_order()) - col(
                _CARRIED
            )
            slice_offsets = self._per_slice(df, F.sum(amount)).withColumn(
                _CARRIED, preceding_total
            )
            return self._carry(
                sum_within_slice(df), slice_offsets, name, col(name) + col(_CARRIED)
            )

        return self._then(sum_within_slice, sum_across_slices)

    def with_position(self, name: str) -> Timeline:
        """Add a 1-based row number within each key."""
        return self.with_running_total(name, lit(1))

    def with_trailing(self, span: timedelta, **summaries: Summary) -> Timeline:
        """Add rolling aggregates of source columns per key, from ``span`` before each row through its timestamp.

        A sliding window frame is fully re-aggregated at every new timestamp, which is fine for the dozen rows in a
        regular key's window. Hot keys use `trailing_summaries`, which runs in linear time regardless of density.
        Timestamps must not be null.
        """
        if span <= timedelta(0) or span % SLICE_WIDTH:
            raise ValueError(
                f"The span must be a positive multiple of {SLICE_WIDTH}, not {span}."
            )
        sliding_window = (
            self._in_slice()
            .orderBy(asc_nulls_last(_TICK))
            .rangeBetween(-(span // MICROSECOND), 0)
        )

        def add_window_summaries(df: DataFrame) -> DataFrame:
            return df.withColumns(
                {
                    name: summary.of_rows(sliding_window)
                    for name, summary in summaries.items()
                }
            )

        def join_summaries(df: DataFrame) -> DataFrame:
            summaries_df = trailing_summaries(
                self.hot_source, self.key, self.time, span, **summaries
            )
            return skew_join(df, summaries_df, [self.key, self.time], "left")

        return self._then(add_window_summaries, join_summaries)

    def with_percentiles(self, column: str, **percents: int) -> Timeline:
        """Add the exact per-key percentile of a non-null source column for each ``name=percent``."""

        def add_window_percentiles(df: DataFrame) -> DataFrame:
            aggregates = {
                name: percentile_of_small_group(column, percent)
                for name, percent in percents.items()
            }
            return df.withColumns(
                {
                    name: aggregate.over(self._in_slice())
                    for name, aggregate in aggregates.items()
                }
            )

        def join_percentiles(df: DataFrame) -> DataFrame:
            return self._join_hot_keys(
                df, exact_percentiles(self.hot_source, [self.key], column, **percents)
            )

        return self._then(add_window_percentiles, join_percentiles)

    def joined_to(self, lookup_df: DataFrame, how: str = "inner") -> Timeline:
        """Inner or left join to a lookup table with one row per key, without reshuffling the timeline's rows."""
        aligned_lookup_df = (
            lookup_df
            if self.hot is None
            else lookup_df.withColumn(_SLICE, lit(_UNSLICED).cast("long"))
        )
        return self._then(
            lambda df: df.join(aligned_lookup_df, self._partition, how),
            lambda df: self._join_hot_keys(df, lookup_df, how),
        )

    def _then(self, regular_step: Step, hot_step: Step) -> Timeline:
        return replace(
            self,
            ordinary=regular_step(self.ordinary),
            hot=None if self.hot is None else hot_step(self.hot),
        )

    @property
    def _partition(self) -> list[str]:
        return [self.key] if self.hot is None else [self.key, _SLICE]

    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(*self._partition)

    def _in_order(self) -> WindowSpec:
        return self._in_slice().orderBy(asc_nulls_last(_TICK), *self.ties)

    def _slices_in_order(self) -> WindowSpec:
        """Return a window over one row per slice, whose size depends on the time range rather than the row count."""
        return Window.partitionBy(self.key).orderBy(_SLICE)

    def _per_slice(self, df: DataFrame, aggregate: Column) -> DataFrame:
        return df.groupBy(self.key, _SLICE).agg(aggregate.alias(_CARRIED))

    def _carry(
        self, df: DataFrame, per_slice_df: DataFrame, name: str, value: Column
    ) -> DataFrame:
        return (
            df.join(per_slice_df, [self.key, _SLICE], "left")
            .withColumn(name, value)
            .drop(_CARRIED)
        )

    def _join_hot_keys(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Replicate each hot key's lookup row to all its slices, so the join does not send the key to one task."""
        per_slice_df = (
            self.hot_source.select(self.key, _SLICE)
            .distinct()
            .join(lookup_df, self.key)
        )
        return df.join(per_slice_df, [self.key, _SLICE], how)
