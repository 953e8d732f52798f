"""Mergeable statistics for partial aggregation, and a correlation that handles constant columns."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_samp,
    first,
    greatest,
    lit,
    sqrt,
    stddev_samp,
    struct,
    var_pop,
    when,
)

# A sample standard deviation below this threshold is treated as floating-point error on a constant series.
ZERO_SPREAD_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Summary(ABC):
    """A mergeable summary of one column, represented as a struct that is null when there are no values."""

    column: str

    @abstractmethod
    def of_rows(self, window: WindowSpec | None = None) -> Column:
        """Aggregate the rows of a group or window frame into a summary."""

    @abstractmethod
    def of_parts(self, partial: Column, running_window: WindowSpec) -> Column:
        """Merge partial summaries over a window frame that begins at the start of its partition."""

    @abstractmethod
    def merge(self, left: Column, right: Column) -> Column:
        """Merge the summaries of two disjoint sets of rows, either of which may be empty."""


class Moments(Summary):
    """Count ``n``, ``mean`` and population ``variance``.

    Avoids catastrophic cancellation by never subtracting large sums, so a stuck sensor has zero variance at any level.
    """

    def of_rows(self, window: WindowSpec | None = None) -> Column:
        n, mean, variance = (
            _apply_window(agg_fn(self.column), window)
            for agg_fn in (count, avg, var_pop)
        )
        return self._struct(n, mean, variance)

    def of_parts(self, partial: Column, running_window: WindowSpec) -> Column:
        """Merge partial moments, centring the sums on the first partial mean, which is in every frame with a value."""
        reference_mean = first(partial["mean"], ignorenulls=True).over(running_window)
        offset = partial["mean"] - reference_mean
        n = F.sum(partial["n"]).over(running_window)
        mean_offset = F.sum(partial["n"] * offset).over(running_window) / n
        second_moment = (
            F.sum(partial["n"] * (partial["variance"] + offset * offset)).over(
                running_window
            )
            / n
        )
        return self._struct(
            n,
            reference_mean + mean_offset,
            greatest(second_moment - mean_offset * mean_offset, lit(0.0)),
        )

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two summaries using the pairwise update of Chan, Golub and LeVeque."""
        n = left["n"] + right["n"]
        weight = right["n"] / n
        delta = right["mean"] - left["mean"]
        variance = (1 - weight) * (
            left["variance"] + weight * delta * delta
        ) + weight * right["variance"]
        return coalesce(
            self._struct(n, left["mean"] + weight * delta, variance), left, right
        )

    @staticmethod
    def _struct(n: Column, mean: Column, variance: Column) -> Column:
        return when(
            n > 0, struct(n.alias("n"), mean.alias("mean"), variance.alias("variance"))
        )


class Maximum(Summary):
    """The maximum value, stored in the ``max`` field."""

    def of_rows(self, window: WindowSpec | None = None) -> Column:
        value = col(self.column)
        return _apply_window(
            F.max(when(value.isNotNull(), struct(value.alias("max")))), window
        )

    def of_parts(self, partial: Column, running_window: WindowSpec) -> Column:
        return F.max(partial).over(running_window)

    def merge(self, left: Column, right: Column) -> Column:
        return greatest(left, right)


def _apply_window(aggregate: Column, window: WindowSpec | None) -> Column:
    return aggregate if window is None else aggregate.over(window)


def sample_std(moments: Column) -> Column:
    """Compute the sample standard deviation from a `Moments` struct; return null for a single value."""
    return when(
        moments["n"] > 1, sqrt(moments["variance"] * moments["n"] / (moments["n"] - 1))
    )


def pearson(x: Column, y: Column) -> Column:
    """Aggregate two non-null columns into their correlation; null if either is constant, where ``corr`` would raise."""
    std_x, std_y = stddev_samp(x), stddev_samp(y)
    return when(
        (std_x >= ZERO_SPREAD_TOLERANCE) & (std_y >= ZERO_SPREAD_TOLERANCE),
        covar_samp(x, y) / (std_x * std_y),
    )
