"""Helpers for tables partitioned by landing date, where each run overwrites only the dates it processes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spate.sources.versioned import Commit, VersionedTable

DATE_COLUMN = "date_str"


def filter_by_dates(df: DataFrame, dates: Sequence[str] | None) -> DataFrame:
    """Filter to ``dates`` (yyyy-MM-dd), with partition pruning where supported. Return all rows if it is None."""
    if isinstance(dates, str):
        raise TypeError("Give the dates as a list, not as one string.")
    return df if dates is None else df.filter(col(DATE_COLUMN).isin(list(dates)))


def resolve_dates(source: DataFrame, dates: Sequence[str] | None = None) -> list[str]:
    """Return ``dates`` as a list, defaulting to the distinct dates in ``source``."""
    return (
        [date for (date,) in source.select(DATE_COLUMN).distinct().collect()]
        if dates is None
        else list(dates)
    )


def overwrite_date_partitions(
    table: VersionedTable, df: DataFrame, source: DataFrame, dates: Sequence[str] | None
) -> Commit:
    """Overwrite the partitions for ``dates`` (default: all dates in ``source``) with ``df``.

    All dates are replaced in one commit. Unlike a dynamic partition overwrite, this also clears dates for which the
    run produces no rows, such as a date whose invalid records have since been fixed.
    """
    if not table.exists():
        return table.overwrite(df)
    return table.replace_where(col(DATE_COLUMN).isin(resolve_dates(source, dates)), df)
