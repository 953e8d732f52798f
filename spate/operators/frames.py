"""Helpers for combining DataFrames."""

import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import first, struct


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def as_scalar_subquery(single_row_df: DataFrame) -> Column:
    """Convert a DataFrame of at most one row to a struct-valued scalar subquery, usable in any row without a join."""
    return single_row_df.select(struct(*single_row_df.columns)).scalar()


def shared(df: DataFrame) -> DataFrame:
    """Enable shuffle reuse across all branches of a query that read ``df``, so that upstream work runs only once.

    Spark reuses a shuffle only if the branches need exactly the same rows and columns, and predicate pushdown and
    column pruning normally make them differ. An ``observe`` over every column blocks both optimisations. Unlike
    caching, this needs no cleanup, and lost shuffle files are recomputed as usual.
    """
    return df.observe(f"shared_{uuid.uuid4().hex}", first(F.hash(*df.columns)))
