"""UPDATE, DELETE, ADD COLUMN, schema-validated INSERT and MERGE as DataFrame operators."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import DataType, StructType


class SchemaMismatch(ValueError):
    """Raised when rows or a column are incompatible with the target table's schema."""


def is_true(predicate: Column) -> Column:
    """Treat a null predicate as false, as SQL's WHERE does."""
    return coalesce(predicate, lit(False))


def update_where(
    df: DataFrame, predicate: Column, assignments: Mapping[str, Any]
) -> DataFrame:
    """Assign values or expressions where the predicate is true. All are evaluated against the original row."""
    if unknown_columns := sorted(set(assignments) - set(df.columns)):
        raise SchemaMismatch(f"Cannot assign to unknown columns {unknown_columns}.")
    return df.withColumns(
        {
            name: when(predicate, lit(value).cast(df.schema[name].dataType)).otherwise(
                col(name)
            )
            for name, value in assignments.items()
        }
    )


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Drop rows where the predicate is true. Rows where it is null are kept."""
    return df.filter(~is_true(predicate))


def add_column(df: DataFrame, name: str, data_type: DataType | str) -> DataFrame:
    """Add a column that is null in all existing rows."""
    if name.lower() in map(str.lower, df.columns):
        raise SchemaMismatch(f"The column {name} exists already.")
    return df.withColumn(name, lit(None).cast(data_type))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder columns to match the schema. Raise `SchemaMismatch` if names or types differ."""
    actual, expected = (
        sorted(field.simpleString() for field in fields)
        for fields in (df.schema, schema)
    )
    if actual != expected:
        missing = sorted(set(expected) - set(actual))
        unexpected = sorted(set(actual) - set(expected))
        raise SchemaMismatch(
            f"The rows do not fit the table: missing {missing}, unexpected {unexpected}."
        )
    return df.select(*schema.names)


def merge_changes(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
    delete_when: Column | None = None,
) -> DataFrame:
    """Return the source rows that change the target, each with its ``_action``. Keys must be unique on both sides.

    A row is ``inserted`` if its key is new and ``delete_when`` is not true. If its ``precedence`` is strictly greater
    than the target row's, it is ``deleted`` where ``delete_when`` is true and ``updated`` otherwise. Target-only
    columns keep their existing values.
    """
    target_only_columns = [
        name for name in target.columns if name not in source.columns
    ]
    existing = target.select(
        *keys, *target_only_columns, struct(*precedence).alias("_stored")
    )
    is_delete = lit(False) if delete_when is None else is_true(delete_when)
    action = when(col("_stored").isNull(), when(~is_delete, "inserted")).when(
        struct(*precedence) > col("_stored"),
        when(is_delete, "deleted").otherwise("updated"),
    )
    # An outer join cannot broadcast its outer side, so first filter the target to the source's keys with a semi join.
    joined = source.join(existing.join(source, list(keys), "semi"), list(keys), "left")
    return joined.select(
        *source.columns, *target_only_columns, action.alias("_action")
    ).dropna(subset="_action")
