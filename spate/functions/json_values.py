"""Extract typed values from inconsistently typed JSON.

Fields expected to be numbers or booleans are parsed as VARIANT, which accepts any JSON value and preserves its type.
An array or non-numeric string in a numeric field then nulls only that value, and ``"3"`` stays distinct from ``3``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    from_json,
    is_variant_null,
    map_keys,
    schema_of_variant,
    when,
)

# By default, Spark accepts single quotes and unquoted NaN, which are not standard JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_DECIMAL_NUMBER = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def is_present(value: Column) -> Column:
    """Return whether the field exists and is not JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def is_string(value: Column) -> Column:
    """Return whether the value is a JSON string; false if it is missing."""
    return schema_of_variant(value).eqNullSafe("STRING")


def decimal_number(value: Column) -> Column:
    """Parse a finite decimal number, quoted or not; return null for arrays, ``"NaN"`` and other non-numeric values."""
    text = value.try_cast("string")
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number)


def json_number(value: Column) -> Column:
    """Parse an unquoted JSON number; return null for anything else."""
    return when(~is_string(value), decimal_number(value))


def json_long(value: Column) -> Column:
    """Parse an unquoted 64-bit integer written without a fractional part; return null for anything else."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def json_int(value: Column) -> Column:
    """Parse a 32-bit integer using the same rules as `json_long`."""
    return json_long(value).try_cast("int")


def json_boolean(value: Column) -> Column:
    """Parse an unquoted JSON boolean; return null for anything else."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def field_count(text: Column) -> Column:
    """Count the fields of the leading JSON object; return null if the text does not start with a complete object."""
    fields = from_json(text, "map<string,string>", STRICT_JSON)
    return array_size(map_keys(fields))
