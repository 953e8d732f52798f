"""String expressions for normalizing names and extracting ids from feed URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    initcap,
    lit,
    make_valid_utf8,
    nullif,
    substring_index,
    trim,
)


def title_case(text: Column) -> Column:
    """Trim surrounding spaces and convert each space-separated word to title case."""
    return initcap(trim(text))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def last_segment(url: Column) -> Column:
    """Return the substring after the last slash, or the whole string if there is no slash."""
    return substring_index(url, "/", -1)


def station_of_measure(measure: Column) -> Column:
    """Extract the station id prefix from the last segment of a sensor URL; return null if there is none."""
    return null_if_empty(substring_index(last_segment(measure), "-", 1))


def decode_utf8(raw: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(raw.cast("string"))
