"""Column expressions and joins shared by the text operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    transform,
    translate,
    xxhash64,
)

from spate.workspace import materialize

WHITE_SPACE = r"\x20\x09-\x0D"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def words(text: Column | str, pattern: str = f"[^{WHITE_SPACE}]+") -> Column:
    """Extract all words matching ``pattern``. By default, words are delimited by ASCII whitespace."""
    return regexp_extract_all(text, lit(pattern), 0)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, which preserves string length and is locale-independent."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for every array element."""
    return transform(array(value), func)[0]


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def row_key() -> Column:
    """Build a non-null ``row_key`` from the id and text hash to distinguish documents with null or duplicate ids."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias(
        "row_key"
    )


def join_doc_attributes(docs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left join documents to ``attributes`` on ``row_key``, nesting each in a ``doc`` struct to avoid name collisions.

    The attributes are materialized first so that Spark knows whether they are small enough to broadcast, and can
    otherwise split skewed join partitions caused by heavily duplicated rows.
    """
    return docs.select(row_key(), struct("*").alias("doc")).join(
        materialize(attributes, "facts"), "row_key", "left"
    )
