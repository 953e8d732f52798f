"""URL filtering with allow/block rule lists that are too large to broadcast.

In reverse domain notation (``org.example.www.``), a domain is a prefix of all its subdomains. One sorted sweep finds
the rule domains matching each host, and a second finds the longest matching path prefix within each of those domains.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    inline,
    length,
    lit,
    regexp_extract,
    reverse,
    split,
    struct,
    try_element_at,
)

from spate.llm.columns import ascii_lower
from spate.llm.prefix_sweep import with_prefix_stack
from spate.operators.ranking import first_per_key
from spate.operators.skew import skew_join
from spate.workspace import materialize

RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Sort key delimiter. It terminates a URL's host and path, so it cannot occur in either.
_SEPARATOR = "#"


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a small rule table from (host, path, verdict) tuples. Large rule lists should be read from a file."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1, numPartitions=1).select(
        inline(rows.cast(f"array<struct<{RULE_SCHEMA}>>"))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each page (``page_id``, ``url``).

    A rule (`RULE_SCHEMA`) matches URLs on its host or any subdomain whose path starts with the rule's path. The
    longest rule takes precedence, with ties going to the longer host, then to ``block``. If no rule matches, ``rule``
    is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. A null rule path is treated as empty, and rules
    with a null host or verdict are ignored. Duplicate page rows are preserved; other columns are dropped.
    """
    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    parsed = pages.select(
        "page_id", ascii_lower(host).alias("host"), path.alias("path")
    )
    targets = materialize(parsed.select("host", "path").distinct(), "url-targets")
    best_matches = _find_best_matching_rules(
        targets, materialize(_canonicalise_rules(rules), "url-rules")
    )
    return skew_join(parsed, best_matches, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("verdict", lit(default)).alias("verdict"),
    )


def _canonicalise_rules(rules: DataFrame) -> DataFrame:
    rules = rules.select(
        ascii_lower("host").alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    valid_rules = rules.dropna().filter(~concat("host", "path").contains(_SEPARATOR))
    return first_per_key(
        valid_rules, ["host", "path"], [col("verdict") != "block", "verdict"]
    )


def _find_best_matching_rules(targets: DataFrame, rules: DataFrame) -> DataFrame:
    """Find each target's best rule. Sort keys end with the rest of the URL to spread large hosts across partitions."""
    by_host = targets.select(
        _build_key(_reverse_host("host"), "path").alias("key"),
        struct("host", "path").alias("row"),
    )
    domains = rules.select(
        _reverse_host("host").alias("prefix"), col("host").alias("entry")
    ).distinct()
    host_matches = with_prefix_stack(by_host, domains).select(
        "row", explode("stack").alias("domain")
    )

    by_path = materialize(
        host_matches.select(
            _build_key("domain", "row.path", "row.host").alias("key"), "row"
        ),
        "url-domains",
    )
    entry = struct(
        concat("host", "path").alias("rule"),
        length("host").alias("host_length"),
        "verdict",
    )
    paths = rules.select(
        _build_key("host", "path").alias("prefix"), entry.alias("entry")
    )
    longest_prefix = with_prefix_stack(by_path, paths).select(
        "row", try_element_at("stack", lit(-1)).alias("top")
    )
    matches = longest_prefix.filter(col("top").isNotNull()).select("row.*", "top.*")
    return first_per_key(
        matches, ["host", "path"], [length("rule").desc(), desc("host_length")]
    )


def _reverse_host(host_col: str) -> Column:
    return concat(array_join(reverse(split(host_col, r"\.")), "."), lit("."))


def _build_key(*parts: Column | str) -> Column:
    return concat_ws(_SEPARATOR, *parts)
