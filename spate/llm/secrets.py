"""Secret detection that uses ownership counts to distinguish live credentials from examples.

A tutorial key appears under many unrelated owners, whereas a leaked key belongs to one. Regex patterns find
candidates, which are then classified by their corpus-wide repository and owner counts. Only the SHA-256 hash of a
value is shuffled or stored.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    length,
    lit,
    log2,
    posexplode,
    regexp_extract_all,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from spate.llm.columns import row_key, text_or_empty, join_doc_attributes
from spate.operators.skew import skew_join
from spate.workspace import materialize


class Detector(NamedTuple):
    """A regex whose capture ``group`` is the secret, which must end the match and be at least ``min_length`` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Matches are always reported, regardless of verdict.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
)
# Matches are reported only if they look random and have few owners.
EXTRA_DETECTORS = (
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]++)(?=-----END)",
        1,
        32,
    ),
    Detector(
        "service_token",
        r"(?:gh[opsur]_|github_pat_|glpat-|xox[abprs]-|sk_live_|AIza)[\w-]{20,}",
    ),
    Detector("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    Detector("bearer", r"Bearer ([\w.~+/=-]{20,})", 1),
    Detector("url_password", r"://[^\s/:@]{1,64}+:([^\s/@]{6,128}+)(?=@)", 1),
)
BASE_KINDS = [detector.kind for detector in BASE_DETECTORS]

_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|change_?me|your[_-]|x{6}|0{8}"


def find_secrets(
    docs: DataFrame,
    owner: Column,
    repository: Column,
    min_example_owners: int = 3,
    min_example_repos: int = 5,
    min_entropy: float = 3.0,
) -> DataFrame:
    """Return one row per finding with its ``row_key``, ``kind``, offsets, hash, ownership counts and ``verdict``.

    ``start``, ``value_start`` and ``end`` are zero-based code point offsets, with ``end`` exclusive. Matches are
    leftmost and do not overlap within a kind. Verdicts:

    - ``example``: found under at least ``min_example_owners`` owners in at least ``min_example_repos`` repositories;
    - ``weak``: a placeholder, or a value with less than ``min_entropy`` bits per character;
    - ``live``: a high-entropy value with a single owner;
    - ``shared``: a high-entropy value with a few owners.

    Null counts as a regular owner or repository. Duplicate rows count once, and null text produces no findings.
    """
    candidates = materialize(
        _find_candidates(docs, owner, repository, min_entropy), "secret-candidates"
    )
    repositories = candidates.select("secret_hash", "owner", "repository").distinct()
    owners = repositories.groupBy("secret_hash", "owner").count()
    counts = owners.groupBy("secret_hash").agg(
        count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )

    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("row_key", "kind").orderBy("ordinal")
    )
    spans = (
        candidates.drop("owner", "repository")
        .distinct()
        .withColumn("end", end)
        .filter("long_enough")
    )
    verdict = (
        when(
            (col("n_owners") >= min_example_owners)
            & (col("n_repositories") >= min_example_repos),
            "example",
        )
        .when(~col("looks_random"), "weak")
        .when(col("n_owners") == 1, "live")
        .otherwise("shared")
    )
    classified = skew_join(spans, counts, "secret_hash").withColumn("verdict", verdict)
    return classified.filter(
        col("kind").isin(BASE_KINDS) | col("verdict").isin("live", "shared")
    ).select(
        "row_key",
        "kind",
        "kind_order",
        (col("end") - col("length")).alias("start"),
        (col("end") - col("value_length")).alias("value_start"),
        "end",
        "secret_hash",
        "n_owners",
        "n_repositories",
        "verdict",
    )


def spans_by_document(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row, with findings sorted by start offset, then detector order."""
    span = struct("start", "kind_order", "kind", "end", "verdict")
    doc_spans = findings.groupBy("row_key").agg(
        sort_array(collect_list(span)).alias("spans")
    )
    return join_doc_attributes(docs.select("doc_id", "text"), doc_spans).select(
        "row_key.doc_id", coalesce("spans", array()).alias("spans")
    )


def redact(
    docs: DataFrame,
    findings: DataFrame,
    skip_verdicts: Sequence[str] = ("example",),
    marker: str = "<SECRET>",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret value with ``marker``, unless its verdict is in ``skip_verdicts``.

    Overlapping or adjacent values merge into one marker. If given, ``length_column`` is updated to the length of the
    redacted text. Rows without findings, including those with null text, are returned unchanged.
    """
    preceding = (
        Window.partitionBy("row_key")
        .orderBy("value_start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = findings.filter(~col("verdict").isin(list(skip_verdicts))).withColumn(
        "covered", F.max("end").over(preceding)
    )
    starts_new_span = col("covered").isNull() | (col("value_start") > col("covered"))
    gap = struct(
        coalesce("covered", lit(0)).alias("start"), col("value_start").alias("end")
    )
    edits = spans.groupBy("row_key").agg(
        sort_array(collect_list(when(starts_new_span, gap))).alias("stretches"),
        F.max("end").alias("tail"),
    )
    text = col("doc.text")
    segments = transform(
        "stretches",
        lambda span: substr(text, span["start"] + 1, span["end"] - span["start"]),
    )
    redacted_text = array_join(
        array_append(segments, substr(text, col("tail") + 1)), marker
    )
    updated = col("doc").withField("text", redacted_text)
    if length_column:
        updated = updated.withField(
            length_column,
            length(redacted_text).cast(docs.schema[length_column].dataType),
        )
    doc = when(col("tail").isNull(), col("doc")).otherwise(updated)
    return join_doc_attributes(docs, edits).select(doc.alias("doc")).select("doc.*")


def _find_candidates(
    docs: DataFrame, owner: Column, repository: Column, min_entropy: float
) -> DataFrame:
    """Return every match with its length and preceding gap, so a running sum can compute offsets in linear time."""
    detectors = (*BASE_DETECTORS, *EXTRA_DETECTORS)
    rows = docs.select(
        row_key(),
        owner.alias("owner"),
        repository.alias("repository"),
        text_or_empty().alias("text"),
    )
    scans = array(
        *(_scan(detector, kind_order) for kind_order, detector in enumerate(detectors))
    )
    matches = rows.select("row_key", "owner", "repository", inline(scans))
    matches = matches.select("*", posexplode("matches").alias("ordinal", "match")).drop(
        "matches"
    )
    value = col("match.value")
    return matches.withColumns(
        {
            "gap": col("match.gap"),
            "length": col("match.length"),
            "value_length": length(value),
            "long_enough": length(value) >= col("min_length"),
            "secret_hash": sha2(value, 256),
            "looks_random": (_entropy(value) >= min_entropy)
            & ~value.rlike(_PLACEHOLDER_PATTERN),
        }
    ).drop("match", "min_length")


def _scan(detector: Detector, kind_order: int) -> Column:
    text = col("text")
    pattern = lit(detector.pattern)
    parts = arrays_zip(
        transform(split(text, detector.pattern), length).alias("gap"),
        transform(regexp_extract_all(text, pattern, 0), length).alias("length"),
        regexp_extract_all(text, pattern, detector.group).alias("value"),
    )
    return struct(
        lit(detector.kind).alias("kind"),
        lit(kind_order).alias("kind_order"),
        lit(detector.min_length).alias("min_length"),
        when(
            text.rlike(detector.pattern),
            F.filter(parts, lambda part: part["value"].isNotNull()),
        ).alias("matches"),
    )


def _entropy(value: Column) -> Column:
    """Compute the Shannon entropy of a string, in bits per character."""
    probabilities = transform(
        array_distinct(split(value, "")),
        lambda char: 1 - length(replace(value, char)) / length(value),
    )
    return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))
