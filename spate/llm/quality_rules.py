"""Rule-based document quality checks, with failures stored as a bitmask.

Reading the text is the only expensive step, so `compute_quality_metrics` does it once and records each document's
metrics and one bit per failed rule. Policies and ablations then use bitwise operations on the stored results.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_and,
    bit_count,
    bit_or,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from spate.llm.columns import WHITE_SPACE, text_or_empty, words


def _exceeds_percent(
    count_col: str, percent: int, total_col: str
) -> Callable[[], Column]:
    return lambda: 100 * col(count_col) > percent * col(total_col)


# Failure condition for each rule. A rule's position determines its bit in stored bitmasks, so this is append-only.
RULES: dict[str, Callable[[], Column]] = {
    "too_few_words": lambda: col("n_words") < 50,
    "repeated_phrases": _exceeds_percent("n_repeat_words", 50, "n_words"),
    "short_words": lambda: col("word_chars") < 2 * col("n_words"),
    "long_words": lambda: col("word_chars") > 15 * col("n_words"),
    "many_symbols": _exceeds_percent("n_symbols", 10, "n_words"),
    "words_without_letters": _exceeds_percent("n_letterless_words", 20, "n_words"),
    "shouting": _exceeds_percent("n_capitals", 40, "word_chars"),
    "repeated_lines": _exceeds_percent("n_dup_lines", 30, "n_lines"),
    "mostly_bullets": _exceeds_percent("n_bullet_lines", 90, "n_lines"),
    "trailing_ellipses": _exceeds_percent("n_ellipsis_lines", 30, "n_lines"),
}


def rule_bitmask(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """A document is kept if it fails no ``required`` rule and at most ``tolerated`` of the ``advisory`` ones."""

    version: str
    required: tuple[str, ...]
    advisory: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failed_bits: Column) -> Column:
        """Return a boolean column indicating whether the failure bitmask satisfies this policy."""
        n_warnings = bit_count(failed_bits.bitwiseAND(rule_bitmask(self.advisory)))
        return (failed_bits.bitwiseAND(rule_bitmask(self.required)) == 0) & (
            n_warnings <= self.tolerated
        )


MINIMAL_POLICY = QualityPolicy(
    "minimal-1", required=("too_few_words", "repeated_phrases")
)
PROSE_POLICY = QualityPolicy(
    "prose-1",
    required=(
        *MINIMAL_POLICY.required,
        "short_words",
        "long_words",
        "many_symbols",
        "words_without_letters",
        "shouting",
    ),
    advisory=("repeated_lines", "mostly_bullets", "trailing_ellipses"),
    tolerated=1,
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, quality metrics and ``failed_bits`` for every row, in one pass without a shuffle.

    Words are delimited by ASCII whitespace, lengths are in code points, and blank lines are ignored. Null or empty
    text has zero for every metric and fails only ``too_few_words``.
    """
    text, lines = col("text"), col("lines")

    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    tokenized = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .withColumn("words", words(text))
        .withColumn("windows", _sorted_trigrams(col("words")))
        .withColumn(
            "lines",
            F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")),
        )
    )
    non_alpha_word_pattern = (
        rf"(?<![^{WHITE_SPACE}])[^{WHITE_SPACE}\p{{L}}]++(?!\p{{L}})"
    )
    metric_exprs = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_letterless_words": regexp_count(text, lit(non_alpha_word_pattern)),
        "n_repeat_words": _count_words_in_repeated_trigrams(col("windows")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": count_matching_lines(r"^\s*+[-*•‣◦]\s"),
        "n_ellipsis_lines": size(
            F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
        ),
    }
    metrics = tokenized.select(
        "doc_id",
        *(expr.cast("long").alias(name) for name, expr in metric_exprs.items()),
    )
    bits = (
        when(condition(), rule_bitmask([rule])).otherwise(0).cast("long")
        for rule, condition in RULES.items()
    )
    return metrics.withColumn("failed_bits", sum(bits))


def apply_policy(metrics: DataFrame, policy: QualityPolicy = PROSE_POLICY) -> DataFrame:
    """Add the policy's ``kept`` flag and ``policy_version`` to the quality metrics."""
    return metrics.withColumns(
        {
            "kept": policy.keeps(col("failed_bits")),
            "policy_version": lit(policy.version),
        }
    )


def compute_rule_ablations(
    metrics: DataFrame,
    policies: Sequence[QualityPolicy] = (MINIMAL_POLICY, PROSE_POLICY),
) -> DataFrame:
    """Measure the effect of disabling each rule under each policy. Rules with no failures are omitted.

    ``rescued_docs`` and ``rescued_words`` count the additional documents and words kept if only this rule is disabled.
    ``implied_bits`` marks the rules failed by every document that fails this one, which make it redundant;
    ``overlapping_bits`` marks the rules failed by any such document.
    """
    bits = col("failed_bits")
    bitmask_counts = metrics.groupBy(bits).agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    ablations = [
        struct(
            lit(policy.version).alias("policy_version"),
            lit(rule).alias("rule"),
            (bits.bitwiseAND(rule_bitmask([rule])) != 0).alias("failed"),
            (~policy.keeps(bits) & policy.keeps(bits.bitwiseAND(~rule_bitmask([rule]))))
            .cast("long")
            .alias("rescued"),
        )
        for policy in policies
        for rule in RULES
    ]
    failures = bitmask_counts.select("*", inline(array(*ablations))).filter("failed")
    return failures.groupBy("policy_version", "rule").agg(
        F.sum("docs").alias("failed_docs"),
        F.sum(col("rescued") * col("docs")).alias("rescued_docs"),
        F.sum(col("rescued") * col("words")).alias("rescued_words"),
        bit_and(bits).alias("implied_bits"),
        bit_or(bits).alias("overlapping_bits"),
    )


def _sorted_trigrams(tokens: Column) -> Column:
    """Return all word trigrams with their start offsets, sorted so that duplicates are adjacent."""
    count = greatest(size(tokens) - 2, lit(0))
    shifted = [
        F.slice(tokens, shift, count).alias(name) for shift, name in enumerate("abc", 1)
    ]
    return sort_array(
        arrays_zip(*shifted, F.slice(sequence(lit(0), count), 1, count).alias("start"))
    )


def _count_words_in_repeated_trigrams(trigrams: Column) -> Column:
    def is_equal(left: Column, right: Column) -> Column:
        return (
            (left["c"] == right["c"])
            & (left["b"] == right["b"])
            & (left["a"] == right["a"])
        )

    duplicates = F.filter(
        trigrams,
        lambda x, i: is_equal(x, get(trigrams, i - 1))
        | is_equal(x, get(trigrams, i + 1)),
    )
    word_positions = flatten(
        transform(duplicates["start"], lambda start: array(start, start + 1, start + 2))
    )
    return size(array_distinct(word_positions))
