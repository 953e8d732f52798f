"""Tests for quality metrics against a pure-Python reference, and for policies and ablations against set logic."""

import re
from collections import Counter

from spate.llm import queries
from spate.llm.quality_rules import (
    PROSE_POLICY,
    RULES,
    QualityPolicy,
    compute_rule_ablations,
    apply_policy,
    compute_quality_metrics,
    rule_bitmask,
)
from spate.llm.tables import literal_table
from tests.llm import corpus
from tests.support.compare import assert_rows, final_plan

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeated_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def test_quality_metrics_match_python_reference(spark, small_dir, tmp_path):
    texts = [
        "a a a a",
        "a b",
        "a b c x a  b\tc",
        "a\n \n \na\r\na\na ",
        "ab c d a bc d",
        "go " * 50_000,
        "#*$%&|<>!",
    ]
    rows = (
        corpus.read_input_rows(small_dir, "documents")
        + corpus.documents(texts, 5000)
        + corpus.edge_case_documents()
    )
    result_df = queries.quality_ledger(
        spark, corpus.folder(spark, tmp_path, documents=rows)
    )
    assert_rows(
        result_df.select(result_df.columns[:7]),
        [expected_quality_metrics(*row[:2]) for row in rows],
    )
    assert result_df.filter("kept AND base_failed").isEmpty()


def test_each_rule_sets_its_own_bit(spark):
    lines = corpus.generate_text(1, 170).split("\n")
    words = " ".join(lines).split()
    failing_text_by_rule = {
        "too_few_words": None,
        "repeated_phrases": " ".join(words[:40] * 2),
        "short_words": " ".join(chr(0x4E00 + i) for i in range(60)),
        "long_words": " ".join(word * 6 for word in words),
        "many_symbols": " ".join(f"#{word}" for word in words),
        "words_without_letters": " ".join(
            f"{word} {i}" for i, word in enumerate(words)
        ),
        "shouting": " ".join(words).upper(),
        "repeated_lines": "\n".join(f"{line}\nmenu" for line in lines),
        "mostly_bullets": "\n".join(f"- {line}" for line in lines),
        "trailing_ellipses": "\n".join(f"{line}…" for line in lines),
    }
    metrics_df = compute_quality_metrics(
        corpus.create_corpus_df(
            spark,
            corpus.documents([*map(failing_text_by_rule.get, RULES), "\n".join(lines)]),
        )
    )
    assert [row.failed_bits for row in metrics_df.orderBy("doc_id").collect()] == [
        *(rule_bitmask([rule]) for rule in RULES),
        0,
    ]
    assert "Exchange" not in final_plan(metrics_df)


def test_policies_and_ablations_are_computed_from_failure_bitmask(spark):
    few_words_bit, uppercase_bit, lines_bit, bullets_bit = (
        rule_bitmask([rule])
        for rule in ("too_few_words", "shouting", "repeated_lines", "mostly_bullets")
    )
    bitmasks = [
        0,
        few_words_bit,
        few_words_bit,
        few_words_bit | uppercase_bit,
        lines_bit,
        lines_bit | bullets_bit,
    ]
    rows = [
        (doc_id, 10 * doc_id, failed_bits)
        for doc_id, failed_bits in enumerate(bitmasks)
    ]
    metrics_df = literal_table(
        spark, rows, "doc_id long, n_words long, failed_bits long"
    )
    assert_rows(apply_policy(metrics_df).filter("kept").select("doc_id"), [(0,), (4,)])
    assert (
        apply_policy(metrics_df, QualityPolicy("lenient", ("shouting",)))
        .filter("kept")
        .count()
        == 5
    )
    expected = [
        ("too_few_words", 3, 2, 30, few_words_bit, few_words_bit | uppercase_bit),
        (
            "shouting",
            1,
            0,
            0,
            few_words_bit | uppercase_bit,
            few_words_bit | uppercase_bit,
        ),
        ("repeated_lines", 2, 1, 50, lines_bit, lines_bit | bullets_bit),
        ("mostly_bullets", 1, 1, 50, lines_bit | bullets_bit, lines_bit | bullets_bit),
    ]
    assert_rows(
        compute_rule_ablations(metrics_df, [PROSE_POLICY]).drop("policy_version"),
        expected,
    )


def test_prose_policy_agrees_with_labels(spark, medium_dir):
    is_kept_by_id = dict(
        queries.quality_ledger(spark, medium_dir)
        .filter("NOT base_failed")
        .select("doc_id", "kept")
        .collect()
    )
    confusion_matrix = Counter(
        (quality, is_kept_by_id[doc_id])
        for doc_id, quality in corpus.read_input_rows(medium_dir, "labels")
        if doc_id in is_kept_by_id
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
