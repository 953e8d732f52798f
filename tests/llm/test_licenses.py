"""Tests for license detection by diagonal voting, using a sliding-window reference and edited notices."""

import re

import pytest

from spate.llm import queries
from spate.llm.license_texts import NOTICES, LicenseTemplate
from spate.llm.licenses import scan_licenses
from tests.llm import corpus
from tests.support.compare import assert_rows

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def expected_license_scan(doc_id: int | None, text: str | None) -> tuple:
    words = tokenize(text)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_license_families_match_sliding_window_reference(spark, medium_dir, tmp_path):
    texts = [
        "CC_BY cc cc-by by",
        "GNU General Public x General Public License",
        "émit license MIT\n(License)",
    ]
    texts += [
        "gnu general public general public license",
        "apache",
        "mit license " * 5000,
    ]
    rows = (
        corpus.read_input_rows(medium_dir, "documents")
        + corpus.documents(texts, 5000)
        + corpus.edge_case_documents()
    )
    rows += [
        *corpus.documents(texts[:1], 5000),
        (None, texts[0], None, None, 0),
        (None, texts[2], None, None, 0),
    ]
    result = queries.license_scan(
        spark, corpus.folder(spark, tmp_path, documents=rows)
    ).collect()
    assert_rows(
        [row[:6] for row in result], [expected_license_scan(*row[:2]) for row in rows]
    )
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")}
        and 0 <= row.score <= 1
        for row in result
    )
    assert {"cc-by,cc-by-nc", "all-rights-reserved", "gpl,gpl-3.0"} <= {
        row.labels for row in result
    }


def test_detects_edited_notices_across_diagonals(spark):
    notice = tokenize(NOTICES[0].text)
    padding = tokenize(corpus.generate_text(1, 30))
    edited_notice = [
        *notice[:10],
        "two",
        "more",
        *notice[10:25],
        *notice[28:40],
        "other",
        *notice[41:],
    ]
    texts = [
        padding + edited_notice + padding,
        notice + notice,
        notice[:25],
        sorted(notice),
        notice[30:] + notice[:30],
    ]
    result_df = scan_licenses(
        corpus.create_corpus_df(spark, corpus.documents(map(" ".join, texts))), NOTICES
    )
    n_words = len(notice)
    expected = [(0, 30, 30 + len(edited_notice), "mit", 1 - 6 / n_words)]
    expected += [(1, 0, n_words, "mit", 1.0), (1, n_words, 2 * n_words, "mit", 1.0)]
    assert_rows(
        result_df.selectExpr("doc_id", "inline(matches)").drop("template"), expected
    )


def test_templates_require_at_least_one_word(spark):
    docs_df = corpus.create_corpus_df(spark, corpus.documents(["a WTFPL b"]))
    assert (
        scan_licenses(docs_df, [LicenseTemplate("wtfpl", "WTFPL", exact=True)])
        .first()
        .matches[0]
        .start
        == 1
    )
    with pytest.raises(ValueError):
        scan_licenses(docs_df, [LicenseTemplate("none", "--")])
