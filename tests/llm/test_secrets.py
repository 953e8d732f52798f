"""Test secret scanning against a Python regex reference. All credentials in this file are fake."""

import hashlib
import re

from pyspark.sql.functions import coalesce, col, when

from spate.llm import queries, recipe, secrets
from tests.llm import corpus
from tests.support.compare import assert_rows, final_plan

KEY = "9f86d081884c7d659a2feaa0c55ad015"
PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def expected_secret_scan(doc_id: int | None, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), pattern_idx, kind, match.end())
        for pattern_idx, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = (sum(span[1] == pattern_idx for span in spans) for pattern_idx in range(3))
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_secret_scan_matches_regex_reference(spark, medium_dir, tmp_path):
    texts = [
        f'😀é token = "{KEY}" and 𝔘 {KEY}',
        "token=token: abcdefg PassWord':'hunter22 apikey=short secret:\n123456 to\u212aen=123456",
        f"{KEY[:23]} {KEY[:24]} AKIA{'A' * 15} AKIAAKIA{'7' * 12} api_key={KEY}api_key=abcdefg",
        f"{KEY} " * 3000,
    ]
    rows = (
        corpus.read_input_rows(medium_dir, "documents")
        + corpus.documents(texts, 5000)
        + corpus.edge_case_documents()
    )
    rows += [
        *corpus.documents(texts[:1], 5000),
        *((None, text, None, None, 0) for text in texts[:3]),
    ]
    result_df = queries.secret_scan(
        spark, corpus.folder(spark, tmp_path, documents=rows)
    )
    assert_rows(
        result_df.select(result_df.columns[:6]),
        [expected_secret_scan(*row[:2]) for row in rows],
    )


def test_owner_count_distinguishes_example_keys_from_live_keys(spark):
    example, live, shared = (
        f"secret={value}" for value in ("Zq81LmT4vXc9", "Hn27RwK5bYd3", "Gp64SxJ9cUe1")
    )
    rows = corpus.documents([example] * 7 + [shared] * 2 + ["password=changeme"])
    rows += [(100 + i, live, f"repository{i}", None, 0) for i in range(8)]
    findings_df = recipe.find_corpus_secrets(
        corpus.create_corpus_df(spark, rows + rows)
    )
    expected = [
        ("example", 7, 7, 7),
        ("shared", 2, 2, 2),
        ("weak", 1, 1, 1),
        ("live", 1, 8, 8),
    ]
    assert_rows(
        findings_df.groupBy("verdict", "n_owners", "n_repositories").count(), expected
    )


def test_reports_additional_secret_types_excluding_examples(spark):
    random_part = "Zq81LmT4vXc9Hn27RwK5bYd3Gp64SxJ9cUe1"
    texts = {
        "service_token": f"ghp_{random_part}",
        "bearer": f"Bearer {random_part}",
        "web_token": f"eyJhbGciOiJI.eyJzdWIiOiIx.{random_part}",
        "url_password": f"postgres://me:{random_part[:12]}@db.invalid",
        "private_key": f"-----BEGIN PRIVATE KEY-----\n{random_part}\n-----END PRIVATE KEY-----",
    }
    rows = corpus.documents(
        [*texts.values(), "ghp_" + "x" * 36, *[f"Bearer {random_part[::-1]}"] * 7]
    )
    findings_df = recipe.find_corpus_secrets(corpus.create_corpus_df(spark, rows))
    assert_rows(findings_df.select("row_key.doc_id", "kind"), list(enumerate(texts)))


def test_redaction_replaces_only_secret_values(spark):
    texts = [
        f'😀 token = "x{KEY}-{KEY}", {KEY}',
        f"{KEY} tail",
        *["secret=Zq81LmT4vXc9"] * 7,
    ]
    docs_df = corpus.create_corpus_df(
        spark, corpus.documents(texts) + corpus.edge_case_documents()
    )
    redacted_text = when(col("doc_id") == 0, '😀 token = "<SECRET>", <SECRET>').when(
        col("doc_id") == 1, "<SECRET> tail"
    )
    expected_df = docs_df.withColumn("text", coalesce(redacted_text, "text"))
    assert_rows(
        secrets.redact(docs_df, recipe.find_corpus_secrets(docs_df)), expected_df
    )


def test_redaction_with_few_findings_avoids_shuffle(spark, small_dir):
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert "Exchange hashpartitioning" not in final_plan(
        secrets.redact(docs_df, recipe.find_corpus_secrets(docs_df))
    )
