"""End-to-end tests of each pipeline stage's output, and of queries and stages on edge-case and empty input."""

import inspect
from collections import Counter

import pytest

import corpus_pipeline
from spate.llm import byte_bpe, queries, recipe
from spate.session import run_concurrently
from spate.workspace import materialize
from tests.llm import corpus
from tests.llm.test_jaccard import components
from tests.llm.test_secrets import expected_secret_scan
from tests.support.compare import assert_rows


@pytest.fixture(scope="module")
def stages(spark, small_dir, tmp_path_factory):
    """Return the pipeline input and each stage's output, keyed by stage name."""
    # This is a fake credential used only for testing.
    secret_rows = corpus.documents(
        [f"{corpus.generate_text(7, 90)} password: Zq81LmT4vXc9"], 5000
    )
    rows = (
        corpus.read_input_rows(small_dir, "documents")
        + secret_rows
        + corpus.edge_case_documents()
    )
    tables = {"documents": rows, "labels": corpus.read_input_rows(small_dir, "labels")}
    corpus_dir = corpus.folder(spark, tmp_path_factory.mktemp("corpus"), **tables)
    docs_df = corpus.create_corpus_df(spark, rows)
    results = {"input": docs_df}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs_df = materialize(stage(spark, docs_df, corpus_dir), name)
    return results


def test_all_stages_except_last_preserve_schema(stages):
    assert all(
        result_df.dtypes == stages["input"].dtypes
        for result_df in list(stages.values())[:-1]
    )


def test_classifier_drops_low_quality_and_keeps_high_quality_documents(
    stages, small_dir
):
    retained_ids = {row.doc_id for row in stages["quality_classifier"].collect()}
    confusion_matrix = Counter(
        (quality, doc_id in retained_ids)
        for doc_id, quality in corpus.read_input_rows(small_dir, "labels")
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] > 2 * confusion_matrix[0, True]
    )


def test_deduplication_keeps_lowest_doc_id_per_component(stages):
    before = stages["quality_classifier"].collect()
    after = stages["jaccard_join"].dropna(subset="doc_id").collect()
    assert sorted(row.doc_id for row in after) == sorted(
        set(components(before).values())
    )


def test_redacts_secrets_and_leaves_other_documents_unchanged(stages):
    before, after = (
        {row[:2] for row in stages[name].collect()}
        for name in ("jaccard_join", "secret_scan")
    )
    assert (
        before - after
        == {row for row in before if expected_secret_scan(*row)[-1]}
        != set()
    )
    assert len(after) == len(before) and not any(
        expected_secret_scan(*row)[-1] for row in after
    )
    assert stages["secret_scan"].filter("n_chars <> length(text)").isEmpty()


def test_mixing_downsamples_common_language_and_upsamples_rare_language(stages):
    before, after = (
        Counter(row.lang for row in stages[name].collect())
        for name in ("secret_scan", "mixing")
    )
    assert after["en"] < before["en"] and after["es"] > before["es"]


def test_tokens_decode_to_mixing_stage_output(stages):
    expected = [
        (row.doc_id, (row.text or "").encode()) for row in stages["mixing"].collect()
    ]
    assert_rows(byte_bpe.decode(stages["byte_bpe"], recipe.load_vocabulary()), expected)


def test_empty_tables_produce_empty_results(spark, tmp_path):
    corpus_dir = corpus.folder(spark, tmp_path, **dict.fromkeys(corpus.SCHEMAS, []))
    functions = [
        function for _, function in inspect.getmembers(queries, inspect.isfunction)
    ]
    jobs = [
        corpus_pipeline.run,
        *(job for job in functions if "sf_dir" in inspect.signature(job).parameters),
    ]
    assert (
        run_concurrently(spark, lambda job: job(spark, corpus_dir).collect(), jobs)
        == [[]] * 11
    )
