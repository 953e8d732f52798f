"""Tests for soft domain memberships and sampling rates that meet token targets in expectation."""

from collections import Counter

import numpy as np
import pytest

from spate.llm import queries, recipe
from spate.llm.domains import fit_domains
from spate.llm.mixing import fit_mixture, resample
from tests.llm import corpus
from tests.support.compare import assert_rows


@pytest.fixture(scope="module")
def blended(spark):
    """Return rows, their DataFrame and a domain model fitted on two synthetic languages.

    The rows include labelled documents in each language, unlabelled mixed-language documents and edge cases.
    """
    rows = corpus.documents(
        (corpus.generate_text(seed, 200, "ab") for seed in range(30)), 0, "first"
    )
    rows += corpus.documents(
        (corpus.generate_text(seed, 200, "yz") for seed in range(10)), 100, "second"
    )
    mixed_texts = (
        f"{corpus.generate_text(i, 96 + i, 'ab')} {corpus.generate_text(i, 104 - i, 'yz')}"
        for i in range(10)
    )
    rows += corpus.documents(mixed_texts, 200, None) + [
        row for row in corpus.edge_case_documents() if row[0] != 9006
    ]
    docs_df = corpus.create_corpus_df(spark, rows)
    return (
        rows,
        docs_df,
        fit_domains(
            docs_df,
            docs_df.selectExpr("doc_id", "lang AS domain"),
            ["first", "second", "unseen"],
        ),
    )


def test_language_token_proportions_match_target_weights(spark, medium_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.language_mixing(spark, medium_dir).collect()
    }
    expected_tokens = Counter()
    sampled_tokens = Counter()
    for doc_id, text, lang, *_ in corpus.read_input_rows(medium_dir, "documents"):
        assert rows_by_id[doc_id].n_tokens == len(text.encode().split())
        expected_tokens[lang] += rows_by_id[doc_id].rate * rows_by_id[doc_id].n_tokens
        sampled_tokens[lang] += rows_by_id[doc_id].copies * rows_by_id[doc_id].n_tokens
    total_tokens = sum(row.n_tokens for row in rows_by_id.values())
    for tokens, tolerance in ((expected_tokens, 0.01), (sampled_tokens, 0.05)):
        assert {lang: tokens[lang] / total_tokens for lang in tokens} == pytest.approx(
            recipe.LANGUAGE_WEIGHTS, abs=tolerance
        )


def test_soft_memberships_meet_token_targets_and_determine_copy_counts(spark, blended):
    rows, docs_df, model = blended
    mixture = fit_mixture(
        docs_df, model, {"first": 1, "second": 3, "unseen": 5}, token_budget=8000
    )
    rates = mixture.rates.collect()
    assert any(0.2 < row.posteriors[0] < 0.8 for row in rates if row.n_tokens == 200)
    assert all(row.posteriors == [0.5, 0.5] for row in rates if not row.n_tokens)
    tokens_per_domain = sum(
        np.array(row.posteriors) * row.rate * row.n_tokens * row.n_rows for row in rates
    )
    assert tokens_per_domain == pytest.approx([2000, 6000], rel=1e-4)
    assert sum(row.n_rows for row in rates) == len(rows) and all(
        abs(row.copies - row.rate) < 1 for row in rates
    )

    copies_by_id = {row.row_key.doc_id: row.copies for row in rates}
    expected = [
        row for row in rows if row[0] is not None for _ in range(copies_by_id[row[0]])
    ]
    assert_rows(
        resample(docs_df, mixture).filter("doc_id IS NOT NULL"),
        corpus.create_corpus_df(spark, expected),
    )


def test_infeasible_targets_converge_to_constrained_optimum(blended):
    _, docs_df, model = blended
    mixture = fit_mixture(docs_df, model, {"second": 1}, max_rate=2.0, tolerance=1e-4)
    rates = mixture.rates.collect()
    contributions = np.array(
        [np.array(row.posteriors) * row.n_tokens * row.n_rows for row in rates]
    )
    target_tokens = np.array(list(mixture.target_tokens.values()))
    available_tokens = contributions.sum(axis=0)

    def loss(sampling_rates: np.ndarray) -> float:
        return (
            (sampling_rates @ contributions - target_tokens) ** 2 / available_tokens
        ).sum()

    # With two domains, the optimum assigns the maximum rate to documents in order of their membership probability.
    ranks = np.argsort([row.posteriors[0] for row in rates]).argsort()
    min_loss = min(
        loss(2.0 * np.clip(cutoff - ranks, 0, 1))
        for cutoff in np.arange(0, len(rates), 0.01)
    )
    assert all(0 <= row.rate <= 2 for row in rates)
    assert loss(np.array([row.rate for row in rates])) == pytest.approx(
        min_loss, rel=1e-3
    )


def test_sampling_rates_are_uniform_without_labels(spark):
    docs_df = corpus.create_corpus_df(spark, corpus.edge_case_documents())
    rates = [
        row.rate
        for row in recipe.fit_language_mixture(
            docs_df, corpus.create_corpus_df(spark, [], "labels")
        ).rates.collect()
    ]
    assert rates == pytest.approx([1.0] * len(rates))


def test_rejects_negative_weights(blended):
    with pytest.raises(ValueError):
        fit_mixture(*blended[1:], {"first": -1, "second": 2})
