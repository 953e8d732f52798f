"""A naive Bayes classifier of text domains, fitted and applied with DataFrame operations only."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    lit,
    log,
    pmod,
    posexplode_outer,
    struct,
    transform,
    when,
    xxhash64,
)

from spate.llm.columns import let, row_key, text_or_empty, words
from spate.llm.training import sample_labelled_docs
from spate.workspace import materialize

_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainModel:
    """A fitted model. ``table`` holds per-domain ``log_likelihoods`` for up to ``buckets`` word hash buckets."""

    domains: list[str]
    table: DataFrame
    buckets: int


def fit_domains(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_training_rows: int = 5_000,
    n_buckets: int = 1 << 16,
) -> DomainModel:
    """Fit a classifier for ``domains`` on up to ``max_training_rows`` documents with a ``domain`` in ``labels``.

    Null labels and labels outside ``domains`` are ignored. Domains with no training tokens are excluded from the
    model. If no domain has any, all are kept and are equally likely for every document.
    """
    valid_labels = labels.filter(col("domain").isin(list(domains)))
    examples = sample_labelled_docs(docs, valid_labels, "domain", max_training_rows)
    tokens = examples.select("label", explode(words("text")).alias("word"))
    counts_expr = array(
        *(count_if(col("label") == domain) for domain in domains)
    ).alias("counts")
    counts = materialize(
        tokens.groupBy(_word_hash_bucket(n_buckets)).agg(counts_expr), "domain-counts"
    )
    totals = counts.agg(
        *(coalesce(F.sum(col("counts")[i]), lit(0)) for i in range(len(domains)))
    ).first()

    domain_indices = [i for i, total in enumerate(totals) if total] or range(
        len(domains)
    )
    log_likelihoods = [
        log(col("counts")[i] + _SMOOTHING)
        - math.log(totals[i] + _SMOOTHING * n_buckets)
        for i in domain_indices
    ]
    table = counts.select("bucket", array(*log_likelihoods).alias("log_likelihoods"))
    return DomainModel([domains[i] for i in domain_indices], table, n_buckets)


def predict_domains(
    docs: DataFrame, model: DomainModel, evidence_weight: float = 4.0
) -> DataFrame:
    """Return ``n_rows``, the word count ``n_tokens`` and ``posteriors`` (in ``model.domains`` order) per ``row_key``.

    Words are highly correlated, so the mean log-likelihood is scaled by ``evidence_weight`` instead of the word count.
    This avoids overconfident posteriors for mixed-domain documents. Documents with no in-vocabulary words get a
    uniform posterior.
    """
    tokens = docs.select(row_key(), words(text_or_empty()).alias("words"))
    tokens = tokens.select(
        "row_key", posexplode_outer("words").alias("position", "word")
    )
    hashed = tokens.select("row_key", "position", _word_hash_bucket(model.buckets))
    scored = hashed.join(broadcast(model.table), "bucket", "left")
    means = [
        coalesce(avg(col("log_likelihoods")[i]), lit(0.0))
        for i in range(len(model.domains))
    ]
    doc_stats = scored.groupBy("row_key.doc_id", "row_key.text_hash").agg(
        count_if(coalesce("position", lit(0)) == 0).alias("n_rows"),
        count("position").alias("all_tokens"),
        array(*means).alias("means"),
    )
    odds = transform(
        "means", lambda mean: exp(evidence_weight * (mean - array_max("means")))
    )
    return doc_stats.select(
        struct("doc_id", "text_hash").alias("row_key"),
        "n_rows",
        expr("all_tokens div n_rows").alias("n_tokens"),
        let(odds, _normalise_odds).alias("posteriors"),
    )


def _word_hash_bucket(n_buckets: int) -> Column:
    return when(col("word").isNotNull(), pmod(xxhash64("word"), n_buckets)).alias(
        "bucket"
    )


def _normalise_odds(odds: Column) -> Column:
    return transform(
        odds, lambda value: value / aggregate(odds, lit(0.0), lambda acc, x: acc + x)
    )
