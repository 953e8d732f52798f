"""Corpus resampling to target domain weights, using soft domain assignments.

A document with ``n`` tokens, posteriors ``p`` and sampling rate ``r`` contributes an expected ``r * n * p[k]`` tokens
to domain ``k``. The rates minimise the sum of ``(expected[k] - target[k]) ** 2 / available[k]`` by projected gradient
descent. With this scaling and steps normalised per token, the curvature is at most one because posteriors sum to
one, so a step size of one is always safe.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
)

from spate.llm.columns import uniform, join_doc_attributes
from spate.llm.domains import DomainModel, predict_domains
from spate.workspace import materialize

_STEPS_PER_WRITE = 10


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates and per-domain token totals.

    ``rates`` has the columns of `predict_domains`, plus ``rate`` and the sampled number of ``copies``.
    """

    rates: DataFrame
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]


def fit_mixture(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    token_budget: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-5,
    max_steps: int = 200,
    seed: int = 0,
) -> Mixture:
    """Fit sampling rates between 0 and ``max_rate`` that allocate ``token_budget`` across domains by ``weights``.

    The budget defaults to the corpus word count, and the weights are normalised over the model's domains. Each step
    runs one aggregation over all documents, and the descent stops once no total changes by more than ``tolerance``
    times the budget. Infeasible targets are approximated as closely as the bounds allow. Null or empty text contributes
    no tokens and gets the rate of a document with uniform posteriors. Duplicate rows all count towards the totals and
    get the same number of copies.
    """
    domain_weights = [weights.get(domain, 0.0) for domain in model.domains]
    if min(domain_weights) < 0 or sum(domain_weights) <= 0:
        raise ValueError(
            "Weights must not be negative, and some known domain needs a positive one."
        )
    predictions = materialize(predict_domains(docs, model), "domain-posteriors")
    available = _expected_tokens(predictions, lit(1.0), len(domain_weights))
    budget = sum(available) if token_budget is None else token_budget
    targets = [budget * weight / sum(domain_weights) for weight in domain_weights]

    initial_rate = min(budget / (sum(available) or 1), max_rate)
    rate, totals = lit(initial_rate), [initial_rate * tokens for tokens in available]
    for step in range(1, max_steps + 1):
        residuals = [
            (total - target) / (tokens or 1)
            for total, target, tokens in zip(totals, targets, available)
        ]
        gradient = sum(
            col("posteriors")[i] * residual for i, residual in enumerate(residuals)
        )
        rate = greatest(least(rate - gradient, lit(float(max_rate))), lit(0.0))
        if step % _STEPS_PER_WRITE == 0:
            predictions = materialize(
                predictions.withColumn("rate", rate), "mixing-rates"
            )
            rate = col("rate")
        previous_totals, totals = totals, _expected_tokens(
            predictions, rate, len(domain_weights)
        )
        if (
            max(
                abs(current - previous)
                for current, previous in zip(totals, previous_totals)
            )
            <= tolerance * budget
        ):
            break

    copies = floor(col("rate") + uniform("row_key", lit(seed))).cast("int")
    rates = predictions.withColumn("rate", rate).withColumn("copies", copies)
    return Mixture(
        rates, dict(zip(model.domains, targets)), dict(zip(model.domains, totals))
    )


def resample(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Repeat each row according to its sampled number of copies, preserving all columns."""
    docs_with_copies = join_doc_attributes(
        docs, mixture.rates.select("row_key", "copies")
    )
    return docs_with_copies.select(
        "doc", explode(array_repeat(lit(0), "copies"))
    ).select("doc.*")


def _expected_tokens(
    predictions: DataFrame, rate: Column, n_domains: int
) -> Sequence[float]:
    weighted = predictions.select(
        "posteriors", (rate * col("n_rows") * col("n_tokens")).alias("tokens")
    )
    totals = weighted.agg(
        *(F.sum(col("tokens") * col("posteriors")[i]) for i in range(n_domains))
    ).first()
    return [total or 0.0 for total in totals]
