"""Helpers for fitting models on empty or very large training sets."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, concat, lit

from spate.session import shipped


def fit_or_constant(
    stages: Sequence[Estimator | Transformer], examples: DataFrame, constant: float
) -> PipelineModel:
    """Fit the stages, or fall back to a constant ``prediction`` if there are no examples (e.g. a site's first day)."""
    if examples.isEmpty():
        stages = [
            SQLTransformer(
                statement=f"SELECT *, CAST({constant} AS DOUBLE) AS prediction FROM __THIS__"
            )
        ]
    return Pipeline(stages=list(stages)).fit(examples)


def compress_examples(examples: DataFrame, min_rows: int = 10_000) -> DataFrame:
    """Reduce ``inputs`` and ``label`` in one pass to a few synthetic rows with the same means and covariances.

    These are sufficient statistics for ridge regression, so any number of models can be fitted on the synthetic rows
    with the same result as on the full data. Fewer than ``min_rows`` examples are returned uncompressed. Values must
    not be null.
    """
    vectors = examples.select(
        concat(array(lit(1.0)), "inputs", array("label")).alias("vector")
    )
    gram_entries = (
        vectors.mapInArrow(_sums_of_products, "cell bigint, total double")
        .groupBy("cell")
        .sum("total")
    )
    totals = np.array([total for _, total in sorted(gram_entries.collect())])
    if not totals.size or totals[0] < min_rows:
        return examples.select("inputs", "label")
    moments = totals.reshape(round(totals.size**0.5), -1) / totals[0]
    means = moments[0, 1:]
    covariance = moments[1:, 1:] - np.outer(means, means)
    stddevs = np.sqrt(covariance.diagonal().clip(min=0))
    scales = np.where(stddevs > 0, stddevs, 1)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(scales, scales))
    offsets = (eigenvectors * np.sqrt(len(means) * eigenvalues.clip(min=0))).T * stddevs
    points = np.vstack([means + offsets, means - offsets])
    table = pa.table({"inputs": points[:, :-1].tolist(), "label": points[:, -1]})
    return examples.sparkSession.createDataFrame(table).coalesce(1)


@shipped
def _sums_of_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    matrices = (
        batch[0].flatten().to_numpy().reshape(batch.num_rows, -1)
        for batch in batches
        if batch.num_rows
    )
    gram_matrix = sum(matrix.T @ matrix for matrix in matrices)
    if np.ndim(gram_matrix):
        yield pa.record_batch(
            {"cell": np.arange(gram_matrix.size), "total": gram_matrix.ravel()}
        )
