"""Naive Bayes classification of a warning's severity level from its full message text."""

from datetime import date
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, avg, col, count, lit, lower, split

from spate.functions.times import time_literal
from spate.models.hourly import TEST_START
from spate.models.registry import ModelRegistry, Scores
from spate.models.training import fit_or_constant
from spate.operators.skew import skew_join
from spate.plans.codes import LEAST_SEVERE_LEVEL, INACTIVE_LEVEL, MOST_SEVERE_LEVEL
from spate.workspace import materialize

TASK = "warning_severity"


def examples(warnings: DataFrame, test_start: date) -> DataFrame:
    """Return distinct warning records with a non-empty message and a valid severity level.

    Warnings first seen on or after ``test_start`` are flagged as ``held_out``.
    """
    splits = warnings.groupBy("warning_id").agg(
        (F.min("processed_at") >= time_literal(test_start)).alias("held_out")
    )
    valid = warnings.filter(
        (col("message") != "")
        & col("severity_level").between(MOST_SEVERE_LEVEL, INACTIVE_LEVEL)
    )
    deduplicated = valid.select(
        "warning_id", "processed_at", "severity_level", "message"
    ).distinct()
    return materialize(skew_join(deduplicated, splits, "warning_id"), "examples")


def predict(model: PipelineModel, messages: DataFrame) -> DataFrame:
    """Add ``predicted_level`` to rows with a ``message``."""
    level = col("prediction").cast("int")
    if isinstance(indexer := model.stages[0], StringIndexerModel):
        level = lit(list(map(int, indexer.labels)))[level]
    return model.transform(_with_words(messages)).select(
        *messages.columns, level.alias("predicted_level")
    )


def evaluate(model: PipelineModel, held_out: DataFrame) -> Scores:
    """Compute classification accuracy on the held-out messages."""
    correct = (col("predicted_level") == col("severity_level")).cast("double")
    return (
        predict(model, held_out)
        .agg(avg(correct).alias("accuracy"), count("*").alias("rows"))
        .first()
        .asDict()
    )


def backtest(
    registry: ModelRegistry,
    warnings: DataFrame,
    test_start: date = TEST_START,
    num_features: int = 2**14,
) -> DataFrame:
    """Train on warnings first seen before ``test_start`` and classify the held-out messages with the saved model."""
    all_examples = examples(warnings, test_start)
    train_df = all_examples.filter(~col("held_out"))
    held_out = all_examples.filter("held_out")
    stages = [
        StringIndexer(inputCol="known_level", outputCol="label"),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        NaiveBayes(weightCol="count"),
    ]
    # Messages repeat across polls, so tokenise each one once and weight it by its occurrence count.
    messages = train_df.groupBy(
        "message", col("severity_level").alias("known_level")
    ).count()
    model = fit_or_constant(
        stages, _with_words(materialize(messages, "messages")), LEAST_SEVERE_LEVEL
    )
    parameters = {"test_start": test_start, "word_buckets": num_features}
    run = registry.track(TASK, model, parameters, partial(evaluate, held_out=held_out))
    classified = predict(registry.model(run.run_id), held_out)
    return classified.select(
        "warning_id", "processed_at", "severity_level", "predicted_level"
    )


def _with_words(messages: DataFrame) -> DataFrame:
    return messages.withColumn(
        "words", array_distinct(split(lower("message"), r"\P{L}+"))
    )
