"""Logistic regression of a boolean ``outcome`` on an ``inputs`` array, with run tracking and held-out evaluation."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, try_divide

from spate.models.registry import ModelRegistry, Scores
from spate.models.training import fit_or_constant

_ROC_STEPS = 1000
_DEFAULT_PROBABILITY = 0.1


def train_and_predict(
    registry: ModelRegistry,
    task: str,
    train_df: DataFrame,
    held_out: DataFrame,
    penalty: float,
    **parameters: object
) -> DataFrame:
    """Fit on the training set, track the run, and add the saved model's ``probability`` to the held-out rows."""
    labelled = _with_features(train_df).withColumn(
        "label", col("outcome").cast("double")
    )
    regression = LogisticRegression(regParam=penalty, maxIter=25, tol=1e-4)
    model = fit_or_constant([regression], labelled, _DEFAULT_PROBABILITY)
    run = registry.track(
        task,
        model,
        {**parameters, "penalty": penalty},
        partial(evaluate, held_out=held_out),
    )
    return predict(registry.model(run.run_id), held_out)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the predicted ``probability`` of the positive class."""
    scored = model.transform(_with_features(df))
    probability = (
        vector_to_array(col("probability"))[1]
        if "probability" in scored.columns
        else col("prediction")
    )
    return scored.select(*df.columns, probability.alias("probability"))


def evaluate(model: PipelineModel, held_out: DataFrame) -> Scores:
    """Approximate ROC AUC from class counts in 1,000 probability bins. The AUC is None unless both classes occur."""
    positives, negatives = col("yes"), col("no")
    bins = (
        predict(model, held_out)
        .groupBy(floor(col("probability") * _ROC_STEPS).alias("step"))
        .agg(
            count_if("outcome").cast("double").alias("yes"),
            count_if(~col("outcome")).alias("no"),
        )
        .withColumn(
            "outranked", F.sum(negatives).over(Window.orderBy("step")) - negatives / 2
        )
    )
    auc = try_divide(
        F.sum(positives * col("outranked")), F.sum(positives) * F.sum(negatives)
    )
    return (
        bins.agg(auc.alias("auc"), F.sum(positives + negatives).alias("rows"))
        .first()
        .asDict()
    )


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(col("inputs")))
