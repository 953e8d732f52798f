"""K-means clustering of stations by level regime, for several values of k at once."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from spate.operators.frames import as_scalar_subquery
from spate.operators.percentiles import exact_percentiles
from spate.plans.features.readings import get_current_readings
from spate.session import run_concurrently
from spate.workspace import materialize

_AXES = {"x": "median_level", "y": "level_spread"}


def compute_level_regimes(history: DataFrame) -> DataFrame:
    """Compute each station's median level and 10th-90th percentile spread, standardised as ``x`` and ``y``."""
    percentiles = exact_percentiles(
        get_current_readings(history),
        ["station_id"],
        "water_level",
        low=10,
        median_level=50,
        high=90,
    )
    regimes = percentiles.select(
        "station_id", "median_level", (col("high") - col("low")).alias("level_spread")
    )
    regimes = materialize(regimes, "regimes")
    scaling_stats = regimes.agg(
        *[avg(name).alias(f"{axis}_mean") for axis, name in _AXES.items()],
        *[
            when(F.min(name) < F.max(name), stddev_pop(name)).alias(f"{axis}_std")
            for axis, name in _AXES.items()
        ],
    )
    standardised = {
        axis: coalesce(
            try_divide(col(name) - col(f"scale.{axis}_mean"), f"scale.{axis}_std"),
            lit(0.0),
        )
        for axis, name in _AXES.items()
    }
    return (
        regimes.withColumn("scale", as_scalar_subquery(scaling_stats))
        .withColumns(standardised)
        .drop("scale")
    )


def assign_clusters(
    regimes: DataFrame, k_values: Sequence[int], seed: int = 0
) -> DataFrame:
    """Return the ``cluster_no`` for each station and cluster count ``k``. The models are fitted concurrently."""
    points = materialize(regimes, "regimes").withColumn(
        "features", array_to_vector(array(*_AXES))
    )
    if points.isEmpty():
        return regimes.withColumns({"k": lit(0), "cluster_no": lit(0)})

    estimators = [
        KMeans(k=k, seed=seed, maxIter=200, tol=1e-6, predictionCol=f"among_{k}")
        for k in k_values
    ]
    assigned = points
    for model in run_concurrently(
        regimes.sparkSession, lambda kmeans: kmeans.fit(points), estimators
    ):
        assigned = model.transform(assigned)
    cluster_structs = [
        struct(lit(k).alias("k"), col(f"among_{k}").alias("cluster_no"))
        for k in k_values
    ]
    return assigned.select(*regimes.columns, inline(array(*cluster_structs)))


def elbow(
    history: DataFrame, output_dir: str, k_values: Sequence[int] = range(2, 9)
) -> DataFrame:
    """Cluster stations, write ``centres`` and ``costs``, and return each station's cluster and squared distance."""
    spark = history.sparkSession
    assigned = assign_clusters(compute_level_regimes(history), k_values)
    clusters = assigned.groupBy("k", "cluster_no").agg(
        count("*").alias("stations"),
        *[avg(name).alias(f"centre_{name}") for name in (*_AXES, *_AXES.values())],
        (count("*") * (var_pop("x") + var_pop("y"))).alias("cost"),
    )
    clusters.write.mode("overwrite").parquet(f"{output_dir}/centres")
    centres = spark.read.schema(clusters.schema).parquet(f"{output_dir}/centres")
    centres.groupBy("k").agg(F.sum("cost").alias("cost")).write.mode(
        "overwrite"
    ).parquet(f"{output_dir}/costs")

    dx, dy = (col(axis) - col(f"centre_{axis}") for axis in _AXES)
    # Safe to broadcast: there are at most sum(k_values) centres.
    return assigned.join(broadcast(centres), ["k", "cluster_no"]).select(
        "k",
        "station_id",
        *_AXES.values(),
        "cluster_no",
        (dx * dx + dy * dy).alias("squared_distance"),
    )
