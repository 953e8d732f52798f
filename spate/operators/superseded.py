"""Flag the latest load of each id in large tables where full rows must be retained."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number

from spate.operators.frames import stack
from spate.operators.ranking import LOAD_TIME, greatest_per_key
from spate.operators.skew import estimate_hot_keys
from spate.workspace import materialize

IS_LATEST = "_is_latest"


def mark_latest_loads(df: DataFrame, key: str) -> DataFrame:
    """Add an `IS_LATEST` flag that is true for one row per id: the one selected by `ranking.get_latest_loads`.

    Rows are shuffled once, unsorted and range-partitioned by id. This co-locates similar rows, so they compress better
    in this shuffle and downstream. Ids too frequent for one task are instead reduced map-side before their shuffles.
    """
    tiebreakers = [name for name in df.columns if name not in (key, LOAD_TIME)]
    latest_first_window = Window.partitionBy(key).orderBy(
        *map(desc, [LOAD_TIME, *tiebreakers])
    )

    def add_latest_flag(regular_df: DataFrame) -> DataFrame:
        return regular_df.repartitionByRange(key).withColumn(
            IS_LATEST, row_number().over(latest_first_window) == 1
        )

    hot_keys = materialize(estimate_hot_keys(df, key).toDF("_hot_key"), "hot-ids")
    if hot_keys.isEmpty():
        return add_latest_flag(df)
    regular_df, hot_df = (
        df.join(hot_keys, col(key).eqNullSafe(col("_hot_key")), how)
        for how in ("anti", "semi")
    )
    latest_df = greatest_per_key(hot_df, [key], [LOAD_TIME])
    superseded_df = hot_df.exceptAll(latest_df).withColumn(IS_LATEST, lit(False))
    return stack(
        [
            add_latest_flag(regular_df),
            latest_df.withColumn(IS_LATEST, lit(True)),
            superseded_df,
        ]
    )
