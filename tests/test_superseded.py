"""Tests for flagging the latest version of each reading while retaining the full history."""

from pyspark.sql.functions import expr, lit, nullif

from spate.operators.ranking import get_latest_loads
from spate.operators.skew import HOT_KEY_ROWS_OPTION
from spate.operators.superseded import IS_LATEST, mark_latest_loads
from spate.plans.features.readings import history_with_rolling_mean
from spate.session import session_options
from tests.support.compare import assert_rows
from tests.support.feeds import generate_quarter_hourly_readings
from tests.support.work import measured


def test_history_is_shuffled_once_by_id_and_once_by_station(spark):
    readings = generate_quarter_hourly_readings(spark).withColumn(
        "water_level", expr("IF(reading_id = 'r0', double('NaN'), water_level)")
    )
    history = readings.union(readings.filter("station_id = 'S1'"))
    with measured(spark) as metrics:
        rows = history_with_rolling_mean(history).collect()
    assert metrics["rows_shuffled"] <= 2 * history.count() == 2 * len(rows)
    assert sum(row.rolling_avg_3h is not None for row in rows) == readings.count() - 1


def test_hot_keys_retain_all_rows_without_shuffling_to_one_task(spark):
    readings = generate_quarter_hourly_readings(spark, days=1).withColumn(
        "reading_id", nullif("reading_id", lit("r0"))
    )
    hot_key_df = readings.filter("reading_id IS NULL OR reading_id = 'r1'")
    history = readings.union(
        hot_key_df.withColumn("copy", expr("explode(sequence(1, 5000))")).drop("copy")
    )
    with session_options(spark, {HOT_KEY_ROWS_OPTION: "1000"}), measured(
        spark
    ) as metrics:
        rows = mark_latest_loads(history, "reading_id").collect()
    assert metrics["rows_shuffled"] < 2000
    assert_rows([row[:-1] for row in rows], history)
    assert_rows(
        [row[:-1] for row in rows if row[IS_LATEST]],
        get_latest_loads(history, "reading_id"),
    )
