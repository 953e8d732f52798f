"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from spate import workspace
from spate.operators.skew import HOT_KEY_ROWS_OPTION, skew_join
from spate.plans.features import readings
from spate.plans.layers import responses, serving
from spate.plans.layers.recovery import recover_items
from spate.plans.layers.silver import SilverTable, extract_items_and_rejects
from spate.plans.marts import queries as marts
from spate.plans.marts import risk
from spate.plans.quality.feed import find_invalid_records
from spate.session import session_options, run_concurrently
from spate.sources import topics
from spate.sources.filesystem import FileSystem
from spate.sources.tables import read_table, read_tables
from tests.support.compare import final_plan

# Simulate a large cluster by disabling automatic broadcast joins and partition coalescing.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_daily_report_pushes_down_filters_and_prunes_columns(spark, small_dir):
    with session_options(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(marts.daily_levels(spark, small_dir))
    assert "GreaterThanOrEqual(reading_datetime,2024-01-01T00:00)" in plan
    assert (
        "ReadSchema: struct<station_id:string,reading_datetime:timestamp_ntz,water_level:double>"
        in plan
    )
    assert "TakeOrderedAndProject" in plan and plan.count("Exchange ") == 1


def test_features_share_one_shuffle_after_deduplication(spark, small_dir):
    with session_options(spark, LARGE_SCALE_CONF):
        plan = final_plan(
            readings.build_feature_table(
                *read_tables(spark, small_dir, "historical_readings", "stations")
            )
        )
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == [
        "station_id",
        "reading_id",
        "station_id",
    ]
    assert re.search(r"WindowGroupLimit \[reading_id.*Partial", plan)


def test_skewed_station_is_distributed_across_tasks(spark, medium_dir):
    history, stations = read_tables(
        spark, medium_dir, "historical_readings", "stations"
    )
    skewed_id = when(
        xxhash64("reading_id") % 3 == 0, stations.first().station_id
    ).otherwise(col("station_id"))
    with session_options(
        spark,
        {
            **LARGE_SCALE_CONF,
            HOT_KEY_ROWS_OPTION: "3000",
            "spark.sql.shuffle.partitions": "16",
        },
    ):
        features = readings.build_feature_table(
            history.withColumn("station_id", skewed_id), stations
        )
        partition_ids = (
            features.withColumn("task", spark_partition_id()).toPandas().task
        )
    assert partition_ids.value_counts(normalize=True).max() < 0.15


def test_hot_key_branches_deduplicate_history_once(spark, medium_dir):
    with session_options(spark, {HOT_KEY_ROWS_OPTION: "3000"}):
        features = readings.build_feature_table(
            *read_tables(spark, medium_dir, "historical_readings", "stations")
        )
        plan = final_plan(features.agg(F.max(F.hash(*features.columns))))
    slice_exchanges = re.findall(
        r"(Reused)?Exchange[^\n]*hashpartitioning\(station_id#\d+, _slice[^\n]*BY_NUM",
        plan,
    )
    assert slice_exchanges.count("") == 1 and slice_exchanges.count("Reused") >= 3


def get_shuffle_keys(plan: str) -> list[str]:
    return re.findall(r"(?<!Reused)(?<!\], )Exchange hashpartitioning\((\w+)", plan)


def test_station_ranking_deduplicates_once_without_sorting_by_time(spark, small_dir):
    with session_options(spark, LARGE_SCALE_CONF):
        plan = final_plan(
            risk.get_high_risk_station_readings(
                *read_tables(spark, small_dir, "historical_readings", "stations")
            )
        )
    assert (
        get_shuffle_keys(plan).count("reading_id") == 1
        and len(get_shuffle_keys(plan)) <= 8
    )
    assert not re.search(r"Sort \[[^\]]*(reading_datetime|_tick)", plan)


def test_high_risk_stations_do_not_repeat_deduplication_or_percentiles(
    spark, small_dir
):
    with session_options(spark, LARGE_SCALE_CONF):
        plan = final_plan(marts.high_risk_stations(spark, small_dir))
    assert (
        get_shuffle_keys(plan) == ["station_id", "station_id"]
        and "percentile" not in plan
    )


def test_county_report_scans_each_table_once(spark, small_dir):
    with session_options(spark, LARGE_SCALE_CONF):
        plan = final_plan(marts.county_overview(spark, small_dir))
    assert plan.count("FileScan") == 3 and len(get_shuffle_keys(plan)) <= 13


def test_skew_join_splits_skewed_partition(spark):
    join_key = when(col("id") % 3 > 0, col("id")).otherwise(0)
    df = spark.range(200_000, numPartitions=8).withColumn("key", join_key)
    skew_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with session_options(spark, LARGE_SCALE_CONF | skew_conf):
        joined = skew_join(df, df.groupBy("key").count(), "key", "left")
        total = F.sum(col("id") + col("count"))
        assert "skew=true" in final_plan(joined.agg(total))
        assert "skew=true" in final_plan(
            joined.groupBy("key").agg(total.alias("total")).agg(F.max("total"))
        )


def test_responses_are_parsed_once_without_python_udfs(spark, small_dir):
    records = read_table(spark, small_dir, "bronze_records")
    dfs = [
        responses.parse_topic_items(records, topics.STATIONS),
        extract_items_and_rejects(
            responses.with_items(records, responses.READING_FIELDS),
            responses.READING_FIELDS,
        ),
        recover_items(
            read_table(spark, small_dir, "bronze_objects"), responses.READING_FIELDS
        ),
        serving.get_latest_rows(records, topics.FLOOD_WARNINGS),
        find_invalid_records(records),
    ]
    for plan in map(final_plan, dfs):
        assert plan.count("StructField(_rejected") == 1
        assert "Python" not in plan


def test_silver_date_filter_prunes_partitions(spark, small_dir, tmp_path):
    silver = SilverTable(spark, str(tmp_path), topics.WATER_LEVELS)
    silver.load(read_table(spark, small_dir, "bronze_records"))
    assert re.search(
        r"PartitionFilters: \[[^\]]*2024-03-10", final_plan(silver.read(["2024-03-10"]))
    )


def test_materialized_results_remain_in_checkpoint_dir_until_released(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    fs = FileSystem(spark)
    fs.publish_text(f"{checkpoint_dir}/spate/from-another-run", "")
    (output_file,) = workspace.materialize(
        spark.range(3, numPartitions=1), "numbers"
    ).inputFiles()
    assert checkpoint_dir in output_file
    workspace.release(spark)
    assert not fs.exists(output_file) and fs.exists(
        f"{checkpoint_dir}/spate/from-another-run"
    )


def test_staged_files_are_deleted_on_context_exit(spark):
    with workspace.staged(spark.range(3, numPartitions=1), "numbers") as staged_df:
        (output_file,) = staged_df.inputFiles()
        assert staged_df.count() == 3
    assert not FileSystem(spark).exists(output_file)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda size: 1 / size, [1, 0])
