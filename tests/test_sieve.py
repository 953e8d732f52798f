"""Tests for the Bloom filter that lets a merge avoid shuffling unmatched target rows."""

import pytest
from pyspark.sql.functions import lit

from spate.operators.sieve import split_by_bloom_filter
from spate.session import session_options
from spate.sources.versioned import VersionedTable
from tests.support.compare import assert_rows
from tests.support.work import measured


@pytest.mark.parametrize("words", [1, 16, 2**20])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(spark, words):
    target_df = spark.range(2000)
    source_df = spark.range(0, 2000, 10)
    candidate_df, unmatched_df = split_by_bloom_filter(
        target_df, source_df, ["id"], words
    )
    assert_rows(candidate_df.union(unmatched_df), target_df)
    assert unmatched_df.filter("id % 10 = 0").isEmpty()


def test_merge_without_broadcast_avoids_shuffling_unmatched_rows(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.overwrite(spark.range(20_000).withColumn("load", lit(1)))
    with session_options(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), measured(spark) as metrics:
        table.merge(
            spark.range(19_950, 20_050).withColumn("load", lit(2)), ["id"], ["load"]
        )
    assert metrics["rows_shuffled"] < 2000
    assert_rows(
        table.read(), [(key, 1 if key < 19_950 else 2) for key in range(20_050)]
    )
