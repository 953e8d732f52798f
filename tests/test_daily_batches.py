"""Test daily statistics on batches whose key sets are too large to broadcast."""

from spate.session import session_options
from spate.sources.tables import read_table
from spate.streaming import sql
from spate.streaming.daily import DailyLevels
from spate.streaming.loads import LOOKUP_KEYS_OPTION
from tests.support.compare import assert_matches_sql
from tests.support.feeds import get_parquet_codecs, generate_quarter_hourly_readings
from tests.support.work import measured
from tests.test_streaming import deliver_shuffled_with_replay

LARGE_BATCH_CONF = {
    LOOKUP_KEYS_OPTION: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_large_batch_limits_shuffle_and_writes_only_affected_days(spark, tmp_path):
    job = DailyLevels(spark, str(tmp_path))
    readings_df = generate_quarter_hourly_readings(spark)
    with session_options(spark, LARGE_BATCH_CONF):
        with measured(spark) as metrics:
            job.deliver(readings_df)
        job.deliver(readings_df.filter("reading_id = 'r0'"))
    assert metrics["rows_shuffled"] < 2.5 * readings_df.count()
    assert job.table.written_by(1).count() == 1
    assert (
        get_parquet_codecs(tmp_path / "inbox")
        == get_parquet_codecs(tmp_path / "loads")
        == {"ZSTD"}
    )


def test_large_batches_are_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    job = DailyLevels(spark, str(tmp_path))
    with session_options(spark, LARGE_BATCH_CONF):
        deliver_shuffled_with_replay(
            job, read_table(spark, awkward_dir, "historical_readings")
        )
    assert_matches_sql(job.read(), sql.STREAM_DAILY_LEVELS, awkward_dir)
