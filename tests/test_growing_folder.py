"""Tests for polling a folder with many files."""

import pytest

from spate.plans.layers import landed
from spate.sources import folders, topics
from tests.support.compare import assert_rows
from tests.support.work import measured
from tests.test_layers import response, write_files


def test_idle_poll_task_count_does_not_scale_with_published_files(spark, tmp_path):
    def count_idle_poll_tasks(num_pollers: int) -> int:
        root = tmp_path / str(num_pollers)
        bodies = {
            f"{poller}/20240301_120000_stations.json": response(1).encode()
            for poller in range(num_pollers)
        }
        publish_args = (
            write_files(root / "saved", bodies),
            topics.FolderBroker(f"{root}/topics"),
            f"{root}/report",
        )
        assert (
            landed.publish_folder(spark, *publish_args).filter("published").count()
            == num_pollers
        )
        with measured(spark) as metrics:
            landed.publish_folder(spark, *publish_args)
        return metrics["tasks"]

    assert count_idle_poll_tasks(600) < 1.5 * count_idle_poll_tasks(150)


@pytest.mark.parametrize("pattern", ["", "/", "/a*"])
def test_distributed_listing_matches_file_scan(spark, tmp_path, pattern):
    visible = ["top", "a b+c%20/é", "a/deep/er/file", "a/seen", "a/grown", "_x=1/file"]
    hidden = [".hidden", "_work/file", "a/_SUCCESS", "a/file._COPYING_"]
    folder = write_files(
        tmp_path / "sa ved%41",
        {**{name: name.encode() for name in visible + hidden}, "a/empty": b""},
    )
    sizes = [(f"file:{folder}/a/seen", 6), (f"file:{folder}/a/grown", 1)]
    seen = spark.createDataFrame(sizes, "file_path string, n_bytes bigint")
    with folders.unseen_files(spark, folder + pattern, seen) as files:
        assert_rows(files, folders.read_files(spark, folder + pattern, seen))
        assert files.count() == (4 if "*" in pattern else 6)
