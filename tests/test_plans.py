"""Tests for the query plan properties that determine job cost on large tables."""

import re

import pytest
from rooftree.session import BROADCAST_BYTES, get_shared_dir, repartition_small_scan
from rooftree.sources.stored import StoredTable
from rooftree.sources.tables import read_table
from tests.tables import make_edge_case_tables, append_file


@pytest.fixture(scope="module")
def many_files(tmp_path_factory) -> str:
    """Write tables with one file per core to mimic the layout of large tables."""
    directory = tmp_path_factory.mktemp("many_files")
    for name, rows in make_edge_case_tables().items():
        for part in range(4):
            append_file(directory, name, rows[part::4])
    return str(directory)


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_only_small_scans_are_repartitioned(spark, awkward, many_files):
    small_df, large_df = (
        read_table(spark, source, "listings") for source in (awkward, many_files)
    )
    assert (
        repartition_small_scan(small_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert repartition_small_scan(large_df) is large_df


def test_repartition_small_scan_triggers_no_job_on_merged_table(
    spark, tmp_path, configure
):
    configure({BROADCAST_BYTES: 0})
    table = StoredTable(spark, str(tmp_path), "homes")
    df = spark.range(1000)
    table.replace(df)
    table.merge(df, ["id"], version=df.id)
    merged_df = table.read()
    tracker = spark.sparkContext.statusTracker()
    last_job_id = max(tracker.getJobIdsForGroup())
    assert repartition_small_scan(merged_df, "id") is merged_df
    assert max(tracker.getJobIdsForGroup()) == last_job_id


def test_get_shared_dir_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(spark)
