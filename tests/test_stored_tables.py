"""Tests that stored tables survive interrupted runs and that jobs writing to them are idempotent."""

import os

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from rooftree.plans import lifecycle, preparation, serving, valuation
from rooftree.plans.ingest_sql import MERGE_LISTING_CHANGES
from rooftree.plans.intake_sql import REFUSED_REQUESTS
from rooftree.plans.preparation_sql import (
    CLEANING_REPORT,
    PREPARE_MODEL_MATRIX,
    STATUS_CODES,
)
from rooftree.plans.valuation_sql import RESCORE_CHANGED_LISTINGS
from rooftree.sources import stored
from rooftree.sources.models import NoModelError, save_forest
from rooftree.sources.stored import StoredTable
from rooftree.sources.tables import read_table
from rooftree.streaming.serving import answer_form_posts_stream, score_requests_stream
from tests.tables import write_tables


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path), "homes")


def fail_on_odd_keys(df, key: str):
    return df.where(F.assert_true(F.col(key) % 2 == 0, "stopped").isNull())


def test_failed_write_preserves_previous_snapshot(spark, table):
    table.replace(spark.range(3))
    with pytest.raises(SparkRuntimeException, match="stopped"):
        table.replace(fail_on_odd_keys(spark.range(100), "id"))
    assert table.read().count() == 3
    table.replace(table.read().where("id > 0"))
    assert table.read().count() == 2
    (superseded_path,) = table.superseded()
    assert spark.read.parquet(superseded_path).count() == 3


def test_append_batch_is_idempotent(spark, table):
    for batch_id in (0, 1, 1, 0):
        table.append_batch(spark.range(batch_id, batch_id + 1), batch_id)
    assert sorted(table.read().collect()) == [(0,), (1,)]


def test_streaming_writes_list_directory_once_and_compact_batches(
    spark, table, monkeypatch
):
    glob_calls = []
    monkeypatch.setattr(stored, "_MOST_BATCHES", 3)
    with monkeypatch.context() as patch:
        patch.setattr(
            stored,
            "matching_paths",
            lambda _, pattern: glob_calls.append(pattern) or [],
        )
        for batch_id in range(7):
            table.append_batch(spark.range(batch_id, batch_id + 1), batch_id)
        merged_table = StoredTable(spark, table.path, "merged")
        for _ in range(3):
            merged_table.merge(spark.range(1), ["id"], F.col("id"))
    assert len(glob_calls) == 2
    reopened_table = StoredTable(spark, *os.path.split(table.path))
    for batch_id in (5, 6, 7):
        reopened_table.append_batch(spark.range(batch_id, batch_id + 1), batch_id)
    assert sorted(table.read().collect()) == [(batch_id,) for batch_id in range(8)]
    assert len(table.superseded()) == 6


def test_merge_keeps_highest_version_before_and_after_compaction(spark, table):
    def merge_changes(*changes) -> None:
        changes_df = spark.createDataFrame(changes, "id long, price long, version long")
        table.merge(
            changes_df,
            ["id", "price"],
            F.col("version"),
            deleted=F.col("price").isNull(),
        )

    table.replace(
        spark.range(3).withColumns({"price": F.col("id"), "address": F.lit("kept")})
    )
    merge_changes((0, 50, 5), (1, None, 5), (7, 70, 5), (8, None, 5))
    for _ in range(2):
        merge_changes((0, 40, 4), (1, 41, 4), (7, None, 4), (8, 48, 4))
        assert sorted(table.read().collect()) == [
            (0, 50, "kept"),
            (2, 2, "kept"),
            (7, 70, None),
        ]
        table.compact()
    merge_changes((1, 61, 6))
    assert table.read().where("id = 1").first().price == 61


def test_small_merges_are_combined_without_table_rewrite(spark, table, monkeypatch):
    monkeypatch.setattr("rooftree.sources.stored._MOST_MERGES", 3)

    def merge_changes(n_rows: int, version: int) -> None:
        changes_df = spark.range(n_rows).withColumn("price", F.lit(version))
        table.merge(
            changes_df,
            changes_df.columns,
            F.col("price"),
            deleted=F.col("id") == version,
        )

    def get_active_dir_types() -> set[str]:
        active_dirs = set(os.listdir(table.path)) - set(
            map(os.path.basename, table.superseded())
        )
        return {dir_name.split("-")[1] for dir_name in active_dirs}

    table.replace(spark.range(100).withColumn("price", F.lit(0)))
    for version in (3, 1, 2):
        merge_changes(5, version)
    assert get_active_dir_types() == {"full", "combined"}
    for version in (-1, -2):
        merge_changes(50, version)
    assert get_active_dir_types() == {"full", "compacted"}
    assert table.read_unmerged().where("price = 0").count() == 100
    assert dict(table.read().groupBy("price").count().collect()) == {
        3: 4,
        -1: 45,
        0: 50,
    }


def test_table_path_supports_spaces_and_special_characters(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "run 1+(a)"), "homes")
    table.replace(spark.range(3))
    assert table.read().count() == 3


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table listings"):
        preparation.parse_listings(spark, str(tmp_path))


@pytest.mark.parametrize(
    "job",
    [
        serving.score_requests,
        valuation.score_listings,
        valuation.explain_valuations,
        lifecycle.forward_test_saved_model,
        lifecycle.retrain_and_promote,
        score_requests_stream,
        answer_form_posts_stream,
    ],
)
@pytest.mark.parametrize("store", [{}, {"forest_trees": []}])
def test_scoring_raises_without_trained_model(spark, awkward, tmp_path, job, store):
    with pytest.raises(NoModelError, match="no trained model"):
        job(spark, awkward, models=write_tables(tmp_path, **store))
