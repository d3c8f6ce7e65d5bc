"""Tests that streaming output is independent of arrival order, micro-batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from rooftree.sources.stored import StoredTable
from rooftree.streaming.listings import stream_listing_features
from rooftree.streaming.monitors import stream_error_monitor, stream_request_outcomes
from rooftree.streaming.serving import answer_form_posts_stream, score_requests_stream
from tests.tables import make_edge_case_tables, append_file

STREAMS = [
    (score_requests_stream, "price_requests", "append_batch"),
    (answer_form_posts_stream, "form_posts", "append_batch"),
    (stream_listing_features, "listing_changes", "merge"),
    (stream_request_outcomes, "price_requests", "merge"),
    (stream_error_monitor, "logged_predictions", "merge"),
]


def test_stream_starts_with_empty_source_directory(spark, awkward, tmp_path):
    (tmp_path / "price_requests.parquet").mkdir()
    assert score_requests_stream(spark, str(tmp_path), models=awkward).isEmpty()
    assert stream_request_outcomes(spark, str(tmp_path)).isEmpty()


def test_stream_with_trigger_interval_keeps_scoring_new_files(spark, awkward, tmp_path):
    requests = make_edge_case_tables()["price_requests"]
    directory = str(tmp_path)
    sink_table = StoredTable(spark, directory, "streamed_answers")
    append_file(tmp_path, "price_requests", [])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            score_requests_stream, spark, directory, directory, awkward, "1 second"
        )
        try:
            for expected_count in (10, 20):
                append_file(tmp_path, "price_requests", requests[:10])
                deadline = time.monotonic() + 120
                while not (
                    sink_table.exists() and sink_table.read().count() == expected_count
                ):
                    assert not future.done() and time.monotonic() < deadline
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.stop()
