"""Test that each pipeline stage is applied and leaves clean documents unchanged."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corpus_pipeline import run
from tests.llm.corpus import generate_text, table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(500, 30)


def make_corpus(spark, texts: dict[int, str | None]):
    rows = [
        (doc_id, text, "xx", "web", text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    return table(spark, rows, SCHEMA)


@pytest.fixture
def source(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_empty_input_returns_no_pieces(spark, source):
    make_corpus(spark, {}).write.parquet(f"{source}/documents.parquet")
    assert run(spark, source).isEmpty()
