"""Test that queries with a SQL equivalent return the same rows as DuckDB."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rooftree.llm import queries
from rooftree.llm.__main__ import main
from tests.llm.corpus import EDGE_CASE_TEXTS, stored


@pytest.fixture(scope="module")
def source(small, tmp_path_factory) -> str:
    """Path to the standard documents and pages, extended with duplicates and edge cases."""
    folder = tmp_path_factory.mktemp("corpus")
    docs = stored(small, "documents")
    pages = stored(small, "pages")
    for row_id, text in enumerate(EDGE_CASE_TEXTS * 2, 10**6):
        docs.append({"doc_id": row_id, "text": text})
        pages += [
            {"page_id": row_id, "url": text, "html": text},
            pages[row_id % 3] | {"page_id": -row_id},
        ]
    pq.write_table(pa.Table.from_pylist(docs), folder / "documents.parquet")
    pq.write_table(pa.Table.from_pylist(pages), folder / "pages.parquet")
    return str(folder)


def test_cli_runs_query(spark, source, tmp_path):
    main(["personal_data_spans", "--source", source, "--output", f"{tmp_path}/spans"])
    assert spark.read.parquet(f"{tmp_path}/spans").count() == len(
        stored(source, "documents")
    )
