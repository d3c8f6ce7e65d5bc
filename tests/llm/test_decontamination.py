"""Test benchmark matching against a dynamic programming edit distance reference."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftree.llm import decontamination
from rooftree.llm.decontamination import (
    closest_stretch,
    drop_contaminated,
    find_benchmark_items,
)
from rooftree.llm.queries import benchmark_matches
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    generate_text,
    stored,
    table,
    split_words,
)

symbols = st.lists(st.integers(0, 3), min_size=1, max_size=80)


def items(spark, texts, *extra_rows):
    return table(spark, [*enumerate(texts), *extra_rows], "item_id long, text string")


def best_alignment(pattern: list, text: list) -> tuple[int, int]:
    column = list(range(len(pattern) + 1))
    candidates = [(len(pattern), 0)]
    for end, symbol in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            substitution_cost = prev_column[row] + (pattern_symbol != symbol)
            column.append(
                min(substitution_cost, prev_column[row + 1] + 1, column[-1] + 1)
            )
        candidates.append((column[-1], end))
    return min(candidates)


def bare(text: str | None) -> list[str]:
    return list(
        filter(None, (re.sub(r"[\W_]", "", word.lower()) for word in split_words(text)))
    )


@settings(deadline=None, derandomize=True, database=None)
@given(symbols, symbols)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert closest_stretch(pattern, text) == best_alignment(pattern, text)


@pytest.mark.parametrize("percent, block_bytes", [(0, 10**6), (20, 600), (45, 10**6)])
def test_finds_exactly_the_pairs_within_edit_threshold(spark, percent, block_bytes):
    rng = random.Random(percent)

    def random_text(word_limit: int) -> str:
        return " ".join(
            rng.choices(["a", "B,", "(c)", "d", "--"], k=rng.randrange(word_limit))
        )

    benchmark_texts = [None, "", "...", *(random_text(30) for _ in range(25))]
    texts = [*EDGE_CASE_TEXTS, *benchmark_texts, *(random_text(80) for _ in range(30))]
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, pattern in enumerate(map(bare, benchmark_texts)):
            edits, end = best_alignment(pattern, bare(text))
            if pattern and edits <= len(pattern) * percent // 100:
                expected.append((doc_id, item_id, edits, len(pattern), end))
    matches_df = find_benchmark_items(
        make_documents(spark, texts),
        items(spark, benchmark_texts),
        percent,
        block_bytes,
    )
    assert sorted(matches_df.collect()) == expected


def test_skips_alignment_for_items_sharing_only_a_prefix(monkeypatch):
    prefix = "which of the following is true of the "
    aligned_patterns = []
    index = decontamination._Index.of(
        pa.array(prefix + generate_text(i, 30) for i in range(2000)), 20
    )

    def spy_closest_stretch(pattern, text):
        aligned_patterns.append(pattern)
        return closest_stretch(pattern, text)

    monkeypatch.setattr(decontamination, "closest_stretch", spy_closest_stretch)
    texts = [
        prefix * 5000,
        prefix + generate_text(5000, 30),
        prefix + replace_words(generate_text(7, 30), 7, 0),
    ]
    assert [match[:3] for match in index.matches(pa.array(texts))] == [(2, 7, 7)]
    assert len(aligned_patterns) == 1


@pytest.mark.parametrize(
    "texts, tests", [([], ["a b"]), (["a b"], []), ([None], ["a b"])]
)
def test_empty_input_returns_no_matches(spark, texts, tests):
    docs = make_documents(spark, texts)
    benchmark = items(spark, tests)
    assert find_benchmark_items(docs, benchmark).collect() == []
    assert drop_contaminated(docs, benchmark).count() == len(texts)


def test_finds_all_verbatim_matches_with_few_extras(spark, medium):
    matches = {
        (row.doc_id, row.item_id) for row in benchmark_matches(spark, medium).collect()
    }
    benchmark = stored(medium, "benchmark")
    verbatim = {
        (doc["doc_id"], item["item_id"])
        for doc in stored(medium, "documents")
        for item in benchmark
        if item["text"] in doc["text"]
    }
    assert verbatim and verbatim <= matches and len(matches) <= 1.5 * len(verbatim)
