"""Test quality counts against a brute-force reference, and test per-group thresholds."""

import re
from collections import Counter

import numpy as np
import pytest

from rooftree.llm import quality
from rooftree.llm.queries import quality_rules
from tests.llm.corpus import generate_text, table, split_words

SCHEMA = "doc_id long, text string, lang string, source string"


def reference_quality_counts(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


@pytest.fixture(scope="module")
def mixed(spark):
    """A corpus with short words in one language, long words in another, and outliers in both."""
    short, long = (2, 6), (9, 14)
    rows = [
        (doc_id, generate_text(doc_id, 60, short), "xx", "web") for doc_id in range(30)
    ]
    rows += [
        (doc_id, generate_text(doc_id, 60, long), None, None)
        for doc_id in range(30, 45)
    ]
    rows += [
        (100, generate_text(100, 60, long), "xx", "web"),
        (101, generate_text(101, 60, short), None, None),
    ]
    rows += [
        (102, generate_text(102, 60, long), "xx", "rare"),
        (103, generate_text(103, 60, long), "yy", "web"),
    ]
    rows += [
        (104, generate_text(104, 60).replace(" ", "# "), "yy", "web"),
        (105, None, "xx", "web"),
    ]
    return table(spark, [*rows, rows[0], (None, *rows[1][1:])], SCHEMA)


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_keeps_no_documents_without_data_to_fit_thresholds(spark, rows):
    evaluated_df = quality.evaluate_quality(table(spark, rows, SCHEMA))
    assert [row.kept for row in evaluated_df.collect()] == [False] * len(rows)
