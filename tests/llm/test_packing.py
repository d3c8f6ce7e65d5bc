"""Test that pieces match the tokenizer's IDs and are packed exactly once with little padding."""

import math
import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate, batched

import numpy as np
import pytest
from tokenizers import Tokenizer

from rooftree.llm.packing import pack_pieces, assemble_sequences
from rooftree.llm.patterns import best_fit_decreasing, fit_repeats, plan_patterns
from rooftree.llm.queries import TOKENIZER, packed_pieces
from rooftree.llm.tokens import tokenize_into_pieces
from tests.llm.corpus import make_documents, table

PIECES_SCHEMA = "doc_id long, piece int, length long"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_pieces(
    rows: list[tuple], tokenizer_name: str, max_length: int
) -> list[tuple]:
    encode = Tokenizer.from_file(tokenizer_file(tokenizer_name)).encode
    return [
        (
            doc_id,
            i,
            i * max_length,
            len(token_ids),
            np.array(token_ids, "<u4").tobytes(),
        )
        for doc_id, text in rows
        for i, token_ids in enumerate(
            batched([*encode(text or "", add_special_tokens=False).ids, 1], max_length)
        )
    ]


def check_and_group_sequences(
    packed: list[dict], capacity: int
) -> dict[int, list[dict]]:
    """Group pieces by sequence in offset order, asserting no gaps or capacity overflow."""
    sequences = defaultdict(list)
    for piece in sorted(packed, key=lambda piece: piece["offset"]):
        sequences[piece["sequence_id"]].append(piece)
    for pieces in sequences.values():
        *offsets, end = accumulate((piece["length"] for piece in pieces), initial=0)
        assert [piece["offset"] for piece in pieces] == offsets and end <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


@pytest.mark.parametrize("seed", range(12))
def test_packing_plan_matches_length_histogram(seed):
    rng = np.random.default_rng(seed)
    capacity = [1, 2, 9, 200][seed % 4]
    histogram = rng.integers([2, 50, 10**10][seed % 3], size=capacity + 1)
    histogram[0], planned_counts = 0, np.zeros(capacity + 1, int)
    for runs, repeats in plan_patterns(histogram):
        assert repeats > 0 and sum(length * count for length, count in runs) <= capacity
        for length, count in runs:
            planned_counts[length] += count * repeats
    assert (planned_counts == histogram).all()


def test_fit_repeats_solves_non_negative_least_squares():
    # The unconstrained solution would give the second pattern a repeat count of -10.
    repeats = fit_repeats(
        np.array([[1, 2], [0, 1]]), np.array([0, 10, 20]), n_steps=2000
    )
    assert repeats == pytest.approx([2 / (1 / 10 + 1 / 20), 0], abs=1e-6)


def test_packing_plan_is_optimal_where_best_fit_is_not():
    histogram = np.zeros(101, int)
    histogram[[51, 27, 26, 23]] = 600, 600, 600, 1200
    assert sum(pattern.repeats for pattern in best_fit_decreasing(histogram)) == 1100
    assert sum(pattern.repeats for pattern in plan_patterns(histogram)) == 900


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length from 1 to 10"):
        pack_pieces(table(spark, [(1, 0, length)], PIECES_SCHEMA), 10)


def test_empty_input_returns_no_pieces(spark):
    assert pack_pieces(
        tokenize_into_pieces(
            make_documents(spark, []), tokenizer_file(TOKENIZER), 8, 1
        ),
        8,
    ).isEmpty()
