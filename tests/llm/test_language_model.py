"""Test language model counts, gradients and probability normalization."""

import math
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from rooftree.llm import language_model
from rooftree.llm.bilinear import Shape, nce_gradient, log_probabilities
from rooftree.llm.language_model import score_documents
from rooftree.llm.queries import language_model_scores
from tests.llm.corpus import make_documents, split_words

TINY_SHAPE = Shape(n_symbols=15, n_context=2, n_dimensions=3)


def reference_count_scores(rows: list[tuple]) -> list[dict]:
    """Compute all expected fields except the model score from (doc_id, text, held_out) rows."""
    tokenized = [
        (doc_id, [*split_words(text, True), None], held_out)
        for doc_id, text, held_out in rows
    ]
    counts = Counter(
        token for _, tokens, held_out in tokenized if not held_out for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    return [
        {
            "doc_id": doc_id,
            "held_out": held_out,
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": smoothed_total - len(counts) - 1,
            "base_score": sum(
                math.log10((counts[token] + 1) / smoothed_total) for token in tokens
            ),
        }
        for doc_id, tokens, held_out in tokenized
    ]


def random_weights() -> np.ndarray:
    return np.random.default_rng(0).normal(0, 0.5, TINY_SHAPE.first_state().shape[1])


def test_nce_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    windows = rng.integers(15, size=(2, 5, 3))
    noise = rng.integers(15, size=(2, 4))

    def log_likelihood(weights: np.ndarray) -> float:
        (contexts, matrices, targets, biases), total = TINY_SHAPE.parts(weights), 0
        for group, negatives in zip(windows, noise):
            for first, second, target in group:
                predicted = (
                    contexts[first] @ matrices[0] + contexts[second] @ matrices[1]
                )
                logits = targets @ predicted + biases - math.log(len(negatives))
                total -= (
                    np.logaddexp(0, -logits[target])
                    + np.logaddexp(0, logits[negatives]).sum()
                )
        return total

    weights = random_weights()
    deltas = 1e-5 * np.eye(len(weights))
    expected = [
        (log_likelihood(weights + delta) - log_likelihood(weights - delta)) / 2e-5
        for delta in deltas
    ]
    assert nce_gradient(TINY_SHAPE, weights, windows, noise) == pytest.approx(
        expected, abs=1e-5
    )


def test_probabilities_sum_to_one_for_every_context():
    windows = np.array(list(product(range(15), repeat=3)), dtype="<u2")[:, ::-1]
    log_probs = log_probabilities(
        TINY_SHAPE, np.full(15, 1 / 15), random_weights(), windows
    )
    assert np.exp(log_probs).reshape(15, -1).sum(axis=0) == pytest.approx(1)


def test_model_learns_word_order_and_text_probabilities_sum_to_one(spark):
    train_texts = ["a b", "a b", "a b", "c"] * 10_000
    eval_texts = [
        " ".join(words) for n in range(4) for words in product("abcx", repeat=n)
    ]
    docs = make_documents(spark, eval_texts + train_texts)
    is_held_out = F.col("doc_id") < len(eval_texts)

    def compute_probabilities(df) -> dict[str, float]:
        scored_df = score_documents(
            df, is_held_out, Shape(4, 2, 8), 2, shard_tokens=40_000
        )
        return {
            eval_texts[row.doc_id]: 10**row.score
            for row in scored_df.where(is_held_out).collect()
        }

    probs = compute_probabilities(docs)
    assert 0.97 < sum(probs.values()) <= 1
    assert (probs["a b"], probs["c"], probs["b a"]) == pytest.approx(
        (0.75, 0.25, 0), abs=0.1
    )
    assert probs["c"] / probs["x"] == pytest.approx(10_001)
    assert compute_probabilities(docs.repartition(2)) == pytest.approx(probs, rel=1e-4)


def test_duplicate_and_null_ids_do_not_skew_shards(spark):
    doc_id = "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN -1 END AS doc_id"
    encoded_df = spark.range(9000).selectExpr(doc_id, "id AS row", "X'0100' AS symbols")
    sizes = Counter(
        row.shard for row in language_model._assign_shards(encoded_df, 30).collect()
    )
    assert sizes.total() == 9000 and max(sizes.values()) < 400
