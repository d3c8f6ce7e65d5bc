"""Test held-out accuracy of the toxicity model, trained on positive and unlabelled texts only."""

import random
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rooftree.llm.queries import toxicity_scores
from rooftree.llm.toxicity import (
    fit_non_negative_risk,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text

# Insults made up for the tests.
INSULTS = ["grumbler", "snarfle", "blorgish", "zwonk"]


def comment(no: int) -> str:
    """Generate a comment that is toxic when ``no`` is a multiple of five."""
    insults = random.Random(no).choices(INSULTS, k=2) if no % 5 == 0 else []
    return generate_text(no, 60, (1, 3)) + ", ".join(insults)


@pytest.fixture(scope="module")
def corpus(spark):
    return make_documents(
        spark,
        [*map(comment, range(600)), "x", *EDGE_CASE_TEXTS],
        (None, None),
        (1, "x"),
    )


@pytest.fixture(scope="module")
def model(corpus):
    return train_toxicity_model(
        corpus.where("doc_id % 10 = 0 AND doc_id < 600"), corpus, 0.2, 400
    )


def test_classifies_held_out_texts(spark, model):
    scores = score_toxicity(
        make_documents(spark, map(comment, range(1000, 1200))), model
    ).collect()
    assert {row.doc_id for row in scores if row.score >= 0.7} == set(range(0, 200, 5))


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark, model):
    long_text = generate_text(0, 100_000, (1, 2))
    texts = [
        *EDGE_CASE_TEXTS,
        long_text + "zwonk",
        long_text + "Zwonk! SNARFLE? " * 300,
    ]
    docs = make_documents(spark, texts, (None, comment(0)), (None, comment(0)))
    scores = score_toxicity(docs, model).collect()
    assert len(scores) == len(texts) + 2 and all(0 <= row.score <= 1 for row in scores)
    assert {row.doc_id for row in scores if row.score >= 0.7} == {len(texts) - 1, None}


def test_model_is_independent_of_partitioning(corpus, model):
    repartitioned_df = corpus.repartition(5, "text")
    positives_df = repartitioned_df.where("doc_id % 10 = 0 AND doc_id < 600")
    assert train_toxicity_model(positives_df, repartitioned_df, 0.2, 400) == model


def test_prior_corrects_for_toxic_texts_in_unlabelled_data():
    # The feature is set for all toxic texts and an equal number of clean texts.
    toxic = np.ones((500, 1))
    unlabelled = np.repeat([[1.0], [0.0]], [400, 600], axis=0)
    (weight,), bias = fit_non_negative_risk(toxic, unlabelled, prior=0.2)
    assert weight + bias == pytest.approx(0, abs=0.1) and bias < -4


def test_loss_on_clean_texts_stays_non_negative():
    # Each positive example has a unique feature, so an unconstrained loss has no lower bound.
    toxic = np.eye(20)
    unlabelled = np.zeros((200, 20))
    weights, bias = fit_non_negative_risk(toxic, unlabelled, prior=0.2)
    assert np.logaddexp(0, bias) - 0.2 * np.logaddexp(0, weights + bias).mean() > -0.01


def test_scores_default_to_prior_without_positive_examples(spark, corpus):
    empty_df = make_documents(spark, [])
    untrained = train_toxicity_model(empty_df, corpus, 0.2)
    assert score_toxicity(corpus, untrained).toPandas().score.values == pytest.approx(
        0.2
    )
    blank_df = make_documents(spark, [None, ""])
    assert score_toxicity(
        empty_df, train_toxicity_model(blank_df, blank_df, 0.2)
    ).isEmpty()
