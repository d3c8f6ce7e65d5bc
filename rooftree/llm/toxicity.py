"""A toxicity classifier trained by positive-unlabelled (PU) learning, without negative labels.

Unlabelled texts are treated as negatives, and the loss contributed by their toxic fraction is
estimated from the confirmed toxic texts and subtracted. Clamping the result at zero gives the
non-negative risk estimator of Kiryo, Niu, du Plessis and Sugiyama (2017).

Spark draws both samples and selects the *terms* (words and their stems) that are much more frequent
in the toxic sample. A sparse linear model is fitted on these terms in numpy, then used to score
full texts without a shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.llm.tables import select_texts
from rooftree.llm.words import Words, split_normalized_words, map_batches
from rooftree.session import written

SAMPLE_ROWS = 20_000
MAX_TERMS = 512

# Word prefixes act as stems, covering inflections that may be missing from the toxic sample.
_STEM_LENGTHS = (4, 6)

# A term's feature saturates at one occurrence per this many words and scales linearly below that,
# so an isolated word does not flag a long text as toxic.
_WORDS_PER_OCCURRENCE = 400

# L1 penalty, in units of toxic examples: a term must explain more than this many to get a weight.
_SPARSITY = 0.1
_STEPS, _LEARNING_RATE = 600, 0.1


class ToxicityModel(NamedTuple):
    terms: list[str]
    weights: list[float]
    bias: float


def train_toxicity_model(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    sample_rows: int = SAMPLE_ROWS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train on the ``text`` of both DataFrames. ``prior`` is the toxic fraction of ``unlabelled``.

    Up to ``sample_rows`` rows are sampled from each input by hashing ``doc_id``. Ties in term
    selection are broken alphabetically. Null text is treated as empty, duplicate rows each count,
    and other columns are ignored. If either input is empty, the model always predicts ``prior``.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"prior must be from 0 to 1: {prior}")
    toxic_sample, unlabelled_sample = (
        _sample(select_texts(docs), sample_rows).select(
            "text", F.lit(label).alias("confirmed")
        )
        for docs, label in ((toxic, True), (unlabelled, False))
    )
    sample = written(toxic_sample.union(unlabelled_sample).hint("rebalance"))
    label_counts = dict(sample.groupBy("confirmed").count().collect())
    if len(label_counts) < 2:
        return ToxicityModel([], [], _log_odds(prior))

    terms = _select_discriminative_terms(
        sample, label_counts[True], label_counts[False], max_terms
    )
    weights, bias = fit_non_negative_risk(*_feature_matrices(sample, terms), prior)
    nonzero_indices = np.flatnonzero(weights)
    return ToxicityModel(
        [terms[i] for i in nonzero_indices], weights[nonzero_indices].tolist(), bias
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1, based only on its full text.

    Null or empty text scores the same as text with none of the model's terms. Null ids and
    duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = (
                _features(batch["text"], model.terms) @ np.array(model.weights)
                + model.bias
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": _sigmoid(logits)}
            )

    return map_batches(select_texts(docs), score_batches, "doc_id bigint, score double")


def fit_non_negative_risk(
    toxic: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[np.ndarray, float]:
    """Fit non-negative feature weights and a bias using Adam.

    A negative estimated loss on the clean class indicates overfitting. In that case, the step only
    performs gradient ascent on that estimate.
    """
    features = np.concatenate([toxic, unlabelled])
    (row_indices, col_indices), values = np.nonzero(features), features[features != 0]
    is_toxic = np.arange(len(features)) < len(toxic)
    toxic_loss_weights = np.where(is_toxic, prior / len(toxic), 0)
    clean_loss_weights = np.where(is_toxic, -prior / len(toxic), 1 / len(unlabelled))

    params = np.append(np.zeros(features.shape[1]), _log_odds(prior))
    weights = params[:-1]
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _STEPS + 1):
        logits = (
            np.bincount(row_indices, values * weights[col_indices], len(features))
            + params[-1]
        )
        probs = _sigmoid(logits)
        if clean_loss_weights @ np.logaddexp(0, logits) >= 0:
            errors = clean_loss_weights * probs - toxic_loss_weights * (1 - probs)
        else:
            errors = -clean_loss_weights * probs
        gradient = np.bincount(col_indices, values * errors[row_indices], len(weights))
        gradient = np.append(gradient + _SPARSITY * prior / len(toxic), errors.sum())
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        learning_rate = _LEARNING_RATE * min(1, 4 * (1 - step / _STEPS))
        params -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-12)
        np.maximum(weights, 0, out=weights)
    return weights, float(params[-1])


def _sample(texts: DataFrame, max_rows: int) -> DataFrame:
    sample_key = F.pmod(F.xxhash64("doc_id"), 2**53) / 2**53
    oversample_fraction = 2 * (max_rows + 1) / max(texts.count(), 1)
    candidate_keys = texts.select(sample_key.alias("lot")).where(
        F.col("lot") < oversample_fraction
    )
    cutoff_row = candidate_keys.orderBy("lot").offset(max_rows).first()
    return texts.where(
        sample_key < (cutoff_row["lot"] if cutoff_row else oversample_fraction)
    )


def _select_discriminative_terms(
    sample: DataFrame, n_toxic: int, n_unlabelled: int, max_terms: int
) -> list[str]:
    """Select the terms most overrepresented in toxic texts, by a z-test on document frequency."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms in _iter_terms(split_normalized_words(batch["text"])):
                vocab_size = len(terms.vocabulary)
                doc_term_keys = np.sort(terms.owners() * vocab_size + terms.codes)
                doc_indices, term_indices = np.divmod(
                    doc_term_keys[np.diff(doc_term_keys, prepend=-1) > 0],
                    max(vocab_size, 1),
                )
                is_toxic = np.asarray(batch["confirmed"])[doc_indices]
                counts = [
                    np.bincount(term_indices[mask], minlength=vocab_size)
                    for mask in (is_toxic, ~is_toxic)
                ]
                yield pa.record_batch(
                    [terms.vocabulary, *counts], ["term", "toxic", "others"]
                )

    toxic_count = F.sum("toxic")
    unlabelled_count = F.sum("others")
    term_score = F.try_divide(
        toxic_count / n_toxic - unlabelled_count / n_unlabelled,
        F.sqrt(toxic_count + unlabelled_count),
    )
    ranked_terms = (
        map_batches(sample, count_terms, "term string, toxic bigint, others bigint")
        .groupBy("term")
        .agg(term_score.alias("excess"))
        .where(F.col("excess") > 0)
        .orderBy(F.desc("excess"), "term")
    )
    return [row["term"] for row in ranked_terms.take(max_terms)]


def _feature_matrices(
    sample: DataFrame, terms: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the toxic and unlabelled feature matrices, with rows sorted for determinism."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                row.tobytes()
                for row in _features(batch["text"], terms).astype(np.float16)
            ]
            yield pa.record_batch({"confirmed": batch["confirmed"], "features": rows})

    feature_table = map_batches(
        sample, extract_features, "confirmed boolean, features binary"
    ).toArrow()
    is_toxic, rows = feature_table.sort_by("features").columns
    matrix = np.frombuffer(b"".join(rows.to_pylist()), np.float16).reshape(
        len(rows), len(terms)
    )
    return matrix[np.asarray(is_toxic)], matrix[~np.asarray(is_toxic)]


def _features(texts: pa.Array, vocabulary: list[str]) -> np.ndarray:
    """Build a document-term matrix of length-normalized term frequencies, capped at 1."""
    words = split_normalized_words(texts)
    matrix = np.zeros((len(texts), len(vocabulary)))
    doc_indices = words.owners()
    occurrence_weights = _WORDS_PER_OCCURRENCE / np.maximum(words.counts(), 1)
    for terms in _iter_terms(words):
        term_indices = terms.positions_in(pa.array(vocabulary, pa.string()))
        matched_docs = doc_indices[term_indices >= 0]
        np.add.at(
            matrix,
            (matched_docs, term_indices[term_indices >= 0]),
            occurrence_weights[matched_docs],
        )
    return np.minimum(matrix, 1, out=matrix)


def _iter_terms(words: Words) -> Iterator[Words]:
    """Yield the words, then their stems of each length, right-padded with ``*``."""
    yield words
    for stem_length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(
            words.vocabulary, 0, stem_length
        ).dictionary_encode()
        padded_stems = pc.utf8_rpad(stems.dictionary, stem_length + 1, "*")
        yield Words(padded_stems, np.asarray(stems.indices)[words.codes], words.bounds)


def _log_odds(probability: float) -> float:
    return float(np.log((probability + 1e-9) / (1 - probability + 1e-9)))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
