"""Document scoring with a log-bilinear language model trained on the corpus itself.

Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. All
training tokens are counted. The most frequent words get their own symbols in the neural model. The
rest share a rare-word symbol, whose probability is divided among them with add-one smoothing,
reserving one count for unseen words. Only the head of the counts is broadcast; the long tail is
joined.

Training runs for one epoch. Documents are hash-partitioned into shards and trained over a few
rounds. In each round, shards train in parallel from the same state and their parameters are then
averaged (McDonald, Hall and Mann, 2010). The model is therefore independent of input partitioning,
unless many rows have the same id or a null id: those are salted by row id to keep shards small.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.numbers import integer_divide
from rooftree.llm.bilinear import Shape, train_epoch, log_probabilities
from rooftree.llm.tables import select_texts
from rooftree.llm.words import (
    map_batches,
    most_frequent,
    concat_ranges,
    split_batches,
    split_words,
)
from rooftree.operators.joins import Lookup
from rooftree.session import written

SHAPE = Shape()
HEAD_WORDS = 2**18
SHARD_TOKENS = 1_000_000

# Rounds after the warm-up, where the first shard trains alone so the others start out aligned.
_TRAINING_ROUNDS = 3
_MAX_TASKS = 100_000

# Ids with more rows than this are salted across shards.
_ROWS_PER_ID = 16

# Capping the word length bounds the head's size in bytes for a given number of words.
_MAX_HEAD_WORD_LENGTH = 64

# Words are never empty, so the empty string can mark the end of a text. It is symbol 0.
_END_TOKEN = ""

_ENCODED_SCHEMA = (
    "doc_id bigint, held_out boolean, symbols binary, head_log double, rare_log double, "
    "tail array<string>"
)


class _Vocabulary(NamedTuple):
    """The end token, then head words by descending frequency, with counts and corpus totals."""

    words: pa.Array
    counts: np.ndarray
    n_tokens: int
    n_distinct: int

    def masses(self, n_symbols: int) -> np.ndarray:
        """Return the add-one smoothed word counts, summed per symbol."""
        top_counts = self.counts[: n_symbols - 1]
        rare = (
            self.n_tokens
            + self.n_distinct
            + 1
            - top_counts.sum()
            - np.count_nonzero(top_counts)
        )
        return np.append(top_counts + 1, rare)


def score_documents(
    docs: DataFrame,
    held_out: Column,
    shape: Shape = SHAPE,
    head_words: int = HEAD_WORDS,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Train on all rows that are not ``held_out``, then score the full text of every document.

    Each output row has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (its tokens seen in
    training), ``train_tokens`` (the training set size), and two log10 probabilities of the text:
    ``score`` from the model and ``base_score`` from an add-one smoothed unigram baseline.

    A null or empty text consists of just the end token. A null ``held_out`` is treated as false.
    Null ids and duplicate rows are preserved, other columns are ignored, and empty input gives
    empty output. Without training rows, every token is unknown and ``base_score`` is 0.
    """
    texts = select_texts(docs, F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = written(_count_tokens(texts.where(~F.col("held_out"))))
    vocabulary = _build_vocabulary(counts, head_words)
    shape = shape._replace(
        n_symbols=min(shape.validated().n_symbols, len(vocabulary.words) + 1)
    )
    smoothed_counts = vocabulary.masses(shape.n_symbols)
    frequencies = smoothed_counts / smoothed_counts.sum()

    encoded = _encode(texts, vocabulary, shape.n_symbols)
    encoded = written(encoded.withColumn("row", F.monotonically_increasing_id()))
    n_shards = math.ceil(vocabulary.n_tokens / shard_tokens)
    weights = _train(encoded.where(~F.col("held_out")), shape, frequencies, n_shards)

    # Words that are frequent in training never reach this join. If a word is frequent only in the
    # held-out rows, adaptive query execution splits the skewed partition.
    tail_stats = (
        encoded.select("row", F.explode("tail").alias("word"))
        .join(counts, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_tail_known"),
            F.sum(F.log10(F.col("n") + 1)).alias("tail_log"),
        )
    )
    n_tokens = integer_divide(F.octet_length("symbols"), 2) + 1
    scored = encoded.withColumns(
        {
            "n_tokens": n_tokens,
            "n_head": n_tokens - F.size("tail") if vocabulary.n_tokens else F.lit(0),
            "symbol_log": _symbol_log_probability(encoded, shape, frequencies, weights),
        }
    )
    log_total = math.log10(vocabulary.n_tokens + vocabulary.n_distinct + 1)
    base_score = F.col("head_log") + F.col("tail_log") - F.col("n_tokens") * log_total
    return (
        scored.join(tail_stats, "row", "left")
        .fillna(0, ["n_tail_known", "tail_log"])
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("n_head") + F.col("n_tail_known")).alias("n_known"),
            F.lit(vocabulary.n_tokens).cast("bigint").alias("train_tokens"),
            base_score.alias("base_score"),
            (F.col("symbol_log") + F.col("rare_log") + F.col("tail_log")).alias(
                "score"
            ),
        )
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(pc.ascii_lower(batch["text"]))
            counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            yield pa.record_batch({"word": words.vocabulary, "n": counts})
            yield pa.record_batch({"word": [_END_TOKEN], "n": [len(batch)]})

    partial_counts = map_batches(texts.select("text"), count, "word string, n bigint")
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def _build_vocabulary(counts: DataFrame, head_words: int) -> _Vocabulary:
    end_count = F.sum(F.when(F.col("word") == _END_TOKEN, F.col("n")))
    n_tokens, n_distinct, n_texts = (
        counts.agg(F.sum("n"), F.count("*"), end_count).fillna(0).first()
    )
    eligible = counts.where(F.octet_length("word").between(1, _MAX_HEAD_WORD_LENGTH))
    head = most_frequent(eligible, head_words).sort_by(
        [("n", "descending"), ("word", "ascending")]
    )
    words = pa.concat_arrays(
        [pa.array([_END_TOKEN], head["word"].type), *head["word"].chunks]
    )
    return _Vocabulary(words, np.append(n_texts, head["n"]), n_tokens, n_distinct)


def _encode(texts: DataFrame, vocabulary: _Vocabulary, n_symbols: int) -> DataFrame:
    """Encode each text as ``symbols``, with its ``tail`` words and the score terms from the head.

    ``head_log`` sums log10(count + 1) over head words. ``rare_log`` does the same for head words
    mapped to the rare-word symbol, subtracting the log10 of that symbol's total smoothed count once
    for each of them and once for each tail word.
    """
    rare_id = n_symbols - 1
    log_counts = np.append(np.log10(vocabulary.counts + 1), 0)
    rare_log_probs = log_counts - math.log10(vocabulary.masses(n_symbols)[rare_id])
    rare_log_probs[:rare_id] = 0
    bc_head = texts.sparkSession.sparkContext.broadcast(
        (vocabulary.words, log_counts, rare_log_probs)
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, log_counts, rare_log_probs = bc_head.value
        for batch in batches:
            words = split_words(pc.ascii_lower(batch["text"]))
            ids = words.positions_in(head)
            text_idx = words.owners()
            symbols = np.where((ids < 0) | (ids > rare_id), rare_id, ids).astype("<u2")
            tail = words.where(ids < 0)
            columns = {
                "symbols": [
                    seq.tobytes() for seq in np.split(symbols, words.bounds[1:-1])
                ],
                "head_log": np.bincount(text_idx, log_counts[ids], len(batch))
                + log_counts[0],
                "rare_log": np.bincount(
                    text_idx, rare_log_probs[ids], len(batch)
                ).astype(float),
                "tail": pa.ListArray.from_arrays(
                    tail.bounds, tail.vocabulary.take(tail.codes)
                ),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", "held_out")} | columns
            )

    return map_batches(texts, encode, _ENCODED_SCHEMA)


def _train(
    encoded: DataFrame, shape: Shape, frequencies: np.ndarray, n_shards: int
) -> np.ndarray:
    state = shape.first_state()
    sharded = _assign_shards(encoded, max(n_shards, 1))
    rounds = [
        range(min(n_shards, 1)),
        *(range(1 + i, n_shards, _TRAINING_ROUNDS) for i in range(_TRAINING_ROUNDS)),
    ]
    for shards in filter(None, rounds):
        state = _train_round(sharded, shards, shape, frequencies, state)
    return state[0]


def _assign_shards(encoded: DataFrame, n_shards: int) -> DataFrame:
    """Return each row's ``shard`` and ``symbols``, hashing on ``doc_id`` and salting skewed ids."""
    skewed_ids = encoded.groupBy("doc_id").count().where(F.col("count") > _ROWS_PER_ID)
    shard_hash = F.xxhash64("doc_id", F.when(F.col("count").isNotNull(), F.col("row")))
    with_counts = Lookup(skewed_ids, ["doc_id"]).attach(encoded)
    return with_counts.select(F.pmod(shard_hash, n_shards).alias("shard"), "symbols")


def _train_round(
    sharded: DataFrame,
    shards: range,
    shape: Shape,
    frequencies: np.ndarray,
    init_state: np.ndarray,
) -> np.ndarray:
    """Train each of ``shards`` from ``init_state`` and return the mean of the resulting states."""

    def train_shard(shard: pa.Table) -> pa.Table:
        windows, _ = _context_windows(
            sorted(shard["symbols"].to_pylist()), shape.n_context
        )
        state = train_epoch(
            shape, frequencies, init_state, windows, seed=shard["shard"][0].as_py()
        )
        return pa.table(
            {"at": np.arange(state.size, dtype=np.int32), "value": state.ravel()}
        )

    offset = F.col("shard") - shards.start
    n_tasks = min(len(shards), _MAX_TASKS)
    means = (
        sharded.where(
            F.col("shard").between(shards[0], shards[-1]) & (offset % shards.step == 0)
        )
        .withColumn("task", (integer_divide(offset, shards.step) % n_tasks).cast("int"))
        .repartitionById(n_tasks, "task")
        .groupBy("task", "shard")
        .applyInArrow(train_shard, "at int, value float")
        .groupBy("at")
        .agg(F.avg("value").cast("float").alias("value"))
    )
    return np.asarray(means.toArrow().sort_by("at")["value"]).reshape(init_state.shape)


def _symbol_log_probability(
    encoded: DataFrame, shape: Shape, frequencies: np.ndarray, weights: np.ndarray
) -> Column:
    """Return the model's log10 probability of each row's symbols, including the end token."""

    @F.arrow_udf("double")
    def score(symbols: pa.Array) -> pa.Array:
        sums = [np.empty(0)]
        for batch in split_batches([pa.record_batch({"symbols": symbols})], "symbols"):
            windows, n_tokens = _context_windows(
                batch["symbols"].to_pylist(), shape.n_context
            )
            log_probs = log_probabilities(shape, frequencies, weights, windows)
            sums.append(np.add.reduceat(log_probs, np.cumsum(n_tokens) - n_tokens))
        return pa.array(np.concatenate(sums) / math.log(10))

    return score(encoded["symbols"])


def _context_windows(
    texts: list[bytes], n_context: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a window per token, left-padded with end tokens, and each text's token count."""
    padding = bytes(2 * n_context)
    stream = np.frombuffer(padding + padding.join(texts) + padding, dtype="<u2")
    n_words = np.array([len(text) // 2 for text in texts])
    starts = np.cumsum(n_words + n_context) - (n_words + n_context)
    return (
        sliding_window_view(stream, n_context + 1)[concat_ranges(starts, n_words + 1)],
        n_words + 1,
    )
