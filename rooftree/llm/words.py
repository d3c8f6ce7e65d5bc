"""Tokenization and Arrow batching utilities for operators that run in Python workers."""

from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.functions.numbers import magnitude_bucket

# Bytes of text a task processes at a time. The derived arrays use about 20 times as much memory.
_BATCH_BYTES = 4 * 2**20

# Spark closes a batch once it exceeds this size, so most batches need no further splitting.
_SPARK_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SPARK_BATCH_BYTES = 3 * 2**20

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class Words(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def positions_in(self, known_words: pa.Array) -> np.ndarray:
        """Return each word's index in ``known_words``, or -1 if it is absent."""
        indices = pc.index_in(self.vocabulary, known_words.cast(self.vocabulary.type))
        return np.asarray(indices.fill_null(-1))[self.codes]

    def where(self, mask: np.ndarray) -> "Words":
        indices = np.flatnonzero(mask)
        return Words(
            self.vocabulary, self.codes[indices], np.searchsorted(indices, self.bounds)
        )


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts on ASCII whitespace. ``texts`` must not contain nulls."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    return _drop_empty_words(
        Words(
            encoded.dictionary, np.asarray(encoded.indices), np.asarray(tokens.offsets)
        )
    )


def split_normalized_words(texts: pa.Array) -> Words:
    """Tokenize, lowercase and strip non-alphanumeric characters, dropping words left empty."""
    words = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", ""
    )
    encoded = normalized.dictionary_encode()
    return _drop_empty_words(
        Words(
            encoded.dictionary, np.asarray(encoded.indices)[words.codes], words.bounds
        )
    )


def map_batches(
    df: DataFrame, transform: BatchTransform, schema: str, column: str = "text"
) -> DataFrame:
    """Apply ``transform`` with ``mapInArrow``, limiting batch size with ``split_batches``."""
    set_default_arrow_batch_size(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from transform(split_batches(batches, column))
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless the session already configures one.

    By default, both the executor and its Python worker hold several copies of 10,000 texts.
    """
    if spark.conf.get(_SPARK_BATCH_SETTING, None) is None:
        spark.conf.set(_SPARK_BATCH_SETTING, _SPARK_BATCH_BYTES)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with a few megabytes of ``column`` each."""
    for batch in batches:
        slice_ids = (
            np.cumsum(np.asarray(pc.binary_length(batch[column]))) // _BATCH_BYTES
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def most_frequent(counts: DataFrame, max_rows: int) -> pa.Table:
    """Return up to ``max_rows`` rows with the highest count ``n``, never splitting ties.

    The cutoff comes from a histogram of the counts, which avoids sorting the rows.
    """
    bucket = magnitude_bucket(F.col("n"))
    sizes = dict(sorted(counts.groupBy(bucket).count().collect(), reverse=True))
    top_buckets = [
        key
        for key, total in zip(sizes, accumulate(sizes.values()))
        if total <= max_rows
    ]
    return counts.where(bucket.isin(top_buckets)).toArrow()


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def _drop_empty_words(words: Words) -> Words:
    is_nonempty = np.asarray(pc.binary_length(words.vocabulary)) > 0
    return words if is_nonempty.all() else words.where(is_nonempty[words.codes])
