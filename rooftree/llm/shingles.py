"""Word shingling and prefix filtering for set similarity joins.

Under a global shingle ordering, two sufficiently similar sets must share a shingle within a short
prefix of each (Chaudhuri, Ganti and Kaushik, 2006). This holds for any ordering, so the choice only
affects the number of false-positive candidates. Here, known common shingles sort last, and the rest
sort longest first, since long shingles rarely recur by chance.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.llm.signature_tree import signature
from rooftree.llm.words import map_batches, most_frequent, split_words
from rooftree.session import written

# A shingle is encoded in 63 bits: _LONGEST minus its capped byte length, followed by its hash.
_LONGEST, _HASH_BITS = 63, 57

# 2^64 divided by the golden ratio, the Fibonacci hashing multiplier.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Minimum per-batch document frequency of a common shingle, and the maximum number to broadcast.
_COMMON_TEXTS, _MOST_COMMON = 3, 2**18

_PREFIX_SCHEMA = (
    "doc_id bigint, size bigint, digest binary, signature binary, rare array<bigint>, "
    "labels array<bigint>"
)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted distinct shingles. A text under ``width`` words is one shingle."""
    words = split_words(pc.ascii_lower(texts))
    vocab = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )

    # Pad each text so that no shingle crosses into the next one.
    starts = words.bounds + (width - 1) * np.arange(len(words.bounds))
    positions = np.arange(len(words.codes)) + (width - 1) * words.owners()
    hashes, lengths = np.zeros((2, starts[-1] + width), dtype=np.uint64)
    hashes[positions] = vocab_hashes[words.codes]
    lengths[positions] = np.asarray(pc.binary_length(words.vocabulary))[words.codes]

    mixed, n_bytes = np.zeros((2, starts[-1]), dtype=np.uint64)
    for shift in range(width):
        n_bytes += lengths[shift : shift + len(mixed)]
        mixed ^= (mixed >> 29) ^ hashes[shift : shift + len(mixed)]
        mixed *= _GOLDEN_RATIO_64
    length_rank = _LONGEST - np.minimum(n_bytes, _LONGEST)
    shingles = (length_rank << _HASH_BITS | mixed >> 64 - _HASH_BITS).view(np.int64)
    counts = np.maximum(words.counts() - width + 1, words.counts() > 0)
    return [
        _distinct(shingles[start : start + count])
        for start, count in zip(starts, counts)
    ]


def compute_prefixes(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each ``doc_id`` with its shingle set's ``size``, ``digest``, ``signature`` and prefix.

    ``rare`` lists the prefix's leading rare shingles in order. Any trailing common shingles are
    represented by ``labels``: the id of a text containing them, shared by shingles of one passage.
    """
    common = most_frequent(written(_common_shingles(texts, width)), _MOST_COMMON)
    columns = [np.asarray(common[name]) for name in ("shingle", "n", "label")]
    common_broadcast = texts.sparkSession.sparkContext.broadcast(columns)

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_shingles, counts, labels = common_broadcast.value
        for batch in batches:
            sets = shingle_sets(batch["text"], width)
            sizes = np.array([len(s) for s in sets])
            matches = np.asarray(
                pc.index_in(np.concatenate(sets), pa.array(common_shingles)).fill_null(
                    -1
                )
            )
            rare, prefix_labels = [], []
            for shingles, indices in zip(
                sets, np.split(matches, np.cumsum(sizes)[:-1])
            ):
                prefix_len = len(shingles) * (100 - percent) // 100 + 1
                rare.append(shingles[indices < 0][:prefix_len])
                indices = indices[indices >= 0]
                rarest = indices[
                    np.argsort(counts[indices], kind="stable")[
                        : prefix_len - len(rare[-1])
                    ]
                ]
                prefix_labels.append(_distinct(labels[rarest]))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": sizes,
                    "digest": list(map(xxhash.xxh3_128_digest, sets)),
                    "signature": list(map(signature, sets)),
                    "rare": pa.array(rare, pa.list_(pa.int64())),
                    "labels": pa.array(prefix_labels, pa.list_(pa.int64())),
                }
            )

    return map_batches(texts, extract_prefixes, _PREFIX_SCHEMA)


def _common_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Scan all texts for shingles that are frequent within a batch. Only those are shuffled."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch["text"], width)
            shingles = np.concatenate(sets)
            ends = np.cumsum([len(s) for s in sets])
            distinct, counts = np.unique(shingles, return_counts=True)
            common = distinct[counts >= _COMMON_TEXTS]
            counts = counts[counts >= _COMMON_TEXTS]
            positions = np.flatnonzero(pc.is_in(shingles, pa.array(common)))
            first = positions[np.unique(shingles[positions], return_index=True)[1]]
            doc_ids = (
                batch["doc_id"]
                .fill_null(0)
                .take(np.searchsorted(ends, first, side="right"))
            )
            yield pa.record_batch({"shingle": common, "n": counts, "label": doc_ids})

    return (
        map_batches(texts, count_shingles, "shingle bigint, n bigint, label bigint")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"), F.min("label").alias("label"))
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    values, is_new = np.sort(values), np.ones(len(values), dtype=bool)
    is_new[1:] = values[1:] != values[:-1]
    return values[is_new]
