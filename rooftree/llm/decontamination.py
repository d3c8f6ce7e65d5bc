"""Benchmark decontamination by approximate word-level matching.

An item that may differ by k edits is split into k + 1 segments. By the pigeonhole principle, every
match contains at least one segment exactly. Segments are found with rolling hashes, and only the
words around a hit are aligned with the item, using the bit-parallel edit distance of Myers (1999).
Thousands of items may share a segment, such as the opening of a question, so a vectorised filter
first discards items with too many bigrams missing from the text.

The items are broadcast, so the documents are searched without a shuffle. A benchmark too large for
one broadcast is split into blocks, each requiring one pass over the documents.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.llm.columns import text_or_empty
from rooftree.llm.tables import select_texts, anti_join_ids
from rooftree.llm.words import (
    split_normalized_words,
    map_batches,
    set_default_arrow_batch_size,
    concat_ranges,
    split_batches,
)
from rooftree.session import written

EDIT_PERCENT = 20
BLOCK_BYTES = 8 * 2**20

_MATCH_SCHEMA = "item_id bigint, edits bigint, item_words bigint, end_word bigint"

# Longer segments are keyed on a prefix of this many words. This can add hits but never loses any.
_KEY_WORDS = 8

# 2^64 divided by the golden ratio, the multiplier used in Fibonacci hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Leading key bits that index the prefilter, which rejects most windows before the binary search.
_PREFILTER_BITS = 22


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_percent: int = EDIT_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return a row per ``doc_id`` and benchmark ``item_id`` whose ``text`` the document contains.

    An item matches if its word-level edit distance to any span of the full document is at most
    ``edit_percent`` percent of ``item_words``, rounded down. Case and punctuation are ignored.
    ``edits`` is the minimum distance, and ``end_word`` is the exclusive end offset, in words, of
    the first span at that distance.

    Texts and items that are null or have no words match nothing, and empty tables give no matches.
    Null ids are preserved. Benchmark items are deduplicated, but documents are not. Other columns
    are ignored.
    """
    return _search_blocks(
        select_texts(docs), _split_benchmark(benchmark, block_bytes), edit_percent
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_percent: int = EDIT_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows whose own text contains no benchmark item, unchanged and regardless of id.

    The last block is applied as a filter, so a single-block benchmark needs one scan and no join.
    """
    *earlier_blocks, last_block = _split_benchmark(benchmark, block_bytes)
    if earlier_blocks:
        digest = F.xxhash64("text")
        matches = _search_blocks(
            select_texts(docs, digest.alias("digest")), earlier_blocks, edit_percent
        )
        docs = anti_join_ids(docs, matches, digest=digest)
    return docs.where(~_contains_benchmark_item(last_block, edit_percent))


def closest_stretch(pattern: Sequence[int], text: Iterable[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``pattern`` in ``text``.

    One column of the dynamic programming matrix is stored as two bit vectors, which mark its
    positive and negative vertical deltas.
    """
    masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        masks[symbol] |= 1 << position
    distance = len(pattern)
    full_mask = (1 << distance) - 1
    high_bit = 1 << distance - 1
    v_pos, v_neg, best = full_mask, 0, (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best


class _Index(NamedTuple):
    """Dictionary-encoded benchmark items, with their segments sorted by hash in ``keys``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    budgets: np.ndarray
    key_lengths: set[int]
    keys: np.ndarray
    piece_item: np.ndarray
    piece_start: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, edit_percent: int) -> "_Index":
        words = split_normalized_words(texts)
        sizes = words.counts().astype(np.int64)
        budgets = sizes * edit_percent // 100
        n_segments = np.minimum(budgets + 1, sizes)
        item = np.repeat(np.arange(len(sizes)), n_segments)
        segment = concat_ranges(0 * sizes, n_segments)
        start, end = (
            (segment + step) * sizes[item] // n_segments[item] for step in (0, 1)
        )
        lengths = np.minimum(end - start, _KEY_WORDS)
        keys = np.zeros(len(item), np.uint64)
        key_lengths = set(lengths.tolist())
        for length, hashes in _window_hashes(words.codes, key_lengths):
            keys[lengths == length] = hashes[
                (words.bounds[item] + start)[lengths == length]
            ]
        order = np.argsort(keys)
        return cls(*words, budgets, key_lengths, keys[order], item[order], start[order])

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, ...]]:
        """Yield (text index, item index, edits, item_words, end_word) for each match."""
        words = split_normalized_words(texts)
        codes = words.positions_in(self.vocabulary)
        positions, keys = self._hits(codes)
        for text_idx, (lo, hi) in enumerate(
            pairwise(np.searchsorted(positions, words.bounds))
        ):
            if lo < hi:
                start, end = words.bounds[text_idx : text_idx + 2]
                verified = self._verified(
                    codes[start:end], positions[lo:hi] - start, keys[lo:hi]
                )
                yield from ((text_idx, *match) for match in verified)

    def _hits(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted positions in ``codes`` that match a segment key, and those keys."""
        prefilter = np.zeros(1 << _PREFILTER_BITS, dtype=bool)
        shift = 64 - _PREFILTER_BITS
        prefilter[self.keys >> shift] = True
        positions = np.empty(0, np.int64)
        keys = np.empty(0, np.uint64)
        for _, hashes in _window_hashes(codes, self.key_lengths):
            candidates = np.flatnonzero(prefilter[(hashes >> shift).view(np.int64)])
            nearest = self.keys.take(
                np.searchsorted(self.keys, hashes[candidates]), mode="clip"
            )
            hits = candidates[nearest == hashes[candidates]]
            positions = np.append(positions, hits)
            keys = np.append(keys, hashes[hits])
        order = np.argsort(positions)
        return positions[order], keys[order]

    def _verified(
        self, text: np.ndarray, at: np.ndarray, keys: np.ndarray
    ) -> Iterator[tuple]:
        """Yield matches verified by edit distance, joining hits to segments one item at a time."""
        hits_by_key = defaultdict(list)
        unique_keys = np.unique(keys)
        for position, key in zip(at.tolist(), keys):
            hits_by_key[key].append(position)
        lo, hi = (
            np.searchsorted(self.keys, unique_keys, side) for side in ("left", "right")
        )
        segments = concat_ranges(lo, hi - lo)
        items, inverse = np.unique(self.piece_item[segments], return_inverse=True)
        segments = segments[self._has_enough_pairs(text, items)[inverse]]

        by_item = self.piece_item.__getitem__
        for item, item_segments in groupby(sorted(segments, key=by_item), by_item):
            pattern = self.codes[self.bounds[item] : self.bounds[item + 1]].tolist()
            max_edits = int(self.budgets[item])
            item_starts = set()
            alignments = []
            for seg in item_segments:
                item_starts.update(
                    (hits_by_key[self.keys[seg]] - self.piece_start[seg]).tolist()
                )
            for start, end in _candidate_ranges(item_starts, len(pattern), max_edits):
                edits, relative_end = closest_stretch(pattern, text[start:end].tolist())
                alignments.append((edits, start + relative_end))
            edits, end = min(alignments)
            if edits <= max_edits:
                yield item, edits, len(pattern), end

    def _has_enough_pairs(self, text: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Flag items sharing enough bigrams with ``text``, given each edit breaks at most two."""
        n_bigrams = self.bounds[items + 1] - self.bounds[items] - 1
        bigrams = _encode_bigrams(
            self.codes, concat_ranges(self.bounds[items], n_bigrams)
        )
        in_text = pc.is_in(
            bigrams, pa.array(_encode_bigrams(text, np.arange(len(text) - 1)))
        )
        item_idx = np.repeat(np.arange(len(items)), n_bigrams)
        n_shared = np.bincount(item_idx[np.asarray(in_text)], minlength=len(items))
        return n_shared >= n_bigrams - 2 * self.budgets[items]


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and hash them into one or more blocks of about ``block_bytes``."""
    items = benchmark.select(
        F.col("item_id").cast("bigint"), text_or_empty().alias("text")
    )
    items = written(items.distinct())
    n_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    n_blocks = math.ceil(n_bytes / block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), n_blocks)
    return [items.where(block_id == i) for i in range(n_blocks)]


def _broadcast_index(block: DataFrame, edit_percent: int) -> Broadcast:
    """Broadcast the block's item ids and the fields of its ``_Index``."""
    if not 0 <= edit_percent < 100:
        raise ValueError(f"edit_percent must be from 0 to 99: {edit_percent}")
    item_ids, texts = (column.combine_chunks() for column in block.toArrow().columns)
    index_fields = tuple(_Index.of(texts, edit_percent))
    return block.sparkSession.sparkContext.broadcast((item_ids, index_fields))


def _search_blocks(
    texts: DataFrame, blocks: list[DataFrame], edit_percent: int
) -> DataFrame:
    results = (_search_block(texts, block, edit_percent) for block in blocks)
    # Materialise each pass so that executors hold only one block's index at a time.
    return reduce(
        DataFrame.union, map(written, results) if len(blocks) > 1 else results
    )


def _search_block(texts: DataFrame, block: DataFrame, edit_percent: int) -> DataFrame:
    """Return a row per match: the input columns except ``text``, then the match columns."""
    bc_index = _broadcast_index(block, edit_percent)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids = bc_index.value[0]
        index = _Index(*bc_index.value[1])
        for batch in batches:
            if matches := list(index.matches(batch["text"])):
                text_idx, item_idx, *match_stats = np.array(matches).T
                keys = batch.drop_columns("text").take(text_idx)
                names = [
                    *keys.column_names,
                    "item_id",
                    "edits",
                    "item_words",
                    "end_word",
                ]
                yield pa.record_batch(
                    [*keys.columns, item_ids.take(item_idx), *match_stats], names
                )

    return map_batches(
        texts, search, f"{texts.drop('text').schema.toDDL()}, {_MATCH_SCHEMA}"
    )


def _contains_benchmark_item(block: DataFrame, edit_percent: int) -> Column:
    bc_index = _broadcast_index(block, edit_percent)
    set_default_arrow_batch_size(block.sparkSession)

    @F.arrow_udf("boolean")
    def is_contaminated(texts: pa.Array) -> pa.Array:
        index, flags = _Index(*bc_index.value[1]), []
        for batch in split_batches([pa.record_batch({"text": texts})]):
            matched = {text_idx for text_idx, *_ in index.matches(batch["text"])}
            flags += [text_idx in matched for text_idx in range(len(batch))]
        return pa.array(flags, pa.bool_())

    return is_contaminated(text_or_empty())


def _window_hashes(
    codes: np.ndarray, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window length in ``lengths`` with the rolling hash at every position."""
    symbols = (codes + 2).astype(np.uint64)
    hashes = np.zeros(len(symbols) + 1, dtype=np.uint64)
    for length in range(1, max(lengths, default=0) + 1):
        hashes = (hashes[:-1] + symbols[length - 1 :]) * _GOLDEN_RATIO_64
        if length in lengths:
            yield length, hashes


def _encode_bigrams(codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Encode the bigram starting at each position in ``at`` as a single int64."""
    return (codes[at].astype(np.int64) << 32) + codes[at + 1]


def _candidate_ranges(
    item_starts: Iterable[int], n_words: int, max_edits: int
) -> list[list[int]]:
    """Return the ranges that could contain an item, merged so that no word is aligned twice."""
    ranges = []
    for item_start in sorted(item_starts):
        start = max(0, item_start - max_edits)
        end = item_start + n_words + max_edits
        if ranges and start <= ranges[-1][1]:
            ranges[-1][1] = end
        else:
            ranges.append([start, end])
    return ranges
