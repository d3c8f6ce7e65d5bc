"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from rooftree.llm.tables import select_texts
from rooftree.llm.words import map_batches, split_words

ID_BYTES = 4

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

# Size limit for the word-to-token-ids cache that each worker reuses across tasks.
_CACHE_BYTES = 24 * 2**20

# Uncached words are joined by a rare separator in batches of this size, which halves encoding cost.
_WORDS_PER_TEXT, _SEPARATOR = 200, " ~ "


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into pieces of ``max_length`` tokens.

    The last piece may be shorter. Each row has ``doc_id``, a zero-based ``piece`` index, its token
    offset ``start``, its ``length``, and the ``ids`` packed as little-endian uint32. Null or empty
    text yields only ``eos_id``. Null ids and duplicate rows are preserved, other columns are
    ignored, and empty input gives empty output.

    Set ``by_word`` only if the tokenizer discards whitespace and never merges across it. Each
    distinct word is then encoded once, which produces the same ids several times faster.
    """
    if max_length < 1:
        raise ValueError(f"max_length must be at least 1: {max_length}")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse their copy of a broadcast, so an encoder cached here persists across tasks.
        worker_state = broadcast_state.value
        if "encode" not in worker_state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_str(worker_state["definition"])
            encode_full_texts = partial(_encode_full_texts, tokenizer)
            worker_state["encode"] = (
                _WordCache(tokenizer).encode if by_word else encode_full_texts
            )
        for batch in batches:
            encoded = worker_state["encode"](batch["text"])
            eos_bytes = eos_id.to_bytes(ID_BYTES, "little")
            yield _split_into_pieces(
                batch["doc_id"], [ids + eos_bytes for ids in encoded], max_length
            )

    return map_batches(select_texts(docs), encode_batches, _PIECES_SCHEMA)


class _WordCache:
    """A cache of token ids for the first words seen, which tend to be the most frequent."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def encode(self, texts: pa.Array) -> list[bytes]:
        words = split_words(texts.cast(pa.string()))
        hits = self._known.filter(pc.is_in(self._known["word"], words.vocabulary))
        misses = words.vocabulary.filter(
            pc.invert(pc.is_in(words.vocabulary, hits["word"]))
        )
        ids = list(
            _encode_words(self._tokenizer, misses.to_numpy(zero_copy_only=False))
        )
        new_entries = pa.table([misses, ids], schema=hits.schema)
        if self._known.nbytes < _CACHE_BYTES and len(new_entries):
            self._known = pa.concat_tables([self._known, new_entries])

        lookup = pa.concat_tables([hits, new_entries]).combine_chunks()
        ordered_ids = (
            lookup["ids"].take(words.positions_in(lookup["word"])).combine_chunks()
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.bounds, ordered_ids), b""
        ).to_pylist()


def _encode(tokenizer: Tokenizer, texts: Sequence[str]) -> list[bytes]:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return [np.array(encoding.ids, dtype="<u4").tobytes() for encoding in encodings]


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> list[bytes]:
    return [ids for text in texts.to_pylist() for ids in _encode(tokenizer, [text])]


def _encode_words(tokenizer: Tokenizer, words: Sequence[str]) -> Iterator[bytes]:
    separator_ids = tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids
    for batch in batched(words, _WORDS_PER_TEXT):
        (ids,) = _encode(tokenizer, [_SEPARATOR.join(batch) + _SEPARATOR])
        end_offsets = (
            np.flatnonzero(np.isin(np.frombuffer(ids, "<u4"), separator_ids)) * ID_BYTES
        )
        if len(end_offsets) == len(batch):
            spans = pairwise([-ID_BYTES, *end_offsets.tolist()])
            yield from [ids[prev_end + ID_BYTES : end] for prev_end, end in spans]
        else:
            yield from _encode(tokenizer, batch)


def _split_into_pieces(
    doc_ids: pa.Array, encoded_docs: list[bytes], max_length: int
) -> pa.RecordBatch:
    piece_bytes = max_length * ID_BYTES
    row_indices, piece_indices, pieces = zip(
        *(
            (row_index, start // piece_bytes, ids[start : start + piece_bytes])
            for row_index, ids in enumerate(encoded_docs)
            for start in range(0, len(ids), piece_bytes)
        )
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(list(row_indices)),
            "piece": pa.array(piece_indices, pa.int32()),
            "start": np.array(piece_indices) * max_length,
            "length": [len(piece) // ID_BYTES for piece in pieces],
            "ids": pa.array(pieces, pa.binary()),
        }
    )
