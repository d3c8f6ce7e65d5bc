"""Sequence packing: fit document pieces into as few training sequences as their lengths allow.

Only the length histogram is collected to the driver. ``patterns`` turns it into a plan with a slot
for every piece. Slots and pieces are both numbered in length order and matched by that number, so
the work is spread across tasks even when the length distribution is heavily skewed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.llm.patterns import MAX_PIECES, Pattern, plan_patterns
from rooftree.operators.ranks import number_rows
from rooftree.session import written


def pack_pieces(
    pieces: DataFrame, capacity: int, max_pieces: int = MAX_PIECES
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``. A length that is null or outside 1 to
    ``capacity`` raises ``ValueError``. Pieces of equal length are assigned slots in id order, nulls
    first, and duplicate rows each get their own slot. Other columns are preserved, except that
    existing ``sequence_id`` and ``offset`` columns are replaced. Empty input gives empty output.
    ``max_pieces`` limits only the least-squares patterns, not the best-fit fallback.
    """
    sort_cols = ["length", "doc_id", "piece"]
    # The tiebreaker spreads pieces with duplicate or null ids across the row-numbering tasks.
    tiebreaker = F.monotonically_increasing_id().alias("place")
    stored = written(pieces.select(*sort_cols, tiebreaker, F.struct("*").alias("row")))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(stored.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}.")
    histogram = np.array([counts.get(length, 0) for length in range(capacity + 1)])
    slots = _build_slot_table(plan_patterns(histogram, max_pieces))
    bc_slots = pieces.sparkSession.sparkContext.broadcast(slots)

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def assign_slot(position: pa.Array) -> pa.Array:
        run = np.searchsorted(bc_slots.value[0], position, side="right") - 1
        first_slot, length, n_pieces, first_sequence, first_offset = bc_slots.value[
            :, run
        ]
        repeat_idx, piece_idx = np.divmod(np.asarray(position) - first_slot, n_pieces)
        fields = [first_sequence + repeat_idx, first_offset + piece_idx * length]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    numbered = number_rows(stored, [], [*sort_cols, "place"])
    assigned = numbered.select("row", assign_slot("position").alias("seat"))
    return assigned.withColumn(
        "row", F.col("row").dropFields("sequence_id", "offset")
    ).select("row.*", "seat.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` in offset order, and list the piece ``lengths``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    ids = F.aggregate(pieces["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x))
    return packed.groupBy("sequence_id").agg(
        ids.alias("ids"), pieces["length"].alias("lengths")
    )


def _build_slot_table(plan: list[Pattern]) -> np.ndarray:
    """Build a column per run, by length: first slot, length, count, first sequence and offset."""
    runs, sequence_id = [], 0
    for pattern in plan:
        offset = 0
        for length, n_pieces in pattern.runs:
            runs.append(
                (length, n_pieces, sequence_id, offset, n_pieces * pattern.repeats)
            )
            offset += n_pieces * length
        sequence_id += pattern.repeats
    *columns, n_slots = np.array(sorted(runs), dtype=np.int64).reshape(-1, 5).T
    return np.array([np.cumsum(n_slots) - n_slots, *columns])
