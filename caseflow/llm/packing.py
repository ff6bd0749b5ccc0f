"""Bin packing of document pieces into as few training sequences as possible.

Spark counts the pieces of each length, and :mod:`packing_patterns` turns that histogram into a plan.
A global row number ordered by length then maps each piece to its slot, however skewed the lengths are.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.documents import unpack_row_struct
from caseflow.llm.packing_patterns import Pattern, plan_patterns
from caseflow.operators.ranking import add_row_numbers
from caseflow.storage.workspace import stage


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row of :func:`tokenize_and_split` a 0-based ``sequence_id`` and an ``offset`` in that sequence.

    Only ``doc_id``, ``piece`` and ``length`` are required. Other columns are preserved, unless their names
    collide with the two new ones. Pieces of equal length are assigned in ``doc_id`` and ``piece`` order,
    and duplicate rows are assigned separately. Empty input gives empty output. Raises ``ValueError`` if a
    length is null or not between 1 and ``capacity``.
    """
    keyed = stage(
        pieces.select(
            F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")
        )
    )
    lengths = keyed.select("row.length", "row.doc_id", "row.piece", "key")
    slot_lengths, copies, repeats, first_sequence_ids, first_offsets = (
        _build_slot_table(plan_patterns(_length_histogram(lengths, capacity)))
    )
    first_row_numbers = 1 + np.cumsum(copies * repeats) - copies * repeats

    @F.arrow_udf("sequence_id long, offset long")
    def assign_slots(row_numbers: pa.Array) -> pa.Array:
        slot = np.searchsorted(first_row_numbers, row_numbers.to_numpy(), "right") - 1
        repeat_idx, copy_idx = np.divmod(
            row_numbers.to_numpy() - first_row_numbers[slot], copies[slot]
        )
        fields = [
            first_sequence_ids[slot] + repeat_idx,
            first_offsets[slot] + copy_idx * slot_lengths[slot],
        ]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    assignments = add_row_numbers(lengths, lengths.columns, "number").select(
        "key", assign_slots("number").alias("place")
    )
    return unpack_row_struct(
        keyed.join(assignments, "key"),
        sequence_id="place.sequence_id",
        offset="place.offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate :func:`pack_pieces` output per sequence: its ``ids``, and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _length_histogram(lengths: DataFrame, capacity: int) -> np.ndarray:
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in (
        lengths.groupBy(F.expr(f"if(length BETWEEN 1 AND {capacity}, length, 0)"))
        .count()
        .collect()
    ):
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}"
        )
    return histogram


def _build_slot_table(plan: Counter[Pattern]) -> np.ndarray:
    """Return length, copies, repeats, first sequence id and first offset per pattern entry, sorted by length."""
    slots, sequence_id = [], 0
    for pattern, repeats in plan.items():
        offset = 0
        for length, copies in pattern:
            slots.append((length, copies, repeats, sequence_id, offset))
            offset += length * copies
        sequence_id += repeats
    return np.array(sorted(slots), np.int64).reshape(-1, 5).T
