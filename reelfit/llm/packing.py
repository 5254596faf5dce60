"""Hierarchical packing of documents into training sequences of several context sizes.

Attention costs more in long windows, and short documents don't need them. Documents are split into
chunks no longer than the largest context size, and each chunk is routed to the smallest tier that
fits it. Remaining space in long windows is filled from the shorter tiers; see ``packing_plan``.
Each tier's sequences are then grouped into steps with equal token counts and similar attention
cost, to avoid stragglers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelfit.functions.literals import create_small_df
from reelfit.llm.batches import (
    TOKEN_ID_DTYPE,
    slice_batches,
    pack,
    get_values_and_offsets,
)
from reelfit.llm.corpus import doc_id, stored, text_or_empty
from reelfit.llm.packing_plan import PackingPattern, plan_windows
from reelfit.llm.tokenization import Tokenizer
from reelfit.operators.lookup import Lookup
from reelfit.operators.ordering import add_row_numbers

_SLOT_SCHEMA = """chunk_length bigint, first_chunk bigint, per_window bigint, skip bigint, length bigint,
    slot_offset bigint, n_windows bigint, first_sequence bigint, tier bigint, tier_start bigint,
    first_step bigint"""


@dataclass(frozen=True)
class ContextTiers:
    """Context ``sizes`` and tokens per training step. Every size must divide ``step_tokens``."""

    sizes: tuple[int, ...] = (512, 1024, 2048, 4096)
    step_tokens: int = 65_536

    def __post_init__(self) -> None:
        if not self.sizes or any(
            size < 1 or self.step_tokens % size for size in self.sizes
        ):
            raise ValueError("every context size must divide step_tokens")


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    tiers: ContextTiers = ContextTiers(),
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each, and return one row per packed piece.

    Each row has ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (token offset in the sequence), the sequence's ``tier`` and
    ``step_id``, and the packed ``ids``. Every token belongs to exactly one piece. All sequences but
    one are exactly as long as their tier, and all steps but the last of each tier are full. Null or
    empty text encodes to just the end id, and duplicate rows are all packed. The result is
    independent of the input partitioning.
    """
    encoded = stored(_encode_with_doc_numbers(docs, tokenizer, end_id))
    chunks = _build_numbered_chunks(encoded, max(tiers.sizes))
    length_histogram = dict(chunks.groupBy("chunk_length").count().collect())
    patterns = plan_windows(length_histogram, tiers.sizes)
    slots = create_small_df(
        docs.sparkSession, _generate_slot_rows(patterns, tiers), _SLOT_SCHEMA
    )
    pieces = _placed(chunks, slots, tiers)
    fields = pieces.drop("doc_no").schema
    pieces_by_doc = pieces.groupBy("doc_no").agg(
        F.collect_list(F.struct(*fields.names)).alias("pieces")
    )
    # Upper bound on the piece count: each chunk split ends a sequence, and at most one sequence is
    # shorter than the smallest tier.
    n_tokens = sum(length * n for length, n in length_histogram.items())
    max_pieces = sum(length_histogram.values()) + n_tokens // min(tiers.sizes) + 1
    strategy = Lookup(pieces, "doc_no", max_pieces).shuffle_strategy
    joined = encoded.join(pieces_by_doc.hint(strategy), "doc_no").select(
        "doc_id", "ids", "pieces"
    )
    schema = StructType([encoded.schema["doc_id"], *fields, encoded.schema["ids"]])
    return joined.mapInArrow(
        partial(_slice_pieces, dtype=tokenizer.encoder().dtype), schema
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with packed ``ids`` and the ``offsets`` where attention resets.

    ``doc_ids`` is in piece order and retains nulls and duplicates. Empty input returns no rows.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("step_id", "tier", "sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .withColumns(
            {
                "doc_ids": F.col("pieces.doc_id"),
                "offsets": F.col("pieces.offset"),
                "ids": F.aggregate(
                    "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
                ),
            }
        )
        .drop("pieces")
    )


def _encode_with_doc_numbers(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int
) -> DataFrame:
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            ids, offsets = tokenizer.encoder().encode_ending_in(batch["text"], end_id)
            columns = {name: batch[name] for name in ("doc_id", "draw")}
            columns |= {"doc_tokens": np.diff(offsets), "ids": pack(ids, offsets)}
            yield pa.record_batch(columns)

    rows = docs.select(
        doc_id(), F.xxhash64(doc_id(), text_or_empty()).alias("draw"), text_or_empty()
    )
    encoded = rows.mapInArrow(
        encode, "doc_id bigint, draw bigint, doc_tokens bigint, ids binary"
    )
    return encoded.withColumn("doc_no", F.monotonically_increasing_id())


def _build_numbered_chunks(encoded: DataFrame, max_length: int) -> DataFrame:
    """Split documents into chunks numbered by length, breaking ties by hash to mix the sources."""
    starts = F.sequence(F.lit(0), F.col("doc_tokens") - 1, F.lit(max_length))
    chunks = encoded.select(
        "doc_no", "draw", "doc_tokens", F.explode(starts).alias("chunk_start")
    )
    length = F.least(F.col("doc_tokens") - F.col("chunk_start"), F.lit(max_length))
    with_lengths = chunks.withColumns(
        {"chunk_length": length, "draw": F.xxhash64("draw", "chunk_start")}
    )
    return add_row_numbers(
        with_lengths, ["chunk_length", "draw", "doc_no", "chunk_start"]
    )


def _generate_slot_rows(
    patterns: list[PackingPattern], tiers: ContextTiers
) -> Iterator[tuple[int, ...]]:
    """Yield slot rows, numbering sequences by tier and then attention cost to balance each step."""
    n_sequences = n_steps = 0
    sorted_patterns = sorted(
        patterns, key=lambda pattern: (-pattern.tier, -pattern.attention_cost)
    )
    for tier, tier_patterns in groupby(sorted_patterns, lambda pattern: pattern.tier):
        tier_start = n_sequences
        for pattern in tier_patterns:
            offset = 0
            window_fields = (pattern.n_windows, n_sequences, tier, tier_start, n_steps)
            for slot in pattern.slots:
                yield *astuple(slot), offset, *window_fields
                offset += slot.per_window * slot.length
            n_sequences += pattern.n_windows
        n_steps += -((tier_start - n_sequences) * tier // tiers.step_tokens)


def _placed(chunks: DataFrame, slots: DataFrame, tiers: ContextTiers) -> DataFrame:
    """Assign each piece to a sequence, offset and step.

    The slot table scales with the length histogram, so it is small enough to broadcast.
    """
    return (
        chunks.join(F.broadcast(slots), "chunk_length")
        .withColumn("turn", F.expr("row_no - 1 - first_chunk"))
        .filter("turn >= 0 AND turn < n_windows * per_window")
        .withColumn("sequence_id", F.expr("first_sequence + turn DIV per_window"))
        .selectExpr(
            "doc_no",
            "chunk_start + skip AS start",
            "length",
            "doc_tokens",
            "sequence_id",
            "slot_offset + turn % per_window * length AS offset",
            "tier",
            f"first_step + (sequence_id - tier_start) * tier DIV {tiers.step_tokens} AS step_id",
        )
    )


def _slice_pieces(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "ids"):
        ids, offsets = get_values_and_offsets(batch["ids"], dtype)
        doc_indices = batch["pieces"].value_parent_indices().to_numpy()
        pieces = pa.RecordBatch.from_struct_array(batch["pieces"].flatten())
        starts, lengths = (
            offsets[doc_indices] + pieces["start"].to_numpy(),
            pieces["length"].to_numpy(),
        )
        token_ids = np.concatenate(
            [ids[start : start + n] for start, n in zip(starts, lengths)]
        )
        packed = pack(token_ids.astype(TOKEN_ID_DTYPE), np.cumsum([0, *lengths]))
        with_doc_ids = pieces.add_column(0, "doc_id", batch["doc_id"].take(doc_indices))
        yield with_doc_ids.append_column("ids", packed)
