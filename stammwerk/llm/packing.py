"""Pack documents into as few fixed-length training sequences as possible, splitting only oversized documents."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stammwerk.errors import SettingsError
from stammwerk.llm.packing_plan import plan_packing
from stammwerk.llm.tasks import Columns, select_id_and_text, map_texts, runs_to_binary
from stammwerk.llm.tokens import DocumentEncoder
from stammwerk.llm.words import counts_to_offsets, concat_ranges
from stammwerk.operators.frames import create_local_dataframe
from stammwerk.operators.lineage import materialize
from stammwerk.operators.ordering import with_running_total

SEQUENCE_TOKENS = 4096

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
PLACEMENTS_SCHEMA = "length long, first_rank long, first_sequence long, sequences long, repeats long, offset long"


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each text in full, append `eos_id`, and split the result into `capacity`-token pieces plus a remainder.

    Returns `doc_id`, the `piece` index, its `start` offset in the document, its `length` and its token `ids` as
    little-endian unsigned 32-bit integers. A null or empty text yields one piece containing only the EOS token.
    """
    return map_texts(
        select_id_and_text(documents),
        partial(_tokenize_and_split, DocumentEncoder(tokenizer_path, eos_id), capacity),
        PIECES_SCHEMA,
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each (`doc_id`, `piece`, `length`) row a `sequence_id` and an `offset` in that sequence, with no gaps.

    Existing columns with these two names are replaced and all others are kept. Duplicate rows are placed separately.
    Only the length histogram is collected to the driver. The size of the resulting plan depends on `capacity`, not
    on the number of pieces: each piece is matched to the plan by its rank among pieces of the same length.
    """
    content = F.struct(pieces.drop("sequence_id", "offset")["*"])
    materialized = materialize(
        pieces.select(
            "length",
            F.struct("doc_id", "piece").alias("order"),
            content.alias("content"),
        )
    )
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, count in materialized.groupBy(valid_length).count().collect():
        if length is None:
            raise SettingsError(
                f"{count} pieces do not have a length from 1 to {capacity}."
            )
        histogram[length] = count
    plan = create_local_dataframe(
        pieces.sparkSession, plan_packing(histogram), PLACEMENTS_SCHEMA
    )

    ranked = with_running_total(materialized, ["length"], "order", F.lit(1), "number")
    relative_rank = F.col("number") - 1 - F.col("first_rank")
    return (
        ranked.join(F.broadcast(plan), "length")
        .filter(
            (relative_rank >= 0)
            & (relative_rank < F.col("sequences") * F.col("repeats"))
        )
        .select(
            "content.*",
            (F.col("first_sequence") + relative_rank % F.col("sequences")).alias(
                "sequence_id"
            ),
            (
                F.col("offset")
                + F.call_function("div", relative_rank, F.col("sequences"))
                * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, plus its pieces' `doc_ids` and `offsets` for attention masks."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _tokenize_and_split(
    encoder: DocumentEncoder, capacity: int, batch: pa.RecordBatch
) -> Columns:
    ids, doc_offsets = encoder.encode(batch["text"])
    doc_lengths = np.diff(doc_offsets)
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * capacity, capacity
    )
    return {
        "doc_id": batch["doc_id"].take(doc_indices),
        "piece": piece_indices,
        "start": piece_indices * capacity,
        "length": piece_lengths,
        "ids": runs_to_binary(ids, counts_to_offsets(piece_lengths)),
    }
