"""Pack documents into full sequences of roughly equal training cost.

With attention masked to each document, a piece of n tokens costs n for the dense layers plus a multiple
of n squared for attention. The most expensive sequence is the bottleneck of a training step, so pieces are
assigned longest first, each to the lowest-cost sequence with enough remaining capacity.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from larder.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from larder.llm.blocks import TextBlocks
from larder.llm.tasks import BATCH_BYTES, select_id_and_text, read_file
from larder.llm.tokens import encoder_for

# Per token, a transformer layer of width d takes 24 d^2 FLOPs for its dense layers and 4 d n for attention.
ATTENTION_COST_AT_WIDTH_1024 = 1 / (6 * 1024)

_PIECES_SCHEMA = "id long, start long, length long, doc_tokens long, sequence_id long, offset long, cost double, ids binary"


class Piece(NamedTuple):
    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 1024,
    attention_cost: float = ATTENTION_COST_AT_WIDTH_1024,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and pack the token ids into sequences of at most `capacity` tokens.

    Returns one row per piece: the document id, the piece's `start` and `length` within the document's
    `doc_tokens` tokens, its `sequence_id` and `offset` in that sequence, its `cost`, and its `ids` as little-endian
    unsigned 32-bit integers. Documents are packed in random blocks of about `block_bytes` of text, and each
    block needs less than one sequence of padding. The result is independent of the input partitioning.

    A null or empty text encodes to just `end_id`, and long texts are split into as many pieces as needed. Rows
    with null or duplicate ids are packed normally; ties are broken by id and then text. Empty input gives
    empty output. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    blocks = TextBlocks.of(
        select_id_and_text(docs_df, id_column, text_column), block_bytes
    )
    pack = partial(
        _pack_block,
        block_cnt=blocks.count,
        definition=read_file(docs_df.sparkSession, tokenizer_path),
        end_id=end_id,
        capacity=capacity,
        attention_cost=attention_cost,
    )
    return blocks.apply(pack, _PIECES_SCHEMA).withColumnRenamed("id", id_column)


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output by `sequence_id` into total `cost`, piece `lengths` and concatenated `ids`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("cost").alias("cost"), sorted_pieces.alias("pieces")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences_df.select(
        "sequence_id", "cost", col("pieces.length").alias("lengths"), ids.alias("ids")
    )


def pack_balanced(
    lengths: Sequence[int], capacity: int, attention_cost: float
) -> Iterator[Piece]:
    """Pack documents of the given lengths into the minimum number of sequences.

    A piece that fits in no sequence is split to fill the one with the most free space, and the remainder is requeued.
    """
    pending = [
        (-length, document, 0) for document, length in enumerate(lengths) if length
    ]
    heapq.heapify(pending)
    # Pieces are processed longest first, so a sequence that can fit the current piece can also fit the next.
    candidates_by_cost: list[tuple[float, int, int]] = []
    open_by_usage = [
        (0, 0.0, sequence) for sequence in range(-(-sum(lengths) // capacity))
    ]
    while pending:
        negated_length, document, start = heapq.heappop(pending)
        length = -negated_length
        while open_by_usage and open_by_usage[0][0] + length <= capacity:
            used, cost, sequence = heapq.heappop(open_by_usage)
            heapq.heappush(candidates_by_cost, (cost, sequence, used))
        if candidates_by_cost:
            cost, sequence, used = heapq.heappop(candidates_by_cost)
        else:
            used, cost, sequence = heapq.heappop(open_by_usage)
            free_space = capacity - used
            heapq.heappush(pending, (free_space - length, document, start + free_space))
            length = free_space
        yield Piece(document, start, length, sequence, used)
        if used + length < capacity:
            heapq.heappush(
                open_by_usage,
                (used + length, cost + _cost(length, attention_cost), sequence),
            )


def _cost(length: int | np.ndarray, attention_cost: float) -> float | np.ndarray:
    return length + float(attention_cost) * length * length


def _pack_block(
    block: pa.Table,
    block_cnt: int,
    definition: bytes,
    end_id: int,
    capacity: int,
    attention_cost: float,
) -> pa.Table:
    block = block.sort_by([("id", "ascending"), ("text", "ascending")])
    ids = encoder_for(definition).encode(block["text"], end_id)
    pieces = np.array(
        list(pack_balanced(ids.lengths.tolist(), capacity, attention_cost)), np.int64
    )
    doc_indices, starts, lengths, sequences, offsets = pieces.T
    piece_tokens = RaggedArray(
        ids.values[concat_ranges(ids.offsets[doc_indices] + starts, lengths)],
        lengths_to_offsets(lengths),
    )
    return pa.table(
        {
            "id": block["id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": ids.lengths[doc_indices],
            "sequence_id": sequences * block_cnt + block["block"][0].as_py(),
            "offset": offsets,
            "cost": _cost(lengths, attention_cost),
            "ids": piece_tokens.to_binary(),
        }
    )
