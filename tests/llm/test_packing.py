import json
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from larder.llm import queries, tokens
from larder.llm.packing import assemble_sequences, pack_balanced, pack_documents
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, fetch_sql_rows

TOKENIZER_PATH = tokens.vocabulary_path("byte_bpe_50k.json")


def expected_ids(rows):
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in rows
    }


def assert_contiguous_spans(spans, max_length):
    position = 0
    for start, length in sorted(spans):
        assert start == position and length > 0
        position += length
    assert position <= max_length
    return position


@pytest.mark.parametrize(
    ("name", "prefix_space"),
    [
        ("byte_bpe_50k.json", False),
        ("word_bpe_49k.json", False),
        ("byte_bpe_50k.json", True),
    ],
)
def test_cached_word_encoding_matches_reference_tokenizer(
    monkeypatch, name, prefix_space
):
    monkeypatch.setattr(tokens, "_MAX_MEMO_BYTES", 5000)
    config = json.loads(Path(tokens.vocabulary_path(name)).read_text())
    config["pre_tokenizer"].update({"add_prefix_space": True} if prefix_space else {})
    encoder = tokens.Encoder(json.dumps(config).encode())
    tokenizer = Tokenizer.from_str(json.dumps(config))
    assert encoder.works_by_word != prefix_space

    rng = random.Random(1)
    fragments = [
        *"   \n\n\t\r\x1c\x85\xa0  　́ab1.,!'Σé«—",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    for _ in range(3):
        texts = EDGE_CASE_TEXTS + [
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1500)
        ]
        expected = [
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
            for text in texts
        ]
        assert encoder.encode(pa.array(texts), 7).to_lists().to_pylist() == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 70), max_size=40), st.integers(1, 32))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths, capacity):
    num_sequences = -(-sum(lengths) // capacity)
    sequence_sizes = [0] * num_sequences
    costs = [0.0] * num_sequences
    remaining = list(lengths)
    for piece in pack_balanced(lengths, capacity, 0.25):
        assert (
            remaining[piece.document]
            == max(remaining)
            == lengths[piece.document] - piece.start
        )
        candidate_costs = [
            cost
            for cost, size in zip(costs, sequence_sizes, strict=True)
            if size + max(remaining) <= capacity
        ]
        assert (
            (costs[piece.sequence], piece.length)
            == (min(candidate_costs), max(remaining))
            if candidate_costs
            else piece.offset == min(sequence_sizes)
        )
        assert piece.offset == sequence_sizes[piece.sequence] <= capacity - piece.length
        sequence_sizes[piece.sequence] += piece.length
        costs[piece.sequence] += piece.length + piece.length**2 / 4
        remaining[piece.document] -= piece.length
    assert not any(remaining)


def test_packs_every_token_exactly_once_regardless_of_partitioning(spark):
    rng = random.Random(2)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(rng, 20_000),
                *(generate_text(rng, rng.randrange(60)) for _ in range(200)),
            ]
        )
    )
    docs = documents(spark, rows, clashing=["id", "block", "offset", "ids"])
    pieces_df = pack_documents(docs, TOKENIZER_PATH, 0, capacity=64, block_bytes=50_000)
    pieces = pieces_df.collect()
    assert_rows(
        pack_documents(
            docs.coalesce(1), TOKENIZER_PATH, 0, capacity=64, block_bytes=50_000
        ),
        pieces,
    )

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(pieces_df).collect()
    }
    reconstructed_ids = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        reconstructed_ids[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ].tolist()
    assert reconstructed_ids == expected_ids(rows)
    assert max(map(len, sequences.values())) == 64
    assert 64 * len(sequences) - sum(map(len, reconstructed_ids.values())) < 4 * 64


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    pieces_df = pack_documents(
        documents(spark, [(None, "a"), (1, "a"), (1, "a"), (None, None)]),
        TOKENIZER_PATH,
        0,
    )
    assert_rows(
        pieces_df.select("doc_id", "length", "offset"),
        [(1, 2, 0), (1, 2, 2), (None, 2, 4), (None, 1, 6)],
    )
    assert pack_documents(documents(spark, []), TOKENIZER_PATH, 0).isEmpty()


def test_query_packs_every_document_with_minimal_padding(spark, data_dir):
    ids_by_doc = expected_ids(
        fetch_sql_rows("SELECT doc_id, text FROM documents", data_dir)
    )
    spans_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for piece in queries.get_packed_pieces(spark, data_dir).collect():
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
        assert piece.doc_tokens == len(ids_by_doc[piece.doc_id])
        spans_by_doc[piece.doc_id].append((piece.start, piece.length))
        spans_by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    assert all(
        assert_contiguous_spans(spans_by_doc[doc_id], len(token_ids)) == len(token_ids)
        for doc_id, token_ids in ids_by_doc.items()
    )
    assert (
        np.mean(
            [
                assert_contiguous_spans(spans, 1024)
                for spans in spans_by_sequence.values()
            ]
        )
        > 1020
    )
