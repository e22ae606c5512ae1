"""Tests for skewed tables in which a third of the rows are duplicates of a single row."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from larder.llm.blocks import TextBlocks
from larder.llm.crowds import with_salt
from larder.llm.jaccard_join import cluster_similar_documents
from larder.llm.packing import pack_documents
from larder.llm.substring_dedup import remove_repeated_passages
from larder.llm.tasks import select_id_and_text, estimate_row_bytes
from larder.llm.tokens import vocabulary_path
from larder.sources.files import stored
from tests.comparing import assert_rows
from tests.llm.corpus import documents, generate_text

BLOCK_BYTES = 8000
REPEATS = 300
TEXTS = [generate_text(random.Random(seed), 30) for seed in range(2 * REPEATS)]
HOT_ID = 9000
ROWS = [*enumerate(TEXTS), *[(HOT_ID, TEXTS[4])] * REPEATS]


@pytest.fixture(scope="module")
def docs(spark):
    return stored(
        documents(spark, ROWS, clashing=["salt", "crowd"]), "crowded-documents"
    )


def test_salts_only_hot_keys_independently_of_partitioning(spark):
    rows = [
        (1, "a"),
        (2, "b"),
        (2, "b"),
        (3, "c"),
        *[(3, "d")] * 20,
        *[(None, None)] * 11,
    ]

    def build_salted_df(num_partitions):
        df = documents(spark, rows).repartition(num_partitions)
        return with_salt(df, [col("doc_id"), col("text")], lit(1), 5)

    actual = build_salted_df(1).collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert sorted(row[:2] for row in actual if row.salt is None) == rows[:4]
    assert len({row.salt for row in actual} - {None}) == 31
    assert_rows(build_salted_df(5), actual)


@pytest.mark.parametrize("further", ["0", "monotonically_increasing_id()"])
def test_hot_key_does_not_create_oversized_blocks(docs, further):
    input_df = stored(
        select_id_and_text(docs, "doc_id", "text", expr(further).alias("further")),
        "rows",
    )
    blocks_df = TextBlocks.of(input_df, BLOCK_BYTES).rows
    sizes = (
        blocks_df.groupBy("block")
        .agg(F.sum(estimate_row_bytes("text")).alias("size"), count("*").alias("rows"))
        .collect()
    )
    assert sum(block.rows for block in sizes) == len(ROWS)
    assert max(block.size for block in sizes) < 2 * BLOCK_BYTES


def test_clustering_assigns_all_hot_key_rows_to_their_component(docs):
    clusters_df = cluster_similar_documents(docs, block_bytes=BLOCK_BYTES).select(
        "doc_id", "component_id"
    )
    assert_rows(
        clusters_df, [(doc_id, 4 if doc_id == HOT_ID else doc_id) for doc_id, _ in ROWS]
    )


def test_removes_repeated_passage_from_all_hot_key_rows(docs):
    cleaned_df = remove_repeated_passages(
        docs, window=13, carry=["salt"], block_bytes=BLOCK_BYTES
    )
    expected = [
        (doc_id, "" if doc_id == HOT_ID else text, "extra") for doc_id, text in ROWS
    ]
    assert_rows(cleaned_df.select("doc_id", "text", "salt"), expected)


def test_packs_all_hot_key_rows(docs):
    pieces = pack_documents(
        docs, vocabulary_path("byte_bpe_50k.json"), 0, block_bytes=BLOCK_BYTES
    ).collect()
    first_pieces = [piece for piece in pieces if piece.start == 0]
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(
        doc_id for doc_id, _ in ROWS
    )
    assert sum(piece.length for piece in pieces) == sum(
        piece.doc_tokens for piece in first_pieces
    )
