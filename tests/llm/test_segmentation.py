import math
import random
import struct
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from larder.llm import queries
from larder.llm.piece_lattice import Vocabulary
from larder.llm.segmentation import decode_pieces, sample_segmentations
from larder.llm.tokens import vocabulary_path
from tests.builders import make_df
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

MODEL_PATH = vocabulary_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_file=MODEL_PATH)


def brute_force_segmentation_probabilities(processor, text, alpha):
    """Return the probability of every segmentation of `text` by enumerating all split points."""

    def enumerate_segmentations(suffix):
        if not suffix:
            yield ()
        for end in range(1, len(suffix) + 1):
            if not processor.is_unknown(
                piece_id := processor.piece_to_id(suffix[:end])
            ):
                yield from (
                    (piece_id, *tail_ids)
                    for tail_ids in enumerate_segmentations(suffix[end:])
                )

    log_probs = Vocabulary(Path(MODEL_PATH).read_bytes()).log_probs
    weights = {
        ids: math.exp(alpha * log_probs[list(ids)].sum())
        for ids in enumerate_segmentations(processor.normalize(text))
    }
    total = sum(weights.values())
    return {ids: weight / total for ids, weight in weights.items()}


def test_large_sample_count_returns_every_segmentation_once(spark, processor):
    expected = brute_force_segmentation_probabilities(processor, "the  cat", 0.5)
    actual = sample_segmentations(
        documents(spark, [(1, "the  cat")]), MODEL_PATH, samples=len(expected) + 5
    ).collect()
    assert len(actual) == len(expected) > 50
    assert {tuple(row.ids): math.exp(row.log_prob) for row in actual} == pytest.approx(
        expected
    )
    assert {row.log_inclusion for row in actual} == {0}


def build_unigram_model(scores):
    """Return a serialized SentencePiece model protobuf containing `<unk>` and the given synthetic pieces."""

    def serialize_piece(piece, score, piece_type):
        fields = (
            bytes([0x0A, len(piece.encode())])
            + piece.encode()
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        return bytes([0x0A, len(fields)]) + fields

    return serialize_piece("<unk>", 0, piece_type=2) + b"".join(
        serialize_piece(piece, score, piece_type=1) for piece, score in scores.items()
    )


@pytest.mark.parametrize("text", ["abab  ba", " aba é b漢ab "])
def test_unigram_segmentations_and_scores_match_sentencepiece(spark, tmp_path, text):
    scores = {
        "▁": -2.5,
        "a": -2.1,
        "b": -2.3,
        "ab": -3.1,
        "ba": -3.9,
        "▁a": -2.9,
        "▁b": -4.2,
        "▁aba": -5.3,
    }
    path = tmp_path / "unigram.model"
    path.write_bytes(build_unigram_model(scores))
    unigram = SentencePieceProcessor(model_file=str(path))

    sampled_df = sample_segmentations(
        documents(spark, [(1, text)]), str(path), samples=200, alpha=0.7
    )
    actual = sampled_df.withColumn("decoded", decode_pieces("ids", str(path))).collect()
    assert sorted(row.ids for row in actual) == sorted(
        unigram.nbest_encode(text, nbest_size=200)
    )
    assert max(actual, key=lambda row: row.log_prob).ids == unigram.encode(text)
    weights = [math.exp(0.7 * sum(map(unigram.get_score, row.ids))) for row in actual]
    assert [row.log_prob for row in actual] == pytest.approx(
        [math.log(weight / sum(weights)) for weight in weights]
    )
    assert all(row.decoded == unigram.decode(row.ids) for row in actual)


def test_samples_without_replacement_with_unbiased_inclusion_scores(spark, processor):
    expected = brute_force_segmentation_probabilities(processor, "to be", 0.1)
    num_docs = 6000
    rows = sample_segmentations(
        documents(spark, [(doc_id, "to be") for doc_id in range(num_docs)]),
        MODEL_PATH,
        4,
        0.1,
    ).collect()
    counts, estimates = Counter(), Counter()
    for row in rows:
        counts[row.sample, tuple(row.ids)] += 1
        estimates[tuple(row.ids)] += (
            math.exp(row.log_prob - row.log_inclusion) / num_docs
        )
    for ids, first_draw_prob in expected.items():
        second_draw_prob = sum(
            other_prob * first_draw_prob / (1 - other_prob)
            for other_ids, other_prob in expected.items()
            if other_ids != ids
        )
        for sample, prob in enumerate([first_draw_prob, second_draw_prob]):
            assert abs(counts[sample, ids] / num_docs - prob) < 4 * math.sqrt(
                prob / num_docs
            )
        assert abs(estimates[ids] - first_draw_prob) < 3 * math.sqrt(
            first_draw_prob / num_docs
        )


def test_samples_are_distinct_reproducible_and_decode_to_original_text(
    spark, processor
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(1), 30_000),
        "漢字" * 3000,
        "literal ▁ mark",
    ]
    rows = [*enumerate(texts), (None, "one"), (None, "one")]
    docs = documents(spark, rows, clashing=["key", "seed", "ids", "sample"])
    actual = (
        sample_segmentations(docs, MODEL_PATH)
        .withColumn("decoded", decode_pieces("ids", MODEL_PATH))
        .collect()
    )
    assert_rows(
        sample_segmentations(docs.coalesce(1), MODEL_PATH), [row[:-1] for row in actual]
    )

    segmentations_by_doc = defaultdict(set)
    for row in actual:
        text = dict(rows)[row.doc_id] or ""
        assert row.decoded == processor.decode(row.ids) == text.replace("▁", " ")
        assert row.round_trips == ("▁" not in text)
        assert -math.inf < row.log_inclusion <= 0
        segmentations_by_doc[row.doc_id].add(tuple(row.ids))
    count_overrides = {None: 1, "": 1, " \t\r\n ": 2, "漢字" * 3000: 1}
    assert {
        doc_id: len(segmentations)
        for doc_id, segmentations in segmentations_by_doc.items()
    } == {doc_id: count_overrides.get(text, 3) for doc_id, text in rows}


def test_handles_empty_input_and_null_text(spark):
    assert sample_segmentations(documents(spark, []), MODEL_PATH).isEmpty()
    assert_rows(
        sample_segmentations(documents(spark, [(1, None)]), MODEL_PATH),
        [(1, 0, [], 0.0, 0.0, True)],
    )


def test_decodes_null_special_and_out_of_range_ids(spark, processor):
    hello_ids = processor.encode("hello")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, None, 10**6, -1],
        [processor.piece_to_id("<0xFF>")],
    ]
    decoded_df = make_df(spark, "ids array<int>", [(ids,) for ids in id_lists]).select(
        decode_pieces("ids", MODEL_PATH)
    )
    assert [text for (text,) in decoded_df.collect()] == [
        None,
        "",
        "hello",
        "hello" + " ⁇ " * 3,
        "�",
    ]


def test_query_round_trips_every_document(spark, data_dir):
    sampled_df = queries.get_sampled_segmentations(spark, data_dir)
    summary_df = sampled_df.selectExpr(
        "count(DISTINCT doc_id)", "bool_and(round_trips)"
    )
    assert_rows(
        summary_df, [(queries.read_table(spark, data_dir, "documents").count(), True)]
    )
