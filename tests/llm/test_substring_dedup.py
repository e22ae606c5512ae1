import hashlib
import random

import pytest

from larder.llm import queries, queries_sql
from larder.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    fetch_sql_rows,
    split_words,
)


def brute_force_dedup_words(rows, window):
    """Yield each document's ID, remaining words and removed positions by comparing all word n-grams."""

    def enumerate_ngrams(words):
        return enumerate(zip(*(words[start:] for start in range(window)), strict=False))

    first_doc_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        for _, ngram in enumerate_ngrams(split_words(text)):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        removed = {
            start + i
            for start, ngram in enumerate_ngrams(words)
            if first_doc_ids[ngram] < doc_id
            for i in range(window)
        }
        yield doc_id, [
            word for position, word in enumerate(words) if position not in removed
        ], removed


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_every_residue(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [1, 9, 13, 50])
def test_removed_spans_match_brute_force(spark, window):
    rng = random.Random(window)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 20_000),
        *(generate_text(rng, 70, ["a", "b"]) for _ in range(20)),
    ]
    # Cover passage lengths just below, at and just above the window size, at every alignment.
    for shift in range(32):
        passage = generate_text(rng, window + shift % 3 - 1)
        texts += [
            f"{generate_text(rng, rng.randrange(9))} {passage}",
            f"{generate_text(rng, shift)}\n{passage}\t{generate_text(rng, 5)}",
        ]
    boilerplate = generate_text(rng, 60)
    texts += [f"{generate_text(rng, n)} {boilerplate}" for n in range(40)] + texts[5:12]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))

    actual = remove_repeated_passages(
        documents(spark, rows), window, block_bytes=30_000
    ).collect()
    actual = {row.doc_id: row for row in actual}
    assert len(actual) == len(rows)
    for doc_id, words, removed in brute_force_dedup_words(rows, window):
        row = actual[doc_id]
        assert (split_words(row.text), row.n_removed, row.n_words) == (
            words,
            len(removed),
            len(words) + len(removed),
        )
        assert {
            start + i for start, length in row.removed for i in range(length)
        } == removed
        assert removed or row.text == dict(rows)[doc_id]


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "x  a\nb c\ty"),
        (None, "a b c q r s"),
        (None, "q r s"),
        (3, None),
    ]
    docs_df = documents(spark, rows, clashing=["id", "block", "n_words", "removed"])
    deduped_df = remove_repeated_passages(docs_df, 3, carry=["block", "n_words"])
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "block",
        "n_words",
        "n_removed",
        "removed",
    ]
    expected = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "x  y"),
        (None, "q r s"),
        (None, "q r s"),
        (3, None),
    ]
    assert_rows(
        deduped_df.select("doc_id", "text", "block"),
        [(*row, "extra") for row in expected],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_words_is_unchanged(spark, rows):
    assert_rows(
        remove_repeated_passages(documents(spark, rows)).select("doc_id", "text"), rows
    )


def test_query_treats_null_text_as_empty(spark, tmp_path):
    documents(spark, [(1, None)]).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows(
        queries.find_repeated_passages(spark, str(tmp_path)),
        [(1, 0, 0, hashlib.sha256().hexdigest())],
    )


def test_query_matches_reference_sql_and_scans_input_once(spark, data_dir, capsys):
    result_df = queries.find_repeated_passages(spark, data_dir)
    assert_rows(result_df, fetch_sql_rows(queries_sql.REPEATED_PASSAGES, data_dir))
    result_df.explain()
    assert capsys.readouterr().out.partition("Initial Plan")[0].count("FileScan") == 1
