import random

import pytest

import corpus_pipeline
from tests.builders import make_df
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, mutate_text, generate_text, vocabulary

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Synthetic languages.
LANGUAGES = {
    "aa": vocabulary(1, "th ing wh er an st"),
    "bb": vocabulary(2, "eau oi é qu ou ll"),
}


def table(spark, rows):
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(*row, "web", len(row[1]) if row[1] else None) for row in rows],
    )


def test_stages_filter_dirty_documents_and_preserve_clean_ones(spark, tmp_path):
    rng = random.Random(1)
    clean_rows = [
        (n, generate_text(rng, 200, LANGUAGES[lang]), lang)
        for n, lang in enumerate(["aa", "bb"] * 20)
    ]
    original_text = clean_rows[0][1]
    unique_text = generate_text(rng, 100, LANGUAGES["aa"])
    dirty_texts = {
        100: "12 345 !!",
        101: None,
        102: original_text,
        103: mutate_text(rng, original_text, 2),
        104: " ".join([*original_text.split()[20:75], unique_text]),
        105: " ".join(original_text.split()[100:160]),
    }
    docs = table(
        spark,
        clean_rows + [(doc_id, text, "aa") for doc_id, text in dirty_texts.items()],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    for (_, stage), expected_ids in zip(
        corpus_pipeline.STAGES, [{102, 103, 104, 105}, {104, 105}, {104}], strict=False
    ):
        result_df = stage(spark, docs, str(tmp_path))
        assert result_df.dtypes == docs.dtypes
        rows = sorted(result_df.collect())
        assert [row[:3] for row in rows[: len(clean_rows)]] == clean_rows
        assert {row.doc_id for row in rows[len(clean_rows) :]} == expected_ids
        docs = make_df(spark, DOCUMENTS_SCHEMA, rows)
    assert (rows[-1].text, rows[-1].n_chars) == (unique_text, len(unique_text))

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(pieces) == sorted(
        corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).collect()
    )


@pytest.mark.parametrize(
    ("name", "row_cnt"),
    [
        ("language_id", 9),
        ("jaccard_join", 11),
        ("substring_dedup", 12),
        ("packing", 13),
    ],
)
def test_stage_handles_edge_case_rows_column_name_collisions_and_empty_input(
    spark, name, row_cnt
):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [
        *((n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)),
        (3, "one", None),
        *[(None, "two", None)] * 2,
    ]
    docs = table(spark, rows).selectExpr(
        "*", "0 AS score", "0 AS component_id", "0 AS n_removed", "0 AS offset"
    )
    assert stage(spark, docs, "").count() == row_cnt
    assert stage(spark, table(spark, []), "").isEmpty()


def test_deduplicates_identical_rows_with_non_null_ids(spark):
    original_row = (1, "one made-up text", "en", "web", 16)
    same_id_row = (1, "another under its id", "en", "web", 20)
    same_text_row = (2, *original_row[1:])
    null_id_row = (None, "no id", "en", "web", 5)
    rows = [
        *[original_row] * 50,
        same_id_row,
        same_text_row,
        same_text_row,
        null_id_row,
        null_id_row,
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows)
    assert_rows(
        corpus_pipeline.drop_near_duplicates(spark, docs, ""),
        [original_row, same_id_row, null_id_row, null_id_row],
    )
