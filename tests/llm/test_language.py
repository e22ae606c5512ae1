import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from larder.llm import queries
from larder.llm.language import (
    MAX_LANGUAGES,
    build_codebook,
    fit_language_model,
    identify_language,
)
from tests.builders import make_df
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    fetch_sql_rows,
    vocabulary,
)

LABELLED_SCHEMA = "lang string, text string"
# Synthetic languages that all share some syllables.
SYLLABLES = [
    "th ing wh",
    "sch ung ü",
    "eau oi é",
    "ción ñ rr",
    "ко ва щ",
    "ää kk yy",
    "szcz ł ą",
    "ão lh nh",
]
LANGUAGES = {
    f"l{index}": vocabulary(index, f"{syllables} an er")
    for index, syllables in enumerate(SYLLABLES)
}


def generate_samples(seed, languages, samples_per_language, num_words):
    rng = random.Random(seed)
    return [
        (lang, generate_text(rng, num_words, LANGUAGES[lang]))
        for lang in languages
        for _ in range(samples_per_language)
    ]


def compute_accuracy(spark, model, rows):
    predictions = identify_language(make_df(spark, LABELLED_SCHEMA, rows), model)
    return predictions.agg(
        expr("avg(int(lang = lang_pred AND NOT ambiguous AND score BETWEEN 0.5 AND 1))")
    ).first()[0]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "no label"), ("l9", None), ("l9", "123")]
    imbalanced_rows = generate_samples(1, LANGUAGES, 20, 30) + generate_samples(
        2, ["l0"], 200, 30
    )
    return fit_language_model(
        make_df(spark, LABELLED_SCHEMA, imbalanced_rows + invalid_rows)
    )


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (4, 4), (6, 16), (8, 12), (100, 16)]
)
def test_codebook_meets_min_hamming_distance_and_has_no_constant_bits(
    languages, distance
):
    codebook = build_codebook(languages)
    assert (
        min(np.count_nonzero(a != b) for a, b in combinations(codebook, 2)) >= distance
    )
    assert (np.abs(codebook.sum(axis=0)) < languages).all()


def test_identifies_unseen_texts_even_with_inverted_classifiers(spark, model):
    unseen_rows = generate_samples(3, LANGUAGES, 25, 20)
    assert model.languages == tuple(LANGUAGES)
    assert compute_accuracy(spark, model, unseen_rows) == 1
    signs = np.where(np.arange(len(model.calibration)) < 2, -1, 1)[:, None]
    assert (
        compute_accuracy(
            spark, replace(model, calibration=model.calibration * signs), unseen_rows
        )
        > 0.97
    )


def test_prediction_uses_full_text_and_flags_even_mix_as_ambiguous(spark, model):
    def make_mixed_text(num_l1_words, num_l2_words):
        return " ".join(
            text
            for _, text in generate_samples(4, ["l1"], 1, num_l1_words)
            + generate_samples(4, ["l2"], 1, num_l2_words)
        )

    rows = [
        (0, make_mixed_text(3000, 60_000)),
        *((n, make_mixed_text(n, 400 - n)) for n in range(150, 250)),
    ]
    long_doc, *mixed_docs = (
        identify_language(documents(spark, rows), model).orderBy("doc_id").collect()
    )
    assert (long_doc.lang_pred, long_doc.ambiguous) == ("l2", False)
    assert next(row for row in mixed_docs if row.lang_pred != "l2").ambiguous


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    rows = [*enumerate([*EDGE_CASE_TEXTS, "12 + 3 = 🙂"]), (None, "one"), (3, "one")]
    predictions = identify_language(
        documents(spark, rows, clashing=["SCORE", "lang_pred"]), model
    )
    assert sorted(predictions.columns) == [
        "ambiguous",
        "doc_id",
        "lang_pred",
        "score",
        "text",
    ]
    predictions = predictions.collect()
    assert {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    } == {(n, 0) for n in (0, 1, 2, 9)}
    assert (
        len({(row.lang_pred, row.score) for row in predictions if row.text == "one"})
        == 1
    )
    assert identify_language(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labelled", "verdict"),
    [([], ("und", 0.0, False)), ([("l0", "an")], ("l0", 1.0, False))],
)
def test_handles_fewer_than_two_languages(spark, labelled, verdict):
    degenerate_model = fit_language_model(make_df(spark, LABELLED_SCHEMA, labelled))
    assert_rows(
        identify_language(documents(spark, [(1, "word")]), degenerate_model),
        [(1, "word", *verdict)],
    )


def test_rejects_high_cardinality_label_column(spark):
    with pytest.raises(ValueError, match="more than"):
        fit_language_model(
            spark.range(MAX_LANGUAGES + 1).selectExpr("id AS lang", "'word' AS text")
        )


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    labels = dict(fetch_sql_rows("SELECT doc_id, lang FROM documents", data_dir))
    predictions = queries.predict_document_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.95
    )
