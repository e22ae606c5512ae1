"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes all of `docs`. Every stage except the last returns only
the columns of the `documents` table. All stages accept empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, length, when

from larder.llm.jaccard_join import cluster_similar_documents
from larder.llm.language import UNDETERMINED, fit_language_model, identify_language
from larder.llm.queries import is_held_out, pack_for_training, read_table
from larder.llm.substring_dedup import remove_repeated_passages
from larder.operators.joins import lookup
from larder.sources.files import stored

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters or has an ambiguous language.

    The model is trained on the labelled documents in `docs` that are not held out. Without training data,
    only texts with no letters are dropped. Retained rows are unchanged.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    model = fit_language_model(docs.where(~is_held_out()))
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    identified_df = identify_language(docs, model).where(
        (col("lang_pred") != UNDETERMINED) & ~col("ambiguous")
    )
    return identified_df.select(DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of documents linked by Jaccard similarity >= 0.8 on five-word shingles.

    Documents with no words or a null id are not clustered and are retained. Rows that share an id are kept or
    dropped together, and exact duplicates among them are reduced to one row.
    """
    clusters_df = cluster_similar_documents(docs, shingle_words=5, threshold=0.8)
    # Materialize so Spark knows the size and can broadcast a small result instead of shuffling the texts.
    duplicate_ids_df = stored(
        clusters_df.where("doc_id != component_id").select("doc_id"), "near-duplicates"
    )
    return lookup(
        _deduplicate_rows(docs.select(DOCUMENT_COLUMNS)),
        duplicate_ids_df,
        ["doc_id"],
        "left_anti",
    )


def _deduplicate_rows(docs: DataFrame) -> DataFrame:
    """Drop exact duplicates among rows with a non-null id, shuffling text only for duplicated ids."""
    id_counts_df = docs.groupBy("doc_id").agg(count("doc_id").alias("rows"))
    duplicate_ids_df = stored(
        id_counts_df.where("rows > 1").select("doc_id"), "repeated-ids"
    )
    if duplicate_ids_df.isEmpty():
        return docs
    unique_df, duplicates_df = (
        lookup(docs, duplicate_ids_df, ["doc_id"], how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(duplicates_df.distinct())


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also appear in a document with a lower id.

    Documents with all their words removed are dropped. Those with none removed, including null and empty texts,
    are unchanged.
    """
    cleaned_df = remove_repeated_passages(
        docs, window=50, carry=["lang", "source", "n_chars"]
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
    return (
        cleaned_df.where("n_removed = 0 OR n_removed < n_words")
        .withColumn("n_chars", n_chars)
        .select(DOCUMENT_COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens. Null text is treated as empty."""
    return pack_for_training(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
