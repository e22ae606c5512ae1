"""Predefined queries that run the training-data operators on the tables in an input folder.

The folder contains `documents` (doc_id, text, lang, source, n_chars), `embeddings` (vec_id, embedding) and
`pages` (page_id, url, html). Vocabulary files are loaded from `TOKENIZER_DIR`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    trim,
)

from larder.llm.embedding_dedup import find_near_duplicate_vectors
from larder.llm.jaccard_join import cluster_similar_documents
from larder.llm.language import fit_language_model, identify_language
from larder.llm.main_text import fit_block_weights, extract_main_text
from larder.llm.packing import pack_documents
from larder.llm.segmentation import sample_segmentations
from larder.llm.sharding import assign_shards, equal_weights, rendezvous_shard
from larder.llm.substring_dedup import remove_repeated_passages
from larder.llm.token_files import read_documents, write_token_files
from larder.llm.tokens import vocabulary_path
from larder.session import new_work_dir
from larder.sources.files import stored
from larder.sources.inputs import repartition_small_scan

SHARD_CNT = 16


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the third of the documents held out from language classifier training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def get_sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Sample three distinct SentencePiece segmentations per document, decoding each as a round-trip check."""
    docs_df = repartition_small_scan(read_table(spark, folder, "documents"))
    return sample_segmentations(
        docs_df, vocabulary_path("piece_bpe_32k.model"), samples=3, alpha=0.5
    )


def find_embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.9, its cluster, and whether to keep it."""
    return find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), threshold=0.9
    )


def predict_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using a model trained without the held-out third."""
    docs_df = repartition_small_scan(read_table(spark, folder, "documents")).withColumn(
        "held_out", is_held_out()
    )
    model = fit_language_model(docs_df.where("NOT held_out"))
    return identify_language(docs_df, model).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = read_table(spark, folder, "pages")
    texts_df = repartition_small_scan(pages_df).select(
        "page_id",
        "url",
        extract_main_text("html", fit_block_weights(pages_df)).alias("text"),
    )
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def get_packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece within cost-balanced sequences of 1,024 tokens."""
    return pack_for_training(read_table(spark, folder, "documents")).drop("ids")


def pack_for_training(docs_df: DataFrame) -> DataFrame:
    """Pack documents into sequences of 1,024 byte-level BPE tokens. Return each piece with its ids and checksum."""
    pieces_df = pack_documents(
        docs_df, vocabulary_path("byte_bpe_50k.json"), end_id=0, capacity=1024
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
        "ids",
    )


def cluster_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents with Jaccard similarity >= 0.85 on four-word shingles."""
    return cluster_similar_documents(
        read_table(spark, folder, "documents"), shingle_words=4, threshold=0.85
    )


def assign_document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot across 16 shards, and report its shard after scaling to 17.

    Rows with the same id, including null, go to the same shard, where text digests determine their slot order.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    docs_df = read_table(spark, folder, "documents").select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    # Materialize the digests so the texts are scanned only once.
    digests_df = stored(docs_df, "text-digests")
    sharded_df = assign_shards(
        digests_df,
        "doc_id",
        equal_weights(SHARD_CNT),
        tie_breakers=["size", "text_crc32"],
    )
    return sharded_df.withColumn(
        "grown_shard", rendezvous_shard(col("doc_id"), equal_weights(SHARD_CNT + 1))
    )


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word spans seen in earlier documents. Return word counts and a digest of the remaining words."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, folder, "documents"), window=13
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def round_trip_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to Arrow files, then read them back and summarize each document."""
    output_dir = new_work_dir(spark, "token-files")
    write_token_files(
        read_table(spark, folder, "documents"),
        output_dir,
        vocabulary_path("word_bpe_49k.json"),
        end_id=2,
    )
    return read_documents(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
