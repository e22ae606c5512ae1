import random
import shutil
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from larder.llm import queries
from larder.llm.token_files import (
    TokenFile,
    read_documents,
    read_manifest,
    write_token_files,
)
from larder.llm.tokens import vocabulary_path
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, fetch_sql_rows

TOKENIZER_PATH = vocabulary_path("word_bpe_49k.json")


def stream(rows, end_id=2):
    """Tokenize pre-sorted rows and return the expected `(doc_id, start, n_tokens, ids)` for each."""
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    token_arrays = [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id], "<u4"
        )
        for _, text in rows
    ]
    starts = accumulate(map(len, token_arrays), initial=0)
    return [
        (row[0], start, len(ids), ids.tobytes())
        for row, start, ids in zip(rows, starts, token_arrays, strict=False)
    ]


@pytest.mark.parametrize(("end_id", "id_type"), [(2, np.uint16), (70_000, np.uint32)])
def test_documents_and_sequences_round_trip(
    spark, tmp_path, many_slices, end_id, id_type
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 5000),
        *(generate_text(rng, rng.randrange(40)) for _ in range(80)),
    ]
    rows = [
        *enumerate(texts, -3),
        (2**62 + 1, "twice"),
        (2**62 + 1, "twice"),
        (None, "last"),
    ]
    output_dir = tmp_path / "token files"
    docs_df = documents(
        spark, rng.sample(rows, len(rows)), clashing=["id", "part", "start"]
    )
    write_token_files(
        docs_df,
        str(output_dir),
        TOKENIZER_PATH,
        end_id,
        sequence_length=16,
        sequences_per_batch=5,
    )
    # Simulate an orphan file left by a failed task attempt.
    shutil.copy(
        next(output_dir.glob("*.arrow")), output_dir / "tokens-000000-stray.arrow"
    )
    expected = stream(rows, end_id)
    assert_rows(read_documents(spark, str(output_dir)), expected)

    manifest = read_manifest(spark, str(output_dir)).orderBy("part").collect()
    assert len(manifest) > 1
    unpadded = []
    for entry in manifest:
        with TokenFile(entry.path) as file:
            assert (len(file), len(unpadded)) == (
                entry.n_sequences,
                entry.first_sequence,
            )
            allocated = pa.total_allocated_bytes()
            sequences = [file[index] for index in reversed(range(len(file)))]
            assert pa.total_allocated_bytes() <= allocated
            assert {
                (len(ids), len(mask), ids.dtype.type) for ids, mask in sequences
            } == {(16, 16, id_type)}
            unpadded += [ids[mask.to_pylist()] for ids, mask in reversed(sequences)]
    assert np.concatenate(unpadded).astype("<u4").tobytes() == b"".join(
        row[3] for row in expected
    )


def test_heavily_duplicated_row_is_distributed_across_files(
    spark, tmp_path, many_slices
):
    num_duplicates = 600
    row = (5, "wide" + " " * 10_000 + "apart")
    docs_df = spark.range(num_duplicates).select(
        lit(row[0]).alias("doc_id"), lit(row[1]).alias("text")
    )
    write_token_files(docs_df, str(tmp_path), TOKENIZER_PATH, 2, sequence_length=16)
    assert_rows(read_documents(spark, str(tmp_path)), stream([row] * num_duplicates))
    token_counts = [
        entry.n_tokens for entry in read_manifest(spark, str(tmp_path)).collect()
    ]
    assert max(token_counts) < sum(token_counts) / 4


def test_empty_input_writes_empty_manifest_that_is_not_overwritten(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), TOKENIZER_PATH, 2)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            documents(spark, [(1, "a")]), str(tmp_path), TOKENIZER_PATH, 2
        )
    assert read_documents(spark, str(tmp_path)).isEmpty()


def test_query_tokenizes_all_documents_in_id_order(spark, data_dir):
    expected = stream(
        fetch_sql_rows("SELECT doc_id, text FROM documents ORDER BY doc_id", data_dir)
    )
    assert_rows(
        queries.round_trip_token_ids(spark, data_dir),
        [(*row[:3], zlib.crc32(row[3])) for row in expected],
    )
