"""Read and write token ids as Arrow IPC files of fixed-length sequences that a trainer can memory-map.

A folder holds one file per range of document ids, and a Parquet `manifest` that lists the files in order.
Each row of a file is one sequence:

- `input_ids`: a fixed-size list of 16-bit ids, or 32-bit ids for a larger vocabulary;
- `attention_mask`: a fixed-size list of booleans, false for the padding at the end of the file;
- `documents`: the `doc_id`, `offset` and `n_tokens` of the documents that start in this sequence.

All record batches except the last have the same number of rows, so the file footer gives random access to any
sequence. Each task attempt writes to a unique file name, and a file is committed only once it is in the manifest.
A lost executor or a speculative task can therefore leave an orphan file, but cannot corrupt the result.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, xxhash64

from larder.llm.arrays import RaggedArray, lengths_to_offsets
from larder.llm.crowds import with_salt
from larder.llm.tasks import (
    BATCH_BYTES,
    select_id_and_text,
    map_partitions,
    read_file,
    estimate_row_bytes,
)
from larder.llm.tokens import encoder_for
from larder.sources.files import Folder

_MANIFEST_SCHEMA = "part long, file string, n_sequences long, n_tokens long"
_DOCUMENT_TYPE = pa.struct(
    [("doc_id", pa.int64()), ("offset", pa.int64()), ("n_tokens", pa.int64())]
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    sequences_per_batch: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids in ascending order of document id.

    `folder` must be accessible from all executors through a PyArrow-supported file system, and must not already
    contain a manifest. A null or empty text is encoded as just `end_id`, and a long text spans multiple sequences.
    Rows with duplicate ids are all written, ordered by text hash, and null ids sort last. Heavily duplicated rows
    are salted across multiple files. Empty input gives an empty manifest. Other columns are ignored.
    """
    if sequence_length < 1 or sequences_per_batch < 1:
        raise ValueError("Sequences and batches cannot be empty.")
    target = Folder(docs.sparkSession, folder)
    df = select_id_and_text(docs, id_column, text_column)
    df = with_salt(
        df, [col("id"), col("text")], estimate_row_bytes("text"), BATCH_BYTES
    )
    sort_keys = [col("id").asc_nulls_last(), xxhash64("text"), col("salt")]
    sorted_df = (
        df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys).drop("salt")
    )
    write_partition = partial(
        _write_part,
        folder=target.path,
        definition=read_file(docs.sparkSession, tokenizer_path),
        end_id=end_id,
        sequence_length=sequence_length,
        sequences_per_batch=sequences_per_batch,
    )
    map_partitions(sorted_df, write_partition, _MANIFEST_SCHEMA).write.parquet(
        target / "manifest", mode="errorifexists"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with `part`, `path`, `n_sequences`, `n_tokens`, `first_sequence` and `first_token`."""
    source = Folder(spark, folder)
    cumulative_window = Window.orderBy("part")
    return (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(source / "manifest")
        .select(
            "part",
            concat(lit(source / ""), "file").alias("path"),
            "n_sequences",
            "n_tokens",
            (F.sum("n_sequences").over(cumulative_window) - col("n_sequences")).alias(
                "first_sequence"
            ),
            (F.sum("n_tokens").over(cumulative_window) - col("n_tokens")).alias(
                "first_token"
            ),
        )
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: `doc_id`, `start` (global token offset, excluding padding), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers. Files are read in parallel, one batch at a time.
    """
    manifest_df = read_manifest(spark, folder)
    files_df = manifest_df.repartitionByRange(
        max(manifest_df.count(), 1), "part"
    ).select("path", "first_token")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenFile(entry["path"]) as file:
                yield from file.documents(entry["first_token"])

    return map_partitions(
        files_df, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader for the sequences in one file. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, path: str):
        file_system, location = _resolve_filesystem(path)
        self._source = file_system.open_input_file(location)
        self._reader = pa.ipc.open_file(self._source)
        self._sequences_per_batch = int(
            self._reader.schema.metadata[b"sequences_per_batch"]
        )

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_: object) -> None:
        self._source.close()

    def __len__(self) -> int:
        last_batch_idx = self._reader.num_record_batches - 1
        return last_batch_idx * self._sequences_per_batch + len(
            self._reader.get_batch(last_batch_idx)
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as read-only views."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        batch_idx, row_idx = divmod(index, self._sequences_per_batch)
        batch = self._reader.get_batch(batch_idx)
        return (
            batch["input_ids"][row_idx].values.to_numpy(),
            batch["attention_mask"][row_idx].values,
        )

    def documents(self, token_offset: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield the file's documents in batches, emitting each document as soon as its last token is read."""
        ids = np.empty(0, "<u4")
        pending_docs = pa.array([], _DOCUMENT_TYPE)
        for batch_idx in range(self._reader.num_record_batches):
            batch = self._reader.get_batch(batch_idx)
            unpadded_ids = (
                batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
            )
            ids = np.concatenate([ids, unpadded_ids.to_numpy()])
            pending_docs = pa.concat_arrays(
                [pending_docs, batch["documents"].flatten()]
            )
            offsets = lengths_to_offsets(pending_docs.field("n_tokens").to_numpy())
            complete_docs = RaggedArray(ids, offsets[offsets <= len(ids)])
            yield pa.record_batch(
                {
                    "doc_id": pending_docs.field("doc_id")[: len(complete_docs)],
                    "start": token_offset + complete_docs.offsets[:-1],
                    "n_tokens": complete_docs.lengths,
                    "ids": complete_docs.to_binary(),
                }
            )
            token_offset += complete_docs.offsets[-1]
            ids = ids[complete_docs.offsets[-1] :]
            pending_docs = pending_docs[len(complete_docs) :]


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow file system and path."""
    if path.startswith("file:") or "://" not in path:
        return LocalFileSystem(use_mmap=True), path.removeprefix("file:")
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def _write_part(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    definition: bytes,
    end_id: int,
    sequence_length: int,
    sequences_per_batch: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's documents to one file, and yield its manifest row."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    encoder = encoder_for(definition)
    id_type = (
        pa.uint16()
        if max(encoder.vocabulary_size - 1, end_id) < 1 << 16
        else pa.uint32()
    )
    batcher = _SequenceBatcher(id_type, sequence_length, sequences_per_batch)
    partition_id = TaskContext.get().partitionId()
    file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.arrow"
    file_system, location = _resolve_filesystem(folder)
    file_system.create_dir(location)
    with file_system.open_output_stream(
        f"{location}/{file_name}"
    ) as sink, pa.ipc.new_file(sink, batcher.schema) as writer:
        for batch in chain([first_batch], batches):
            for full_batch in batcher.add(
                batch["id"], encoder.encode(batch["text"], end_id)
            ):
                writer.write_batch(full_batch)
        for last_batch in batcher.finish():
            writer.write_batch(last_batch)
    num_sequences = -(-batcher.token_cnt // sequence_length)
    yield pa.record_batch(
        {
            "part": [partition_id],
            "file": [file_name],
            "n_sequences": [num_sequences],
            "n_tokens": [batcher.token_cnt],
        }
    )


class _SequenceBatcher:
    """Packs a stream of tokenized documents into record batches with a fixed number of sequences."""

    def __init__(
        self, id_type: pa.DataType, sequence_length: int, sequences_per_batch: int
    ):
        columns = {
            "input_ids": pa.list_(id_type, sequence_length),
            "attention_mask": pa.list_(pa.bool_(), sequence_length),
            "documents": pa.list_(_DOCUMENT_TYPE),
        }
        self.schema = pa.schema(
            columns, metadata={"sequences_per_batch": str(sequences_per_batch)}
        )
        self.token_cnt = 0
        self._length = sequence_length
        self._batch_tokens = sequence_length * sequences_per_batch
        self._ids = np.empty(0, id_type.to_pandas_dtype())
        # Documents that start in the `_ids` buffer, with offsets relative to the start of the buffer.
        self._documents = pa.array([], _DOCUMENT_TYPE)

    def add(self, doc_ids: pa.Array, ids: RaggedArray) -> Iterator[pa.RecordBatch]:
        new_docs = _documents(doc_ids, len(self._ids) + ids.offsets[:-1], ids.lengths)
        self._documents = pa.concat_arrays([self._documents, new_docs])
        self._ids = np.concatenate([self._ids, ids.values.astype(self._ids.dtype)])
        self.token_cnt += len(ids.values)
        while len(self._ids) >= self._batch_tokens:
            yield self._take(self._batch_tokens)

    def finish(self) -> Iterator[pa.RecordBatch]:
        if len(self._ids):
            yield self._take(len(self._ids))

    def _take(self, num_tokens: int) -> pa.RecordBatch:
        ids = np.pad(self._ids[:num_tokens], (0, -num_tokens % self._length))
        doc_ids, offsets, lengths = self._documents.flatten()
        list_offsets = np.searchsorted(
            offsets, np.arange(0, len(ids) + 1, self._length)
        )
        batch_docs = _documents(doc_ids, offsets.to_numpy() % self._length, lengths)[
            : list_offsets[-1]
        ]
        self._documents = _documents(
            doc_ids, pc.subtract(offsets, num_tokens), lengths
        )[list_offsets[-1] :]
        self._ids = self._ids[num_tokens:]
        columns = [
            pa.FixedSizeListArray.from_arrays(ids, self._length),
            pa.FixedSizeListArray.from_arrays(
                np.arange(len(ids)) < num_tokens, self._length
            ),
            pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), batch_docs),
        ]
        return pa.record_batch(columns, schema=self.schema)


def _documents(doc_ids: pa.Array, offsets: object, lengths: object) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [doc_ids, offsets, lengths], fields=list(_DOCUMENT_TYPE)
    )
