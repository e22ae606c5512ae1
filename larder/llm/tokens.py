"""Tokenize text with a `tokenizers` file, caching token ids to avoid re-encoding repeated words."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from larder.llm.arrays import RaggedArray, lengths_to_offsets
from larder.llm.words import hash_words

_MAX_MEMO_BYTES = 64 * 1024 * 1024
_CACHE_SLOTS = 1 << 23
_WORDS_PER_CALL = 2000

# UTF-8 lead bytes of the non-ASCII Unicode whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_PUNCTUATION = b",.!?;:"
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

# Tokenizer steps whose output is unchanged if the text is split before the last whitespace character
# preceding a word, or between a letter and punctuation.
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
_WORD_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "ByteLevel", "add_prefix_space": False},
)
_COLLAPSE_WHITESPACE_STEP = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


@lru_cache(maxsize=1)
def encoder_for(definition: bytes) -> Encoder:
    """Return the per-process encoder for a tokenizer file. Its word cache is reused across tasks."""
    return Encoder(definition)


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    Most words in a corpus repeat, so texts are split into words and only cache misses are tokenized.
    Falls back to encoding whole texts if the tokenizer is not known to support per-word encoding.
    """

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self.works_by_word = _supports_per_word_encoding(config)
        # Added tokens must not be split. They also end the preceding text, changing how its whitespace is grouped.
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        self._marks = set(_PUNCTUATION).difference(*added_tokens)
        ambiguous_bytes = [
            *_UNICODE_SPACE_LEAD_BYTES,
            *(token[0] for token in added_tokens),
        ]
        self._starts_word = (np.arange(256) > ord(" ")) & ~np.isin(
            np.arange(256), ambiguous_bytes
        )
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._forget()

    def encode(self, texts: pa.Array | pa.ChunkedArray, end_id: int) -> RaggedArray:
        """Return each text's token ids followed by `end_id`, as little-endian uint32. Nulls are treated as empty."""
        text_bytes = RaggedArray.of_bytes(texts)
        boundaries = self._word_edges(text_bytes)
        words = (
            RaggedArray(text_bytes.values, boundaries).to_binary().dictionary_encode()
        )
        codes = RaggedArray(
            words.indices.to_numpy(), np.searchsorted(boundaries, text_bytes.offsets)
        )
        ids = codes.expand(self._ids_of(words.dictionary))
        return RaggedArray(
            np.insert(ids.values, ids.offsets[1:], end_id),
            lengths_to_offsets(ids.lengths + 1),
        )

    def _word_edges(self, text_bytes: RaggedArray) -> np.ndarray:
        data = text_bytes.values
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.works_by_word:
            whitespace_positions = _find_positions(b" \n", data[:-1])
            is_boundary[whitespace_positions] = self._starts_word[
                data[whitespace_positions + 1]
            ]
            is_boundary[text_bytes.offsets - 1] = False
            punctuation_positions = _find_positions(self._marks, data)
            is_boundary[punctuation_positions] = _IS_LETTER[
                data[punctuation_positions - 1]
            ]
        is_boundary[text_bytes.offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: pa.BinaryArray) -> RaggedArray:
        """Return the token ids of distinct words, using a direct-mapped cache indexed by word hash."""
        if self._words.nbytes + self._ids.nbytes > _MAX_MEMO_BYTES:
            self._forget()
        slots = (hash_words(words) % _CACHE_SLOTS).astype(np.intp)
        rows = self._rows[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._words.rows.take(rows).to_binary(), words)
        )
        # Don't evict on a collision, since words seen early tend to be the most frequent.
        empty_slot_misses = misses[rows[misses] == 0]
        rows[misses] = len(self._words.rows) + np.arange(len(misses))
        for start in range(0, len(misses), _WORDS_PER_CALL):
            self._learn(words.take(misses[start : start + _WORDS_PER_CALL]))
        self._rows[slots[empty_slot_misses]] = rows[empty_slot_misses]
        return self._ids.rows.take(rows)

    def _learn(self, words: pa.BinaryArray) -> None:
        texts = words.view(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(texts)
        )
        self._ids.extend(
            RaggedArray(np.array(encoding.ids, "<u4"), lengths_to_offsets(lengths))
        )
        self._words.extend(RaggedArray.of_bytes(words))

    def _forget(self) -> None:
        self._rows = np.zeros(_CACHE_SLOTS, np.int32)
        self._words, self._ids = _RaggedBuffer("u1"), _RaggedBuffer("<u4")


class _RaggedBuffer:
    """A growable ragged array that over-allocates to avoid a full copy on every append. Row 0 is empty."""

    def __init__(self, kind: str):
        self._values = np.empty(0, kind)
        self._offsets = np.zeros(2, np.int64)
        self.rows = RaggedArray(self._values, self._offsets)

    @property
    def nbytes(self) -> int:
        return self.rows.values.nbytes + self.rows.offsets.nbytes

    def extend(self, batch: RaggedArray) -> None:
        self._values, values = _append_to_buffer(
            self._values, len(self.rows.values), batch.values
        )
        self._offsets, offsets = _append_to_buffer(
            self._offsets, len(self.rows), batch.offsets + len(self.rows.values)
        )
        self.rows = RaggedArray(values, offsets)


def _find_positions(target_bytes: Iterable[int], data: np.ndarray) -> np.ndarray:
    is_match = np.zeros(len(data), bool)
    for byte in target_bytes:
        is_match |= data == byte
    return np.flatnonzero(is_match)


def _append_to_buffer(
    buffer: np.ndarray, start: int, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Write `values` at `start`, growing `buffer` if needed. Return the buffer and a view of its used portion."""
    end = start + len(values)
    if end > len(buffer):
        buffer, old_buffer = np.empty(2 * end, buffer.dtype), buffer
        buffer[:start] = old_buffer[:start]
    buffer[start:end] = values
    return buffer, buffer[:end]


def _supports_per_word_encoding(config: dict) -> bool:
    steps = _steps(config["normalizer"], "normalizers") + _steps(
        config["pre_tokenizer"], "pretokenizers"
    )
    splitters = [step for step in steps if _matches_any(step, _WORD_SPLITTERS)]
    drops_whitespace = any(step["type"] != "ByteLevel" for step in splitters)
    safe_steps = (
        *_WORD_SPLITTERS,
        *_WORD_LOCAL_STEPS,
        *([_COLLAPSE_WHITESPACE_STEP] if drops_whitespace else []),
    )
    token_spans_whitespace = any(
        token["lstrip"] or token["rstrip"] or any(map(str.isspace, token["content"]))
        for token in config["added_tokens"]
    )
    return (
        bool(splitters)
        and all(_matches_any(step, safe_steps) for step in steps)
        and not token_spans_whitespace
    )


def _steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _matches_any(step: dict, patterns: tuple[dict, ...]) -> bool:
    return any(
        all(step.get(name) == value for name, value in pattern.items())
        for pattern in patterns
    )
