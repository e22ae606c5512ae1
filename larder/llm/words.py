"""Compute 64-bit hashes of the words and word n-grams in a batch of texts.

A word is a maximal run of characters other than ASCII whitespace (space, and tab through carriage return).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from larder.llm.arrays import GOLDEN_GAMMA, RaggedArray, mix64, lengths_to_offsets


def hash_words(words: pa.BinaryArray) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )


@dataclass(frozen=True)
class WordBatch:
    """The dictionary-encoded words of a batch of texts."""

    text_bytes: RaggedArray
    byte_starts: np.ndarray
    """The start offset of each word in `text_bytes.values`."""
    codes: RaggedArray
    """Each text's words, as indices into `vocabulary`."""
    vocabulary: np.ndarray
    """The hashes of the batch's distinct words."""

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> WordBatch:
        text_bytes = RaggedArray.of_bytes(texts)
        data = text_bytes.values
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        continues_word = np.zeros(len(data) + 1, bool)
        np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
        continues_word[text_bytes.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

        encoded = (
            RaggedArray(data[in_word], lengths_to_offsets(ends - starts))
            .to_binary()
            .dictionary_encode()
        )
        codes = RaggedArray(
            encoded.indices.to_numpy(), np.searchsorted(starts, text_bytes.offsets)
        )
        return cls(text_bytes, starts, codes, hash_words(encoded.dictionary))

    def remaining(self) -> np.ndarray:
        """Return, for each word, the number of words remaining in its text, including itself."""
        return np.repeat(self.codes.offsets[1:], self.codes.lengths) - np.arange(
            len(self.codes.values)
        )

    def ngram_hashes(self, starts: np.ndarray, ngram_size: int) -> np.ndarray:
        """Hash the n-gram of `ngram_size` words beginning at each word index in `starts`."""
        word_hashes = self.vocabulary[self.codes.values]
        hashes = np.full(len(starts), ngram_size, np.uint64)
        for offset in range(ngram_size):
            hashes *= GOLDEN_GAMMA
            hashes ^= hashes >> 32
            hashes += word_hashes[offset:].take(starts)
        return mix64(hashes)
