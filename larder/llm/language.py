"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword, and each bit of the code splits the languages into two classes. One binary
classifier per bit scores a text's byte n-grams. The prediction is the language with the nearest codeword under
loss-weighted decoding (Escalera, Pujol and Radeva, "On the Decoding Process in Ternary Error-Correcting
Output Codes", 2010): each bit contributes its classifier's logistic loss, weighted by that classifier's
accuracy for the language. A text that is nearly as close to a second codeword is flagged as ambiguous.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from larder.llm.arrays import RaggedArray
from larder.llm.learning import fit_logistic, logistic_loss, sampling_rank
from larder.llm.tasks import to_valid_utf8, map_column, map_partitions

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Keep ASCII letters and all bytes of non-ASCII characters; map everything else to a space.
_BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint32,
)
_UNSEEN_SHARE = 0.01
# N-grams within a text are highly correlated, so cap the effective sample size regardless of text length.
_MAX_OBSERVATIONS = 100
_MAX_EXHAUSTIVE_LANGUAGES = 6
_BATCH_BYTES = 256 * 1024


@dataclass(frozen=True)
class LanguageModel:
    """An ECOC codebook and its per-bit classifiers. At most 42 MB in size (80 bits with 2^17 weights each)."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    """1 or -1 for each language and bit."""
    ngram_weights: np.ndarray
    """The log-likelihood ratio for each bit and hashed n-gram."""
    calibration: np.ndarray
    """Per-bit coefficients that convert the bit's evidence and the text's confidence factor to log-odds."""
    reliability: np.ndarray
    """Per-language weight of each bit in the decoding distance."""

    def classify(self, texts: pa.Array, ambiguity_ratio: float) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        is_ambiguous = np.zeros(len(texts), bool)
        valid_indices = np.flatnonzero(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        if len(self.languages) == 1:
            labels[valid_indices], scores[valid_indices] = self.languages[0], 1.0
        elif self.languages and len(valid_indices):
            distances = self._distances(
                _compute_evidence(texts.take(valid_indices), self.ngram_weights)
            )
            nearest, second_nearest = np.sort(distances, axis=1)[:, :2].T
            labels[valid_indices] = np.array(self.languages, object)[
                distances.argmin(axis=1)
            ]
            # Two codewords differ in about half their bits, so twice the distance gap is those bits' mean log-odds.
            scores[valid_indices] = 1 / np.exp(2 * (nearest[:, None] - distances)).sum(
                axis=1
            )
            is_ambiguous[valid_indices] = nearest >= ambiguity_ratio * second_nearest
        columns = [pa.array(labels, pa.string()), scores, is_ambiguous]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "ambiguous"])

    def _distances(self, evidence: np.ndarray) -> np.ndarray:
        margins = _compute_margins(evidence, self.calibration)
        losses = (
            logistic_loss(margins * codeword) * weights
            for codeword, weights in zip(self.codewords, self.reliability)
        )
        return np.column_stack([loss.sum(axis=1) for loss in losses])


def fit_language_model(
    train_df: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    calibration_size: int = 1000,
) -> LanguageModel:
    """Fit a language classifier on labeled rows whose text contains a letter. Other rows and columns are ignored.

    N-grams are counted over the full text of all those rows. Calibration and reliability weights are then fitted
    on a balanced sample of at most `calibration_size` times the number of languages. Raises `ValueError` if
    there are more than `MAX_LANGUAGES` distinct labels.
    """
    df = train_df.select(
        to_valid_utf8(label_column).alias("lang"),
        to_valid_utf8(text_column).alias("text"),
    )
    df = df.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    text_counts = dict(
        df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"Column {label_column} has more than {MAX_LANGUAGES} values.")
    languages = tuple(text_counts)
    codewords = build_codebook(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, codewords, *[np.empty(0)] * 3)

    df = df.select(
        (array_position(lit(list(languages)), col("lang")) - 1).alias("language"),
        "text",
    )
    ngram_weights = _fit_bit_weights(_count_ngrams(df, len(languages)), codewords)

    sample = _collect_balanced_sample(
        df, list(text_counts.values()), calibration_size, ngram_weights
    )
    labels = np.array([row.language for row in sample], int)
    evidence = np.array([row.evidence for row in sample]).reshape(
        len(sample), codewords.shape[1] + 1
    )
    return LanguageModel(
        languages, codewords, ngram_weights, *_calibrate(evidence, labels, codewords)
    )


def identify_language(
    docs_df: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    ambiguity_ratio: float = 0.5,
) -> DataFrame:
    """Add `lang_pred`, `score` (0 to 1) and `ambiguous` columns, computed only from each row's full text.

    A text is ambiguous if its distance to the nearest codeword is at least `ambiguity_ratio` times its distance
    to the second nearest. Ties are broken by language name. Null texts and texts without letters get `und`,
    score 0 and `ambiguous` false, as do all texts if the model has no languages. Duplicate rows get identical
    results, and empty input gives empty output. Existing columns with these three names are overwritten; all
    other columns are preserved.
    """
    classify = partial(model.classify, ambiguity_ratio=ambiguity_ratio)
    schema = "struct<lang_pred: string, score: double, ambiguous: boolean>"
    prediction = map_column(to_valid_utf8(text_column), classify, schema, _BATCH_BYTES)
    return docs_df.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "ambiguous")}
    )


def build_codebook(num_languages: int) -> np.ndarray:
    """Build well-separated codewords: an exhaustive code for few languages, else the best of many random codes."""
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    balanced_code = np.tile(
        2 * (np.arange(num_languages)[:, None] % 2) - 1,
        math.ceil(10 * math.log2(num_languages)),
    )
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def _hash_ngrams(texts: pa.Array) -> Iterator[RaggedArray]:
    """Yield each text's hashed byte n-grams, one array per n-gram length. Runs of non-letters are skipped."""
    padding = " " * (_MAX_NGRAM_LENGTH - 1)
    text_bytes = RaggedArray.of_bytes(
        pc.binary_join_element_wise(pc.utf8_lower(texts).cast(pa.string()), padding, "")
    )
    normalized = np.concatenate(
        [
            np.full(len(padding), ord(" "), np.uint32),
            _BYTE_NORMALIZATION_TABLE[text_bytes.values],
        ]
    )
    windows = np.zeros(len(text_bytes.values), np.uint32)
    for start in range(_MAX_NGRAM_LENGTH):
        windows = windows << 8 | normalized[start : start + len(windows)]
    contexts = RaggedArray(windows, text_bytes.offsets).where(
        windows & 0xFFFF != int.from_bytes(b"  ")
    )
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        features = (
            contexts.values & (1 << 8 * length) - 1
        ) * _HASH_MULTIPLIER >> 32 - _FEATURE_BITS
        yield RaggedArray(features.astype(np.intp), contexts.offsets)


def _count_ngrams(df: DataFrame, num_languages: int) -> np.ndarray:
    """Count hashed n-grams per language. The size of the result is independent of the corpus size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(1 << _FEATURE_BITS, np.int64))
        for batch in batches:
            for language in batch["language"].unique().to_pylist():
                for ngrams in _hash_ngrams(
                    batch["text"].filter(pc.equal(batch["language"], language))
                ):
                    counts[language] += np.bincount(
                        ngrams.values, minlength=1 << _FEATURE_BITS
                    )
        for language, ngram_counts in counts.items():
            feature_ids = np.flatnonzero(ngram_counts)
            yield pa.record_batch(
                {
                    "cell": language << _FEATURE_BITS | feature_ids,
                    "total": ngram_counts[feature_ids],
                }
            )

    partial_counts_df = map_partitions(
        df, count_partition, "cell long, total long", 4 * _BATCH_BYTES
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    )
    dense_counts = np.zeros(num_languages << _FEATURE_BITS, np.float32)
    dense_counts[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    return dense_counts.reshape(num_languages, -1)


def _fit_bit_weights(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Fit naive Bayes weights per bit. Languages within a class are weighted equally, regardless of text count."""
    frequencies = (
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        + _UNSEEN_SHARE / counts.shape[1]
    )
    positive, negative = (
        (mask / mask.sum(axis=0)).T.astype(np.float32)
        for mask in (codewords > 0, codewords < 0)
    )
    return np.log(positive @ frequencies) - np.log(negative @ frequencies)


def _compute_evidence(texts: pa.Array, ngram_weights: np.ndarray) -> np.ndarray:
    """Return one row per text: each bit's mean n-gram weight times a confidence factor, followed by that factor."""
    sums = np.zeros((len(ngram_weights), len(texts)))
    ngram_counts = np.zeros(len(texts))
    for ngrams in _hash_ngrams(texts):
        ngram_counts += ngrams.lengths
        for bit, weights in enumerate(ngram_weights):
            sums[bit] += RaggedArray(
                weights.take(ngrams.values), ngrams.offsets
            ).reduce(np.add, 0)
    ngram_counts = np.maximum(ngram_counts, 1)
    confidence = (1 / ngram_counts + 1 / _MAX_OBSERVATIONS) ** -0.5
    return np.column_stack([*(sums / ngram_counts * confidence), confidence])


def _collect_balanced_sample(
    df: DataFrame, text_counts: list[int], sample_size: int, ngram_weights: np.ndarray
) -> list[Row]:
    """Collect `language` and `evidence` for about `sample_size` distinct texts per language."""
    # Each text's expected rank in a random ordering of the texts in its language.
    ranked_df = df.withColumn(
        "place", sampling_rank("text") * lit(text_counts)[col("language")]
    )
    evidence = map_column(
        "text",
        partial(_compute_evidence_lists, ngram_weights=ngram_weights),
        "array<double>",
        _BATCH_BYTES,
    )
    sample_df = (
        ranked_df.where(col("place") < sample_size)
        .select("place", "language", evidence.alias("evidence"))
        .distinct()
    )
    return (
        sample_df.orderBy("place", "language")
        .limit(sample_size * len(text_counts))
        .collect()
    )


def _compute_evidence_lists(texts: pa.Array, ngram_weights: np.ndarray) -> pa.Array:
    evidence = _compute_evidence(texts, ngram_weights)
    return RaggedArray(
        evidence.ravel(), np.arange(len(texts) + 1) * evidence.shape[1]
    ).to_lists()


def _compute_margins(evidence: np.ndarray, calibration: np.ndarray) -> np.ndarray:
    return evidence[:, :-1] * calibration[:, 0] + evidence[:, -1:] * calibration[:, 1]


def _calibrate(
    evidence: np.ndarray, labels: np.ndarray, codewords: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each bit's logistic calibration, and per-language bit weights proportional to accuracy on that language."""
    targets = codewords[labels]
    prior = np.array([1.0, 0.0])
    calibration = np.array(
        [
            fit_logistic(evidence[:, [bit, -1]], targets[:, bit], prior, 1.0)
            for bit in range(codewords.shape[1])
        ]
    )
    correct_counts = np.ones(codewords.shape)
    np.add.at(
        correct_counts, labels, _compute_margins(evidence, calibration) * targets > 0
    )
    return calibration, correct_counts / correct_counts.sum(axis=1, keepdims=True)
