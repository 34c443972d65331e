"""Language identification with a string kernel.

The kernel counts the character n-grams that two texts share, over a range of lengths, normalised by the geometric
mean of their individual counts. A few training texts serve as Nystroem landmarks, and a one-vs-rest kernel ridge
regression is solved for each language in the space they span. Tasks accumulate the normal equations, whose size
depends only on the number of landmarks.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelscope.llm.columns import unused_column_names, text_or_empty, utf8_bytes
from channelscope.llm.sampling import balanced_sample
from channelscope.llm.sorted_sets import sorted_unique
from channelscope.sources.workspace import stage, staging_scope

UNDETERMINED = "und"
TEXTS_PER_MATMUL = 32
FITTING_TASKS = 8
_LETTER = r"\p{L}"
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SpectrumKernel:
    """A character n-gram kernel. N-grams are hashed to ``hash_bits`` bits, which bounds the model size."""

    shortest: int = 1
    longest: int = 4
    hash_bits: int = 20

    def ngrams(self, text: bytes) -> np.ndarray:
        """Return the distinct n-gram hashes of the full text, lowercased and padded with a space at each end."""
        code_points = np.frombuffer(
            f" {text.decode(errors='replace').lower()} ".encode("utf-32-le"), np.uint32
        )
        hashes_by_length = [code_points * _GOLDEN_RATIO]
        for length in range(1, self.longest):
            prefix_hashes = hashes_by_length[-1][:-1]
            hashes_by_length.append(
                ((prefix_hashes ^ (prefix_hashes >> 15)) + code_points[length:])
                * _GOLDEN_RATIO
            )
        return sorted_unique(
            np.concatenate(hashes_by_length[self.shortest - 1 :])
            >> (32 - self.hash_bits)
        )

    def products(
        self, texts: Iterable[pa.Scalar], vocabulary: np.ndarray, matrix: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of L2-normalised presence vectors multiplied by ``matrix`` (one row per vocabulary n-gram)."""
        vocab_index = np.full(1 << self.hash_bits, -1, np.int32)
        vocab_index[vocabulary] = np.arange(len(vocabulary))
        vocab_to_column = np.empty(len(vocabulary), np.int32)
        for batch in itertools.batched(texts, TEXTS_PER_MATMUL):
            ngram_indices = [vocab_index[self.ngrams(text.as_py())] for text in batch]
            in_vocab_indices = [indices[indices >= 0] for indices in ngram_indices]
            active_indices = sorted_unique(np.concatenate(in_vocab_indices))
            vocab_to_column[active_indices] = np.arange(len(active_indices))
            presence = np.zeros((len(batch), len(active_indices)), np.float32)
            for row, indices in zip(presence, in_vocab_indices, strict=True):
                row[vocab_to_column[indices]] = 1
            yield presence @ matrix[active_indices] / np.sqrt(
                [[max(len(indices), 1)] for indices in ngram_indices]
            )


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted language classifier.

    ``weights`` is the landmark presence matrix times the dual coefficients, with shape (n-grams, languages).
    """

    languages: Sequence[str]
    spectrum: SpectrumKernel
    vocabulary: np.ndarray
    weights: np.ndarray


def _build_landmark_presence(
    landmarks_df: DataFrame, spectrum: SpectrumKernel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the landmarks' n-gram vocabulary and a boolean presence matrix of shape (n-grams, landmarks)."""

    @F.arrow_udf("binary")
    def extract_ngrams(texts: pa.Array) -> pa.Array:
        return pa.array(
            [spectrum.ngrams(text.as_py()).tobytes() for text in texts], pa.binary()
        )

    ngram_sets = [
        np.frombuffer(row[0], np.uint32)
        for row in sorted(landmarks_df.select(extract_ngrams("text")).collect())
    ]
    vocabulary = sorted_unique(np.concatenate(ngram_sets))
    presence = np.zeros((len(vocabulary), len(ngram_sets)), bool)
    for landmark_index, ngram_hashes in enumerate(ngram_sets):
        presence[np.searchsorted(vocabulary, ngram_hashes), landmark_index] = True
    return vocabulary, presence


def _compute_normal_equations(
    sample_df: DataFrame,
    languages: Sequence[str],
    spectrum: SpectrumKernel,
    vocabulary: np.ndarray,
    presence: np.ndarray,
) -> np.ndarray:
    """Return [K'K | K'Y], where K holds the sample's inner products with the landmarks and Y its one-hot labels."""
    landmarks_broadcast = sample_df.sparkSession.sparkContext.broadcast(
        (vocabulary, presence)
    )
    shape = presence.shape[1], presence.shape[1] + len(languages)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            kernel = np.vstack(
                list(spectrum.products(batch["text"], *landmarks_broadcast.value))
            )
            targets = np.equal.outer(
                batch["label"].to_numpy(zero_copy_only=False),
                np.array(languages, object),
            )
            sums += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = (
        sample_df.repartition(FITTING_TASKS)
        .mapInArrow(compute_partial_sums, "sums binary")
        .collect()
    )
    landmarks_broadcast.destroy()
    return sum(np.frombuffer(row.sums).reshape(shape) for row in partial_sums)


def _solve_dual_coefficients(
    presence: np.ndarray, normal_equations: np.ndarray, ridge: float
) -> np.ndarray:
    """Solve ridge regression on Nystroem features, dropping the near-zero eigenvalues caused by duplicate landmarks."""
    blocks = (
        block.astype(np.float64)
        for block in np.array_split(presence, len(presence) // 4_096 + 1)
    )
    overlaps = sum(block.T @ block for block in blocks)
    scale = np.maximum(np.diag(overlaps), 1)[:, None] ** -0.5
    eigenvalues, eigenvectors = np.linalg.eigh(scale * overlaps * scale.T)
    is_nonzero = eigenvalues > 1e-9 * eigenvalues[-1]
    projection = scale * eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    gram, targets = np.hsplit(normal_equations, [len(normal_equations)])
    regularised_gram = projection.T @ gram @ projection + ridge * np.eye(
        is_nonzero.sum()
    )
    return projection @ np.linalg.solve(regularised_gram, projection.T @ targets)


def fit_language_classifier(
    labelled_df: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    spectrum: SpectrumKernel = SpectrumKernel(),
    num_landmarks: int = 256,
    ridge: float = 0.01,
    max_training_rows: int = 12_000,
    seed: int = 0,
) -> LanguageClassifier:
    """Fit a classifier on at most ``max_training_rows`` full texts, sampled by hash with an equal quota per language.

    ``num_landmarks`` is also split equally, with at least one landmark per language. Rows with no label or no
    letters are excluded. If no rows remain, the classifier always predicts ``und``.
    """
    valid_df = labelled_df.filter(text_or_empty(text_col).rlike(_LETTER))
    training_df = valid_df.select(
        utf8_bytes(text_col).alias("text"),
        valid_df[label_col].cast("string").alias("label"),
    )
    with staging_scope(labelled_df.sparkSession):
        sample_df = stage(
            balanced_sample(
                training_df, F.col("text"), "label", max_training_rows, seed
            )
        )
        languages = sorted(
            row.label for row in sample_df.filter("draw = 1").select("label").collect()
        )
        if not languages:
            return LanguageClassifier(
                [UNDETERMINED], spectrum, np.empty(0, np.uint32), np.empty((0, 1))
            )
        landmarks_df = sample_df.filter(
            F.col("draw") <= max(num_landmarks // len(languages), 1)
        )
        vocabulary, presence = _build_landmark_presence(landmarks_df, spectrum)
        normal_equations = _compute_normal_equations(
            sample_df, languages, spectrum, vocabulary, presence
        )
    coefficients = _solve_dual_coefficients(presence, normal_equations, ridge)
    weights = np.vstack(
        [
            block @ coefficients
            for block in np.array_split(presence, len(presence) // 4_096 + 1)
        ]
    )
    return LanguageClassifier(languages, spectrum, vocabulary, weights)


def with_language(
    docs: DataFrame, classifier: LanguageClassifier, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the highest regression output clipped to [0, 1], without a shuffle.

    Prediction uses the full text and no other column. Text that is null or has no letters gets ``und`` with score 0,
    as does all text if the classifier has no trained languages. Ties go to the first language in code point order,
    duplicate rows get the same prediction, and empty input returns no rows. Existing ``lang_pred`` and ``score``
    columns are overwritten.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (classifier.vocabulary, classifier.weights)
    )
    languages = list(classifier.languages)
    spectrum = classifier.spectrum

    @F.arrow_udf("lang_pred string, score double")
    def classify(texts: pa.Array) -> pa.Array:
        scores = np.vstack(list(spectrum.products(texts, *model_broadcast.value)))
        predictions = pa.array(languages).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predictions, scores.max(axis=1).clip(0, 1).round(6)],
            ["lang_pred", "score"],
        )

    prediction_col, has_letter_col = unused_column_names(docs, "answer", "has_letter")
    predictions_df = docs.withColumns(
        {
            prediction_col: classify(utf8_bytes(text_col)),
            has_letter_col: text_or_empty(text_col).rlike(_LETTER),
        }
    )
    result_columns = {
        "lang_pred": F.when(
            F.col(has_letter_col), F.col(prediction_col).lang_pred
        ).otherwise(UNDETERMINED),
        "score": F.when(F.col(has_letter_col), F.col(prediction_col).score).otherwise(
            0.0
        ),
    }
    return predictions_df.withColumns(result_columns).drop(
        prediction_col, has_letter_col
    )
