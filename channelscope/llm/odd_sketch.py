"""Shingle sets, MinHash signatures, and the LSH band keys and odd sketches derived from the signatures.

An odd sketch is a bitmap in which every MinHash sample flips one bit. Samples that two documents share cancel
in the XOR of their sketches, so the Hamming distance estimates how many samples differ. The estimate is most
precise at high similarity (Mitzenmacher, Pagh and Pham, 2014).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from channelscope.llm.sorted_sets import sorted_unique

SHINGLES_PER_BATCH = 512
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SUMMARY_SCHEMA = (
    "n_shingles long, fingerprint binary, buckets array<long>, sketch array<long>"
)


def _update_hashes(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix one more value into each running 64-bit hash."""
    return ((state ^ (state >> 29)) + values) * _GOLDEN_RATIO


def _to_long_list_array(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows).view(np.int64))


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and shingling, LSH and sketch parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no band with probability 2.3e-6, and its sketch
    distance exceeds the mean by ``tolerance`` standard deviations with probability about 1e-6. Both false-negative
    rates fall quickly above the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    bands: int = 48
    band_rows: int = 5
    sketch_words: int = 16
    tolerance: float = 5.0
    seed: int = 0

    @property
    def samples(self) -> int:
        return self.bands * self.band_rows

    @property
    def sketch_bits(self) -> int:
        return 64 * self.sketch_words

    @property
    def max_sketch_distance(self) -> int:
        """The largest plausible Hamming distance between the sketches of a pair at the threshold."""
        flips = 2 * self.samples * (1 - self.threshold)
        slope = math.exp(-2 * flips / self.sketch_bits)
        sampling_variance = slope**2 * 2 * flips * self.threshold
        collision_variance = self.sketch_bits / 4 * (1 - slope**2) - flips * slope**2
        expected_distance = self.sketch_bits / 2 * (1 - slope)
        return math.ceil(
            expected_distance
            + self.tolerance * math.sqrt(sampling_variance + collision_variance)
        )

    def estimate(self, distance: int) -> float:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        parity_bias = 1 - 2 * distance / self.sketch_bits
        return (
            max(1 + self.sketch_bits / (4 * self.samples) * math.log(parity_bias), 0.0)
            if parity_bias > 0
            else 0.0
        )

    def sketches_agree(self, left_col: str, right_col: str) -> Column:
        """Check whether two sketch columns are similar enough to warrant exact verification."""
        bit_counts = (
            f"bit_count({left_col}[{word}] ^ {right_col}[{word}])"
            for word in range(self.sketch_words)
        )
        return F.expr(" + ".join(bit_counts)) <= self.max_sketch_distance

    def is_link[Sizes: (Column, np.ndarray)](
        self, intersection_size: Sizes, total_size: Sizes
    ) -> Sizes:
        """Test the Jaccard threshold in exact integer arithmetic. ``total_size`` is the sum of both set sizes."""
        threshold = Fraction(str(self.threshold))
        return (
            intersection_size * threshold.denominator
            >= (total_size - intersection_size) * threshold.numerator
        )

    def shingle_set(self, text: bytes) -> np.ndarray:
        """Return distinct 64-bit hashes of ASCII-lowercased word shingles. Texts below the width form one shingle."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        shingles = word_hashes[: len(word_hashes) - width + 1]
        for start in range(1, width):
            shingles = _update_hashes(
                shingles, word_hashes[start : start + len(shingles)]
            )
        return sorted_unique(shingles)

    def _min_hashes(self, shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature using permutations of the odd 32-bit integers, in CPU-cache-sized batches."""
        values = (shingles >> 32).astype(np.uint32) | 1
        signature = np.full(self.samples, 2**32 - 1, np.uint32)
        for start in range(0, len(values), SHINGLES_PER_BATCH):
            signature = np.minimum(
                signature,
                (values[start : start + SHINGLES_PER_BATCH, None] * multipliers).min(
                    axis=0
                ),
            )
        return signature

    def _buckets(self, signatures: np.ndarray) -> np.ndarray:
        band_keys = np.arange(1, self.bands + 1, dtype=np.uint64) * _GOLDEN_RATIO
        for row in range(self.band_rows):
            band_keys = _update_hashes(band_keys, signatures[:, row :: self.band_rows])
        return band_keys

    def _sketches(self, signatures: np.ndarray) -> np.ndarray:
        sample_hashes = _update_hashes(
            np.arange(1, self.samples + 1, dtype=np.uint64) * _GOLDEN_RATIO, signatures
        )
        bits = np.zeros((len(signatures), self.sketch_bits), bool)
        rows = np.arange(len(signatures))
        for bit_positions in ((sample_hashes >> 32) % self.sketch_bits).T:
            bits[rows, bit_positions] ^= True
        return np.packbits(bits, axis=1).view(np.uint64)

    def summarise(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's shingle count, 128-bit shingle set fingerprint, LSH band keys and odd sketch."""
        odd_hashes = (
            xxhash.xxh32_intdigest(str(sample), self.seed) | 1
            for sample in range(self.samples)
        )
        multipliers = np.fromiter(odd_hashes, np.uint32)
        sizes = []
        fingerprints = []
        signatures = np.empty((len(texts), self.samples), np.uint32)
        for row, text in enumerate(texts):
            shingles = self.shingle_set(text.as_py())
            sizes.append(len(shingles))
            fingerprints.append(xxhash.xxh3_128_digest(shingles))
            signatures[row] = self._min_hashes(shingles, multipliers)
        buckets = _to_long_list_array(list(self._buckets(signatures)))
        sketches = _to_long_list_array(list(self._sketches(signatures)))
        names = ["n_shingles", "fingerprint", "buckets", "sketch"]
        return pa.StructArray.from_arrays(
            [sizes, fingerprints, buckets, sketches], names
        )

    def summary(self, text: Column) -> Column:
        """Apply ``summarise`` to a column of UTF-8 bytes."""

        @F.arrow_udf(_SUMMARY_SCHEMA)
        def summary(texts: pa.Array) -> pa.Array:
            return self.summarise(texts)

        return summary(text)

    def shingles(self, text: Column) -> Column:
        """Apply ``shingle_set`` to a column of UTF-8 bytes."""

        @F.arrow_udf("array<long>")
        def shingles(texts: pa.Array) -> pa.Array:
            return _to_long_list_array(
                [self.shingle_set(text.as_py()) for text in texts]
            )

        return shingles(text)
