"""Word shingles, MinHash LSH bands and odd sketches for estimating text similarity."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash

from pulsemend.llm.arrays import splitmix64_mix, sorted_distinct, make_struct_array

SKETCH_SCHEMA = (
    "n_shingles bigint, fingerprint binary, bands array<bigint>, parity binary"
)

_NUM_HASHES = 512
_PARITY_BITS = 1024
_MAX_BANDS = 40
# Maximum probability that a pair exactly at the threshold shares no band.
_MAX_FALSE_NEGATIVE_RATE = 1e-5
# Pairs estimated up to this many standard deviations below the threshold are still verified.
_MARGIN_STDDEVS = 5
_SHINGLE_BATCH_SIZE = 128


class Sketcher:
    """Build sketches tuned to find texts with shingle Jaccard similarity of at least ``threshold``.

    An odd sketch is a bitmap in which each of the 512 MinHash values flips one bit. Values shared
    by two texts cancel when their bitmaps are XORed, so the remaining bits estimate how many
    values differ. For high similarities, the 128-byte sketch is almost as accurate as the full
    2,048-byte signature.
    """

    def __init__(self, shingle_words: int, threshold: float, seed: int) -> None:
        if shingle_words < 1 or not 0.3 <= threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be from 0.3 to 1"
            )
        self._shingle_words = shingle_words
        self.bands, self.band_samples = _choose_band_params(threshold)
        self.least_estimate = threshold - _MARGIN_STDDEVS * _estimator_stddev(threshold)
        rng = np.random.default_rng(seed)
        self._permutations = rng.integers(
            2**32, size=_NUM_HASHES, dtype=np.uint32
        ) | np.uint32(1)
        self._salts = rng.integers(2**64, size=_NUM_HASHES, dtype=np.uint64)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of the word shingles, ignoring ASCII case.

        Words are split on ASCII whitespace. A text shorter than the shingle size produces a
        single shingle of all its words.
        """
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        shingle_hashes = word_hashes
        for offset in range(1, min(self._shingle_words, len(word_hashes))):
            shingle_hashes = splitmix64_mix(shingle_hashes[:-1]) + word_hashes[offset:]
        return sorted_distinct(splitmix64_mix(shingle_hashes))

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute the ``SKETCH_SCHEMA`` fields for each text.

        The fingerprint is a 128-bit hash of the text's shingle set.
        """
        shingle_sets = [
            self.shingles(text) for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        signatures = splitmix64_mix(
            np.stack([self._minima(shingles) for shingles in shingle_sets])
            + self._salts
        )
        band_values = signatures[:, : self.bands * self.band_samples].reshape(
            -1, self.band_samples
        )

        bit_indices = (signatures % np.uint64(_PARITY_BITS)).astype(np.int64)
        bit_indices += np.arange(len(shingle_sets))[:, None] * _PARITY_BITS
        is_odd = (
            np.bincount(bit_indices.ravel(), minlength=len(shingle_sets) * _PARITY_BITS)
            & 1
        )
        return make_struct_array(
            n_shingles=list(map(len, shingle_sets)),
            fingerprint=[
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
            ],
            bands=pa.FixedSizeListArray.from_arrays(
                band_values.sum(axis=1).view(np.int64), self.bands
            ),
            parity=list(map(bytes, np.packbits(is_odd).reshape(len(shingle_sets), -1))),
        )

    def _minima(self, shingles: np.ndarray) -> np.ndarray:
        values = (shingles.astype(np.uint32) | np.uint32(1))[:, None]
        signature = np.full(_NUM_HASHES, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = values[start : start + _SHINGLE_BATCH_SIZE] * self._permutations
            np.minimum(signature, permuted.min(axis=0), out=signature)
        return signature


def to_bitmaps(parity: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert odd sketches to a uint64 matrix with one row per sketch."""
    return np.frombuffer(b"".join(parity.to_pylist()), np.uint64).reshape(
        len(parity), -1
    )


def estimate_jaccard(bitmap: np.ndarray, other_bitmaps: np.ndarray) -> np.ndarray:
    """Estimate the Jaccard similarity between an odd sketch and each of ``other_bitmaps``."""
    hamming_fraction = (
        np.bitwise_count(other_bitmaps ^ bitmap).sum(axis=1) / _PARITY_BITS
    )
    num_flips = -_PARITY_BITS / 2 * np.log(np.maximum(1 - 2 * hamming_fraction, 1e-9))
    return np.maximum(1 - num_flips / (2 * _NUM_HASHES), 0)


def _choose_band_params(threshold: float) -> tuple[int, int]:
    """Return the band count and largest band size that satisfy the false negative limit."""
    return next(
        (num_bands, band_size)
        for band_size in range(_NUM_HASHES // _MAX_BANDS, 0, -1)
        for num_bands in range(1, _MAX_BANDS + 1)
        if (1 - threshold**band_size) ** num_bands <= _MAX_FALSE_NEGATIVE_RATE
    )


def _estimator_stddev(similarity: float) -> float:
    """Return the standard deviation of ``estimate_jaccard`` due to sampling and bit collisions."""
    num_bits = _PARITY_BITS
    num_flips = 2 * _NUM_HASHES * (1 - similarity)
    bit_bias = (1 - 2 / num_bits) ** num_flips
    pair_bias = (1 - 4 / num_bits) ** num_flips
    hamming_variance = num_bits**2 / 4 * (
        pair_bias - bit_bias**2
    ) + num_bits / 4 * (1 - pair_bias)
    sampling_variance = similarity * (1 - similarity) / _NUM_HASHES
    return math.sqrt(
        sampling_variance + max(hamming_variance, 0) / (2 * _NUM_HASHES * bit_bias) ** 2
    )
