"""Shingle sets and their b-bit MinHash signatures (Li and König, "b-Bit Minwise Hashing", 2010)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.llm.expressions import or_empty, total

_SIGNATURE_SCHEMA = "struct<n_shingles: bigint, digest: binary, bands: array<bigint>, bits: array<bigint>>"
_INT64_LIST_TYPE = pa.list_(pa.int64())
_SIGNATURE_ARROW_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "bands": _INT64_LIST_TYPE,
        "bits": _INT64_LIST_TYPE,
    }
)
# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Permute shingles in chunks of this size so the products fit in the CPU cache.
_CHUNK_SIZE = 128


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: words per shingle. A shorter text forms a single shingle.
        min_percent: minimum Jaccard similarity, as a percentage, for two documents to be linked.
        permutations: number of MinHash values per signature.
        band_rows: MinHash values per LSH band. With the defaults, the probability of sharing none
            of the 51 bands is about 1e-6 for a pair at the threshold and below 2e-9 at 80%.
        bits: number of low bits (b) kept from each MinHash value: 1, 2, 4 or 8.
        margin: pairs estimated up to this many standard errors below the threshold are still
            verified exactly.
        tile_shingles: approximate number of shingles on each side of a tile.
    """

    shingle_words: int = 5
    min_percent: int = 75
    permutations: int = 256
    band_rows: int = 5
    bits: int = 2
    margin: float = 6.0
    tile_shingles: int = 250_000

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.permutations * self.bits % 64:
            raise ValueError(
                "Keep 1, 2, 4 or 8 bits of enough minima to fill whole 64-bit words"
            )

    @property
    def lowest_bits(self) -> int:
        """Signed 64-bit mask selecting the lowest bit of each packed MinHash value."""
        return (
            -1
            if self.bits == 1
            else sum(1 << offset for offset in range(0, 64, self.bits))
        )

    @property
    def least_estimate(self) -> float:
        """Minimum estimated similarity for a pair to remain a candidate."""
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.min_percent / 100
        std_error = math.sqrt(match_prob * (1 - match_prob) / self.permutations) / (
            1 - collision_prob
        )
        return self.min_percent / 100 - self.margin * std_error

    def estimate(self, num_mismatches):
        """Estimate Jaccard similarity from the MinHash mismatch count, correcting for collisions."""
        collision_prob = 2.0**-self.bits
        return (1 - num_mismatches / self.permutations - collision_prob) / (
            1 - collision_prob
        )

    def is_link(self, intersection_size, total_size):
        """Check whether two sets whose sizes sum to ``total_size`` meet the Jaccard threshold."""
        return (
            100 + self.min_percent
        ) * intersection_size >= self.min_percent * total_size


def signature(text_col: str, settings: MinHashSettings) -> Column:
    """Return n_shingles and, for a non-empty shingle set, its digest, band keys and packed bits."""
    seeds = range(settings.permutations)
    multipliers = np.array(
        [xxhash.xxh64_intdigest(b"", seed) | 1 for seed in seeds], np.uint64
    )

    @F.arrow_udf(_SIGNATURE_SCHEMA)
    def signature_udf(texts: pa.Array) -> pa.Array:
        shingle_sets = (
            _hash_shingles(text.as_py(), settings.shingle_words) for text in texts
        )
        return pa.array(
            [
                _compute_signature(shingles, multipliers, settings)
                for shingles in shingle_sets
            ],
            _SIGNATURE_ARROW_TYPE,
        )

    return signature_udf(or_empty(text_col).cast("binary"))


def shingle_set(text_col: str, settings: MinHashSettings) -> Column:
    """Return a text's distinct shingles as 64-bit hashes, after ASCII lowercasing."""

    @F.arrow_udf("array<bigint>")
    def shingle_udf(texts: pa.Array) -> pa.Array:
        shingle_sets = [
            _hash_shingles(text.as_py(), settings.shingle_words) for text in texts
        ]
        return pa.array(
            [shingles.view(np.int64) for shingles in shingle_sets], _INT64_LIST_TYPE
        )

    return shingle_udf(or_empty(text_col).cast("binary"))


def estimated_similarity(
    bits: Column, other_bits: Column, settings: MinHashSettings
) -> Column:
    """Estimate the collision-corrected Jaccard similarity of two packed signatures."""

    def count_mismatches(word: Column, other_word: Column) -> Column:
        mismatch_bits = xor_bits = word.bitwiseXOR(other_word)
        for shift in range(1, settings.bits):
            mismatch_bits = mismatch_bits.bitwiseOR(
                F.shiftrightunsigned(xor_bits, shift)
            )
        return F.bit_count(mismatch_bits.bitwiseAND(settings.lowest_bits))

    return settings.estimate(total(F.zip_with(bits, other_bits, count_mismatches)))


def estimated_similarities(
    bits: np.ndarray, other_bits: np.ndarray, settings: MinHashSettings
) -> np.ndarray:
    """NumPy :func:`estimated_similarity` of one signature to each matrix row, for use in a task."""
    mismatch_bits = xor_bits = (other_bits ^ bits).view(np.uint64)
    for shift in range(1, settings.bits):
        mismatch_bits = mismatch_bits | xor_bits >> np.uint64(shift)
    mask = np.int64(settings.lowest_bits).view(np.uint64)
    return settings.estimate(np.bitwise_count(mismatch_bits & mask).sum(axis=1))


def _hash_shingles(text: bytes, shingle_size: int) -> np.ndarray:
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    num_shingles = max(len(words) - shingle_size + 1, min(len(words), 1))
    offsets = range(min(shingle_size, len(words)))
    return np.unique(
        _combine_hashes(
            np.zeros(num_shingles, np.uint64),
            (hashes[i : i + num_shingles] for i in offsets),
        )
    )


def _compute_signature(
    shingles: np.ndarray, multipliers: np.ndarray, settings: MinHashSettings
) -> tuple:
    if not len(shingles):
        return 0, None, None, None
    min_hashes = np.full(len(multipliers), 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), _CHUNK_SIZE):
        permuted = shingles[start : start + _CHUNK_SIZE, None] * multipliers
        np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
    num_bands = len(min_hashes) // settings.band_rows
    rows = min_hashes[: num_bands * settings.band_rows].reshape(
        settings.band_rows, num_bands
    )
    band_keys = _combine_hashes(np.arange(num_bands, dtype=np.uint64), rows)
    # Multiply-shift hashing uses the upper half of the product as the hash.
    low_bits = min_hashes >> np.uint64(32) & np.uint64(2**settings.bits - 1)
    bit_offsets = np.arange(0, 64, settings.bits, dtype=np.uint64)
    packed = np.bitwise_or.reduce(
        low_bits.reshape(-1, len(bit_offsets)) << bit_offsets, axis=1
    )
    digest = xxhash.xxh3_128_digest(shingles.tobytes())
    return len(shingles), digest, band_keys.view(np.int64), packed.view(np.int64)


def _combine_hashes(state: np.ndarray, hash_arrays) -> np.ndarray:
    """Mix hash arrays into ``state`` element-wise. The result is order-sensitive."""
    for hashes in hash_arrays:
        state = (state + hashes) * _HASH_MULTIPLIER
        state ^= state >> np.uint64(32)
    return state
