"""Shingling, MinHash signatures, LSH banding and sequential pruning of candidate pairs."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np

from wreckon.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    factorize,
    concat_ranges,
    sorted_distinct,
)
from wreckon.llm.texts import compute_content_hashes, split_words

# Signatures store one byte per MinHash value, so unrelated values collide with this probability.
_RANDOM_COLLISION_PROB = 1 / 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two texts are near-duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `percent`. The false negative rate is about `miss_probability` at the
    threshold and much lower for more similar pairs. This error budget is split evenly between LSH
    banding (`band_rows` hashes per band) and pruning after each `batch` of hashes.
    """

    percent: int = 75
    shingle_words: int = 5
    miss_probability: float = 1e-5
    band_rows: int = 5
    batch: int = 32

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "percent must lie in (0, 100] and miss_probability in (0, 1)"
            )
        if min(self.shingle_words, self.band_rows, self.batch) < 1:
            raise ValueError("shingle_words, band_rows and batch must be positive")

    @cached_property
    def bands(self) -> int:
        """Minimum number of LSH bands that meets the error budget for a pair at the threshold."""
        p_mismatch = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_probability / 2, p_mismatch))
            if p_mismatch
            else 1
        )

    @cached_property
    def n_hashes(self) -> int:
        """Signature length: the total hashes in all bands, rounded up to a multiple of `batch`."""
        return math.ceil(self.bands * self.band_rows / self.batch) * self.batch

    @cached_property
    def fewest_matches(self) -> list[int]:
        """Minimum cumulative matches after each batch (Satuluri and Parthasarathy, 2012).

        With fewer matches, the posterior probability that a pair meets the threshold is too low.
        Under a uniform prior, m matches out of n give a Beta(m + 1, n - m + 1) posterior. Its mass
        above p equals P(X <= m) for X ~ Binomial(n + 1, p).
        """
        p = 1 - (1 - self.percent / 100) * (1 - _RANDOM_COLLISION_PROB)
        sample_sizes = range(self.batch, self.n_hashes + 1, self.batch)
        alpha = self.miss_probability / 2 / len(sample_sizes)
        return [
            sum(
                cdf < alpha
                for cdf in accumulate(_binomial_pmf(m, n + 1, p) for m in range(n))
            )
            for n in sample_sizes
        ]


def _binomial_pmf(successes: int, trials: int, p: float) -> float:
    if p == 1:
        return float(successes == trials)
    log_comb = math.log(math.comb(trials, successes))
    return math.exp(
        log_comb + successes * math.log(p) + (trials - successes) * math.log1p(-p)
    )


def compute_shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than `size` words produces a single shingle, or none if it has no words.
    """
    words = split_words([text.lower() for text in texts])
    ids, vocabulary = factorize(words.values)
    n_words = np.diff(words.bounds)
    # Zero-pad each text so that short texts still fill one shingle.
    offsets = sizes_to_offsets(n_words + size)
    padded = np.zeros(offsets[-1], dtype=np.uint64)
    padded[concat_ranges(offsets[:-1], n_words)] = compute_content_hashes(vocabulary)[
        ids
    ]
    shingles = np.zeros(len(padded) - size + 1, dtype=np.uint64)
    for shift in range(size):
        shingles = shingles * GOLDEN_GAMMA + padded[shift : shift + len(shingles)]
    counts = np.maximum(n_words - size + 1, n_words > 0)
    return [
        sorted_distinct(shingles[start : start + n])
        for start, n in zip(offsets, counts)
    ]


def compute_sketches(
    sets: list[np.ndarray], likeness: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return signature bytes and band hashes, one row per set. Empty sets get arbitrary values."""
    sets = [
        shingles if len(shingles) else np.zeros(1, dtype=np.uint64) for shingles in sets
    ]
    starts = sizes_to_offsets([len(shingles) for shingles in sets])[:-1]
    hashes = mix64(np.concatenate(sets)).astype(np.uint32) | 1
    multipliers = mix64(np.arange(likeness.n_hashes)).astype(np.uint32) | 1
    minhashes = np.stack(
        [np.minimum.reduceat(hashes * m, starts) for m in multipliers], axis=1
    )

    bands = np.arange(likeness.bands, dtype=np.uint64)
    for row in range(likeness.band_rows):
        bands = (
            mix64(bands)
            + minhashes[:, row * likeness.bands : (row + 1) * likeness.bands]
        )
    return (minhashes >> 8).astype(np.uint8), bands.view(np.int64)


def filter_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    likeness: SimilarityConfig,
) -> np.ndarray:
    """Return the indices of pairs whose signatures have enough matches after every batch."""
    active = np.arange(len(left))
    matches = np.zeros(len(left), dtype=np.int64)
    for batch_idx, min_matches in enumerate(likeness.fewest_matches):
        batch = signatures[
            :, batch_idx * likeness.batch : (batch_idx + 1) * likeness.batch
        ]
        matches += np.count_nonzero(batch[left[active]] == batch[right[active]], axis=1)
        active = active[matches >= min_matches]
        matches = matches[matches >= min_matches]
    return active


def meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, threshold_pct: int
) -> bool:
    """Return whether two shingle sets have an exact Jaccard similarity >= `threshold_pct`."""
    intersection_size = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * intersection_size >= threshold_pct * (
        len(left) + len(right) - intersection_size
    )
