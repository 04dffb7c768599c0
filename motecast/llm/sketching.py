"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from motecast.llm.words import Ragged, hash_words, mix64, odd_constants, concat_ranges

EMPTY_BIN = np.iinfo(np.uint64).max
_ROUND_BITS = 12


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingle size, Jaccard threshold and LSH banding parameters for near-duplicate detection.

    With the defaults, the probability that a pair shares no band is about 1 in 200,000 at the threshold,
    and less than 1 in 10 billion at a similarity of 0.85.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 32
    band_size: int = 4

    def __post_init__(self) -> None:
        if not (
            self.shingle_words > 0
            and 0 < self.min_percent <= 100
            and 0 < self.bands * self.band_size <= 1024
        ):
            raise ValueError(
                f"{self} needs shingles of a word or more, 1 to 100 percent and 1 to 1024 bins."
            )

    def reached(
        self,
        intersection_size: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ) -> np.ndarray:
        """Return whether each pair of sets meets the Jaccard threshold, using exact integer arithmetic."""
        return 100 * intersection_size >= self.min_percent * (
            left_size + right_size - intersection_size
        )


def shingle_sets(texts: Sequence[bytes | None], width: int) -> Ragged:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than ``width``
    words yields one shingle, and a text without words yields none.
    """
    words = hash_words([(text or b"").lower() for text in texts])
    padded_hashes = np.insert(words.values, np.repeat(words.bounds[1:], width - 1), 0)
    num_windows = max(len(padded_hashes) - width + 1, 0)
    window_hashes = sum(
        padded_hashes[offset : offset + num_windows] * factor
        for offset, factor in enumerate(odd_constants(width))
    )
    shingle_counts = np.minimum(words.sizes, np.maximum(words.sizes - width + 1, 1))
    text_starts = words.bounds[:-1] + np.arange(len(texts)) * (width - 1)
    shingles = Ragged.of_sizes(
        mix64(window_hashes[concat_ranges(text_starts, shingle_counts)]), shingle_counts
    )
    for row in shingles.rows():
        row.sort()
    is_first_occurrence = np.ones(len(shingles.values), bool)
    is_first_occurrence[1:] = shingles.values[1:] != shingles.values[:-1]
    is_first_occurrence[shingles.bounds[:-1][shingle_counts > 0]] = True
    return shingles.where(is_first_occurrence)


def compute_sketches(sets: Ragged, num_bins: int) -> np.ndarray:
    """Return a sketch of ``num_bins`` values per set; the fraction of matching bins estimates Jaccard similarity.

    Each of the first ``num_bins`` rounds hashes every element to a bin. Each of the next ``num_bins`` rounds
    assigns all elements to one fixed bin, so a non-empty set has no empty bins. Each bin keeps its minimum
    and values increase with the round, so a set is skipped once its bins are full, which takes one round for
    a long text. Rounds run in batches that double in size; extra rounds do not affect the result.
    """
    sketches = np.full((len(sets.sizes), num_bins), EMPTY_BIN)
    elements = sets.values
    set_indices = sets.owners
    seeds = odd_constants(2 * num_bins)
    completed_rounds = 0
    while len(elements):
        rounds = np.arange(
            completed_rounds, min(max(2 * completed_rounds, 1), 2 * num_bins)
        )[:, None]
        hashes = mix64(elements + seeds[rounds])
        hashed_bins = (hashes >> 40).view(np.int64) * num_bins >> 24
        flat_indices = set_indices * num_bins + np.where(
            rounds < num_bins, hashed_bins, rounds - num_bins
        )
        values = (
            rounds.astype(np.uint64) << (64 - _ROUND_BITS)
            | hashes << _ROUND_BITS >> _ROUND_BITS
        )
        np.minimum.at(sketches.reshape(-1), flat_indices.ravel(), values.ravel())
        has_empty_bins = (sketches == EMPTY_BIN).any(axis=1)[set_indices]
        elements = elements[has_empty_bins]
        set_indices = set_indices[has_empty_bins]
        completed_rounds = completed_rounds + len(rounds)
    return sketches


def band_keys(sets: Ragged, similarity: SimilaritySettings) -> np.ndarray:
    """Hash each band of each set's sketch, together with the band index, to a signed 64-bit LSH key."""
    num_bins = similarity.bands * similarity.band_size
    weighted_sketches = compute_sketches(sets, num_bins) * odd_constants(num_bins)
    return mix64(
        weighted_sketches.reshape(-1, similarity.bands, similarity.band_size).sum(
            axis=2
        )
    ).view(np.int64)
