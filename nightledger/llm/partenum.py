"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Two similar sets of roughly equal size have a bounded Hamming distance. Shingles are hash-partitioned into enough
groups that at least one has no more than ``errors`` differences, and each group is subdivided into parts. A
signature hashes a set's shingles in one subset of a group's parts, and all subsets that omit ``errors`` parts are
enumerated. A group with at most ``errors`` differences therefore yields at least one matching signature.
"""

import math
from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa

from nightledger.llm.words import hash_strings, split_lower_words

# Maximum set size for each band. Two sets are compared in the band of the smaller one.
BAND_TOPS = tuple(accumulate(range(56), lambda bound, _: bound + bound // 2, initial=4))
# Extra groups make similar sets share many signatures, so the most frequent ones can be skipped.
GROUP_SURPLUS = 1.2

BANDS_TYPE = "array<struct<size: int, band: int, sure: int, signatures: array<long>>>"
_BANDS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "size": pa.int32(),
            "band": pa.int32(),
            "sure": pa.int32(),
            "signatures": pa.list_(pa.int64()),
        }
    )
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PartEnum:
    """A signature scheme for shingles of ``words`` words, with a Jaccard threshold of ``percent`` / 100 (inclusive)."""

    words: int = 5
    percent: int = 80
    parts: int = 3
    errors: int = 1

    def __post_init__(self):
        if (
            self.words < 1
            or not 0 < self.percent <= 100
            or not 0 <= self.errors < self.parts
        ):
            raise ValueError(
                "Needs words >= 1, 0 < percent <= 100 and 0 <= errors < parts."
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. A short, non-blank text yields one shingle."""
        terms = split_lower_words(texts)
        return [
            self._shingles(word_hashes)
            for word_hashes in terms.by_text(hash_strings(terms.distinct))
        ]

    def are_similar(self, overlap, size, other_size):
        """Check exactly whether two non-empty sets meet the Jaccard threshold. Accepts scalars, arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def signed_bands(self, texts: pa.Array) -> pa.Array:
        """Return the signatures and guaranteed match count (``sure``) for each text and each of its candidate bands."""
        sets = self.shingle_sets(texts)
        return pa.array(
            [
                [self._signed(shingles, band) for band in self.bands(len(shingles))]
                for shingles in sets
            ],
            _BANDS_ARROW_TYPE,
        )

    def bands(self, size: int) -> range:
        """Return the bands covering a set of ``size`` and all smaller sets that could be similar to it."""
        min_size = -(-size * self.percent // 100)
        return (
            range(bisect_left(BAND_TOPS, min_size), bisect_left(BAND_TOPS, size) + 1)
            if size
            else range(0)
        )

    def signatures(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return one signature per group and subset of its parts, hashing the ``shingles`` in that subset."""
        part_sums = np.zeros(self._groups(band) * self.parts, np.uint64)
        np.add.at(part_sums, (shingles % len(part_sums)).view(np.int64), shingles)
        subsets = list(combinations(range(self.parts), self.parts - self.errors))
        subset_sums = part_sums.reshape(-1, self.parts)[:, subsets].sum(axis=2).ravel()
        subset_ids = np.arange(
            band << 40, (band << 40) + len(subset_sums), dtype=np.uint64
        )
        return (subset_sums + subset_ids * _HASH_MULTIPLIER).view(np.int64)

    def sure_matches(self, size: int, band: int) -> int:
        """Return the minimum number of signatures a set shares with any similar set.

        The worst case is when differences are spread evenly across groups.
        """
        n_groups = self._groups(band)
        diffs_per_group, remainder = divmod(self._distance(size, band), n_groups)
        match_counts = [
            math.comb(max(self.parts - diffs, 0), self.parts - self.errors)
            for diffs in (diffs_per_group, diffs_per_group + 1)
        ]
        return (n_groups - remainder) * match_counts[0] + remainder * match_counts[1]

    def _signed(self, shingles: np.ndarray, band: int) -> tuple:
        return (
            len(shingles),
            band,
            self.sure_matches(len(shingles), band),
            self.signatures(shingles, band),
        )

    def _shingles(self, word_hashes: np.ndarray) -> np.ndarray:
        width = min(self.words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            hashes = (
                hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + len(hashes)]
            )
        sorted_hashes = np.sort((hashes ^ hashes >> 32) * _HASH_MULTIPLIER)
        return np.concatenate(
            [
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            ]
        )

    def _distance(self, size: int, band: int) -> int:
        """Return the maximum Hamming distance to a similar set, given that the smaller of the two is in ``band``."""
        upper_bound = BAND_TOPS[band]
        combined_size = size + (
            upper_bound if size > upper_bound else size * 100 // self.percent
        )
        return combined_size * (100 - self.percent) // (100 + self.percent)

    def _groups(self, band: int) -> int:
        return (
            math.ceil(
                GROUP_SURPLUS
                * (self._distance(BAND_TOPS[band], band) + 1)
                / (self.errors + 1)
            )
            + 1
        )
