"""Partition-based signatures for a set-similarity join over shingles.

Based on Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity
Joins" (2015). Sets of similar size hash their shingles into the same number of segments. Each
segment has two probe levels: level 1 matches sets with an identical subset in that segment, and
level 2 matches those whose subset has one shingle more or fewer. A set missed by k probes differs
in at least k shingles, so one probe more than the maximum difference finds every similar set.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
from xxhash import xxh3_64_intdigest

_FIRST_BAND = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShinglePartition:
    """A shingle set partitioned into segments for the size band with upper bound `band`.

    A subset's key is the sum of its shingle hashes and a seed for the band and segment, so a
    deletion key takes one subtraction. Deletion keys are bit-inverted in the index: two subsets
    that only share a deletion key may differ by two shingles and should not match.
    """

    band: int
    probes_needed: int
    shingles: np.ndarray
    segment_of: np.ndarray
    subsets: np.ndarray

    @property
    def deletions(self) -> np.ndarray:
        """For each shingle, the key of its segment's subset with that shingle removed."""
        return self.subsets[self.segment_of] - self.shingles

    def filled_subsets(self) -> np.ndarray:
        """Return the subset keys of the non-empty segments."""
        return self.subsets[
            np.bincount(self.segment_of, minlength=len(self.subsets)) > 0
        ]

    def index_keys(self) -> np.ndarray:
        """Return the keys to index this set under: subset keys and bit-inverted deletion keys."""
        return np.concatenate([self.subsets, ~self.deletions])

    def probes(self, with_neighbours: bool) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield candidate probes as (segment, level, lookup keys)."""
        order = np.argsort(self.segment_of)
        deletion_keys = self.deletions[order]
        offsets = self.segment_of[order].searchsorted(np.arange(len(self.subsets) + 1))
        for segment, (start, end) in enumerate(pairwise(offsets.tolist())):
            subset_key = self.subsets[segment : segment + 1]
            if start < end or with_neighbours:
                yield segment, 1, subset_key
            if with_neighbours:
                yield segment, 2, np.concatenate(
                    [~subset_key, deletion_keys[start:end]]
                )


@dataclass(frozen=True)
class Shingler:
    """Builds sets of `width`-word shingles from UTF-8 text, to match at a Jaccard `threshold`."""

    width: int
    threshold: Fraction

    def exact_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the unhashed shingles. A non-blank text under `width` words is one shingle."""
        words = text.lower().split()
        return set(
            zip(*(words[i:] for i in range(min(self.width, len(words)))), strict=False)
        )

    def similar(self, left: set, right: set) -> bool:
        """Return whether the Jaccard similarity of two sets meets the threshold."""
        overlap = len(left & right)
        return overlap >= self.threshold * (len(left) + len(right) - overlap)

    def hashed_set(self, text: bytes) -> np.ndarray:
        """Return the distinct 64-bit shingle hashes."""
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        width = min(self.width, len(words))
        hashes = np.zeros(len(words) - width + 1 if words else 0, np.uint64)
        for offset in range(width):
            hashes += word_hashes[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> 32
        hashes.sort()
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]).view(
            np.int64
        )

    def partitions(self, shingles: np.ndarray) -> Iterator[ShinglePartition]:
        """Yield a partition for each band that could hold a similar set of equal or smaller size.

        A similar pair is thus matched in the smaller set's band, which the larger set probes.
        """
        size = len(shingles)
        numer, denom = self.threshold.as_integer_ratio()
        prev_band, band = 0, _FIRST_BAND
        while prev_band < size:
            if band * denom >= size * numer:
                max_diff = (denom - numer) * (size + min(size, band)) // (denom + numer)
                # Allocate 1/16 more segments than any set needs, so probes can skip skewed ones.
                n_segments = (denom - numer) * band // numer * 17 // 16 + 1
                segment_ids = (shingles >> 32 & 0x7FFFFFFF) * n_segments >> 31
                seeds = (
                    np.arange(n_segments, dtype=np.uint64) + (band << 32)
                ) * _HASH_MULTIPLIER
                subset_keys = seeds.view(np.int64)
                np.add.at(subset_keys, segment_ids, shingles)
                yield ShinglePartition(
                    band, max_diff + 1, shingles, segment_ids, subset_keys
                )
            prev_band, band = band, band * 3 // 2
