"""MinHash signatures for texts, and an inverted-index similarity join within a bounded block."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from shelfscope.llm.batches import (
    from_lists,
    hash_shingles,
    hash_words,
    odd_multipliers,
    sizes_to_offsets,
    concat_ranges,
)

_COORDINATE_BITS = 10
_SHINGLE_CHUNK_SIZE = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash accuracy settings for near-duplicate detection.

    Attributes:
        shingle_words: number of words per shingle.
        percent: minimum Jaccard similarity, as a percentage, for linking two shingle sets.
        coordinates: signature length (number of hash functions).
        miss_chance: maximum false-negative probability for a pair at the similarity threshold.
            The probability drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    coordinates: int = 64
    miss_chance: float = 1e-6

    def __post_init__(self):
        if not (
            0 < self.percent <= 100 and 0 < self.coordinates <= 1 << _COORDINATE_BITS
        ):
            raise ValueError(
                "percent must be from 1 to 100, and coordinates from 1 to 1024"
            )
        if self.min_matches < 1:
            raise ValueError(
                "So low a similarity or miss chance needs more coordinates"
            )

    @cached_property
    def min_matches(self) -> int:
        """Required number of matching coordinates, set as high as ``miss_chance`` allows."""
        n, p = self.coordinates, self.percent / 100
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_chance for cdf in accumulate(binomial_pmf))

    @cached_property
    def _orders(self) -> np.ndarray:
        return odd_multipliers(self.coordinates)[:, None]

    def is_met(self, overlap, size, other_size):
        """Check the Jaccard threshold from intersection and set sizes (arrays or columns)."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct shingle hashes. Short texts are padded to one shingle."""
        words = text.lower().split()
        if not words:
            return np.empty(0, np.uint64)
        words += [b""] * (self.shingle_words - len(words))
        hashes = np.sort(hash_shingles(hash_words(words), self.shingle_words))
        return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature, packing each minimum hash with its coordinate index."""
        chunk_starts = range(0, len(shingles), _SHINGLE_CHUNK_SIZE)
        minima = [
            (self._orders * shingles[i : i + _SHINGLE_CHUNK_SIZE]).min(1)
            for i in chunk_starts
        ]
        if not minima:
            return np.empty(0, np.uint64)
        coordinates = np.arange(self.coordinates, dtype=np.uint64)
        return np.minimum.reduce(minima) << np.uint64(_COORDINATE_BITS) | coordinates


class Block:
    """An inverted index over a bounded number of shingle sets that tracks connected components.

    Each member has ``shingles`` and signature ``values``, the latter ordered by ascending
    frequency. ``roots`` maps each member to the lowest member index in its current component.
    """

    def __init__(
        self, members: pa.Table, roots: np.ndarray, similarity: SimilarityConfig
    ):
        self.roots, self._similarity = roots, similarity
        self._members = np.arange(len(members))

        values, self._list_offsets = from_lists(members["values"])
        _, self._lists, lengths = np.unique(
            values, return_inverse=True, return_counts=True
        )
        member_ids = np.repeat(self._members, np.diff(self._list_offsets))
        self._postings = np.sort(self._lists * len(members) + member_ids)
        self._posting_offsets = sizes_to_offsets(lengths)

        # Shingles unique to one member cannot contribute to an intersection.
        shingles, offsets = from_lists(members["shingles"])
        _, shingle_ids, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_shared = counts[shingle_ids] > 1
        self._shingles = shingle_ids[is_shared]
        self._shingle_offsets = sizes_to_offsets(is_shared)[offsets]
        self._sizes, self._common = np.diff(offsets), np.diff(self._shingle_offsets)
        self._marked = np.zeros(len(counts), bool)

    def link(self, member: int, target_mask: np.ndarray) -> None:
        """Merge a member's component with those of its near duplicates in ``target_mask``."""
        max_overlap = np.minimum(self._common, self._common[member])
        can_match = self._similarity.is_met(
            max_overlap, self._sizes, self._sizes[member]
        )
        eligible = target_mask & can_match & (self.roots != self.roots[member])
        if eligible.any():
            matches = self._confirmed(member, self._colliding(member, eligible))
            roots_to_merge = self.roots[np.append(matches, member)]
            self.roots[np.isin(self.roots, roots_to_merge)] = roots_to_merge.min()

    def _colliding(self, member: int, target_mask: np.ndarray) -> np.ndarray:
        """Return the targets that share at least ``min_matches`` posting lists with the member.

        Every match must appear in one of the short prefix lists, so only those are merged. The
        long lists are probed for each candidate by binary search (Li, Lu and Lu, ICDE 2008).
        """
        min_matches = self._similarity.min_matches
        size = len(self._members)
        list_ids = self._lists[
            self._list_offsets[member] : self._list_offsets[member + 1]
        ]
        prefix, long_lists = np.split(list_ids, [len(list_ids) - min_matches + 1])
        posting_indices = concat_ranges(
            self._posting_offsets[prefix], self._posting_offsets[prefix + 1]
        )
        collisions = np.bincount(self._postings[posting_indices] % size, minlength=size)
        candidates = np.flatnonzero(target_mask & (collisions > 0))
        probes = long_lists[:, None] * size + candidates
        found = (
            self._postings.take(np.searchsorted(self._postings, probes), mode="clip")
            == probes
        )
        return candidates[collisions[candidates] + found.sum(axis=0) >= min_matches]

    def _confirmed(self, member: int, candidates: np.ndarray) -> np.ndarray:
        """Return candidates whose exact Jaccard similarity to the member meets the threshold."""
        offsets = self._shingle_offsets
        member_shingles = self._shingles[offsets[member] : offsets[member + 1]]
        self._marked[member_shingles] = True
        hits = self._marked[
            self._shingles[concat_ranges(offsets[candidates], offsets[candidates + 1])]
        ]
        self._marked[member_shingles] = False
        overlap = np.diff(
            sizes_to_offsets(hits)[sizes_to_offsets(self._common[candidates])]
        )
        sizes = self._sizes[candidates], self._sizes[member]
        return candidates[self._similarity.is_met(overlap, *sizes)]
