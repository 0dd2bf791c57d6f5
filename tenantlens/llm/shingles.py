"""Word shingling, and set operations on bounded blocks of shingle sets within a single task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

# Odd multiplier with well-mixed bits, used to combine word hashes into an order-sensitive hash.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MATRIX_CELLS = 4 << 20


def shingle_set(text: bytes | None, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all shingles of `shingle_size` words.

    Words are split on ASCII whitespace, and A-Z are lowercased. Text with fewer than `shingle_size`
    words yields one shingle, and text with no words yields none.
    """
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingle_size = min(shingle_size, len(words))
    count = len(words) - shingle_size + 1
    shingles = hashes[:count]
    for offset in range(1, shingle_size):
        shingles = shingles * HASH_MULTIPLIER + hashes[offset : offset + count]
    sorted_shingles = np.sort(shingles.view(np.int64))
    return sorted_shingles[run_start_mask(sorted_shingles)]


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the shingle set of each text."""
    return [
        shingle_set(text, shingle_size)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def compute_fingerprints(sets: list[np.ndarray]) -> np.ndarray:
    """Return a 128-bit fingerprint per set, as two 64-bit integers, for testing set equality."""
    return np.frombuffer(b"".join(map(xxh3_128_digest, sets)), np.int64).reshape(-1, 2)


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(sorted_values), bool)
    mask[1:] = sorted_values[1:] != sorted_values[:-1]
    return mask


@dataclass(frozen=True)
class SetBlock:
    """A block of sets, stored as one sorted shingle array and a parallel array of set indices."""

    sizes: np.ndarray
    shingles: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, sets: pa.ChunkedArray) -> "SetBlock":
        sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
        shingles = pc.list_flatten(sets).to_numpy()
        order = np.argsort(shingles)
        return cls(
            sizes, shingles[order], np.repeat(np.arange(len(sizes)), sizes)[order]
        )

    def overlaps(self, other: "SetBlock") -> tuple[np.ndarray, np.ndarray]:
        """Return the exact pairwise intersection and union sizes with the sets in `other`."""
        common = np.intersect1d(
            self._vocabulary(), other._vocabulary(), assume_unique=True
        )
        intersection_sizes = np.zeros((len(self.sizes), len(other.sizes)), np.int64)
        chunk_size = max(1, MATRIX_CELLS // max(intersection_sizes.shape))
        for start in range(0, len(common), chunk_size):
            columns = common[start : start + chunk_size]
            intersection_sizes += (
                self._incidence(columns) @ other._incidence(columns).T
            ).astype(np.int64)
        return (
            intersection_sizes,
            self.sizes[:, None] + other.sizes - intersection_sizes,
        )

    def distances(self, other: "SetBlock") -> np.ndarray:
        """Return the pairwise Jaccard distances to the sets in `other`."""
        intersection_sizes, union_sizes = self.overlaps(other)
        return 1 - intersection_sizes / union_sizes

    def majority(self, set_mask: np.ndarray, tiebreak_index: int) -> np.ndarray:
        """Return the shingles present in a majority of the sets selected by `set_mask`.

        On a tie, a shingle is included if the set at `tiebreak_index` contains it.
        """
        shingles, counts = np.unique(
            self.shingles[set_mask[self.owners]], return_counts=True
        )
        in_tiebreak_set = np.isin(
            shingles, self.shingles[self.owners == tiebreak_index]
        )
        return shingles[2 * counts + in_tiebreak_set > set_mask.sum()]

    def _vocabulary(self) -> np.ndarray:
        return self.shingles[run_start_mask(self.shingles)]

    def _incidence(self, columns: np.ndarray) -> np.ndarray:
        span = slice(
            np.searchsorted(self.shingles, columns[0]),
            np.searchsorted(self.shingles, columns[-1], side="right"),
        )
        column_indices = np.searchsorted(columns, self.shingles[span])
        is_match = columns[column_indices] == self.shingles[span]
        matrix = np.zeros((len(self.sizes), len(columns)), np.float32)
        matrix[self.owners[span][is_match], column_indices[is_match]] = 1
        return matrix
