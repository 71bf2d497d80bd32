"""Convert texts to sets of shingles (hashed word n-grams)."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skytally.llm.words import (
    hash_strings,
    concat_ranges,
    segment_sums,
    split_words,
    segment_starts,
    to_blobs,
    window_hashes,
)

# The most significant byte of a 64-bit shingle is reserved for its sort rank.
SHINGLE_BITS = 56


class ShingleSets(NamedTuple):
    """Concatenated shingle sets for a batch of texts, each sorted in ascending order, and the size of each set."""

    shingles: np.ndarray
    sizes: np.ndarray

    def blobs(self) -> pa.Array:
        return to_blobs(self.shingles, self.sizes)

    def ids(self) -> np.ndarray:
        """Return a 64-bit hash of each set."""
        return hash_strings(self.blobs()).view(np.int64)


def build_shingle_sets(texts: pa.Array, ngram_size: int) -> ShingleSets:
    """Return the distinct hashed word n-grams of each text after ASCII lowercasing.

    A text with fewer than ``ngram_size`` words yields one shingle, and a text with no words yields an empty set.
    """
    words = split_words(pc.ascii_lower(texts))
    padding = np.where(words.counts > 0, np.maximum(0, ngram_size - words.counts), 0)
    hashes = np.insert(words.hashes(), np.repeat(np.cumsum(words.counts), padding), 0)
    counts = np.maximum(0, words.counts + padding - ngram_size + 1)
    ngram_hashes = window_hashes(hashes, ngram_size)[
        concat_ranges(segment_starts(words.counts + padding), counts)
    ]
    shingles = sort_segments(ngram_hashes >> np.uint64(64 - SHINGLE_BITS), counts)
    is_first_occurrence = shingles != np.roll(shingles, 1)
    is_first_occurrence[segment_starts(counts)[counts > 0]] = True
    return ShingleSets(
        shingles[is_first_occurrence], segment_sums(is_first_occurrence, counts)
    )


def sort_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    sorted_values = values.copy()
    for start, end in pairwise([0, *np.cumsum(lengths).tolist()]):
        sorted_values[start:end].sort()
    return sorted_values
