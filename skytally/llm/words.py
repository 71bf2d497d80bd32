"""Vectorized word splitting and NumPy array utilities for processing batches of text on executors.

Text is processed in chunks of a few megabytes, and expensive operations run once per distinct word in each chunk.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_CHUNK_BYTES = 3 * 1024 * 1024
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Matches one character of a script written without spaces, or a run of anything but letters, digits and combining marks.
_TERM_BOUNDARY_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\pL\pN\pM]+"


class Words(NamedTuple):
    """Flattened, dictionary-encoded words for a batch of texts."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the row index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        return hash_strings(self.vocabulary)[self.codes]

    def total(self, vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum ``vocab_values`` (one integer per vocabulary entry) over the words of each text."""
        return segment_sums(np.asarray(vocab_values)[self.codes], self.counts)

    def replaced_by(self, replacements: "Words") -> "Words":
        """Expand each word into its replacement words; ``replacements`` has one text per vocabulary entry."""
        indices = concat_ranges(
            segment_starts(replacements.counts)[self.codes],
            replacements.counts[self.codes],
        )
        return Words(
            replacements.vocabulary,
            replacements.codes[indices],
            self.total(replacements.counts),
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. A null text yields no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_nonempty = codes != encoded.dictionary.index("").as_py()
    return Words(
        encoded.dictionary,
        codes[is_nonempty],
        segment_sums(is_nonempty, word_lists.value_lengths().to_numpy()),
    )


def split_terms(texts: pa.Array) -> Words:
    """Split texts into lowercase, NFKD-normalized alphanumeric terms, so that formatting does not affect matching."""
    words = split_words(texts)
    normalized = pc.utf8_lower(pc.utf8_normalize(words.vocabulary, "NFKD"))
    return words.replaced_by(
        split_words(
            pc.replace_substring_regex(normalized, _TERM_BOUNDARY_PATTERN, r" \1 ")
        )
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``window_size`` hashes, indexed by start position."""
    num_windows = max(0, len(hashes) - window_size + 1)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        combined += hashes[offset : offset + num_windows]
        combined *= _ODD_MULTIPLIER
        combined ^= combined >> np.uint64(32)
    return combined


def segment_starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment (the exclusive prefix sum of ``lengths``)."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - segment_starts(lengths), lengths) + np.arange(
        lengths.sum()
    )


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of an integer array. Segments may be empty."""
    sums = np.zeros(len(lengths), np.int64)
    sums[lengths > 0] = np.add.reduceat(
        values, segment_starts(lengths)[lengths > 0], dtype=np.int64
    )
    return sums


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Convert consecutive segments to an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def to_blobs(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack each consecutive segment into a binary value, which Spark transfers much faster than a list."""
    offsets = (np.append(0, np.cumsum(lengths)) * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype: np.dtype | type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack blobs into flat values and segment lengths. This is the inverse of ``to_blobs``."""
    values = np.frombuffer(b"".join(blobs.to_numpy(zero_copy_only=False)), dtype)
    return (
        values,
        pc.binary_length(blobs).to_numpy().astype(np.int64) // values.itemsize,
    )


def _chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return row slices of about ``_CHUNK_BYTES`` each. A text is never split across slices."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = np.flatnonzero(np.diff(segment_starts(sizes) // _CHUNK_BYTES)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def in_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks that each hold about ``_CHUNK_BYTES`` of the given string or binary column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in _chunk_slices(batch[column])
    )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to the chunk size, unless the session already sets a limit.

    The default batch of 10,000 documents is copied several times in the JVM and the Python worker. The setting is
    read at execution time, so it must remain set on the session. It does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _CHUNK_BYTES)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of texts, replacing nulls with empty strings."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice].fill_null("")) for row_slice in _chunk_slices(texts)]
        )

    configure_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply, return_type)
