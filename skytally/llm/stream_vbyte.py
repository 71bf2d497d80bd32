"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): one to four bytes per integer, with lengths stored separately.

Each control byte stores the byte lengths (minus one) of four integers as 2-bit fields, least significant bits first.
The data stream holds the integers' little-endian bytes. Each sequence is zero-padded to a multiple of four integers.
"""

import numpy as np
import pyarrow as pa

from skytally.llm.words import (
    from_blobs,
    concat_ranges,
    segment_sums,
    segment_starts,
    to_blobs,
)

_BYTE_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
# Lookup tables indexed by control byte: which of a block's 16 bytes are stored in the data stream, and how many.
_STORED_BYTE_MASKS = (np.arange(4) < _BYTE_LENGTHS[:, :, None]).reshape(256, 16)
_STORED_BYTE_COUNTS = _STORED_BYTE_MASKS.sum(axis=1).astype(np.uint8)


def encode(values: np.ndarray, counts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode concatenated integer sequences and return the control bytes and data bytes for each sequence."""
    padding = -counts % 4
    blocks = np.insert(
        values.astype("<u4", copy=False), np.repeat(np.cumsum(counts), padding), 0
    ).reshape(-1, 4)
    length_codes = sum((blocks >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )
    data = np.compress(
        _STORED_BYTE_MASKS.take(control, axis=0).ravel(), blocks.view(np.uint8)
    )
    control_counts = (counts + padding) // 4
    return to_blobs(control, control_counts), to_blobs(
        data, segment_sums(_STORED_BYTE_COUNTS[control], control_counts)
    )


def decode(control: pa.Array, data: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Decode the sequences into one flat array, using the control bytes to look up each data byte's position."""
    (control_bytes, control_counts), (data_bytes, data_counts) = from_blobs(
        control, "u1"
    ), from_blobs(data, "u1")
    padding = -counts % 4
    expected_counts = segment_sums(_STORED_BYTE_COUNTS[control_bytes], control_counts)
    if not (
        np.array_equal(4 * control_counts, counts + padding)
        and np.array_equal(data_counts, expected_counts)
    ):
        raise ValueError(
            "The control bytes, data bytes and counts of a sequence do not agree."
        )
    blocks = np.zeros(16 * len(control_bytes), np.uint8)
    blocks[np.flatnonzero(_STORED_BYTE_MASKS.take(control_bytes, axis=0))] = data_bytes
    return np.delete(
        blocks.view("<u4"),
        concat_ranges(segment_starts(counts + padding) + counts, padding),
    )
