"""Rechunk a partition's sorted Arrow batches so that numpy can process many small groups at once."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def key_change_mask(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a mask of the first row and each row whose keys differ from the previous row's. Keys must be non-null."""
    mask = np.arange(len(batch)) == 0
    for key in keys:
        mask[1:] |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    return mask


def with_group_starts(
    batches: Iterator[pa.RecordBatch], starts_of: Callable[[pa.RecordBatch], np.ndarray]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each non-empty batch with a mask of the rows that start a group. Groups may span batches."""
    last_row = None
    for batch in filter(len, batches):
        starts = starts_of(batch)
        if last_row is not None:
            starts[0] = starts_of(pa.concat_batches([last_row, batch[:1]]))[1]
        last_row = batch[-1:]
        yield batch, starts


def whole_groups(
    batches: Iterator[pa.RecordBatch],
    starts_of: Callable[[pa.RecordBatch], np.ndarray],
    rows: int,
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches so that each chunk ends at the first group boundary after ``rows`` rows."""
    buffer, buffered_rows = [], 0
    for batch, starts in with_group_starts(batches, starts_of):
        boundaries, offset = np.flatnonzero(starts), 0
        while (
            boundary_index := boundaries.searchsorted(offset + rows - buffered_rows)
        ) < len(boundaries):
            yield pa.concat_batches(
                [*buffer, batch[offset : boundaries[boundary_index]]]
            )
            buffer = []
            buffered_rows = 0
            offset = boundaries[boundary_index]
        buffer.append(batch[offset:])
        buffered_rows += len(batch) - offset
    if buffer:
        yield pa.concat_batches(buffer)
