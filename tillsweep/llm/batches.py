"""Split Arrow arrays into small batches to bound the memory that vectorized code uses per task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_size(
    texts: pa.Array, max_bytes: int, max_rows: int = 1024
) -> Iterator[slice]:
    """Yield consecutive slices of at most `max_rows` texts and roughly `max_bytes` bytes.

    Texts are never split, so a slice may exceed `max_bytes` by less than the size of its last text.
    """
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(end_offsets):
        start_offset = end_offsets[start - 1] if start else 0
        stop = min(
            int(np.searchsorted(end_offsets, start_offset + max_bytes)) + 1,
            start + max_rows,
            len(end_offsets),
        )
        yield slice(start, stop)
        start = stop
