"""Embedding vectors as packed integers, the form in which they are shuffled and compared."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack_vectors(column: pa.Array, steps: int, offset: int = 0) -> pa.Array:
    """Each vector's entries c as 64-bit integers floor(steps * c) + offset, one byte plane after the other.

    NULL for a vector that is NULL or empty or has a NULL, NaN or infinite entry."""
    column = column.cast(pa.large_list(pa.float64()))
    starts = column.offsets.to_numpy()
    entries = column.values.to_numpy(zero_copy_only=False)  # NULL entries become NaN
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(entries))])
    packed = []
    for here, first, last in zip(column.is_valid().to_pylist(), starts[:-1].tolist(), starts[1:].tolist()):
        usable = here and last > first and bad[last] == bad[first]
        whole = np.floor(steps * entries[first:last]).astype(np.int64) + offset if usable else None
        packed.append(None if whole is None else whole.view(np.uint8).reshape(-1, 8).T.tobytes())
    return pa.array(packed, pa.binary())


def unpack_vectors(packed: list[bytes], size: int) -> np.ndarray:
    """The integers of packed vectors with ``size`` entries, one row each."""
    planes = np.frombuffer(b"".join(packed), np.uint8).reshape(-1, 8, size)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int64).reshape(-1, size)
