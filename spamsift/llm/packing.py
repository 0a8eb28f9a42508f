"""NumPy columns as small byte strings, for shuffles of many short values."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

Types = tuple[type, ...]


def pack(types: Types, *columns: np.ndarray) -> bytes:
    """Columns of equal length as one compressed value.

    The first column, of 64-bit integers, is stored by its differences: sort
    by it to save most of its bytes.
    """
    first = np.diff(columns[0].astype(types[0]).view(np.uint64), prepend=np.uint64(0))
    planes = [np.ascontiguousarray(c.astype(t, copy=False)).view(np.uint8).reshape(len(c), np.dtype(t).itemsize).T.tobytes()
              for c, t in zip((first, *columns[1:]), (np.uint64, *types[1:]), strict=True)]
    data = b"".join(planes)
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpack(types: Types, packed: bytes) -> list[np.ndarray]:
    """The columns that `pack` was given."""
    size = int.from_bytes(packed[:8], "little")
    data = np.frombuffer(pa.decompress(packed[8:], size, "zstd", asbytes=True), np.uint8)
    widths = [np.dtype(t).itemsize for t in types]
    rows, at, columns = size // sum(widths), 0, []
    for width, t in zip(widths, (np.uint64, *types[1:]), strict=True):
        columns.append(np.ascontiguousarray(data[at : at + rows * width].reshape(width, rows).T).view(t).reshape(rows))
        at += rows * width
    columns[0] = np.cumsum(columns[0], dtype=np.uint64).view(types[0])
    return columns
