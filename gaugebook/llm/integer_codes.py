"""Compact binary encodings for integer arrays that are shuffled or stored between steps."""

import numpy as np
import pyarrow as pa
import zstandard

from gaugebook.llm.arrays import sizes_to_offsets
from gaugebook.llm.words import text_bytes

_CONTINUATION_BIT = 0x80
_PAYLOAD_BITS = 7
_VARINT_THRESHOLDS = 1 << np.arange(_PAYLOAD_BITS, 63, _PAYLOAD_BITS)


def compress(integers: np.ndarray) -> bytes:
    """Compress a large array with zstd, split into byte planes so zero high bytes compress away."""
    planes = integers.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes.tobytes(), 1)


def decompress(compressed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(8, -1)
    return planes.T.copy().view("<i8").ravel()


def to_varints(values: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Encode rows of small non-negative integers as LEB128, with no extra cost for short rows."""
    sizes = 1 + np.searchsorted(_VARINT_THRESHOLDS, values, side="right")
    byte_offsets = sizes_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values >= _CONTINUATION_BIT
        data[positions] = (
            values & (_CONTINUATION_BIT - 1) | has_more * _CONTINUATION_BIT
        )
        values = values[has_more] >> _PAYLOAD_BITS
        positions = positions[has_more] + 1
    buffers = [None, pa.py_buffer(byte_offsets[row_offsets]), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(row_offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_varints(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `to_varints` into values and row offsets."""
    data, byte_offsets = text_bytes(rows)
    ends = np.flatnonzero(data < _CONTINUATION_BIT)
    values = data[ends].astype(np.int64)
    sizes = np.diff(ends, prepend=-1)
    for i in range(1, sizes.max(initial=0)):
        pending = np.flatnonzero(sizes > i)
        values[pending] = values[pending] << _PAYLOAD_BITS | data[ends[pending] - i] & (
            _CONTINUATION_BIT - 1
        )
    return values, np.searchsorted(ends, byte_offsets)
