"""Compact binary encodings of large integer arrays, for shuffles and scratch files."""

import numpy as np
import pyarrow as pa
import zstandard

from rolemill.llm.batches import split_bytes, flatten_bytes


def compress_numbers(values: np.ndarray) -> bytes:
    """Compress 32-bit integers, split into byte planes so that zero high bytes compress well."""
    return zstandard.compress(
        values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def decompress_numbers(compressed: bytes) -> np.ndarray:
    """Decompress the output of `compress_numbers` into an integer array."""
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        4, -1
    )
    return np.stack(byte_planes, axis=1).view("<u4").ravel().astype(np.int64)


def to_varints(values: np.ndarray, segment_offsets: np.ndarray) -> pa.Array:
    """Encode non-negative integers as varints (7 bits per byte), one binary value per segment."""
    sizes = np.ones(len(values), np.int64)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    byte_offsets = np.concatenate([[0], sizes.cumsum()])
    content = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(positions):
        content[positions] = values & 127
        continuations = np.flatnonzero(values > 127)
        content[positions[continuations]] |= 128
        values = values[continuations] >> 7
        positions = positions[continuations] + 1
    return split_bytes(content, byte_offsets[segment_offsets])


def from_varints(segments: pa.ChunkedArray) -> np.ndarray:
    """Decode binary values produced by `to_varints` into one flat integer array."""
    content, _ = flatten_bytes(segments.combine_chunks())
    positions = np.flatnonzero(content < 128)
    values = content[positions].astype(np.int64)
    pending = np.arange(len(positions))
    while len(continuations := np.flatnonzero(content[positions - 1] > 127)):
        pending = pending[continuations]
        positions = positions[continuations] - 1
        values[pending] = values[pending] << 7 | content[positions] & 127
    return values
