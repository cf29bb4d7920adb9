"""Shared executor-side helpers for processing Arrow batches in blocks of bounded size."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_text_slices(texts: pa.Array, block_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `block_bytes`, exceeding it by at most one text."""
    block_ids = _block_numbers(_byte_sizes(texts), 0, block_bytes)
    for start, end in pairwise([*np.flatnonzero(run_starts(block_ids)), len(texts)]):
        yield texts[start:end]


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks of about `block_bytes` of `text`, regardless of input batching."""
    pending, current_block_id, byte_offset = [], 0, 0
    for batch in batches:
        sizes = _byte_sizes(batch["text"])
        block_ids = _block_numbers(sizes, byte_offset, block_bytes)
        byte_offset += sizes.sum()
        for start, end in pairwise(
            [*np.flatnonzero(run_starts(block_ids)), len(batch)]
        ):
            if block_ids[start] != current_block_id:
                yield pa.concat_batches(pending)
                pending, current_block_id = [], block_ids[start]
            pending.append(batch[start:end])
    if pending:
        yield pa.concat_batches(pending)
    # The Python worker is reused and would otherwise hold this memory through later stages.
    pa.default_memory_pool().release_unused()


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and rows that differ from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the words with the index of each word's text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.not_equal(words, "")
    return (
        words.filter(non_empty),
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the values' concatenated bytes, and their offsets."""
    binary_values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_values) + 1, 8 * binary_values.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split bytes at `offsets` into a binary array. The inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _byte_sizes(texts: pa.Array) -> np.ndarray:
    # The per-row overhead limits the number of rows in a block of empty texts.
    return pc.binary_length(texts).to_numpy().astype(np.int64) + 16


def _block_numbers(sizes: np.ndarray, byte_offset: int, block_bytes: int) -> np.ndarray:
    return (byte_offset + sizes.cumsum() - sizes) // block_bytes
