"""Sum vectors by key, with a map-side combine before the shuffle."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rolemill.functions.matrices import sum_by_key, to_matrix, to_packed

# An array of integer keys, and a matrix with the corresponding vectors as rows.
KeyedVectors = tuple[np.ndarray, np.ndarray]
VectorExtractor = Callable[[pa.RecordBatch], KeyedVectors]

# Maps a matrix of totals to a boolean mask of the rows to keep.
TotalsFilter = Callable[[np.ndarray], np.ndarray]

_SCHEMA = "key long, total binary"
_MAX_COLLECTED_VALUES = 1 << 21

# A task flushes its partial sums once they exceed this many values, however many keys remain.
_MAX_HELD_VALUES = 1 << 18


def sum_vectors(
    rows: DataFrame,
    extract_vectors: VectorExtractor,
    wanted: TotalsFilter | None = None,
) -> DataFrame:
    """Sum the vectors from `extract_vectors` by `key`, returning each `total` as packed doubles.

    The `wanted` filter runs in the Python worker that computes the totals, avoiding a second one.
    """
    return _merge_partial_sums(
        _partial_sums(rows, extract_vectors, _MAX_HELD_VALUES), wanted
    )


def collect_sums(
    rows: DataFrame, extract_vectors: VectorExtractor, shape: tuple[int, int]
) -> np.ndarray:
    """Collect per-key vector sums into a matrix of the given shape, using keys as row indices."""
    sums = _partial_sums(rows, extract_vectors, np.prod(shape))
    if rows.rdd.getNumPartitions() * np.prod(shape) > _MAX_COLLECTED_VALUES:
        sums = _merge_partial_sums(sums)
    matrix = np.zeros(shape)
    collected = sums.toArrow()
    if collected.num_rows:
        keys, totals = sum_by_key(*_unpack_sums(collected))
        matrix[keys] = totals
    return matrix


def _partial_sums(
    rows: DataFrame, extract_vectors: VectorExtractor, max_values: int
) -> DataFrame:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = None
        for batch in batches:
            acc = _added(acc, extract_vectors(batch))
            if acc[1].size > max_values:
                yield _pack_sums(*acc)
                acc = None
        if acc is not None:
            yield _pack_sums(*acc)

    return rows.mapInArrow(sum_partition, _SCHEMA)


def _merge_partial_sums(
    partial_sums: DataFrame, wanted: TotalsFilter | None = None
) -> DataFrame:
    def pack_and_filter(keys: np.ndarray, totals: np.ndarray) -> pa.RecordBatch:
        sums = _pack_sums(keys, totals)
        return sums if wanted is None else sums.filter(wanted(totals))

    def sum_sorted_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Carry over each batch's last key, since its rows may continue in the next batch.
        acc = None
        for batch in batches:
            keys, totals = _added(acc, _unpack_sums(batch))
            yield pack_and_filter(keys[:-1], totals[:-1])
            acc = keys[-1:], totals[-1:]
        if acc is not None:
            yield pack_and_filter(*acc)

    sorted_sums = partial_sums.repartition("key").sortWithinPartitions("key")
    return sorted_sums.mapInArrow(sum_sorted_partition, _SCHEMA)


def _added(acc: KeyedVectors | None, vectors: KeyedVectors) -> KeyedVectors:
    return sum_by_key(
        *(vectors if acc is None else map(np.concatenate, zip(acc, vectors)))
    )


def _pack_sums(keys: np.ndarray, totals: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"key": keys.astype(np.int64), "total": to_packed(totals)})


def _unpack_sums(sums: pa.RecordBatch | pa.Table) -> KeyedVectors:
    return sums["key"].to_numpy(), to_matrix(sums["total"], np.float64)
