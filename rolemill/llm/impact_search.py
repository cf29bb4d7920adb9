"""Exact top-k inner product search with an impact-ordered, score-at-a-time index.

Candidates are partitioned into tiles and queries into blocks; each task searches one tile for one
block. A tile's index has a posting segment per dimension, sign and quantized impact. Segments are
accumulated in descending impact order (Anh and Moffat, 2006) until score bounds prune all but a
few candidates. The remaining candidates are rescored exactly using integer arithmetic.
"""

import math
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rolemill.llm.batches import run_starts
from rolemill.operators.tiles import search_in_tiles

_IMPACT_LEVELS = 64
_QUERY_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 1 << 15

# A query terminates early once at most k candidates plus this fraction of the tile remain.
_RESCORE_FRACTION = 0.05
# Recheck the bounds each time the mean residual norm shrinks to this fraction of its last value.
_BOUND_CHECK_INTERVAL = 0.6
# Widens the bounds by a margin well above their floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-9


def quantize(vector: Column | str, scale: int) -> Column:
    """Return `floor(scale * x)` per component, or null if any component is null or non-finite."""
    values = (F.col(vector) if isinstance(vector, str) else vector).cast(
        "array<double>"
    )
    all_finite = F.forall(values, lambda x: F.abs(x) < math.inf)
    return F.when(all_finite, F.transform(values, lambda x: F.floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    tile_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the top `k` candidates per query: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`; neither is broadcast. Ties are broken by
    ascending `vec_id`, and candidates with the query's id are excluded. Rows with a null id, vector
    or component are dropped, and shorter vectors are zero-padded. Duplicate candidates are ranked
    separately. Identical queries are deduplicated, and queries with the same id share one ranking.
    Other columns are ignored, and empty input returns no rows. The job fails if the vectors are
    large enough that a score could overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    matches = search_in_tiles(
        _filter_valid_vectors(queries).distinct(),
        _filter_valid_vectors(candidates),
        lambda block, tile: _search_tile(block, tile, k),
        "query_id long, vec_id long, score long",
        block_rows,
        tile_rows,
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class ImpactIndex:
    """Inverted index over integer vectors, with posting segments in descending impact order."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._vectors = values = vectors.astype(np.float64)
        step = max(math.ceil(np.abs(values).max(initial=0) / _IMPACT_LEVELS), 1)
        impacts = np.rint(values / step) * step
        rows, dimensions = np.nonzero(impacts)
        signed_impacts = impacts[rows, dimensions]
        order = np.lexsort((signed_impacts, dimensions, -np.abs(signed_impacts)))
        rows, dimensions, signed_impacts = (
            rows[order],
            dimensions[order],
            signed_impacts[order],
        )
        offsets = [*np.flatnonzero(run_starts(signed_impacts, dimensions)), len(rows)]
        segments = [
            (signed_impacts[a], dimensions[a], rows[a:b]) for a, b in pairwise(offsets)
        ]

        # Per impact level: its segments, and each vector's residual norm after accumulating them.
        self._levels = []
        for impact, group in groupby(segments, key=lambda segment: abs(segment[0])):
            accumulated = np.where(np.abs(impacts) >= impact, impacts, 0)
            self._levels.append(
                (list(group), np.linalg.norm(values - accumulated, axis=1))
            )

    def possible_members(
        self, queries: np.ndarray, excluded: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a candidate-by-query boolean mask selecting a superset of each query's top `k`.

        A candidate's partial score can change by at most its residual norm times the query norm.
        It is pruned only if `k` others have a lower bound strictly above its upper bound.
        """
        mask, active = ~excluded, np.arange(len(queries))
        weights = queries.T.astype(np.float64)
        scores = np.where(excluded, -np.inf, 0.0)
        norms = np.linalg.norm(self._vectors, axis=1)
        next_check = _BOUND_CHECK_INTERVAL**3 * norms.mean()
        for level, (segments, residuals) in enumerate(
            self._levels if len(excluded) > k else [], 1
        ):
            for impact, dimension, postings in segments:
                scores[postings] += impact * weights[dimension]
            if residuals.mean() > next_check and level < len(self._levels):
                continue
            next_check = _BOUND_CHECK_INTERVAL * residuals.mean()
            margin = np.outer(
                residuals + _ROUNDING_TOLERANCE * norms, np.linalg.norm(weights, axis=0)
            )
            threshold = np.partition(scores - margin, -k, axis=0)[-k]
            mask[:, active] &= scores + margin >= threshold
            pending = mask[:, active].sum(axis=0) > k + _RESCORE_FRACTION * len(
                excluded
            )
            if not pending.any():
                break
            active = active[pending]
            scores = scores.compress(pending, axis=1)
            weights = weights.compress(pending, axis=1)
        return mask


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return vectors.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _search_tile(block: pa.Table, tile: pa.Table, k: int) -> pa.Table:
    matches = np.hstack(list(_top_k_in_tile(block, tile, k)))
    return pa.table(list(matches), names=["query_id", "vec_id", "score"])


def _top_k_in_tile(block: pa.Table, tile: pa.Table, k: int) -> Iterator[np.ndarray]:
    """Yield query ids, candidate ids and exact scores for each query's top `k` in one tile."""
    matrix = _to_padded_matrix(
        pa.chunked_array(block["vector"].chunks + tile["vector"].chunks)
    )
    queries = matrix[: len(block)]
    vectors = matrix[len(block) :]
    if (
        np.linalg.norm(queries, axis=1).max() * np.linalg.norm(vectors, axis=1).max()
        >= 2.0**63
    ):
        raise ValueError("the vectors are too large for scores of 64 bits")
    query_ids = block["vec_id"].to_numpy()
    vec_ids = tile["vec_id"].to_numpy()
    index = ImpactIndex(vectors)
    for start in range(0, len(block), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        excluded = vec_ids[:, None] == query_ids[batch]
        vec_idx, query_idx = np.nonzero(
            index.possible_members(queries[batch], excluded, k)
        )
        scores = np.empty(len(vec_idx), np.int64)
        for pair_start in range(0, len(vec_idx), _PAIR_BATCH_SIZE):
            pairs = slice(pair_start, pair_start + _PAIR_BATCH_SIZE)
            scores[pairs] = np.einsum(
                "ij,ij->i", vectors[vec_idx[pairs]], queries[batch][query_idx[pairs]]
            )
        order = np.lexsort((vec_ids[vec_idx], -scores, query_idx))
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < k
        ]
        yield np.array(
            [query_ids[batch][query_idx[top_k]], vec_ids[vec_idx[top_k]], scores[top_k]]
        )


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to the maximum length."""
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix
