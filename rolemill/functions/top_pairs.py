"""Per-task vector search: find the top-k targets for each query within one batch.

A fast single-precision matrix multiplication prunes nearly all pairs. Those that could be in the
top k given its rounding error are then rescored exactly, so the result matches an exact search.
Throughout this module, `i` indexes queries and `j` indexes targets.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rolemill.functions.matrices import cosine_similarities, to_matrix, normalize_rows

# Bound task memory by limiting the size of each matrix product and the queries per batch.
_VALUES_PER_PRODUCT = 1 << 21
_QUERY_BATCH_SIZE = 2048

Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Targets:
    """A batch of targets sorted by `ids`, preprocessed once and reused for all queries.

    Holds a single copy of `vectors` and no reference to the source table, so that it can be freed.
    """

    ids: pa.Table
    vectors: np.ndarray
    copy_of: np.ndarray
    earlier_copies: np.ndarray
    rows_by_cell: dict[int, np.ndarray] | None
    owners: np.ndarray | None
    offers: np.ndarray | None

    @classmethod
    def prepare(
        cls, targets: pa.Table, ids: Sequence[str], once_per_owner: bool
    ) -> "Targets":
        """Build a batch from a non-empty table with the columns documented in `NearestSearch`."""
        order = pc.sort_indices(targets, [(name, "ascending") for name in ids])
        vectors = _gather_vectors(targets["embedding"], order.to_numpy())
        targets = targets.drop_columns("embedding").take(order)
        rows_by_cell = owners = offers = None
        if "cell" in targets.column_names:
            rows_by_cell = _group_rows_by_value(
                targets["cell"].to_numpy(), np.arange(targets.num_rows)
            )
        if once_per_owner:
            owners = pc.rank(targets[ids[0]], tiebreaker="dense").to_numpy().astype(int)
        if "offers" in targets.column_names:
            offers = to_matrix(targets["offers"])
        return cls(
            targets.select(ids),
            vectors,
            *_group_duplicates(vectors),
            rows_by_cell,
            owners,
            offers,
        )


def top_pairs(queries: pa.Table, targets: Targets) -> Iterator[Pairs]:
    """Yield batches of row indices and cosine similarities for each query's top `wanted` targets.

    Ties are broken by target order. If targets have `owners`, only the best target per owner is
    kept. Targets whose first ID is in a query's `barred` list are excluded for that query.
    """
    for start in range(0, queries.num_rows, _QUERY_BATCH_SIZE):
        i, j, similarity = _exact_top_pairs(
            queries.slice(start, _QUERY_BATCH_SIZE), targets
        )
        yield i + start, j, similarity


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int = 1
) -> np.ndarray:
    """Return the indices of each vector's `k` most similar unit-length centroids, best first."""
    top_k = np.full(len(vectors), k)
    i, j, approx_scores = _shortlist_pairs(
        normalize_rows(vectors), centroids.astype(np.float32), top_k
    )
    similarity = approx_scores.astype(np.float64)
    needs_rescore = np.bincount(i)[i] > k
    similarity[needs_rescore] = cosine_similarities(
        vectors, centroids, i[needs_rescore], j[needs_rescore]
    )
    order = np.lexsort((j, -similarity, i))
    return j[order][_rank_within_groups(i) < k].reshape(len(vectors), -1)


def _exact_top_pairs(queries: pa.Table, targets: Targets) -> Pairs:
    vectors = to_matrix(queries["embedding"])
    top_k = queries["wanted"].to_numpy()
    i, j = _find_candidate_pairs(queries, targets, normalize_rows(vectors))
    if len(i) <= 4 * top_k.sum():
        similarity = cosine_similarities(vectors, targets.vectors, i, j)
    else:
        # Many targets are nearly tied. Double precision separates all but duplicate vectors,
        # which can share one exact similarity computation per query.
        i, j = _find_candidate_pairs(
            queries, targets, normalize_rows(vectors, np.float64)
        )
        pair_keys = i * len(targets.copy_of) + targets.copy_of[j]
        _, first_indices, inverse = np.unique(
            pair_keys, return_index=True, return_inverse=True
        )
        similarity = cosine_similarities(
            vectors, targets.vectors, i[first_indices], j[first_indices]
        )[inverse]

    order = np.lexsort((j, -similarity, i))
    if targets.owners is not None:
        query_owner_keys = (
            i[order] * (targets.owners[-1] + 1) + targets.owners[j[order]]
        )
        order = order[np.sort(np.unique(query_owner_keys, return_index=True)[1])]
    order = order[_rank_within_groups(i[order]) < top_k[i[order]]]
    return i[order], j[order], similarity[order]


def _find_candidate_pairs(
    queries: pa.Table, targets: Targets, normalized_queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Search each cell for candidate pairs to rescore exactly."""
    top_k = queries["wanted"].to_numpy()
    requirements = (
        to_matrix(queries["needs"]) if "needs" in queries.column_names else None
    )
    mask_fn = (
        _make_exclusion_mask_fn(queries, targets)
        if "barred" in queries.column_names
        else None
    )
    pair_batches = [
        (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, normalized_queries.dtype),
        )
    ]
    for query_rows, target_rows in _iter_cell_groups(queries, targets):
        owners = None if targets.owners is None else targets.owners[target_rows]
        constraints = (
            None
            if requirements is None
            else (requirements[query_rows], targets.offers[target_rows])
        )
        unit_vectors = normalized_queries[query_rows], normalize_rows(
            targets.vectors[target_rows], normalized_queries.dtype
        )
        exclusion_mask = None if mask_fn is None else mask_fn(query_rows, target_rows)
        i, j, approx_scores = _shortlist_pairs(
            *unit_vectors, top_k[query_rows], owners, constraints, exclusion_mask
        )
        pair_batches.append((query_rows[i], target_rows[j], approx_scores))
    i, j, approx_scores = _concat_pairs(pair_batches)
    if targets.owners is not None or "cells" not in queries.column_names:
        return i, j
    # Prune the per-cell candidates to those that could be in the top k across all cells.
    order = np.lexsort((-approx_scores, i))
    kth_indices = order[_rank_within_groups(i[order]) == top_k[i[order]] - 1]
    thresholds = np.full(len(top_k), -np.inf)
    thresholds[i[kth_indices]] = approx_scores[kth_indices] - _rounding_tolerance(
        approx_scores
    )
    return i[approx_scores >= thresholds[i]], j[approx_scores >= thresholds[i]]


def _make_exclusion_mask_fn(
    queries: pa.Table, targets: Targets
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that builds a query-by-target mask, true for excluded pairs."""
    exclusion_lists = queries["barred"].combine_chunks()
    ids = targets.ids.column(0).combine_chunks().dictionary_encode()
    i = exclusion_lists.value_parent_indices().to_numpy()
    target_codes = ids.indices.to_numpy()
    excluded_codes = (
        pc.index_in(exclusion_lists.flatten(), ids.dictionary).fill_null(-1).to_numpy()
    )

    def build_mask(query_rows: np.ndarray, target_rows: np.ndarray) -> np.ndarray:
        unique_codes, inverse = np.unique(
            target_codes[target_rows], return_inverse=True
        )
        in_scope = np.isin(i, query_rows) & np.isin(excluded_codes, unique_codes)
        mask = np.zeros((len(query_rows), len(unique_codes)), bool)
        mask[
            np.searchsorted(query_rows, i[in_scope]),
            np.searchsorted(unique_codes, excluded_codes[in_scope]),
        ] = True
        return mask.take(inverse, axis=1)

    return build_mask


def _iter_cell_groups(
    queries: pa.Table, targets: Targets
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of queries and eligible targets for each cell that has both."""
    is_eligible = np.ones(len(targets.vectors), bool)
    if targets.owners is None and {"needs", "barred"}.isdisjoint(queries.column_names):
        # Ties are broken by target order, so only the first k duplicates of a vector can qualify.
        is_eligible = targets.earlier_copies < pc.max(queries["wanted"]).as_py()
    if "cells" not in queries.column_names:
        yield np.arange(queries.num_rows), np.flatnonzero(is_eligible)
        return
    cells = queries["cells"].combine_chunks()
    query_rows_by_cell = _group_rows_by_value(
        cells.flatten().to_numpy(), cells.value_parent_indices().to_numpy()
    )
    for cell in query_rows_by_cell.keys() & targets.rows_by_cell.keys():
        target_rows = targets.rows_by_cell[cell]
        if is_eligible[target_rows].any():
            yield query_rows_by_cell[cell], target_rows[is_eligible[target_rows]]


def _shortlist_pairs(
    queries: np.ndarray,
    targets: np.ndarray,
    top_k: np.ndarray,
    owners: np.ndarray | None = None,
    constraints: tuple[np.ndarray, np.ndarray] | None = None,
    exclusion_mask: np.ndarray | None = None,
) -> Pairs:
    """Return the unit-vector pairs whose approximate similarity may be in their query's `top_k`."""
    pair_batches = []
    queries_per_product = max(1, _VALUES_PER_PRODUCT // len(targets))
    owner_starts = (
        None if owners is None else np.flatnonzero(_rank_within_groups(owners) == 0)
    )
    for start in range(0, len(queries), queries_per_product):
        batch = slice(start, start + queries_per_product)
        approx_scores = queries[batch] @ targets.T
        if constraints is not None:
            requirements, offers = constraints
            for required, offered in zip(requirements[batch].T, offers.T):
                approx_scores[required[:, None] > offered] = -np.inf
        if exclusion_mask is not None:
            approx_scores[exclusion_mask[batch]] = -np.inf
        ranking_scores = (
            approx_scores
            if owners is None
            else np.maximum.reduceat(approx_scores, owner_starts, axis=1)
        )
        thresholds = np.maximum(
            _nth_largest(ranking_scores, top_k[batch]), -1
        ) - _rounding_tolerance(approx_scores)
        i, j = np.divmod(
            np.flatnonzero(approx_scores >= thresholds[:, None]), len(targets)
        )
        pair_batches.append((i + start, j, approx_scores[i, j]))
    return _concat_pairs(pair_batches)


def _nth_largest(values: np.ndarray, n: np.ndarray) -> np.ndarray:
    n = np.minimum(n, values.shape[1])
    max_n = n.max()
    if max_n == 1:
        return values.max(axis=1)
    largest = np.sort(np.partition(values, -max_n, axis=1)[:, -max_n:], axis=1)
    return largest[np.arange(len(values)), max_n - n]


def _rounding_tolerance(scores: np.ndarray) -> float:
    """Return the cosine similarity tolerance for the dtype of `scores`.

    This is more than twice the rounding error for vectors with a few hundred dimensions.
    """
    return 1000 * float(np.finfo(scores.dtype).eps)


def _gather_vectors(vectors: pa.ChunkedArray, order: np.ndarray) -> np.ndarray:
    """Copy vectors directly from their Arrow chunks into matrix rows in the given order."""
    blocks = [to_matrix(chunk) for chunk in vectors.chunks if len(chunk)]
    matrix = np.empty((len(order), blocks[0].shape[1]), blocks[0].dtype)
    output_rows = np.split(
        np.argsort(order), np.cumsum([len(block) for block in blocks])
    )
    for rows, block in zip(output_rows, blocks):
        matrix[rows] = block
    return matrix


def _group_duplicates(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's duplicate group ID and the number of identical rows preceding it."""
    rows = vectors.view(f"V{vectors[0].nbytes}").ravel()
    order = np.argsort(rows, kind="stable")
    group_starts = np.searchsorted(rows, rows, sorter=order)
    return group_starts, np.argsort(order) - group_starts


def _rank_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group. `groups` must be sorted."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


def _group_rows_by_value(values: np.ndarray, rows: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(values, kind="stable")
    unique_values, group_starts = np.unique(values[order], return_index=True)
    return dict(zip(unique_values.tolist(), np.split(rows[order], group_starts[1:])))


def _concat_pairs(pair_batches: list[Pairs]) -> Pairs:
    return tuple(map(np.concatenate, zip(*pair_batches)))
