"""Cluster vectors into the cells of an inverted-file (IVF) index using spherical k-means.

Each iteration is a Spark pass that assigns vectors within tasks and sums them per cell. Only the
centroids, whose number is capped by `TrainingConfig`, are ever collected or broadcast.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rolemill.functions.matrices import (
    cosine_similarities,
    to_lists,
    to_matrix,
    normalize_rows,
)
from rolemill.functions.top_pairs import find_nearest_centroids
from rolemill.operators.vector_sums import KeyedVectors, collect_sums
from rolemill.rules import EMBEDDING_DIM
from rolemill.session import limit_arrow_batch_size


class CellConvergenceError(RuntimeError):
    """Raised when k-means does not converge within the iteration limit."""


@dataclass(frozen=True)
class TrainingConfig:
    """K-means training settings. Each iteration scans all vectors, regardless of input size.

    Training on n vectors uses `cells_per_root` * sqrt(n) cells, capped at `max_cells` to bound
    centroid memory. It converges once the fraction of vectors closer to another cell's centroid
    is at most `settled_share`, and fails if that takes more than `max_steps` iterations.
    """

    cells_per_root: float = 1.0
    max_cells: int = 1 << 16
    settled_share: float = 0.08
    max_steps: int = 50

    def cells_for(self, vectors: int) -> int:
        """Return the initial number of cells for the given vector count."""
        return min(math.ceil(self.cells_per_root * math.sqrt(vectors)), self.max_cells)


@dataclass(frozen=True)
class Cells:
    """IVF cells. Vectors are assigned to the nearest `anchor`; `centre` is the cell's mean vector.

    Both have unit length. They are stored separately because the final means are one iteration
    ahead of the centroids used for assignment. A cell is empty only if its vectors were removed
    after training.
    """

    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray

    def __len__(self) -> int:
        return len(self.sizes)

    @classmethod
    def empty(cls) -> "Cells":
        """Return an instance with no cells."""
        empty_matrix = np.empty((0, EMBEDDING_DIM), np.float32)
        return cls(empty_matrix, empty_matrix, np.empty(0, np.int64))

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Cells":
        """Load cells from a DataFrame produced by `to_frame`."""
        table = df.toArrow().sort_by("cell")
        if not table.num_rows:
            return cls.empty()
        return cls(
            to_matrix(table["anchor"]),
            to_matrix(table["centre"]),
            table["size"].to_numpy(),
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per cell, for storage."""
        columns = {
            "cell": np.arange(len(self), dtype=np.int32),
            "anchor": to_lists(self.anchors),
            "centre": to_lists(self.centres),
            "size": self.sizes,
        }
        return spark.createDataFrame(pa.table(columns))

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Add the assigned `cell` and its `centre_similarity` for each `embedding`."""
        centroids_bc = vectors.sparkSession.sparkContext.broadcast(
            (self.anchors, self.centres)
        )

        def assign_batch(batch: pa.Array) -> pa.Array:
            anchors, centres = centroids_bc.value
            matrix = to_matrix(batch)
            cell_ids = find_nearest_centroids(matrix, anchors)[:, 0].astype(np.int32)
            similarity = cosine_similarities(
                matrix, centres, np.arange(len(matrix)), cell_ids
            )
            return pa.StructArray.from_arrays(
                [cell_ids, similarity], ["cell", "centre_similarity"]
            )

        assignment = F.arrow_udf(assign_batch, "cell int, centre_similarity double")(
            "embedding"
        )
        return vectors.withColumn("_placed", assignment).select(
            *vectors.columns, "_placed.*"
        )

    def probed(self, spark: SparkSession, probes: int) -> Column:
        """Return the `probes` non-empty cells with centres closest to `embedding`, nearest first."""
        non_empty_ids = np.flatnonzero(self.sizes).astype(np.int32)
        centroids_bc = spark.sparkContext.broadcast(self.centres[non_empty_ids])

        def probe_batch(batch: pa.Array) -> pa.Array:
            nearest = find_nearest_centroids(
                to_matrix(batch), centroids_bc.value, min(probes, len(non_empty_ids))
            )
            return to_lists(non_empty_ids[nearest])

        return F.arrow_udf(probe_batch, "array<int>")("embedding")


def train_cells(vectors: DataFrame, config: TrainingConfig = TrainingConfig()) -> Cells:
    """Train cells to convergence on the valid vectors in `embedding`, scanning them repeatedly."""
    vectors = vectors.select("embedding")
    hashed_df = vectors.withColumn("hash", F.xxhash64("embedding"))
    num_vectors, num_distinct = hashed_df.agg(
        F.count("*"), F.approx_count_distinct("hash", 0.1)
    ).first()
    if not num_vectors:
        return Cells.empty()
    seeds = _sample_seeds(hashed_df, config.cells_for(num_vectors), num_distinct)
    with limit_arrow_batch_size(vectors.sparkSession):
        cells = _refine_until_converged(
            vectors, _refine_once(vectors, seeds)[0].centres, config
        )
    non_empty = cells.sizes > 0
    return Cells(
        cells.anchors[non_empty], cells.centres[non_empty], cells.sizes[non_empty]
    )


def _sample_seeds(
    hashed_df: DataFrame, num_seeds: int, num_distinct: int
) -> np.ndarray:
    """Sample distinct vectors by hash, so duplicates of a vector yield at most one seed."""
    fraction = min((2 * num_seeds + 32) / max(num_distinct, 1), 1.0)
    sampled_df = (
        hashed_df.filter(F.col("hash") <= (2 * fraction - 1) * 2.0**63)
        .dropDuplicates(["hash"])
        .orderBy("hash")
        .limit(num_seeds)
    )
    return _order_by_locality(
        normalize_rows(to_matrix(sampled_df.toArrow()["embedding"]))
    )


def _order_by_locality(points: np.ndarray) -> np.ndarray:
    """Order points by recursively bisecting them along the axis of greatest spread.

    Cells that a search probes together get nearby ids, and therefore share files and tasks.
    """
    if len(points) <= 2:
        return points
    centred = points - points.mean(axis=0)
    axis = centred[0]
    for _ in range(8):
        axis = centred.T @ np.sign(centred @ axis)
    halves = np.array_split(points[np.argsort(centred @ axis, kind="stable")], 2)
    return np.concatenate([_order_by_locality(half) for half in halves])


def _refine_until_converged(
    vectors: DataFrame, anchors: np.ndarray, config: TrainingConfig
) -> Cells:
    """Iterate until the next step would reassign at most `settled_share` of the vectors."""
    cells, _ = _refine_once(vectors, anchors)
    for _ in range(config.max_steps):
        next_cells, reassigned_fraction = _refine_once(
            vectors, cells.centres, former=cells.anchors
        )
        if reassigned_fraction <= config.settled_share:
            return cells
        cells = next_cells
    raise CellConvergenceError(
        f"the cells haven't settled after {config.max_steps} steps"
    )


def _refine_once(
    vectors: DataFrame, anchors: np.ndarray, former: np.ndarray | None = None
) -> tuple[Cells, float]:
    """Run one k-means iteration from `anchors`.

    Return the cells and the fraction of vectors reassigned relative to the `former` anchors.
    """
    anchors_bc = vectors.sparkSession.sparkContext.broadcast((anchors, former))

    def key_by_cell(batch: pa.RecordBatch) -> KeyedVectors:
        current_anchors, prev_anchors = anchors_bc.value
        matrix = to_matrix(batch["embedding"])
        cell_ids = find_nearest_centroids(matrix, current_anchors)[:, 0]
        prev_ids = (
            cell_ids
            if prev_anchors is None
            else find_nearest_centroids(matrix, prev_anchors)[:, 0]
        )
        unit_vectors = normalize_rows(matrix, np.float64)
        return cell_ids, np.column_stack(
            [unit_vectors, np.ones(len(cell_ids)), cell_ids != prev_ids]
        )

    sums = collect_sums(vectors, key_by_cell, (len(anchors), anchors.shape[1] + 2))
    anchors_bc.destroy()
    vector_sums = sums[:, :-2]
    sizes = sums[:, -2].astype(np.int64)
    reassigned_counts = sums[:, -1]
    is_nonzero = vector_sums.any(axis=1)
    centres = anchors.astype(np.float64)
    centres[is_nonzero] = normalize_rows(vector_sums[is_nonzero], np.float64)
    return Cells(anchors, centres, sizes), reassigned_counts.sum() / sizes.sum()
