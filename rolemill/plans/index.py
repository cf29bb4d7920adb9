"""Build the persisted index of chunk vectors and keep it in sync with its source tables."""

import dataclasses
import hashlib
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolemill.functions.vectors import pack_vector
from rolemill.operators import chunks
from rolemill.operators.cells import Cells, TrainingConfig
from rolemill.operators.index import VectorIndex
from rolemill.operators.search import MAX_POOL_SIZE
from rolemill.operators.stripes import Stripes
from rolemill.schemas import JOB_EMBEDDINGS, SERVED_JOBS
from rolemill.sources.changes import TableChange, append, replace
from rolemill.sources.scratch import materialize
from rolemill.sources.tables import Tables
from rolemill.sources.warehouse import Warehouse

INDEX_CELLS = "index_cells"
INDEX_VECTORS = "index_vectors"

# The target is high because recall is calibrated on stored vectors, and real queries may be harder.
INDEX_RECALL = 0.99

# Adjacent cells share a partition of about this many vectors. Searches prune unneeded partitions.
ROWS_PER_FOLDER = 1 << 16

_SETTINGS_KEY = "index"
_CELL_RANGE = "cell_range"

# A replaced vector keeps its id but gets a new timestamp, so both are used to detect stale entries.
_VERSION_COLUMNS = ("embedding_id", "created_at")
_ENTRY_COLUMNS = ["job_id", "chunk_index", "version"]


class WrongModelError(ValueError):
    """Raised when the index uses a different model, so its vectors can't be compared to queries."""


@dataclass(frozen=True)
class IndexSettings:
    """An index's model, search settings, partition layout and source table fingerprint."""

    model_name: str
    recall: float
    cells_per_folder: int
    usual_probes: int = 1
    reflects: str = ""


@dataclass(frozen=True)
class StoredIndex(VectorIndex):
    """An index whose vectors are partitioned by ranges of cells."""

    settings: IndexSettings

    @property
    def usual_probes(self) -> int:
        """The default number of cells to probe per search."""
        return self.settings.usual_probes

    def in_cells(self, cells: list[int]) -> DataFrame:
        """Return the vectors in `cells`, reading only the partitions that contain them."""
        ranges = sorted({cell // self.settings.cells_per_folder for cell in cells})
        return (
            super()
            .in_cells(cells)
            .filter(f"{_CELL_RANGE} IN ({', '.join(map(str, ranges))})")
        )


def build_index(
    warehouse: Warehouse,
    model_name: str,
    recall: float = INDEX_RECALL,
    training: TrainingConfig = TrainingConfig(),
    rows_per_folder: int = ROWS_PER_FOLDER,
) -> StoredIndex:
    """Cluster a model's searchable vectors into cells, and persist both cells and vectors."""
    trained = VectorIndex.train(materialize(_entries(warehouse, model_name)), training)
    cells = trained.cells
    cells_per_folder = max(
        rows_per_folder * len(cells) // max(int(cells.sizes.sum()), 1), 1
    )
    partitioned = _partition_by_cell_range(
        trained.vectors, cells.sizes, cells_per_folder
    )
    staged = warehouse.stage(replace(INDEX_VECTORS, partitioned, _CELL_RANGE))
    settings = IndexSettings(model_name, recall, cells_per_folder)
    return _commit(warehouse, StoredIndex(cells, staged.rows, settings), staged)


def indexed_model(warehouse: Warehouse) -> str | None:
    """Return the stored index's model name, or None if there is no index."""
    return warehouse.marks.get(_SETTINGS_KEY, {}).get("model_name")


def current_index(warehouse: Warehouse, model_name: str) -> StoredIndex:
    """Return the stored index, refreshing it first if the vectors or served jobs have changed.

    New and replaced vectors are assigned to their nearest cells, and entries for deleted vectors
    and jobs are removed. The refresh is atomic, so an interruption leaves the index unchanged.
    Cells are retrained only if the chunk count requires over four times as many cells.
    """
    cells = Cells.from_frame(warehouse.read(INDEX_CELLS))
    settings = IndexSettings(**warehouse.marks[_SETTINGS_KEY])
    if settings.model_name != model_name:
        raise WrongModelError(
            f"the index is of model {settings.model_name}, not {model_name}"
        )
    index = StoredIndex(cells, warehouse.read(INDEX_VECTORS), settings)
    return (
        index
        if settings.reflects == _source_fingerprint(warehouse)
        else _update_index(warehouse, index)
    )


def _update_index(warehouse: Warehouse, index: StoredIndex) -> StoredIndex:
    settings = index.settings
    vectors = warehouse.read(JOB_EMBEDDINGS)
    # The diff reads and shuffles only identifiers, not embeddings.
    served = chunks.filter_by_model(vectors, settings.model_name).join(
        warehouse.read(SERVED_JOBS), "job_id", "left_semi"
    )
    expected = _with_version(served).selectExpr(*_ENTRY_COLUMNS, "true AS is_wanted")
    indexed = index.vectors.selectExpr(*_ENTRY_COLUMNS, "cell")
    joined = expected.join(indexed, _ENTRY_COLUMNS, "full")
    diff = materialize(joined.filter("is_wanted IS NULL OR cell IS NULL"))
    stale = diff.filter("is_wanted IS NULL")
    missing = diff.filter("cell IS NULL")
    new_entries = _entries(warehouse, settings.model_name, only=missing)

    vector_count = int(index.cells.sizes.sum()) + missing.count()
    if 4 * len(index.cells) < TrainingConfig().cells_for(vector_count):
        return build_index(warehouse, settings.model_name, settings.recall)
    assigned = materialize(index.cells.assign(new_entries))
    added, removed = (_cell_sizes(df, len(index.cells)) for df in (assigned, stale))
    inserts = _partition_by_cell_range(assigned, added, settings.cells_per_folder)
    if removed.any():
        unchanged = index.vectors.join(
            stale.select(_ENTRY_COLUMNS), _ENTRY_COLUMNS, "left_anti"
        )
        change = warehouse.stage(
            replace(INDEX_VECTORS, inserts.unionByName(unchanged), _CELL_RANGE)
        )
        updated_vectors = change.rows
    else:
        change = warehouse.stage(append(INDEX_VECTORS, inserts, _CELL_RANGE))
        updated_vectors = index.vectors.unionByName(change.rows)
    cells = dataclasses.replace(index.cells, sizes=index.cells.sizes + added - removed)
    changes = [change] if removed.any() or added.any() else []
    return _commit(warehouse, StoredIndex(cells, updated_vectors, settings), *changes)


def _commit(
    warehouse: Warehouse, index: StoredIndex, *changes: TableChange
) -> StoredIndex:
    """Calibrate the probe count for the target recall and commit it with the index."""
    vector_count = int(index.cells.sizes.sum())
    recall = index.settings.recall
    num_probes = index.probes_for(index.vectors, vector_count, MAX_POOL_SIZE, recall)
    settings = dataclasses.replace(
        index.settings, usual_probes=num_probes, reflects=_source_fingerprint(warehouse)
    )
    centroids = replace(INDEX_CELLS, index.cells.to_frame(warehouse.spark).coalesce(1))
    warehouse.commit(*changes, centroids, marks={_SETTINGS_KEY: asdict(settings)})
    return dataclasses.replace(index, settings=settings)


def _source_fingerprint(tables: Tables) -> str:
    """Return a digest that changes with every commit to the vectors or the served jobs."""
    folders = repr([tables.parts(table) for table in (JOB_EMBEDDINGS, SERVED_JOBS)])
    return hashlib.sha256(folders.encode()).hexdigest()


def _with_version(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("version", F.xxhash64(*_VERSION_COLUMNS))


def _entries(
    tables: Tables, model_name: str, only: DataFrame | None = None
) -> DataFrame:
    """Return searchable chunks as index entries, restricted to the keys in `only` if given."""
    vectors = _with_version(tables.read(JOB_EMBEDDINGS))
    if only is not None:
        vectors = vectors.join(only, _ENTRY_COLUMNS, "left_semi")
    searchable = chunks.get_searchable_vectors(
        vectors, tables.read(SERVED_JOBS), model_name, carried=["version"]
    )
    return searchable.withColumn("embedding", pack_vector("embedding"))


def _cell_sizes(df: DataFrame, num_cells: int) -> np.ndarray:
    counts = df.groupBy("cell").count().toArrow()
    sizes = np.zeros(num_cells, np.int64)
    sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    return sizes


def _partition_by_cell_range(
    vectors: DataFrame, sizes: np.ndarray, cells_per_folder: int
) -> DataFrame:
    """Repartition so each task writes adjacent cells in order. Only oversized cells are split."""
    stripe = Stripes(sizes, ROWS_PER_FOLDER).one_of(
        "cell", F.hash("job_id", "chunk_index")
    )
    repartitioned = (
        vectors.withColumn("stripe", stripe).repartition("stripe").drop("stripe")
    )
    with_range = repartitioned.withColumn(
        _CELL_RANGE, F.expr(f"int(cell div {cells_per_folder:d})")
    )
    return with_range.sortWithinPartitions(_CELL_RANGE, "cell")
