"""Inverted file (IVF) cosine index (Jégou et al., 2011) that searches only the nearest cells.

The number of cells to probe depends on the data, so it is calibrated by running an exact search
on a sample of queries and recording how many probes are needed to reach their true neighbours.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolemill.functions.matrices import to_matrix, normalize_rows
from rolemill.operators.cells import Cells, TrainingConfig, train_cells
from rolemill.operators.nearest import NearestSearch
from rolemill.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VectorIndex:
    """IVF cells and the indexed vectors, with their `cell` and `centre_similarity` columns."""

    cells: Cells
    vectors: DataFrame

    @classmethod
    def train(
        cls, vectors: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "VectorIndex":
        """Train an index on well-formed vectors.

        The vectors are read several times, so they should be packed and materialized.
        """
        cells = train_cells(vectors, config)
        return cls(cells, cells.assign(vectors))

    def probes_for(
        self,
        queries: DataFrame,
        num_queries: int,
        k: int,
        recall: float,
        sample_size: int = 256,
    ) -> int:
        """Estimate the minimum probes needed to reach `recall` for the `k` nearest neighbours.

        Runs an exact search on about `sample_size` of the `num_queries` queries. The default
        estimates a recall of 0.95 to within about 0.03, for any number of queries and vectors.
        """
        fraction = min(sample_size / max(num_queries, 1), 1.0)
        sampled = queries.select("embedding").sample(fraction=fraction, seed=1)
        sample_table = sampled.limit(2 * sample_size).toArrow()
        if not sample_table.num_rows or not self.cells.sizes.any():
            return 1
        indexed_sample = sample_table.append_column(
            "trial", pa.array(np.arange(sample_table.num_rows))
        )
        sample_queries = queries.sparkSession.createDataFrame(
            indexed_sample
        ).withColumn("wanted", F.lit(k))
        search = NearestSearch("trial", ["cell"])
        candidates = search.candidates(
            sample_queries, self.vectors.select("cell", "embedding")
        )
        ground_truth = search.best(candidates, k, "rank").toArrow()

        similarities = (
            normalize_rows(to_matrix(sample_table["embedding"])) @ self.cells.centres.T
        )
        cell_ranks = np.argsort(np.argsort(-similarities, axis=1), axis=1) + 1
        required_probes = cell_ranks[
            ground_truth["trial"].to_numpy(), ground_truth["cell"].to_numpy()
        ]
        probes = int(np.quantile(required_probes, recall, method="higher"))
        log.info("a recall of %s takes %d of %d cells", recall, probes, len(self.cells))
        return probes

    def in_cells(self, cells: list[int]) -> DataFrame:
        """Return the vectors assigned to `cells`, which must not be an empty list."""
        return self.vectors.filter(f"cell IN ({', '.join(map(str, cells))})")

    def candidates(
        self,
        search: NearestSearch,
        queries: DataFrame,
        probes: int,
        excluded_pairs: DataFrame | None = None,
    ) -> DataFrame:
        """Return each query's candidates from its `probes` nearest cells.

        The search is exact if all cells are probed. Vectors in unprobed cells are filtered out at
        scan time, regardless of the number of cells.
        """
        if probes < 1:
            raise ValueError("a search needs at least one probe")
        columns = [*search.target_ids, "cell", "embedding"]
        probed_cells = []
        if self.cells.sizes.any():
            cells = self.cells.probed(queries.sparkSession, probes)
            queries = materialize(queries.withColumn("cells", cells))
            probed_cells = (
                queries.select(F.explode("cells"))
                .distinct()
                .toArrow()["col"]
                .to_pylist()
            )
        if not probed_cells:
            return search.candidates(
                queries.limit(0), self.vectors.select(columns).limit(0)
            )
        cell_sizes = np.zeros_like(self.cells.sizes)
        cell_sizes[probed_cells] = self.cells.sizes[probed_cells]
        return search.candidates(
            queries,
            self.in_cells(probed_cells).select(columns),
            cell_sizes,
            excluded_pairs,
        )
