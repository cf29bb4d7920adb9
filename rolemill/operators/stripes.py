"""Split the vectors of skewed index cells into evenly sized partitions."""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


class Stripes:
    """Equal-length range partitions (stripes) over the concatenated cells.

    A large cell spans several stripes and small adjacent cells share one, so stripe size is
    independent of skew in the cell sizes.
    """

    def __init__(self, cell_sizes: np.ndarray, length: int) -> None:
        self._length = length
        self.count = math.ceil(cell_sizes.sum() / self._length)
        # Pass the offsets as JSON so that they reach Spark in one call and are constant-folded.
        offsets = [0, *np.cumsum(cell_sizes).tolist()]
        self._starts = F.from_json(F.lit(str(offsets)), "array<bigint>")

    def covering(self, cells_column: str) -> Column:
        """Return the distinct stripes that overlap any of the given cells."""

        def get_cell_stripes(cell: Column) -> Column:
            start, end = self._range(cell)
            return F.sequence(self._stripe_at(start), self._stripe_at(end - 1))

        return F.array_distinct(F.flatten(F.transform(cells_column, get_cell_stripes)))

    def one_of(self, cell_column: str, row_hash: Column) -> Column:
        """Assign a row to a stripe by hashing it uniformly over its cell's offset range."""
        start, end = self._range(F.col(cell_column))
        return self._stripe_at(
            start + F.pmod(row_hash, F.greatest(end - start, F.lit(1)))
        )

    def _range(self, cell: Column) -> tuple[Column, Column]:
        return F.get(self._starts, cell), F.get(self._starts, cell + 1)

    def _stripe_at(self, offset: Column) -> Column:
        return F.call_function("div", offset, F.lit(self._length)).cast("int")
