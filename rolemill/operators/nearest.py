"""Top-k nearest neighbour search by cosine similarity.

The full cross join is never materialized. Tasks multiply batches of queries by batches of targets
and emit only each query's best matches, which a top-k window merges. There are two strategies:

* Up to MAX_BROADCAST_QUERIES queries are broadcast, which avoids shuffling the targets.
* Otherwise both sides are shuffled into tiles of bounded size, regardless of cell size. A task
  holds one tile's targets in memory and streams that tile's queries in batches.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rolemill.functions.top_pairs import Targets, top_pairs
from rolemill.operators.skew import join_dimension
from rolemill.operators.stripes import Stripes
from rolemill.operators.windows import top_per_group
from rolemill.schemas import DOUBLE, struct_of
from rolemill.session import create_local_df, shuffle_partitions, task_slots
from rolemill.sources.scratch import materialize

MAX_BROADCAST_QUERIES = 10_000
MAX_TILE_ROWS = 16_384

_MIN_TILE_ROWS = 1024
_SEARCH_COLUMNS = ("embedding", "cells", "needs")


@dataclass(frozen=True)
class NearestSearch:
    """A nearest neighbour search, configured by its query and target ID columns.

    Queries have `query_id`, an `embedding` and the number of matches `wanted`; other columns are
    passed through. Targets have the `target_ids`, which also break ties, and an `embedding`.
    All vectors must be well-formed. With `once_per_owner`, only the best target for each value of
    the first ID column is matched, such as the best chunk of each job.

    Two optional column pairs filter the search. A query with `cells` is compared only with targets
    whose `cell` is listed. A query with `needs` is compared only with targets whose `offers` are
    element-wise greater than or equal to them.
    """

    query_id: str
    target_ids: Sequence[str]
    once_per_owner: bool = False
    max_broadcast: int = MAX_BROADCAST_QUERIES

    def candidates(
        self,
        queries: DataFrame,
        targets: DataFrame,
        cell_sizes: np.ndarray | None = None,
        barred: DataFrame | None = None,
    ) -> DataFrame:
        """Return a superset of each query's top `wanted` matches, with their `similarity`.

        `barred` lists (`query_id`, first target ID) pairs to exclude. If `cell_sizes` is given,
        the queries are read several times, so they should be materialized.
        """
        query_fields = [
            field for field in queries.schema if field.name not in _SEARCH_COLUMNS
        ]
        fields = [*query_fields, *(targets.schema[name] for name in self.target_ids)]
        schema = struct_of(
            **{field.name: field.dataType for field in fields}, similarity=DOUBLE
        )
        if self.max_broadcast and barred is None:
            collected_queries = queries.limit(self.max_broadcast + 1).toArrow()
            if collected_queries.num_rows <= self.max_broadcast:
                return self._by_broadcast(collected_queries, targets, schema)
        if cell_sizes is None:
            queries = materialize(queries.withColumn("cells", F.array(F.lit(0))))
            targets = materialize(targets.withColumn("cell", F.lit(0)))
            cell_sizes = np.array([targets.count()])
        return self._by_tiles(queries, targets, cell_sizes, barred, schema)

    def best(self, candidates: DataFrame, max_k: int, rank_column: str) -> DataFrame:
        """Return each query's top `wanted` candidates, ranked from 1.

        `max_k` must be at least the largest `wanted` value.
        """
        sort_keys = [F.desc("similarity"), *self.target_ids]
        if self.once_per_owner:
            candidates = top_per_group(
                candidates, [self.query_id, self.target_ids[0]], sort_keys, 1
            )
        ranked = top_per_group(candidates, self.query_id, sort_keys, max_k, rank_column)
        return ranked.where(f"{rank_column} <= wanted")

    def _by_broadcast(
        self, queries: pa.Table, targets: DataFrame, schema: StructType
    ) -> DataFrame:
        spark = targets.sparkSession
        if not queries.num_rows:
            return create_local_df(spark, [], schema)
        broadcast_queries = spark.sparkContext.broadcast(queries)
        prepare = self._preparer()
        match = self._matcher(schema)

        def match_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    yield from match(broadcast_queries.value, prepare(pa.table(batch)))

        return targets.mapInArrow(match_batches, schema)

    def _by_tiles(
        self,
        queries: DataFrame,
        targets: DataFrame,
        cell_sizes: np.ndarray,
        barred: DataFrame | None,
        schema: StructType,
    ) -> DataFrame:
        """Search in tiles, each pairing a stripe of targets with a block of queries probing it."""
        spark = targets.sparkSession
        rows_per_slot = math.ceil(cell_sizes.sum() / task_slots(spark))
        stripes = Stripes(
            cell_sizes, min(max(rows_per_slot, _MIN_TILE_ROWS), MAX_TILE_ROWS)
        )
        striped_queries = queries.withColumn(
            "stripe", F.explode(stripes.covering("cells"))
        )
        striped_targets = targets.withColumn(
            "stripe", stripes.one_of("cell", F.xxhash64(*self.target_ids))
        )
        hot_stripes = materialize(
            striped_queries.groupBy("stripe")
            .agg(F.ceil(F.count("*") / MAX_TILE_ROWS).cast("int").alias("blocks"))
            .where("blocks > 1")
        )
        if barred is not None:
            exclusions = self._barred_by_stripe(barred, striped_targets)
            striped_queries = striped_queries.join(
                exclusions, [self.query_id, "stripe"], "left"
            )
        num_blocks = F.coalesce("blocks", F.lit(1))
        query_tiles = join_dimension(
            striped_queries, hot_stripes, "stripe", salt_by=self.query_id
        ).select(
            "stripe",
            F.pmod(F.hash(self.query_id), num_blocks).alias("block"),
            F.struct(*striped_queries.drop("stripe").columns).alias("query"),
        )
        target_tiles = striped_targets.join(hot_stripes, "stripe", "left").select(
            "stripe",
            F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block"),
            F.struct(*targets.columns).alias("target"),
        )
        # Tiles can be few and expensive, so use enough partitions that they rarely share one.
        num_partitions = max(
            shuffle_partitions(spark), 8 * min(stripes.count, task_slots(spark))
        )
        sorted_tiles = (
            target_tiles.unionByName(query_tiles, allowMissingColumns=True)
            .repartition(num_partitions, "stripe", "block")
            .sortWithinPartitions("stripe", "block", F.isnull("target"))
        )
        prepare = self._preparer()
        match = self._matcher(schema)

        def match_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, runs in groupby(_split_sorted_batches(batches), itemgetter(0)):
                target_buffer, prepared_targets = [], None
                for _, side, rows in runs:
                    if side == "target":
                        target_buffer.append(rows)
                        continue
                    if target_buffer:
                        target_buffer, prepared_targets = [], prepare(
                            pa.concat_tables(target_buffer)
                        )
                    if prepared_targets is not None:
                        yield from match(rows, prepared_targets)

        return sorted_tiles.mapInArrow(match_tiles, schema)

    def _barred_by_stripe(
        self, barred: DataFrame, striped_targets: DataFrame
    ) -> DataFrame:
        """Collect excluded target IDs per query and stripe. The stripe size bounds each list."""
        owner_id = self.target_ids[0]
        owner_stripes = materialize(striped_targets.select(owner_id, "stripe"))
        exclusions = join_dimension(
            barred, owner_stripes, owner_id, "inner", salt_by=self.query_id
        )
        return exclusions.groupBy(self.query_id, "stripe").agg(
            F.collect_set(owner_id).alias("barred")
        )

    def _preparer(self) -> Callable[[pa.Table], Targets]:
        """Return the function that tasks call once per target batch to prepare it for matching."""
        ids = list(self.target_ids)
        return partial(Targets.prepare, ids=ids, once_per_owner=self.once_per_owner)

    def _matcher(
        self, schema: StructType
    ) -> Callable[[pa.Table, Targets], Iterator[pa.RecordBatch]]:
        """Return the function that tasks call to match a query batch against prepared targets."""
        query_columns = schema.names[: -len(self.target_ids) - 1]
        arrow_schema = to_arrow_schema(schema)

        def match(queries: pa.Table, targets: Targets) -> Iterator[pa.RecordBatch]:
            for i, j, similarity in top_pairs(queries, targets):
                query_rows = queries.select(query_columns).take(i)
                target_rows = targets.ids.take(j)
                columns = [*query_rows.columns, *target_rows.columns, similarity]
                yield from pa.table(columns, schema=arrow_schema).to_batches()

        return match


def _split_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], str, pa.Table]]:
    """Split sorted batches at tile and query/target boundaries, yielding (tile, side, rows)."""
    for batch in batches:
        keys = np.column_stack(
            [batch["stripe"], batch["block"], batch["target"].is_null()]
        )
        starts = np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1))
        for start, end in pairwise([*starts, batch.num_rows]):
            *tile, is_query = keys[start].tolist()
            side = "query" if is_query else "target"
            yield tile, side, pa.Table.from_struct_array(batch[side][start:end])
