"""Find jobs similar to a given job or to a candidate's bookmarks using a vector index."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolemill.functions.matrices import to_matrix, normalize_rows
from rolemill.functions.vectors import pack_vector
from rolemill.operators import windows
from rolemill.operators.index import VectorIndex
from rolemill.operators.nearest import NearestSearch
from rolemill.operators.skew import explode_sequence, join_dimension
from rolemill.operators.vector_sums import KeyedVectors, sum_vectors
from rolemill.operators.windows import top_per_group
from rolemill.session import limit_arrow_batch_size
from rolemill.sources.scratch import materialize

# Target fraction of the true neighbours to find. A value of 1 runs an exhaustive search.
DEFAULT_RECALL = 0.95

# Vectors shared by more than this many jobs are deduplicated before searching.
_MAX_PLAIN_DUPLICATES = 32

# Bookmark vectors that cancel out leave only rounding error, which has no meaningful direction.
_ZERO_NORM_TOLERANCE = 1e-12


def job_vectors(chunks: DataFrame) -> DataFrame:
    """Return each job's first chunk embedding, packed and materialized with its `digest`."""
    packed = chunks.withColumn("embedding", pack_vector("embedding"))
    first_chunks = top_per_group(packed, "job_id", ["chunk_index"], 1)
    with limit_arrow_batch_size(chunks.sparkSession):
        return materialize(
            first_chunks.selectExpr("job_id", "embedding", "md5(embedding) AS digest")
        )


def similar_jobs(
    vectors: DataFrame, limit: int = 5, recall: float = DEFAULT_RECALL
) -> DataFrame:
    """Return the most similar jobs for each row of `job_vectors`, excluding self-matches."""
    queries = vectors.selectExpr("job_id AS query", "embedding")
    with limit_arrow_batch_size(vectors.sparkSession):
        matches = _nearest_jobs(queries, vectors, limit + 1, recall).filter(
            "job_id != query"
        )
        ranked = materialize(_rank_by_similarity(matches, limit))
    return ranked.selectExpr(
        "query AS job_id", "job_id AS similar_job_id", "match_rank", "similarity"
    )


def recommend_from_bookmarks(
    vectors: DataFrame,
    bookmarks: DataFrame,
    profiles: DataFrame,
    limit: int = 8,
    recall: float = DEFAULT_RECALL,
) -> DataFrame:
    """Recommend the unbookmarked jobs nearest to the mean direction of each profile's bookmarks."""
    saved = bookmarks.selectExpr("profile_id AS query", "job_id")
    profile_ids = profiles.selectExpr("profile_id AS query")
    bookmark_vectors = join_dimension(
        saved, vectors.drop("digest"), "job_id", "inner", salt_by="query"
    )
    with limit_arrow_batch_size(vectors.sparkSession):
        queries = materialize(
            _preference_vectors(bookmark_vectors).join(
                profile_ids, "query", "left_semi"
            )
        )
        matches = _nearest_jobs(queries, vectors, limit, recall, barred=saved)
        ranked = materialize(_rank_by_similarity(matches, limit))
    return ranked.selectExpr(
        "query AS profile_id", "job_id", "match_rank", "similarity"
    )


def _preference_vectors(bookmark_vectors: DataFrame) -> DataFrame:
    """Sum the normalized bookmark vectors per `query`, dropping sums that are effectively zero."""

    def normalize_batch(batch: pa.RecordBatch) -> KeyedVectors:
        return batch["query"].to_numpy(), normalize_rows(
            to_matrix(batch["embedding"]), np.float64
        )

    def is_nonzero(preferences: np.ndarray) -> np.ndarray:
        return np.abs(preferences).max(axis=1) > _ZERO_NORM_TOLERANCE

    sums = sum_vectors(
        bookmark_vectors.select("query", "embedding"), normalize_batch, is_nonzero
    )
    return sums.selectExpr("key AS query", "total AS embedding")


def _rank_by_similarity(matches: DataFrame, limit: int) -> DataFrame:
    return top_per_group(
        matches, "query", [F.desc("similarity"), "job_id"], limit, "match_rank"
    )


def _nearest_jobs(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    recall: float,
    barred: DataFrame | None = None,
) -> DataFrame:
    """Return at least the `k` nearest jobs in each query's probed cells, excluding `barred` pairs.

    A heavily duplicated vector is searched only once, under its lowest job ID. Each match is then
    expanded to as many of the duplicates as the query needs, in job ID order.
    """
    duplicate_groups = vectors.groupBy("digest").agg(
        F.expr("count(*) AS copies"), F.expr("min(job_id) AS original")
    )
    duplicate_groups = duplicate_groups.filter(F.col("copies") > _MAX_PLAIN_DUPLICATES)
    if duplicate_groups.isEmpty():
        return _search(queries, vectors, ["job_id"], k, recall, barred)

    duplicates = materialize(
        join_dimension(
            vectors.drop("embedding"),
            materialize(duplicate_groups),
            "digest",
            "inner",
            salt_by="job_id",
        )
    ).drop("digest")
    ordered_groups = windows.OrderedGroups(duplicates, ["original"], [F.col("job_id")])
    ranked_duplicates = ordered_groups.measure(
        duplicates.select("original", "job_id"), copy=windows.running_count()
    )
    deduplicated = materialize(
        vectors.join(duplicates, "job_id", "left")
        .filter("original IS NULL OR original = job_id")
        .selectExpr("job_id AS original", "coalesce(copies, 1) AS copies", "embedding")
    )
    excluded_pairs = (
        queries.selectExpr("query", "'' AS job_id").limit(0)
        if barred is None
        else barred
    )
    exclusion_counts = materialize(
        join_dimension(excluded_pairs, duplicates, "job_id", salt_by="query")
        .groupBy("query", F.expr("coalesce(original, job_id) AS original"))
        .agg(
            F.expr("count(DISTINCT job_id) AS taken"),
            F.expr("coalesce(max(copies), 1) AS total"),
        )
    )
    fully_excluded = exclusion_counts.filter("taken = total").select(
        "query", "original"
    )
    matches = _search(
        queries, deduplicated, ["original", "copies"], k, recall, fully_excluded
    )
    matches_with_depth = matches.join(
        exclusion_counts, ["query", "original"], "left"
    ).selectExpr(
        "query",
        "original",
        "similarity",
        f"least({k:d} + nvl(taken, 0), copies) AS depth",
    )
    exploded = materialize(explode_sequence(matches_with_depth, "depth", "copy"))
    expanded = join_dimension(
        exploded, ranked_duplicates, ["original", "copy"], salt_by="query"
    )
    jobs = expanded.selectExpr(
        "query", "coalesce(job_id, original) AS job_id", "similarity"
    )
    return jobs.join(excluded_pairs, ["query", "job_id"], "left_anti")


def _search(
    queries: DataFrame,
    targets: DataFrame,
    ids: list[str],
    k: int,
    recall: float,
    barred: DataFrame | None,
) -> DataFrame:
    trained_index = VectorIndex.train(targets)
    # Materialize so that each search task doesn't recompute cell assignments in a second worker.
    assigned_vectors = materialize(
        trained_index.vectors.select(*ids, "cell", "embedding")
    )
    index = VectorIndex(trained_index.cells, assigned_vectors)
    probes = len(index.cells)
    if recall < 1:
        probes = index.probes_for(queries, queries.count(), k, recall)
    search = NearestSearch("query", ids, max_broadcast=0)
    # Always probe at least two cells, since a job may be the only one in its cell.
    top_k_queries = queries.withColumn("wanted", F.lit(k))
    return index.candidates(search, top_k_queries, max(probes, 2), barred)
