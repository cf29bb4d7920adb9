"""Compare candidates' skills with the skills that jobs require."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolemill.functions.matching import skill_gap
from rolemill.functions.text import is_blank, normalize_term, text_array
from rolemill.operators.scoring import with_scores, with_skills
from rolemill.operators.skew import join_dimension
from rolemill.operators.tiles import search_in_tiles
from rolemill.operators.windows import top_per_group
from rolemill.rules import KNOWN_SKILLS, MATCH_WEIGHTS
from rolemill.schemas import PROFILE_JOB_KEY
from rolemill.session import create_local_df
from rolemill.sources.scratch import materialize

# Fit scores are rounded and compared as fixed-point integers with this scale factor.
_FIT_PARTS = 10_000
_SETS_AT_ONCE = 256


def _collect_known_skills(terms: DataFrame) -> DataFrame:
    """Collect each profile's dictionary skills into a sorted array. No other skills can match."""
    known_skill = F.when(F.col("term").isin(*KNOWN_SKILLS), F.col("term"))
    return terms.groupBy("profile_id").agg(
        F.sort_array(F.collect_set(known_skill)).alias("own_skills")
    )


def skills_from_raw_names(profiles: DataFrame, skills: DataFrame) -> DataFrame:
    """Build `own_skills` from raw names for each existing profile with any skill, known or not."""
    terms = skills.filter(~is_blank("skill_name")).withColumn(
        "term", normalize_term("skill_name")
    )
    return _collect_known_skills(terms).join(profiles, "profile_id", "left_semi")


def skills_from_normalized_names(skills: DataFrame) -> DataFrame:
    """Build `own_skills` for each profile id from the normalized values exactly as stored."""
    return _collect_known_skills(
        skills.selectExpr("profile_id", "normalized_skill AS term")
    )


def _extract_job_skills(jobs: DataFrame, *columns: str) -> DataFrame:
    """Materialize job skills, since the planner can't tell they are far smaller than the text."""
    return materialize(with_scores(jobs).select("job_id", "extracted_skills", *columns))


def with_skill_gap(
    pairs: DataFrame, jobs: DataFrame, profile_skills: DataFrame, *job_columns: str
) -> DataFrame:
    """Inner join `pairs` to served jobs, adding the skill gap and the given `job_columns`."""
    served_pairs = join_dimension(
        pairs,
        _extract_job_skills(jobs, *job_columns),
        "job_id",
        "inner",
        salt_by="profile_id",
    )
    enriched_pairs = join_dimension(
        served_pairs, profile_skills, "profile_id", salt_by="job_id", sample_from=pairs
    )
    return enriched_pairs.withColumns(skill_gap("extracted_skills", "own_skills"))


def top_skill_gaps(
    pairs: DataFrame,
    jobs: DataFrame,
    profile_skills: DataFrame,
    profiles: DataFrame,
    limit: int = 3,
) -> DataFrame:
    """Return each profile's most frequently missing skills across its distinct jobs in `pairs`."""
    distinct_pairs = pairs.select(PROFILE_JOB_KEY).distinct()
    # The dictionary is small, so count every skill in one aggregation and join profiles afterwards.
    demand_exprs = (
        f"'{s}', count_if(array_contains(extracted_skills, '{s}'))"
        for s in KNOWN_SKILLS
    )
    gaps = (
        join_dimension(
            distinct_pairs,
            _extract_job_skills(jobs),
            "job_id",
            "inner",
            salt_by="profile_id",
            sample_from=pairs,
        )
        .groupBy("profile_id")
        .agg(
            F.expr("count(*) AS tracked_jobs"),
            F.expr(f"map({', '.join(demand_exprs)}) AS demand"),
        )
        .join(profiles.select("profile_id"), "profile_id")
        .join(profile_skills, "profile_id", "left")
        .select("*", F.explode("demand").alias("skill", "jobs_missing"))
        .filter("jobs_missing > 0 AND array_contains(own_skills, skill) IS NOT TRUE")
    )
    ranked = top_per_group(
        gaps, "profile_id", [F.desc("jobs_missing"), "skill"], limit, "gap_rank"
    )
    return ranked.select(
        "profile_id", "gap_rank", "skill", "jobs_missing", "tracked_jobs"
    )


def best_jobs_by_skills(
    jobs: DataFrame, profile_skills: DataFrame, limit: int = 8
) -> DataFrame:
    """Return each profile's top jobs by skill overlap and quality, without a cross join.

    Only the top `limit` jobs per distinct skill set can qualify, and profiles with the same skills
    get the same results. So only distinct sets are compared, tile by tile, by multiplying multi-hot
    matrices. The cost doesn't depend on how many skills a job requires.
    """
    tiebreakers = [F.desc("quality_score"), F.desc_nulls_last("published_at"), "job_id"]
    job_skills = with_scores(jobs).selectExpr(
        "job_id",
        "quality_score",
        "unix_micros(published_at) AS published_at",
        "sort_array(extracted_skills) AS asked",
    )
    matches = search_in_tiles(
        profile_skills.select("own_skills").distinct(),
        top_per_group(job_skills, "asked", tiebreakers, limit),
        lambda skill_sets, job_tile: _top_jobs_per_skill_set(
            skill_sets, job_tile, limit
        ),
        f"own_skills array<string>, {job_skills.schema.toNullable().toDDL()}, fit_score double",
    )
    missing_skills = F.array_except("asked", "own_skills").alias("missing_skills")
    entry = F.struct("match_rank", "job_id", "fit_score", missing_skills)
    top_matches = (
        top_per_group(
            matches,
            "own_skills",
            [F.desc("fit_score"), *tiebreakers],
            limit,
            "match_rank",
        )
        .groupBy("own_skills")
        .agg(F.collect_list(entry).alias("entries"))
    )
    profile_matches = join_dimension(
        profile_skills,
        materialize(top_matches),
        "own_skills",
        "inner",
        salt_by="profile_id",
    )
    return profile_matches.select("profile_id", F.inline("entries"))


def _top_jobs_per_skill_set(
    skill_sets: pa.Table, jobs: pa.Table, limit: int
) -> pa.Table:
    """Return the top jobs for each `own_skills` set, among jobs sharing at least one skill."""
    tiebreakers = {
        "quality_score": "descending",
        "published_at": "descending",
        "job_id": "ascending",
    }
    jobs = jobs.sort_by(list(tiebreakers.items()))
    vocabulary = pc.unique(pc.list_flatten(jobs["asked"]))
    set_matrix = _multi_hot_encode(skill_sets["own_skills"], vocabulary)
    job_matrix = _multi_hot_encode(jobs["asked"], vocabulary)
    required_counts = np.maximum(job_matrix.sum(axis=1, dtype=np.float64), 1)
    weighted_quality = (
        MATCH_WEIGHTS.quality * _FIT_PARTS // 100 * jobs["quality_score"].to_numpy()
    )
    k, batch_results = min(limit, len(jobs)), []
    for start in range(0, len(set_matrix), _SETS_AT_ONCE):
        overlap = (set_matrix[start : start + _SETS_AT_ONCE] @ job_matrix.T).astype(
            np.float64
        )
        scores = (
            np.floor(
                MATCH_WEIGHTS.skills * _FIT_PARTS * overlap / required_counts + 0.5
            )
            + weighted_quality
        )
        sort_keys = np.where(
            overlap > 0, np.arange(len(jobs)) - scores * len(jobs), np.inf
        )
        top_k = np.argpartition(sort_keys, k - 1, axis=1)[:, :k]
        set_idx, top_k_idx = np.nonzero(np.take_along_axis(overlap, top_k, axis=1))
        batch_results.append(
            (
                set_idx + start,
                top_k[set_idx, top_k_idx],
                scores[set_idx, top_k[set_idx, top_k_idx]],
            )
        )
    set_idx, job_idx, scores = map(np.concatenate, zip(*batch_results))
    matches = jobs.take(job_idx).add_column(
        0, "own_skills", skill_sets["own_skills"].take(set_idx)
    )
    return matches.append_column("fit_score", pa.array(scores / _FIT_PARTS))


def _multi_hot_encode(skill_lists: pa.ChunkedArray, names: pa.Array) -> np.ndarray:
    """Encode each list as a matrix row with a 1 for each of the `names` it contains."""
    combined = skill_lists.combine_chunks()
    column_idx = pc.index_in(combined.flatten(), names).fill_null(-1).to_numpy()
    matrix = np.zeros((len(combined), len(names) + 1), np.float32)
    matrix[combined.value_parent_indices().to_numpy(), column_idx] = 1
    return matrix[:, :-1]


def demand_and_supply(jobs: DataFrame, profile_skills: DataFrame) -> DataFrame:
    """Return job and candidate counts and the top co-occurring skill for each known skill."""
    # Pre-aggregate jobs by skill set, since the dictionary bounds the number of distinct sets.
    demand = (
        with_skills(jobs)
        .groupBy("extracted_skills")
        .agg(
            F.expr("count(*) AS jobs"),
            F.expr("count_if(is_data_ai_role) AS data_ai_jobs"),
        )
        .withColumn("skill", F.explode_outer("extracted_skills"))
        .withColumn("other", F.explode_outer("extracted_skills"))
        .groupBy("skill", "other")
        .agg(F.expr("sum(jobs) AS jobs"), F.expr("sum(data_ai_jobs) AS data_ai_jobs"))
        .groupBy("skill")
        .agg(
            F.expr("max(jobs) FILTER (WHERE other = skill) AS jobs"),
            F.expr("max(data_ai_jobs) FILTER (WHERE other = skill) AS data_ai_jobs"),
            F.expr(
                "min(struct(-jobs AS fewer, other)) FILTER (WHERE other != skill) AS companion"
            ),
        )
    )
    supply = (
        profile_skills.select(F.explode("own_skills").alias("skill"))
        .groupBy("skill")
        .count()
    )
    return (
        create_local_df(jobs.sparkSession, zip(KNOWN_SKILLS), "skill string")
        .join(demand, "skill", "left")
        .join(supply, "skill", "left")
        .selectExpr(
            "skill",
            "coalesce(jobs, 0) AS jobs",
            "coalesce(data_ai_jobs, 0) AS data_ai_jobs",
            "coalesce(count, 0) AS candidates",
            "coalesce(count, 0) / jobs AS candidates_per_job",
            "companion.other AS top_companion",
            "coalesce(-companion.fewer, 0) AS companion_jobs",
        )
    )


def unlisted_terms(jobs: DataFrame, skills: DataFrame) -> DataFrame:
    """Count the jobs and profiles using each tag or user-entered skill not in the dictionary."""
    tags = jobs.select("job_id", F.explode("tags").alias("typed"))
    skill_names = skills.selectExpr("profile_id", "skill_name AS typed")
    return (
        tags.unionByName(skill_names, allowMissingColumns=True)
        .select(normalize_term("typed").alias("term"), "job_id", "profile_id")
        .distinct()
        .groupBy("term")
        .agg(F.expr("count(job_id) AS jobs"), F.expr("count(profile_id) AS profiles"))
        .filter(~F.array_contains(text_array(["", *KNOWN_SKILLS]), F.col("term")))
    )
