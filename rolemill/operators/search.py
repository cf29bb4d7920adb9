"""Batch search over a table of requests: validate, retrieve candidate chunks, score and rank."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolemill import rules
from rolemill.functions import matching
from rolemill.functions.channels import IS_AGENT_CHANNEL, effective_profile_id
from rolemill.functions.encoders import Encoder, encode
from rolemill.functions.reuse import built_once
from rolemill.functions.text import first_non_empty, is_blank, or_empty, strip
from rolemill.functions.vectors import is_sound
from rolemill.operators import chunks
from rolemill.operators.index import VectorIndex
from rolemill.operators.nearest import NearestSearch
from rolemill.operators.scoring import with_scores
from rolemill.operators.skew import join_dimension
from rolemill.operators.windows import top_per_group
from rolemill.rules import AGENT, WEB, Channel

CHUNK_SEARCH = NearestSearch("request_id", ("job_id", "chunk_index"))
JOB_SEARCH = NearestSearch("request_id", ("job_id", "chunk_index"), once_per_owner=True)

MAX_POOL_SIZE = max(WEB.max_pool, AGENT.max_pool)
MAX_RESULTS = max(WEB.max_results, AGENT.max_results)


def _request_sizes_sql(channel: Channel) -> str:
    """Build SQL that derives `k` and `pool_size` from `asked`, clamped to the channel's limits."""
    requested_k_sql = f"coalesce(asked, {channel.default_results})"
    pool_size_sql = f"{channel.chunks_per_result} * {requested_k_sql}"
    return (
        f"struct(int(least(greatest({requested_k_sql}, 1), {channel.max_results})) AS k,"
        f" int(least(greatest({pool_size_sql}, {channel.min_pool}), {channel.max_pool})) AS pool_size)"
    )


@built_once
def _parse_top_k() -> Column:
    # A double can parse any number of digits, and is exact over the range that isn't clamped.
    top_k = strip("top_k")
    return F.when(top_k.rlike(r"\A[+-]?\d+\z"), top_k.try_cast("double"))


@built_once
def _validation_error() -> Column:
    return (
        F.when(~F.expr(IS_AGENT_CHANNEL) & is_blank("query_text"), "blank_query")
        .when(F.expr("top_k IS NOT NULL AND asked IS NULL"), "bad_top_k")
        .when(~is_sound(F.col("query_embedding")), "bad_vector")
    )


def prepare_requests(requests: DataFrame) -> DataFrame:
    """Add `variant` and `error`, and resolve `k`, `pool_size` and profile for valid requests."""
    is_accepted = F.isnull("error")
    sizes = F.when(
        is_accepted,
        F.expr(
            f"if({IS_AGENT_CHANNEL}, {_request_sizes_sql(AGENT)}, {_request_sizes_sql(WEB)})"
        ),
    )
    return (
        requests.withColumn("asked", _parse_top_k())
        .withColumn("error", _validation_error())
        .withColumns(
            {
                "variant": F.when(F.expr(IS_AGENT_CHANNEL), AGENT.name).otherwise(
                    WEB.name
                ),
                "k": sizes["k"],
                "pool_size": sizes["pool_size"],
                "profile_id": F.when(is_accepted, effective_profile_id()),
            }
        )
        .drop("asked")
    )


def accepted(prepared_requests: DataFrame, channel: Channel) -> DataFrame:
    """Return the channel's requests that passed validation."""
    return prepared_requests.filter(f"variant = '{channel.name}' AND error IS NULL")


def rejected(prepared_requests: DataFrame, channel: Channel) -> DataFrame:
    """Return the channel's requests that failed validation, each with its `error`."""
    invalid_requests = prepared_requests.filter(
        f"variant = '{channel.name}' AND error IS NOT NULL"
    )
    return invalid_requests.select(
        "request_id", "channel", "query_text", "top_k", "error"
    )


def encode_requests(requests: DataFrame, encoder: Encoder) -> DataFrame:
    """Strip each `query_text` and set `query_embedding` to the embedding of the full text."""
    stripped = requests.withColumn("query_text", strip("query_text"))
    return stripped.withColumn("query_embedding", encode("query_text", encoder))


def as_queries(
    requests: DataFrame, limit_column: str, *extra_columns: str
) -> DataFrame:
    """Project accepted requests to the query schema that `NearestSearch` expects."""
    return requests.selectExpr(
        "request_id",
        "query_embedding AS embedding",
        f"{limit_column} AS wanted",
        *extra_columns,
    )


def exact_pools(requests: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return each accepted request's `pool_size` nearest chunks with `pool_rank` and similarity."""
    candidates = CHUNK_SEARCH.candidates(
        as_queries(requests, "pool_size", "k", "profile_id"), vectors
    )
    return CHUNK_SEARCH.best(candidates, MAX_POOL_SIZE, "pool_rank").drop("wanted")


def indexed_pools(requests: DataFrame, index: VectorIndex, probes: int) -> DataFrame:
    """Approximate `exact_pools` by searching only each request's `probes` nearest cells."""
    queries = as_queries(requests, "pool_size", "k", "profile_id")
    candidates = index.candidates(CHUNK_SEARCH, queries, probes)
    return CHUNK_SEARCH.best(candidates, MAX_POOL_SIZE, "pool_rank").drop("wanted")


def best_chunk_per_job(pools: DataFrame) -> DataFrame:
    """Deduplicate hits by request and job, keeping the top-ranked chunk."""
    return top_per_group(pools, ["request_id", "job_id"], ["pool_rank"], 1)


def score_matches(hits: DataFrame, channel: Channel) -> DataFrame:
    """Score rows that have `similarity`, `quality_score`, `extracted_skills` and `own_skills`.

    `own_skills` is null for a candidate who lists no skills at all.
    """
    return hits.withColumns(
        {
            "similarity": matching.clamped_similarity(),
            **matching.skill_gap("extracted_skills", "own_skills"),
            **matching.weights("own_skills", channel),
        }
    ).withColumns(
        {
            "match_score": matching.match_score(),
            "similarity": F.round("similarity", 4),
            "skill_overlap": F.round("skill_overlap", 4),
        }
    )


def score_hits(
    hits: DataFrame, jobs: DataFrame, profile_skills: DataFrame, channel: Channel
) -> DataFrame:
    """Add the job, score and score breakdown to each hit. Only matched jobs' text is scanned."""
    hits_with_jobs = with_scores(
        join_dimension(hits, jobs, "job_id", "inner", salt_by="request_id")
    )
    enriched_hits = join_dimension(
        hits_with_jobs,
        profile_skills,
        "profile_id",
        salt_by="request_id",
        sample_from=hits,
    )
    return score_matches(enriched_hits, channel)


def rank_matches(scored_hits: DataFrame, channel: Channel) -> DataFrame:
    """Return each request's top `k` hits with `match_rank`, or fewer if its pool has fewer jobs."""
    tiebreakers = [F.desc("quality_score")] if channel.quality_breaks_ties else []
    order_by = [F.desc("match_score"), *tiebreakers, "pool_rank"]
    ranked = top_per_group(
        scored_hits, "request_id", order_by, channel.max_results, "match_rank"
    )
    return ranked.filter("match_rank <= k")


def nearest_eligible_jobs(
    requests: DataFrame,
    vectors: DataFrame,
    jobs: DataFrame,
    profiles: DataFrame,
    model: str,
) -> DataFrame:
    """Return each request's `k` nearest jobs that meet its profile's remote and salary filters."""
    salary = F.greatest("salary_min", "salary_max")
    job_attributes = F.array(
        F.when(F.lower("location").contains("remote"), 1.0).otherwise(0.0),
        F.when(salary > 0, salary.cast("double")).otherwise(math.inf),
    )
    requirements = F.array(
        F.when(F.col("remote_only"), 1.0).otherwise(0.0),
        F.coalesce(F.col("min_salary").cast("double"), F.lit(-math.inf)),
    )
    preferences = profiles.select("profile_id", "remote_only", "min_salary")
    enriched_requests = requests.join(preferences, "profile_id", "left").withColumn(
        "needs", requirements
    )
    targets = chunks.get_searchable_vectors(
        vectors, jobs.withColumn("offers", job_attributes), model, "offers"
    )
    candidates = JOB_SEARCH.candidates(
        as_queries(enriched_requests, "k", "needs"), targets
    )
    return JOB_SEARCH.best(candidates, MAX_RESULTS, "match_rank").drop("wanted")


def result_cards(matches: DataFrame, vectors: DataFrame, model: str) -> DataFrame:
    """Format matches as display cards: labels with fallbacks, salary text, link and preview."""

    def build_label(*columns: str, fallback: str) -> Column:
        return F.coalesce(first_non_empty(*columns), F.lit(fallback))

    passages = chunks.filter_by_model(vectors, model).select(
        "job_id", "chunk_index", "chunk_text"
    )
    matches_with_passages = join_dimension(
        matches, passages, ["job_id", "chunk_index"], "inner", salt_by="request_id"
    )
    passage = or_empty(first_non_empty("chunk_text", "description_text"))
    return matches_with_passages.select(
        "request_id",
        "match_rank",
        "job_id",
        build_label("company", fallback="Unknown company").alias("company_label"),
        build_label("title", fallback="Untitled role").alias("title_label"),
        build_label("location", fallback="Remote / unspecified").alias(
            "location_label"
        ),
        matching.salary_label(F.col("salary_min"), F.col("salary_max")).alias(
            "salary_label"
        ),
        build_label("source_url", "apply_url", fallback="#").alias("link"),
        F.substring(passage, 1, rules.CARD_PREVIEW_LENGTH).alias("preview"),
    )
