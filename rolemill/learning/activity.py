"""Recommend jobs from all candidates' interactions (bookmarks and applications, or `picks`).

Jobs turn over too quickly to accumulate interactions per ID, so the model uses title words:

* a word's *loyalty* is its repeat interaction rate above chance, which is high for words that
  identify an occupation and near zero for words like "senior";
* a candidate's *interest* in a word is its share of their interactions and stated target roles;
* a job's *share* of a word is its fraction of all interactions with jobs containing that word.

A job's score is the maximum product of these three factors over its words, and the top-scoring word
explains the recommendation. A wildcard term added to every job captures overall popularity, which
handles cold start for both candidates and jobs.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolemill.functions.text import distinct_words
from rolemill.operators import windows
from rolemill.operators.skew import explode_sequence, join_dimension
from rolemill.operators.windows import top_per_group
from rolemill.schemas import PROFILE_JOB_KEY
from rolemill.sources.scratch import materialize

ANY_JOB = "*"

# Interaction pseudo-counts: the weight of a stated target role, and the prior for every job.
_STATED_INTEREST_PICKS = 3
_PRIOR_PICKS = 0.5
# Number of interactions at which smoothing shrinks a word's loyalty by half.
_LOYALTY_SMOOTHING = 5
# Replaces loyalty * interest for popularity-based recommendations.
_POPULARITY_WEIGHT = 0.1


def recommend_from_activity(
    interactions: DataFrame, jobs: DataFrame, profiles: DataFrame, limit: int = 8
) -> DataFrame:
    """Return each profile's top `limit` served jobs, with `score` and `because` columns.

    Jobs the profile has already interacted with are excluded.
    """
    interactions = interactions.select(PROFILE_JOB_KEY)
    job_words = jobs.select("job_id", _extract_terms("title").alias("words"))
    job_rankings = materialize(_rank_jobs_by_word(interactions, job_words))
    affinities = _compute_word_affinities(
        materialize(_compute_interests(interactions, job_words, profiles)), job_rankings
    )
    candidate_ranks = _candidate_ranks(affinities, job_rankings, limit)
    scored_jobs = join_dimension(
        candidate_ranks, job_rankings, ["word", "place"], salt_by="profile_id"
    ).selectExpr(*PROFILE_JOB_KEY, "pull * popularity AS score", "word")
    # Give existing interactions an infinite score so the same aggregation can exclude their jobs.
    best_scores = (
        scored_jobs.union(
            interactions.select(*PROFILE_JOB_KEY, F.lit(math.inf), F.lit(ANY_JOB))
        )
        .groupBy(PROFILE_JOB_KEY)
        .agg(F.expr("max(struct(score, word)) AS best"))
        .filter(F.col("best.score") < math.inf)
        .selectExpr(
            *PROFILE_JOB_KEY, "best.score", f"nullif(best.word, '{ANY_JOB}') AS because"
        )
    )
    ranked = top_per_group(
        best_scores, "profile_id", [F.desc("score"), "job_id"], limit, "match_rank"
    )
    return ranked.select(*PROFILE_JOB_KEY, "match_rank", "score", "because")


def _extract_terms(text: Column | str) -> Column:
    return F.array_append(distinct_words(text), ANY_JOB)


def _rank_jobs_by_word(interactions: DataFrame, job_words: DataFrame) -> DataFrame:
    """Rank each word's jobs by `popularity` across all profiles, storing the rank in `place`."""
    profile_counts = interactions.groupBy("job_id").agg(
        F.count_distinct("profile_id").alias("pickers")
    )
    inverted_index = materialize(
        job_words.join(profile_counts, "job_id", "left").selectExpr(
            "job_id", "coalesce(pickers, 0) AS pickers", "explode(words) AS word"
        )
    )
    by_popularity = windows.OrderedGroups(
        inverted_index, ["word"], [-F.col("pickers"), F.col("job_id")]
    )
    return by_popularity.measure(
        inverted_index, place=windows.running_count()
    ).selectExpr("word", "place", "job_id", f"pickers + {_PRIOR_PICKS}D AS popularity")


def _compute_interests(
    interactions: DataFrame, job_words: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute `picks` and `interest` per profile and word, plus the profile total `own_picks`."""
    interaction_votes = join_dimension(
        interactions.distinct(),
        job_words,
        "job_id",
        salt_by="profile_id",
        sample_from=interactions,
    ).selectExpr("profile_id", "words", "1 AS picks", "1 AS votes")
    roles = profiles.select("profile_id", F.explode_outer("target_roles").alias("role"))
    role_votes = roles.select(
        "profile_id", _extract_terms("role"), F.lit(0), F.lit(_STATED_INTEREST_PICKS)
    )
    word_counts = materialize(
        interaction_votes.union(role_votes)
        .selectExpr("*", "explode(words) AS word")
        .groupBy("profile_id", "word")
        .agg(F.expr("sum(picks) AS picks"), F.expr("sum(votes) AS votes"))
    )
    profile_totals = (
        word_counts.filter(F.col("word") == ANY_JOB)
        .join(profiles, "profile_id", "left_semi")
        .selectExpr("profile_id", "picks AS own_picks", "votes AS own_votes")
    )
    return join_dimension(
        word_counts, profile_totals, "profile_id", "inner", salt_by="word"
    ).selectExpr(
        "profile_id",
        "word",
        "picks",
        "own_picks",
        "votes / (own_votes + 1) AS interest",
    )


def _compute_word_affinities(
    interests: DataFrame, job_rankings: DataFrame
) -> DataFrame:
    """Compute each profile-word affinity (`pull`), which scales job popularity into a score."""
    total_interactions = (
        interests.filter(F.col("word") == ANY_JOB).agg(F.sum("picks")).scalar()
    )
    # For each interaction, the fraction of the profile's other interactions that share the word.
    # Decimal sums are order-independent, which keeps rankings deterministic across reruns.
    repeats_sql = (
        "CAST(try_divide(picks * (picks - 1D), own_picks - 1) AS decimal(28, 9))"
    )
    repeat_stats = interests.groupBy("word").agg(
        F.expr("sum(picks) AS word_picks"),
        F.expr("sum(if(own_picks > 1, picks, 0)) AS chances"),
        F.expr(
            f"double(coalesce(sum({repeats_sql}) FILTER (WHERE picks > 1), 0)) AS repeats"
        ),
    )
    job_stats = job_rankings.groupBy("word").agg(
        F.expr("count(*) AS jobs"), F.expr("max(popularity) AS top_popularity")
    )
    word_weights = materialize(
        repeat_stats.join(job_stats, "word")
        .withColumn("by_chance", F.col("word_picks") / (total_interactions + 1))
        .selectExpr(
            "word",
            "jobs",
            "top_popularity",
            f"word_picks + {_PRIOR_PICKS}D * jobs AS all_picks",
            "greatest(repeats - by_chance * chances, 0)"
            f" / (chances + {_LOYALTY_SMOOTHING}) / (1 - by_chance) AS loyalty",
        )
    )
    affinity_sql = (
        f"if(word = '{ANY_JOB}', {_POPULARITY_WEIGHT}D, loyalty * interest) / all_picks"
    )
    weighted_interests = join_dimension(
        interests, word_weights, "word", "inner", salt_by="profile_id"
    )
    return weighted_interests.withColumn("pull", F.expr(affinity_sql)).filter(
        "pull > 0"
    )


def _candidate_ranks(
    affinities: DataFrame, job_rankings: DataFrame, limit: int
) -> DataFrame:
    """Return the positions in each word's ranking that could hold one of a profile's top jobs.

    Scanning to a depth of `limit` plus the profile's interactions with the word yields at least
    `limit` new jobs, so the score at that depth is a lower bound for the profile's top jobs. Words
    whose highest score is below that bound are pruned.
    """
    cutoffs = materialize(
        affinities.selectExpr(
            "profile_id",
            "word",
            "pull",
            "jobs",
            "top_popularity",
            f"picks + {limit:d} AS place",
        )
    )
    cutoff_jobs = join_dimension(
        cutoffs, job_rankings, ["word", "place"], salt_by="profile_id"
    )
    bounds = materialize(
        cutoff_jobs.selectExpr(
            "profile_id",
            "word",
            "pull",
            "least(place, jobs) AS depth",
            "pull * top_popularity AS at_most",
            "pull * coalesce(popularity, 0) AS at_least",
        )
    )
    thresholds = bounds.groupBy("profile_id").agg(F.max("at_least").alias("assured"))
    eligible_words = join_dimension(
        bounds, thresholds, "profile_id", salt_by="word"
    ).filter("at_most >= assured")
    return explode_sequence(
        eligible_words.select("profile_id", "word", "pull", "depth"), "depth", "place"
    )
