"""Build the bronze, silver and gold layers, and report on duplicate and rejected records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolemill import rules
from rolemill.functions.postings import dedup_key
from rolemill.functions.reuse import built_once
from rolemill.functions.text import collapse_whitespace
from rolemill.functions.times import parse_iso
from rolemill.operators.scoring import with_quality, with_skills
from rolemill.operators.skew import join_dimension
from rolemill.operators.windows import top_per_group
from rolemill.schemas import GOLD, SERVED_JOBS, SILVER
from rolemill.sources.scratch import materialize

_LONG_MAX = 2**63 - 1


@built_once
def _parsed_time(column: str) -> Column:
    return parse_iso(F.col(column))


def with_parsed_times(records: DataFrame) -> DataFrame:
    """Parse `published_at` and `ingested_at` if they are still string columns."""
    dtypes = dict(records.dtypes)
    string_cols = [
        name for name in ("published_at", "ingested_at") if dtypes[name] == "string"
    ]
    return records.withColumns({name: _parsed_time(name) for name in string_cols})


def to_bronze(records: DataFrame, run_id: str) -> DataFrame:
    """Return all records with parsed timestamps and a `run_id` column."""
    return with_parsed_times(records).withColumn("run_id", F.lit(run_id))


def _descending_time_key(time_col: str) -> Column:
    return F.expr(f"coalesce(-unix_micros({time_col}), {_LONG_MAX}L) AS {time_col}")


def _dedup_sort_key(*tie_breakers: str) -> Column:
    """Build a sort key that is smallest for the record to keep among a posting's duplicates."""
    return F.struct(
        F.expr("-quality_score AS penalty"),
        _descending_time_key("published_at"),
        "job_id",
        _descending_time_key("ingested_at"),
        *tie_breakers,
    )


def deduplicate_records(bronze: DataFrame, *group_cols: str) -> DataFrame:
    """Keep the top record per dedup key, ranked by quality, publish time, id, then ingest time.

    A content hash breaks remaining ties, so the result is independent of row order. Each task
    keeps only its local top record per key, so heavily duplicated keys don't inflate the shuffle.
    If `group_cols` are given, records are deduplicated separately within each group.
    """
    # xxhash64 skips nulls, so hash a null indicator with each column.
    hash_args = ", ".join(f"{name}, isnull({name})" for name in SERVED_JOBS.columns)
    scored_df = with_quality(bronze).withColumns(
        {"dedup_key": dedup_key(), "content_hash": F.expr(f"xxhash64({hash_args})")}
    )
    return top_per_group(
        scored_df, ["dedup_key", *group_cols], [_dedup_sort_key("content_hash")], 1
    )


def _enrich_silver(deduped_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Clean text and add skills and relevance. Runs after deduplication, which doesn't use them."""
    cleaned_df = deduped_df.withColumn(
        "description_text", collapse_whitespace("description_text")
    )
    return (
        with_skills(cleaned_df)
        .withColumn(
            "is_high_quality", F.col("quality_score") >= rules.GOLD_QUALITY_THRESHOLD
        )
        .selectExpr(*SILVER.columns, *extra_cols)
    )


def to_silver(bronze: DataFrame) -> DataFrame:
    """Return one scored row per dedup key, regardless of quality."""
    return _enrich_silver(deduplicate_records(bronze))


def silver_updates(
    silver: DataFrame, incoming_df: DataFrame, *tie_breakers: str
) -> DataFrame:
    """Return the rows to upsert into silver, given `deduplicate_records` output for a new batch.

    `beaten_quality` is the quality of the replaced row, or null for an insert. Only the key and
    ranking columns of `silver` are read. On a tie the existing row is kept, unless it has higher
    values in the additional `tie_breakers` columns.
    """
    existing_df = silver.select(
        "dedup_key",
        _dedup_sort_key(*tie_breakers).alias("_held"),
        F.col("quality_score").alias("beaten_quality"),
    )
    should_upsert = F.isnull("_held") | (
        _dedup_sort_key(*tie_breakers) < F.col("_held")
    )
    upserts_df = incoming_df.join(existing_df, "dedup_key", "left").filter(
        should_upsert
    )
    return _enrich_silver(upserts_df, "beaten_quality")


def is_gold_eligible(require_relevance: bool = False) -> Column:
    """Return a predicate for the silver rows that qualify for gold."""
    return F.expr(
        "is_high_quality AND is_data_ai_role"
        if require_relevance
        else "is_high_quality"
    )


def to_gold(silver: DataFrame, require_relevance: bool = False) -> DataFrame:
    """Return high-quality postings in the gold schema, optionally only data and AI roles."""
    return silver.filter(is_gold_eligible(require_relevance)).selectExpr(*GOLD.columns)


def identities(records: DataFrame) -> DataFrame:
    """Count the records, distinct job ids and distinct sources per dedup key."""
    return (
        records.withColumn("dedup_key", dedup_key())
        .groupBy("dedup_key")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("count(DISTINCT job_id) AS job_ids"),
            F.expr("count(DISTINCT source) AS sources"),
            F.expr("min(job_id) AS first_job_id"),
        )
    )


def rejection_reasons(records: DataFrame) -> DataFrame:
    """Return each job excluded from gold, with the reason and the job that replaces it, if any."""
    listings_df = materialize(
        with_quality(with_parsed_times(records))
        .groupBy("job_id", dedup_key().alias("dedup_key"))
        .agg(F.expr("count(*) AS records"), F.min(_dedup_sort_key()).alias("best"))
    )
    gold_df = (
        listings_df.groupBy("dedup_key")
        .agg(F.min("best").alias("winner"))
        .filter(f"-winner.penalty >= {rules.GOLD_QUALITY_THRESHOLD}")
        .selectExpr("dedup_key", "winner.job_id AS gold_job_id")
    )
    return (
        join_dimension(listings_df, gold_df, "dedup_key", salt_by="job_id")
        .groupBy("job_id")
        .agg(
            F.expr("bool_or(gold_job_id <=> job_id) AS in_gold"),
            F.expr("min(gold_job_id) AS replaced_by"),
            F.expr("sum(records) AS records"),
            F.expr("max(-best.penalty) AS best_quality"),
        )
        .filter("NOT in_gold")
        .selectExpr(
            "job_id",
            "if(replaced_by IS NULL, 'low_quality', 'duplicate') AS reason",
            "replaced_by",
            "records",
            "best_quality",
        )
    )
