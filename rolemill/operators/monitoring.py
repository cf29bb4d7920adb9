"""Feed monitoring reports: daily data quality, reposts, activity and advertised salaries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rolemill import rules
from rolemill.functions.postings import dedup_key, has_data_role_title, normalize_name
from rolemill.functions.text import text_array
from rolemill.functions.times import utc_date
from rolemill.operators.curation import with_parsed_times
from rolemill.operators.scoring import with_quality, with_skills

# Theta sketches are exact up to 2^14 distinct values, with about 0.8% error beyond that.
_SKETCH_BITS = 14
# Keeps the KLL sketch's rank error within about 0.05% of the group size.
_QUANTILE_SKETCH_SIZE = 8192


def daily_quality(records: DataFrame) -> DataFrame:
    """Report volume, first-seen postings, defects and relevance per source and ingestion date."""
    # Keywords alone can't reach the data role threshold, so no full-text search is needed.
    flags = F.col("quality_flags")
    placeholders = text_array(["placeholder_title", "placeholder_description"])
    metrics = {
        "records": F.count("*"),
        "points": F.sum("quality_score"),
        "low_quality": F.count_if(
            F.col("quality_score") < rules.GOLD_QUALITY_THRESHOLD
        ),
        "short_descriptions": F.count_if(F.array_contains(flags, "short_description")),
        "missing_urls": F.count_if(F.array_contains(flags, "missing_source_url")),
        "placeholders": F.count_if(F.arrays_overlap(flags, placeholders)),
        "data_ai_roles": F.count_if(has_data_role_title()),
    }
    # Pre-aggregation limits each window partition to one row per source and day, despite reposts.
    return (
        with_quality(with_parsed_times(records))
        .groupBy(
            "source",
            utc_date("ingested_at").alias("day"),
            dedup_key().alias("dedup_key"),
        )
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .withColumn("first_day", F.min("day").over(Window.partitionBy("dedup_key")))
        .groupBy("source", F.expr("coalesce(string(day), 'unknown') AS ingest_day"))
        .agg(
            F.expr("count(*) AS identities"),
            F.expr("count_if(day = first_day) AS new_identities"),
            *(F.sum(name).alias(name) for name in metrics),
        )
        .withColumn("avg_quality", F.col("points") / F.col("records"))
        .drop("points")
    )


def company_reposts(records: DataFrame) -> DataFrame:
    """Compute exact per-company counts of postings duplicated across job IDs and sources."""
    company, posting_key, job_id, source = map(
        F.col, ("company_key", "dedup_key", "job_id", "source")
    )
    keyed = records.select(
        F.coalesce(normalize_name("company"), F.lit("")).alias("company_key"),
        F.unhex(dedup_key()).alias("dedup_key"),
        job_id,
        source,
    )
    # Compute all three groupings in one scan. Rows with a null dedup_key are the company's job IDs.
    grouping_sets = [
        (company, posting_key, job_id),
        (company, posting_key, source),
        (company, job_id),
    ]
    return (
        keyed.groupingSets(grouping_sets, company, posting_key, job_id, source)
        .count()
        .groupBy("company_key", "dedup_key")
        .agg(
            F.expr("count(job_id) AS ids"),
            F.expr("count(source) AS sources"),
            F.expr("sum(count) AS total"),
        )
        .groupBy("company_key")
        .agg(
            F.expr("max(total) FILTER (WHERE dedup_key IS NULL) AS records"),
            F.expr("max(ids) FILTER (WHERE dedup_key IS NULL) AS job_ids"),
            F.expr("count(dedup_key) AS identities"),
            F.expr("count(dedup_key) FILTER (WHERE ids > 1) AS reposted_identities"),
            F.expr("count_if(sources > 1) AS cross_source_identities"),
            F.expr("max(ids) FILTER (WHERE dedup_key IS NOT NULL) AS max_job_ids"),
        )
        .selectExpr("*", "1 - identities / records AS duplicate_share")
    )


def daily_sketches(records: DataFrame) -> DataFrame:
    """Count records and build theta sketches of job IDs and dedup keys per source and day."""
    return (
        with_parsed_times(records)
        .groupBy("source", utc_date("ingested_at").alias("ingest_day"))
        .agg(
            F.expr("count(*) AS records"),
            F.theta_sketch_agg(F.xxhash64("job_id"), _SKETCH_BITS).alias("job_sketch"),
            F.theta_sketch_agg(dedup_key(), _SKETCH_BITS).alias("identity_sketch"),
        )
        .filter("ingest_day IS NOT NULL")
    )


def combine_sketches(sketches: DataFrame, *key: str) -> DataFrame:
    """Merge `daily_sketches` rows into record totals and distinct job ID and posting estimates."""
    return sketches.groupBy(*key).agg(
        F.expr("sum(records) AS records"),
        *(
            F.theta_sketch_estimate(F.theta_union_agg(sketch, _SKETCH_BITS)).alias(name)
            for sketch, name in (
                ("job_sketch", "job_ids"),
                ("identity_sketch", "identities"),
            )
        ),
    )


def trailing_activity(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Aggregate activity over a trailing window of `days` for each source and day with records."""
    key = ["source", "ingest_day"]
    windows = sketches.withColumn(
        "ingest_day",
        F.expr(f"explode(sequence(ingest_day, ingest_day + {days - 1:d}))"),
    )
    return combine_sketches(windows.join(sketches, key, "left_semi"), *key)


def salary_quantiles(
    jobs: DataFrame, percentiles: tuple[int, ...] = (25, 50, 75, 90)
) -> DataFrame:
    """Estimate `salary_min` percentiles per skill and overall ('all') for jobs with a salary."""
    return (
        with_skills(jobs.filter("salary_min > 0"))
        .selectExpr(
            "salary_min", "explode(array_append(extracted_skills, 'all')) AS skill"
        )
        .groupBy("skill")
        .agg(
            F.expr("count(*) AS jobs"),
            F.kll_sketch_agg_bigint("salary_min", _QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
        .selectExpr(
            "skill",
            "jobs",
            *(
                f"kll_sketch_get_quantile_bigint(sketch, {p / 100}D) AS p{p}"
                for p in percentiles
            ),
        )
    )
