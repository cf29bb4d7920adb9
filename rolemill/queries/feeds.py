"""Queries on landed feed responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolemill.feeds import ARRAY_FEED, FEEDS, PAGED_FEED, Feed
from rolemill.operators import feeds
from rolemill.plans import ingest
from rolemill.queries.common import RUN_ID, select_flattened, read_texts
from rolemill.schemas import FEED_PAYLOADS, RAW_POSTINGS
from rolemill.sources.inputs import open_tables, open_target
from rolemill.streaming import feeds as streams
from rolemill.streaming.runner import replay

_POSTING = " ".join(RAW_POSTINGS.columns)


def _items(
    spark: SparkSession, data_dir: str, columns: str, *wanted: Feed
) -> DataFrame:
    postings = feeds.to_postings(read_texts(spark, data_dir, FEED_PAYLOADS), wanted)
    with_tag_count = postings.withColumn("tag_count", F.size("tags"))
    return select_flattened(with_tag_count, f"payload_id item_index {columns}")


def read_feed_payloads(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return each response's status and counts, quarantining unparseable ones with their body."""
    responses = read_texts(spark, data_dir, FEED_PAYLOADS)
    validated = ingest.check_responses(open_target(spark, target), responses)
    return select_flattened(validated, "payload_id source status elements records")


def read_feed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item in the valid responses, marked as a job record or with a skip reason."""
    items = feeds.split_items(read_texts(spark, data_dir, FEED_PAYLOADS))
    return select_flattened(items, "payload_id item_index fate source_native_id")


def normalize_array_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the array feed's job records to the common posting schema."""
    return _items(spark, data_dir, _POSTING, ARRAY_FEED)


def normalize_paged_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the paged feed's job records to the common posting schema."""
    return _items(spark, data_dir, _POSTING, PAGED_FEED)


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine job records from all feeds into one postings table in a single pass."""
    return _items(spark, data_dir, _POSTING, *FEEDS)


def clean_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the array feed's HTML descriptions to plain text."""
    return _items(spark, data_dir, "description_text", ARRAY_FEED)


def coerce_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast salaries from all feeds to integers, defaulting to 0 for unparseable values."""
    return _items(spark, data_dir, "salary_min salary_max", *FEEDS)


def clean_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the array feed's tags and drop blank ones."""
    return _items(spark, data_dir, "tags tag_count", ARRAY_FEED)


def ingest_feed_files(
    spark: SparkSession, landing_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest postings from response files in `landing_dir`, reporting unreadable files by name."""
    postings = ingest.ingest_files(open_target(spark, target), landing_dir)
    return select_flattened(
        postings, "payload_id item_index job_id company title location"
    )


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay all responses as a stream and return the resulting bronze table."""
    warehouse = open_target(spark, target)
    responses = replay(open_tables(spark, data_dir), FEED_PAYLOADS, warehouse)
    streams.ingest_responses(warehouse, responses, RUN_ID).awaitTermination()
    return select_flattened(
        warehouse.read(streams.BRONZE_WITH_LINEAGE),
        "payload_id item_index job_id company title location salary_min salary_max"
        " description_text published_at ingested_at",
    )


def stream_feed_health(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay all responses as a stream and return hourly counts per feed."""
    warehouse = open_target(spark, target)
    responses = replay(open_tables(spark, data_dir), FEED_PAYLOADS, warehouse)
    streams.start_feed_health_stream(warehouse, responses).awaitTermination()
    return warehouse.read(streams.FEED_HEALTH)
