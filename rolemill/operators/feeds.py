"""Parse raw feed responses into postings in a single pass with no shuffle.

Responses are DataFrames with `source`, `fetched_at` and `body` columns. Other columns are passed
through, so each posting can be traced back to its source response or file.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolemill.feeds import FEEDS, Feed
from rolemill.functions import feed_items
from rolemill.functions.json_values import with_document, with_native_document


def _parse_responses(responses: DataFrame) -> DataFrame:
    return with_document(responses, exact_integers=True)


def check_responses(responses: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Add each response's `status`, entry count (`elements`) and job record count (`records`)."""
    return (
        _parse_responses(responses)
        .withColumn("entries", feed_items.entries(tuple(feeds)))
        .withColumns(feed_items.response_summary(tuple(feeds)))
        .drop("document", "entries")
    )


def _explode_entries(
    responses: DataFrame,
    feeds: Sequence[Feed],
    parse: Callable[[DataFrame], DataFrame] = _parse_responses,
) -> DataFrame:
    passthrough_columns = [name for name in responses.columns if name != "body"]
    indexed_items = F.posexplode(feed_items.entries(tuple(feeds))).alias(
        "item_index", "item"
    )
    feed_responses = responses.filter(
        feed_items.is_from_feeds(feeds) & F.isnotnull("body")
    )
    return parse(feed_responses).select(*passthrough_columns, indexed_items)


def split_items(responses: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Explode parseable responses into entries with `item_index`, `item`, `fate` and any job ID."""
    id_if_kept = F.when(F.col("fate") == "kept", feed_items.native_id(tuple(feeds)))
    return (
        _explode_entries(responses, feeds)
        .withColumn("fate", feed_items.fate(tuple(feeds)))
        .withColumn("source_native_id", id_if_kept)
    )


def job_items(responses: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Return the entries that are job records, with `item_index`, `item` and `source_native_id`."""
    return (
        _explode_entries(responses, feeds)
        .filter(feed_items.fate(tuple(feeds)) == "kept")
        .withColumn("source_native_id", feed_items.native_id(tuple(feeds)))
    )


def has_job_items(responses: DataFrame, feeds: Sequence[Feed] = FEEDS) -> bool:
    """Return whether any response contains a job record.

    Spark's native parser is tried first, as it usually finds one in the first body.
    """
    is_kept = feed_items.fate(tuple(feeds)) == "kept"
    attempts = (
        _explode_entries(responses, feeds, parse)
        for parse in (with_native_document, _parse_responses)
    )
    return any(not entries.filter(is_kept).isEmpty() for entries in attempts)


def to_postings(responses: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Convert each job record to a posting with no null fields. Duplicates are kept."""
    return _as_postings(job_items(responses, feeds), feeds).drop("fetched_at")


def postings_and_failures(
    responses: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return postings (`status` 'ok') and failed responses with their `body`, parsing only once."""
    checked_responses = (
        _parse_responses(responses)
        .withColumn("entries", feed_items.entries(tuple(feeds)))
        .withColumn("status", feed_items.response_summary(tuple(feeds))["status"])
        .withColumn("body", F.expr("if(status = 'ok', NULL, body)"))
    )
    indexed_items = F.posexplode_outer("entries").alias("item_index", "item")
    items = (
        checked_responses.select(*responses.columns, "status", indexed_items)
        .filter((F.col("status") != "ok") | (feed_items.fate(tuple(feeds)) == "kept"))
        .withColumn("source_native_id", feed_items.native_id(tuple(feeds)))
    )
    return _as_postings(items, feeds)


def _as_postings(items: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    texts = items.withColumns(feed_items.raw_texts(tuple(feeds)))
    return texts.withColumns(feed_items.posting_fields(tuple(feeds))).drop(
        "item", "description"
    )


def hourly_health(responses: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Count responses, failures, empty responses and records per feed and UTC hour.

    Supports both batch and streaming DataFrames.
    """
    return (
        check_responses(responses, feeds)
        .groupBy("source", F.window("fetched_at", "1 hour"))
        .agg(
            F.expr("count(*) AS responses"),
            F.expr("count_if(status != 'ok') AS failed"),
            F.expr("count_if(status = 'ok' AND records = 0) AS empty"),
            F.expr("sum(records) AS records"),
        )
        .selectExpr(
            "source",
            "window.start AS window_start",
            "responses",
            "failed",
            "empty",
            "records",
        )
    )
