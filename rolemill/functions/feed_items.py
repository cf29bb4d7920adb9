"""Column expressions that map JSON feed responses to postings.

Responses from all feeds share one table, so each expression dispatches on the row's `source`.
Expressions expect the parsed response in column `document` and a single entry in column `item`.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rolemill.feeds import Feed
from rolemill.functions import json_values as js
from rolemill.functions.markup import html_to_text
from rolemill.functions.reuse import built_once
from rolemill.functions.text import or_empty, strip

Feeds = tuple[Feed, ...]

_TEXT_FIELDS = (
    "source_url",
    "apply_url",
    "company",
    "title",
    "location",
    "description",
    "published_at",
)


def is_from_feeds(feeds: Iterable[Feed]) -> Column:
    """Return whether the row's `source` is one of the given feeds."""
    return F.col("source").isin([feed.name for feed in feeds])


@built_once
def entries(feeds: Feeds) -> Column:
    """Extract the entries from `document`, or null if it doesn't match its feed's structure."""
    document = F.col("document")

    def extract_entries(feed: Feed) -> Column:
        if feed.items_key is None:
            return document.try_cast("array<variant>")
        items = F.coalesce(
            js.field(document, f"$.{feed.items_key}"), F.parse_json(F.lit("[]"))
        )
        return F.when(js.is_object(document), items.try_cast("array<variant>"))

    return _by_feed(feeds, extract_entries)


@built_once
def response_summary(feeds: Feeds) -> dict[str, Column]:
    """Build a response's status and count columns from `document` and `entries`."""
    status = (
        F.when(~is_from_feeds(feeds), "unknown_source")
        .when(F.isnull("document"), "bad_json")
        .when(F.isnull("entries"), "bad_shape")
        .otherwise("ok")
    )
    valid_items = F.filter(
        "entries", lambda item: _classify_item(item, feeds) == "kept"
    )
    return {
        "status": status,
        "elements": F.coalesce(F.array_size("entries"), F.lit(0)),
        "records": F.coalesce(F.array_size(valid_items), F.lit(0)),
    }


@built_once
def fate(feeds: Feeds) -> Column:
    """Classify `item` as 'kept' (a job record), 'not_object', 'notice' or 'no_id'."""
    return _classify_item(F.col("item"), feeds)


@built_once
def native_id(feeds: Feeds) -> Column:
    """Extract the feed-assigned id from `item`."""
    return _native_id(F.col("item"), feeds)


@built_once
def raw_texts(feeds: Feeds) -> dict[str, Column]:
    """Extract the raw text fields from `item`. Missing fields are null."""
    return {
        name: _extract_field(F.col("item"), name, feeds, js.filled_text)
        for name in _TEXT_FIELDS
    }


@built_once
def posting_fields(feeds: Feeds) -> dict[str, Column]:
    """Build the posting columns, all non-null, from `item` and its `raw_texts` columns."""
    item = F.col("item")
    description = or_empty("description")
    is_html = is_from_feeds(feed for feed in feeds if feed.sends_html)
    plain_text = html_to_text(F.when(is_html, description))
    default_location = _by_feed(feeds, lambda feed: F.lit(feed.default_location))
    return {
        "job_id": F.concat_ws(":", "source", "source_native_id"),
        "source_url": F.coalesce("source_url", "apply_url", F.lit("")),
        "apply_url": F.coalesce("apply_url", "source_url", F.lit("")),
        "company": strip(or_empty("company")),
        "title": strip(or_empty("title")),
        "location": strip(F.coalesce("location", default_location)),
        "salary_min": js.coerce_to_integer(_extract_field(item, "salary_min", feeds)),
        "salary_max": js.coerce_to_integer(_extract_field(item, "salary_max", feeds)),
        "tags": js.text_list(_extract_field(item, "tags", feeds)),
        "description_html": F.when(is_html, description).otherwise(strip(description)),
        "description_text": F.when(is_html, plain_text).otherwise(strip(description)),
        "published_at": or_empty("published_at"),
        "ingested_at": F.col("fetched_at"),
    }


def _by_feed(feeds: Feeds, build_expr: Callable[[Feed], Column | None]) -> Column:
    """Select the expression for the row's feed, or null if there is none."""
    feed_exprs = [(feed, build_expr(feed)) for feed in feeds]
    branches = [
        F.when(F.col("source") == feed.name, expr)
        for feed, expr in feed_exprs
        if expr is not None
    ]
    return F.coalesce(*branches) if branches else F.lit(None)


def _extract_field(
    item: Column,
    name: str,
    feeds: Feeds,
    extract: Callable[[Column, str], Column] = js.field,
) -> Column:
    """Apply `extract` at the field's JSON path for the row's feed; null if it has no mapping."""
    paths = {feed.fields.get(name) for feed in feeds}
    if paths == {None}:
        return extract(F.lit(None).cast("variant"), "$")
    if len(paths) == 1:
        return extract(item, *paths)
    return _by_feed(
        feeds,
        lambda feed: extract(item, feed.fields[name]) if name in feed.fields else None,
    )


def _native_id(item: Column, feeds: Feeds) -> Column:
    return strip(_extract_field(item, "id", feeds, js.filled_text))


def _classify_item(item: Column, feeds: Feeds) -> Column:
    def extract_notice(feed: Feed) -> Column | None:
        return js.field(item, f"$.{feed.notice_key}") if feed.notice_key else None

    return (
        F.when(~js.is_object(item), "not_object")
        .when(_by_feed(feeds, extract_notice).isNotNull(), "notice")
        .when(_native_id(item, feeds) != "", "kept")
        .otherwise("no_id")
    )
