"""Rebuild each listing's version history (SCD Type 2) from its repeated fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolemill.operators import windows
from rolemill.operators.curation import with_parsed_times
from rolemill.operators.skew import join_dimension
from rolemill.sources.scratch import materialize

_FETCH_KEY = ["job_id", "ingested_at"]
_SHORT_FIELDS = ("company", "title", "location", "salary_min", "salary_max")

# The content used for change detection, with a digest in place of the long description.
_DIGEST = "unhex(sha2(description_text, 256)) AS digest"
_CONTENT = f"struct({', '.join(_SHORT_FIELDS)}, {_DIGEST}) AS content"


def posting_versions(records: DataFrame) -> DataFrame:
    """Return one row per listing version: a run of consecutive fetches with the same content."""
    fetches = _deduplicate_fetches(with_parsed_times(records))
    job_window = windows.OrderedGroups(
        fetches, ["job_id"], [F.unix_micros("ingested_at")]
    )
    changes = job_window.measure(
        fetches,
        former=windows.last_before(F.col("content")),
        place=windows.running_count(),
        total=windows.group_size(),
    ).filter("NOT content <=> former")
    versions = job_window.measure(
        changes,
        version=windows.running_count(),
        next=windows.next_value(F.struct("ingested_at", "place")),
    )
    return versions.selectExpr(
        "job_id",
        "int(version) AS version",
        "content.title",
        "content.salary_min",
        "ingested_at AS valid_from",
        "next.ingested_at AS valid_to",
        "coalesce(next.place, total + 1) - place AS fetches",
    )


def _deduplicate_fetches(records: DataFrame) -> DataFrame:
    """Deduplicate by listing and non-null ingestion time, keeping the maximum `content`.

    Digests don't preserve the sort order of descriptions, so full descriptions must still be
    shuffled, but only for the rare fetches whose records have conflicting ones.
    """
    hashed_fetches = materialize(
        records.selectExpr(*_FETCH_KEY, _CONTENT)
        .groupBy(_FETCH_KEY)
        .agg(
            F.expr("max(content) AS content"),
            F.expr(
                "(min(content.digest) != max(content.digest)) IS TRUE AS is_contested"
            ),
        )
    ).filter("ingested_at IS NOT NULL")
    conflicting_keys = hashed_fetches.filter("is_contested").select(_FETCH_KEY)
    consistent_fetches = hashed_fetches.filter("NOT is_contested").drop("is_contested")
    if conflicting_keys.isEmpty():
        return consistent_fetches
    resolved_fetches = (
        join_dimension(
            records,
            materialize(conflicting_keys),
            _FETCH_KEY,
            "left_semi",
            salt_by="description_text",
        )
        .groupBy(_FETCH_KEY)
        .agg(F.max(F.struct(*_SHORT_FIELDS, "description_text")).alias("greatest"))
        .select(*_FETCH_KEY, "greatest.*")
        .selectExpr(*_FETCH_KEY, _CONTENT)
    )
    return consistent_fetches.union(materialize(resolved_fetches))
