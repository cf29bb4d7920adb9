"""Response schemas and field mappings for the supported job feeds."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Feed:
    """The schema of a feed's JSON responses. Adding a feed only requires a new instance.

    `fields` maps each posting field the feed provides to its JSON path within an item.
    `items_key` is the key of the items array, or None if the response is a top-level array.
    An object containing `notice_key` is a feed notice rather than a job posting.
    """

    name: str
    fields: Mapping[str, str]
    items_key: str | None = None
    notice_key: str | None = None
    default_location: str = ""
    sends_html: bool = False


ARRAY_FEED = Feed(
    "arrayfeed",
    fields={
        "id": "$.id",
        "source_url": "$.url",
        "apply_url": "$.apply_url",
        "company": "$.company",
        "title": "$.position",
        "location": "$.location",
        "salary_min": "$.salary_min",
        "salary_max": "$.salary_max",
        "tags": "$.tags",
        "description": "$.description",
        "published_at": "$.date",
    },
    notice_key="legal",
    default_location="Remote",
    sends_html=True,
)

PAGED_FEED = Feed(
    "pagedfeed",
    fields={
        "id": "$.id",
        "source_url": "$.redirect_url",
        "company": "$.company.display_name",
        "title": "$.title",
        "location": "$.location.display_name",
        "salary_min": "$.salary_min",
        "salary_max": "$.salary_max",
        "description": "$.description",
        "published_at": "$.created",
    },
    items_key="results",
)

FEEDS = (ARRAY_FEED, PAGED_FEED)
