"""Convert candidate profile requests into rows, and join profiles with their skills."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolemill.functions import json_values as js
from rolemill.functions.reuse import built_once
from rolemill.functions.text import first_non_empty, or_empty_list
from rolemill.operators.skew import join_dimension
from rolemill.operators.windows import top_per_group
from rolemill.rules import DEFAULT_DISPLAY_NAME


def _parse_display_name(value: Column) -> Column:
    return F.coalesce(
        first_non_empty(js.string_only(value)), F.lit(DEFAULT_DISPLAY_NAME)
    )


def _parse_string_list(value: Column) -> Column:
    return or_empty_list(value.try_cast("array<string>"))


def _true_if_absent(value: Column) -> Column:
    return F.coalesce(js.parse_boolean(value), value.isNull())


# Request body schema: maps each key to its parser. Values of the wrong type are treated as null.
BODY_FIELDS = {
    "display_name": _parse_display_name,
    "headline": js.string_only,
    "target_roles": _parse_string_list,
    "preferred_locations": _parse_string_list,
    "remote_only": _true_if_absent,
    "min_salary": js.int_only,
    "resume_text": js.string_only,
    "skills": js.text_list,
}


@built_once
def _body_fields() -> dict[str, Column]:
    return {
        name: parse(js.field("document", f"$.{name}"))
        for name, parse in BODY_FIELDS.items()
    }


def with_body_fields(requests: DataFrame) -> DataFrame:
    """Replace `body` with its parsed fields, using the defaults if it is not a JSON object."""
    return (
        js.with_document(requests).withColumns(_body_fields()).drop("body", "document")
    )


def filter_by_action(requests: DataFrame, action: str) -> DataFrame:
    """Return the requests whose action exactly matches `action`."""
    return requests.filter(F.col("action") == action)


def resolve_saves(saves: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the profile's `created_at` and an `is_new` flag to each save request."""
    existing_profiles = profiles.selectExpr("profile_id", "created_at")
    return join_dimension(
        saves, existing_profiles, "profile_id", salt_by="request_id"
    ).withColumns(
        {"is_new": F.isnull("created_at"), "created_at": F.coalesce("created_at", "ts")}
    )


def saved_profiles(resolved_saves: DataFrame) -> DataFrame:
    """Build each profile, with `skills`, from its latest save. Earlier bodies are not parsed."""
    latest_saves = top_per_group(
        resolved_saves, "profile_id", [F.desc("ts"), F.desc("request_id")], 1
    )
    return with_body_fields(latest_saves).withColumnRenamed("ts", "updated_at")


def resolve_get_or_create(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Resolve each get-or-create request to a `profile_id` by display name.

    Requests must have their parsed body fields and a `new_id`. A name resolves to its lowest
    existing profile ID. If there is none, it resolves to the `new_id` of its earliest request,
    whose `request_id` becomes the `creator_id` of all requests for that name.
    """
    # Nulls sort first, so an existing profile takes precedence over any request.
    id_candidates = requests.selectExpr(
        "display_name", "ts", "request_id", "new_id AS id"
    ).union(profiles.selectExpr("display_name", "NULL", "NULL", "profile_id"))
    first_per_name = id_candidates.groupBy("display_name").agg(
        F.expr("min(struct(ts, request_id, id)) AS owner")
    )
    id_lookup = first_per_name.selectExpr(
        "display_name", "owner.request_id AS creator_id", "owner.id"
    )
    return join_dimension(
        requests, id_lookup, "display_name", salt_by="request_id"
    ).withColumnRenamed("id", "profile_id")


def skill_rows(profiles: DataFrame) -> DataFrame:
    """Explode `skills` and deduplicate per profile, ignoring case and keeping the first spelling."""
    return (
        profiles.select(
            "profile_id", "updated_at", F.posexplode("skills").alias("place", "name")
        )
        .groupBy("profile_id", F.lower("name").alias("normalized_skill"))
        .agg(
            F.expr("min_by(name, place) AS skill_name"),
            F.expr("max(updated_at) AS created_at"),
        )
    )


def with_skill_lists(profiles: DataFrame, skills: DataFrame) -> DataFrame:
    """Add each profile's sorted `skills` and `normalized_skills`, defaulting to empty arrays."""
    skill_lists = skills.groupBy("profile_id").agg(
        F.expr("sort_array(collect_list(skill_name)) AS skills"),
        F.expr("sort_array(collect_list(normalized_skill)) AS normalized_skills"),
    )
    return profiles.join(skill_lists, "profile_id", "left").withColumns(
        {name: or_empty_list(name) for name in ("skills", "normalized_skills")}
    )
