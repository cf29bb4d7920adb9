"""Job posting scoring rules, implemented as column expressions.

The rules are defined on descriptions with collapsed whitespace. Normalizing every description costs
more than evaluating the rules, so they run on the raw text and normalize it only in the rare cases
where whitespace could affect the result.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rolemill import rules
from rolemill.functions.reuse import built_once
from rolemill.functions.text import (
    build_phrase_pattern,
    collapse_whitespace,
    or_empty,
    text_array,
    find_whole_phrases,
)

# All skill names, skill aliases and keywords that contribute to the relevance score.
_KEYWORDS = sorted(
    {
        *rules.KNOWN_SKILLS,
        *(alias for aliases in rules.SKILL_ALIASES.values() for alias in aliases),
        *(term for terms in rules.KEYWORD_POINTS for term in terms),
    }
)


def _is_shorter_than(text: Column | str, length: int) -> Column:
    return F.length(F.trim(text)) < length


def _has_short_description() -> Column:
    def is_short(text: Column) -> Column:
        return _is_shorter_than(collapse_whitespace(text), rules.MIN_DESCRIPTION_LENGTH)

    # Short-circuit if the prefix is already long enough; otherwise check the full text.
    description = F.col("description_text")
    prefix = F.substring(description, 1, rules.MIN_DESCRIPTION_LENGTH + 20)
    return is_short(prefix) & is_short(description)


def _has_placeholder(column: str, *, any_spacing: bool) -> Column:
    pattern = build_phrase_pattern(
        rules.PLACEHOLDER_PHRASES, rules.PLACEHOLDER_SUFFIXES, any_spacing
    )
    return F.col(column).rlike(pattern)


@built_once
def defects() -> dict[str, Column]:
    """Return a boolean column for each defect in `rules.PENALTIES`. Null fields are not flagged."""
    return {
        "short_description": _has_short_description(),
        "placeholder_title": _has_placeholder("title", any_spacing=False),
        "placeholder_description": _has_placeholder(
            "description_text", any_spacing=True
        ),
        "short_title": _is_shorter_than("title", rules.MIN_TITLE_LENGTH),
        "short_company": _is_shorter_than("company", rules.MIN_COMPANY_LENGTH),
        "missing_source_url": ~F.col("source_url").rlike("(?i)^https?://"),
    }


def quality_score() -> Column:
    """Return 100 minus the defect penalties, floored at 0. Requires the `defects` columns."""
    penalty_sql = " + ".join(
        f"if({name}, {points}, 0)" for name, points in rules.PENALTIES.items()
    )
    return F.expr(f"greatest(100 - ({penalty_sql}), 0)")


def quality_flags() -> Column:
    """Return the names of the flagged defects. Requires the `defects` columns."""
    flags_sql = ", ".join(f"if({name}, '{name}', '')" for name in rules.FLAGGED_DEFECTS)
    return F.expr(f"array_remove(array({flags_sql}), '')")


def search_text(description: Column | str = "description_text") -> Column:
    """Concatenate title, company, location, description and tags into one lowercase string."""
    fields = map(or_empty, ("title", "company", "location", description))
    return F.lower(F.concat_ws(" ", *fields, "tags"))


@built_once
def keyword_candidates() -> Column:
    """Extract candidate keywords in a single scan, allowing any whitespace between words."""
    return find_whole_phrases(search_text(), _KEYWORDS)


@built_once
def keywords(candidates: str) -> Column:
    """Resolve a posting's keywords from the column containing its `keyword_candidates`.

    Irregular whitespace is allowed only in the description. If any candidate contains it, the
    posting is rescanned with a normalized description. Matches that still have irregular whitespace
    do not equal any known keyword.
    """
    irregular_matches = F.array_except(candidates, text_array(_KEYWORDS))
    normalized_matches = find_whole_phrases(
        search_text(collapse_whitespace("description_text")), _KEYWORDS
    )
    return F.when(F.size(irregular_matches) > 0, normalized_matches).otherwise(
        F.col(candidates)
    )


def _contains_any(found: str, terms: tuple[str, ...]) -> Column:
    return F.arrays_overlap(found, text_array(terms))


@built_once
def skills(found: str) -> Column:
    """Extract known skills from the `keywords` column `found`, in `rules.KNOWN_SKILLS` order."""
    alias_matches = (
        F.when(_contains_any(found, aliases), skill)
        for skill, aliases in rules.SKILL_ALIASES.items()
        if aliases
    )
    return F.array_intersect(
        text_array(rules.KNOWN_SKILLS), F.concat(found, F.array(*alias_matches))
    )


@built_once
def relevance_score(found: str) -> Column:
    """Score relevance to data and AI roles from the title and the `keywords` column `found`."""
    score = F.when(has_data_role_title(), rules.DATA_ROLE_TITLE_POINTS).otherwise(0)
    for terms, points in rules.KEYWORD_POINTS.items():
        score += F.when(_contains_any(found, terms), points).otherwise(0)
    return F.least(score, F.lit(100))


def has_data_role_title() -> Column:
    """Check whether the title contains a data or AI role name, ignoring word boundaries."""
    return F.col("title").rlike(build_phrase_pattern(rules.DATA_ROLE_TITLES))


def normalize_name(text: Column | str) -> Column:
    """Normalize the case and whitespace of a company, title or location for comparison."""
    return F.lower(collapse_whitespace(F.trim(text)))


@built_once
def dedup_key() -> Column:
    """Hash normalized company, title and location to deduplicate across IDs and sources."""
    natural_key = F.concat_ws("||", *map(F.trim, ("company", "title", "location")))
    return F.sha2(normalize_name(natural_key), 256)


@built_once
def semantic_text() -> Column:
    """Build the labelled text that the encoder uses to embed a job."""
    fields = {
        "Role: ": "title",
        ". Company: ": "company",
        ". Location: ": "location",
        ". Skills: ": F.array_join("extracted_skills", ", "),
        ". Description: ": "description_text",
    }
    return F.concat(
        *(F.concat(F.lit(label), or_empty(value)) for label, value in fields.items())
    )
