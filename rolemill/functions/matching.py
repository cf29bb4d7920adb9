"""Column expressions for scoring and displaying candidate-job matches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rolemill import rules
from rolemill.functions.reuse import built_once
from rolemill.functions.text import or_empty_list


@built_once
def skill_gap(job_skills: str, own_skills: str) -> dict[str, Column]:
    """Return a candidate's matched and missing job skills, sorted, and the overlap ratio."""
    required_skills = F.sort_array(or_empty_list(job_skills))
    candidate_skills = or_empty_list(own_skills)
    matched_skills = F.array_intersect(required_skills, candidate_skills)
    overlap_ratio = F.try_divide(
        F.size(matched_skills), F.size(F.array_distinct(required_skills))
    )
    return {
        "matched_skills": matched_skills,
        "missing_skills": F.array_except(required_skills, candidate_skills),
        "skill_overlap": F.coalesce(overlap_ratio, F.lit(rules.NEUTRAL_OVERLAP)),
    }


def clamped_similarity() -> Column:
    """Clamp the `similarity` column to [0, 1], treating null and NaN as 0."""
    return F.expr("least(greatest(nanvl(similarity, 0D), 0D), 1D)")


@built_once
def weights(own_skills: str, channel: rules.Channel) -> dict[str, Column]:
    """Return the three component weights used to compute and explain the match score."""
    defaults, fallbacks = vars(rules.MATCH_WEIGHTS), vars(
        channel.weights_without_skills
    )
    return {
        f"{name}_weight": F.when(F.isnull(own_skills), fallbacks[name]).otherwise(
            defaults[name]
        )
        for name in defaults
    }


def match_score() -> Column:
    """Compute a 0-100 score from the `weights` and `skill_gap` columns, similarity and quality."""
    # Integer weights avoid floating-point error at rounding midpoints, so halves round up.
    return F.expr(
        "round(semantic_weight * similarity + skills_weight * skill_overlap"
        " + quality_weight * coalesce(quality_score, 0) / 100, 1)"
    )


def salary_label(min_salary: Column, max_salary: Column) -> Column:
    """Format a salary as '$80,000+' or an en-dash range; null if the minimum is unknown."""

    def format_usd(amount: Column) -> Column:
        return F.format_string("$%,d", amount)

    suffix = F.when(
        max_salary != 0, F.concat(F.lit("\N{EN DASH}"), format_usd(max_salary))
    ).otherwise("+")
    return F.when(min_salary != 0, F.concat(format_usd(min_salary), suffix))
