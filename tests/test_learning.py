"""Test the ML models using optimality conditions and held-out data."""

import random
from collections import Counter

import numpy as np
import pytest

from rolemill.learning import activity, match_weights, salary
from rolemill.queries import market, skills_sql
from rolemill.queries.common_sql import JOBS
from rolemill.schemas import PROFILES, SAVED_JOBS, SERVED_JOBS
from tests.rows import bookmark, collect_dicts, make_df, job, profile, values
from tests.sql import run_sql


def test_loss_gradient_is_zero_at_fitted_weights(spark, sample_dir):
    sql = f"""WITH {JOBS}
        SELECT 1 AS intercept, quality_score / 100 AS quality, skill_overlap, stage != 'rejected'
        FROM ({skills_sql.SKILL_GAP}) JOIN jobs USING (job_id)
        JOIN job_applications USING (application_id)
        WHERE stage IN ('interviewing', 'offer', 'rejected')"""
    examples = run_sql(sql, sample_dir).to_pandas().to_numpy(float)
    features = examples[:, :-1]
    labels = examples[:, -1]
    weights_df = market.fit_match_weights(spark, sample_dir)
    weights = np.array([weight for _, weight in values(weights_df, "feature weight")])
    gradient = features.T @ (1 / (1 + np.exp(-features @ weights)) - labels) + weights
    assert gradient == pytest.approx(0, abs=1e-5)
    assert values(weights_df, "examples positives") == [(len(labels), labels.sum())] * 3


def test_weights_are_finite_for_empty_and_large_separable_datasets():
    empty_weights = match_weights.fit_logistic_weights(
        np.empty((0, 3)), np.empty(0), np.empty(0)
    )
    assert empty_weights.tolist() == [0, 0, 0]
    features = np.array([[1.0, 0], [1, 1]])
    counts = np.array([1e10, 1e10])
    neg_logit, pos_logit = features @ match_weights.fit_logistic_weights(
        features, counts, counts * [0, 1]
    )
    assert -30 < neg_logit < -10 and 10 < pos_logit < 30


def test_salary_estimates_outperform_median_baseline(spark, large_sample_dir):
    estimates = market.estimate_missing_salary(spark, large_sample_dir).toPandas()
    assert (
        np.isfinite(estimates.estimated_salary).all()
        and estimates.estimated_salary.min() > 0
    )
    labeled = estimates.dropna()
    mae = (labeled.estimated_salary - labeled.known_salary).abs().mean()
    assert (
        mae
        <= 0.75 * (labeled.known_salary - labeled.known_salary.median()).abs().mean()
    )


def test_salary_model_handles_high_cardinality_titles(spark, warehouse):
    jobs_df = spark.range(20_000).selectExpr(
        "string(id) AS job_id",
        "concat('Trade', id % 2000) AS title",
        "30000 + pmod(xxhash64(id % 2000), 150000) AS salary_min",
        "'Remote' AS location",
        "array('orchard') AS tags",
        "'The same words in every advert.' AS description_text",
    )
    labeled = salary.estimate_salaries(warehouse, jobs_df).toPandas()
    mae = (labeled.estimated_salary - labeled.known_salary).abs().mean()
    assert (
        mae <= 0.1 * (labeled.known_salary - labeled.known_salary.median()).abs().mean()
    )


def test_salary_estimates_have_no_target_leakage(spark, warehouse):
    salaries = {"Picker": 30_000, "Foreman": 90_000}
    other_jobs = [
        job(f"{t} {n}", title=t, salary_min=s)
        for t, s in salaries.items()
        for n in range(40)
    ]
    other_jobs.append(
        job("blank", **dict.fromkeys(("title", "location", "tags", "description_text")))
    )

    def estimate_with_label(known_salary: int) -> float:
        jobs_df = make_df(
            spark,
            SERVED_JOBS,
            [job("own", title="Picker", salary_min=known_salary), *other_jobs],
        )
        estimates_df = salary.estimate_salaries(warehouse, jobs_df)
        return dict(values(estimates_df, "job_id estimated_salary"))["own"]

    assert estimate_with_label(1_000_000) == pytest.approx(
        estimate_with_label(0), rel=1e-9
    )
    [metrics] = collect_dicts(warehouse.read(salary.SALARY_ERROR))
    assert metrics["held_out_jobs"] == 80 and metrics["mean_relative_error"] < 0.05
    new_jobs_df = make_df(spark, SERVED_JOBS, [job("new", title="Senior foreman")])
    scored_df = salary.SalaryModel.load(warehouse).score(new_jobs_df)
    assert values(scored_df, "estimated_salary") == [pytest.approx(90_000, rel=0.05)]


def test_salary_features_are_limited_to_terms_in_labeled_jobs(spark, warehouse):
    jobs_df = spark.range(600, numPartitions=6).selectExpr(
        "string(id) AS job_id",
        "concat('Trade', id % 30) AS title",
        "if(id % 30 < 20, 30000 + 2000 * (id % 30), 0) AS salary_min",
        "string(NULL) AS location",
        "array('orchard') AS tags",
        "if(id % 30 < 20, NULL, concat('unseen', id)) AS description_text",
    )
    salary.estimate_salaries(warehouse, jobs_df)
    model = salary.SalaryModel.load(warehouse)
    assert model.regression.numFeatures == 20 + 1

    scored = model.score(jobs_df).toPandas()
    labeled = scored[scored.salary_min > 0]
    unlabeled = scored[scored.salary_min == 0]
    assert labeled.estimated_salary.tolist() == pytest.approx(
        labeled.salary_min.tolist(), rel=0.05
    )
    assert unlabeled.estimated_salary.median() == pytest.approx(
        labeled.salary_min.median(), rel=0.05
    )


def test_estimates_are_null_without_known_salaries(spark, warehouse):
    jobs_df = make_df(
        spark, SERVED_JOBS, [job("a", salary_min=0), job("b", salary_min=None)]
    )
    estimates_df = salary.estimate_salaries(warehouse, jobs_df)
    for result_df in (estimates_df, salary.SalaryModel.load(warehouse).score(jobs_df)):
        assert values(result_df, "job_id estimated_salary") == [
            ("a", None),
            ("b", None),
        ]


@pytest.fixture(scope="module")
def trades(cluster_like):
    """Recommendations for candidates who save jobs in one of ten trades, one held out for each."""
    rng = random.Random(0)
    titles = [f"{rng.choice(['Senior', 'Junior'])} Trade{n % 10}" for n in range(150)]
    jobs = [job(str(n), title=title) for n, title in enumerate(titles)] + [
        job("x", title=None)
    ]
    saved_ids = {
        n: [str(j) for j in rng.sample(range(n % 10, 150, 10), 5)] for n in range(100)
    }
    held_out = {(n, job_ids.pop()) for n, job_ids in saved_ids.items()}
    saved_ids |= {100: [str(n) for n in range(148)], 101: ["gone"], 999: ["1"]}
    bookmarks = [
        bookmark(0, n, job_id)
        for n, job_ids in saved_ids.items()
        for job_id in job_ids * 2
    ]
    tables = {
        SAVED_JOBS: bookmarks,
        SERVED_JOBS: jobs,
        PROFILES: map(profile, range(103)),
    }
    dfs = [make_df(cluster_like, table, rows) for table, rows in tables.items()]
    recommendations = values(
        activity.recommend_from_activity(*dfs), "profile_id job_id match_rank"
    )
    return dfs, saved_ids, held_out, recommendations


def test_recommendations_recall_held_out_jobs_and_exclude_saved_jobs(trades):
    _, saved_ids, held_out, recommendations = trades
    # Of the 100 held-out jobs, eight random recommendations each would recall about 5,
    # and eight from the correct trade about 73.
    assert len(held_out.intersection(row[:2] for row in recommendations)) > 40
    assert not [row for row in recommendations if row[1] in saved_ids.get(row[0], ())]
    assert Counter(row[0] for row in recommendations) == dict.fromkeys(
        range(103), 8
    ) | {100: 3}


def test_top_k_pruning_matches_exhaustive_scoring(trades):
    dfs, _, _, recommendations = trades
    exhaustive_df = activity.recommend_from_activity(*dfs, limit=200).where(
        "match_rank <= 8"
    )
    assert values(exhaustive_df, "profile_id job_id match_rank") == recommendations
