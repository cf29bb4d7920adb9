"""Fit a logistic regression of application outcomes on skill overlap and posting quality."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolemill.operators.skills import with_skill_gap
from rolemill.schemas import DOUBLE, LONG, STRING, Table
from rolemill.session import create_local_df
from rolemill.sources.changes import replace
from rolemill.sources.warehouse import Warehouse

FITTED_WEIGHTS = Table(
    "fitted_match_weights",
    dict(feature=STRING, weight=DOUBLE, examples=LONG, positives=LONG),
)

_FEATURES = ("intercept", "skill_overlap", "quality")
_MAX_STEPS = 200


def fit_match_weights(
    warehouse: Warehouse,
    applications: DataFrame,
    jobs: DataFrame,
    profile_skills: DataFrame,
) -> DataFrame:
    """Fit, store and return weights that distinguish interviews and offers from rejections.

    Overlap is a fraction with a small denominator and quality is a percentage, so one aggregation
    reduces any number of applications to at most a few thousand feature combinations with counts.
    """
    labelled_applications = applications.filter(
        "stage IN ('interviewing', 'offer', 'rejected')"
    )
    feature_counts = (
        with_skill_gap(labelled_applications, jobs, profile_skills, "quality_score")
        .groupBy(F.lit(1.0), "skill_overlap", F.col("quality_score") / 100)
        .agg(F.count("*"), F.expr("count_if(stage != 'rejected')"))
        .collect()
    )
    data = np.array(sorted(feature_counts), dtype=float).reshape(-1, len(_FEATURES) + 2)
    features = data[:, :-2]
    example_counts = data[:, -2]
    positive_counts = data[:, -1]
    weights = fit_logistic_weights(features, example_counts, positive_counts).tolist()
    rows = [
        (*pair, int(example_counts.sum()), int(positive_counts.sum()))
        for pair in zip(_FEATURES, weights)
    ]
    weights_df = create_local_df(warehouse.spark, rows, FITTED_WEIGHTS.schema)
    warehouse.commit(replace(FITTED_WEIGHTS, weights_df.coalesce(1)))
    return warehouse.read(FITTED_WEIGHTS)


def fit_logistic_weights(
    features: np.ndarray, example_counts: np.ndarray, positive_counts: np.ndarray
) -> np.ndarray:
    """Minimize logistic loss with an L2 penalty of ||w||^2 / 2 using a damped Newton method."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            example_counts @ np.logaddexp(0, logits)
            - positive_counts @ logits
            + weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = (
            features.T @ (example_counts * probabilities - positive_counts) + weights
        )
        hessian = (
            features.T * example_counts * probabilities * (1 - probabilities)
        ) @ features
        step = np.linalg.solve(hessian + np.eye(len(weights)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights
