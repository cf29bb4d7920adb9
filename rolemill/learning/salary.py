"""Estimate salaries from job posting text using ridge regression on the log salary.

Every word of every field is a hashed feature, and MLlib fits the models. Jobs are assigned to folds
by id, and each is scored by a model trained on the other folds, so its own salary never leaks into
its estimate.

Each training iteration sends one weight per feature to every task and gets a full gradient back.
Most hash buckets are empty and could only get a weight of 0, so only non-empty ones are features.
"""

import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.feature import HashingTF
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolemill.functions.text import distinct_words
from rolemill.session import create_local_df, task_slots
from rolemill.sources.changes import replace
from rolemill.sources.scratch import materialize
from rolemill.sources.tables import Tables
from rolemill.sources.warehouse import Warehouse

SALARY_MODEL = "salary_model"
SALARY_ESTIMATES = "salary_estimates"
SALARY_ERROR = "salary_model_error"

# Stated minimums outside this range are hourly rates, typing errors or placeholders.
MIN_SALARY = 10_000
MAX_SALARY = 1_000_000

NUM_FOLDS = 5

# Term frequency multiplier per field. A low-weight word needs more evidence to move an estimate,
# which prevents overfitting to long descriptions.
_FIELD_WEIGHTS = {"title": 16, "location": 10, "tags": 3, "description_text": 1}
_RIDGE_PENALTY = 40.0

# Hash buckets per distinct term, chosen to keep collisions rare.
_FEATURES_PER_TERM = 32

# A solver stores about 30 values per feature, so cap the total features across concurrent fits.
_MAX_CONCURRENT_FEATURES = 1 << 20

# Iterating over fewer examples takes less time than aggregating one more task's gradient.
_EXAMPLES_PER_TASK = 250_000

# A large fit gets this many tasks even if the cluster currently has few task slots.
_MIN_TASKS = 4


@dataclass(frozen=True)
class Features:
    """The hash bucket count (`width`) and sorted non-empty buckets (`filled`, None for all)."""

    width: int
    filled: list[int] | None

    @classmethod
    def filled_by(cls, hashed_df: DataFrame, num_buckets: int) -> "Features":
        """Collect the buckets that are non-empty in any row, at most `num_buckets` of them."""
        buckets_df = hashed_df.select(
            F.explode(F.unwrap_udt("_features")["indices"])
        ).distinct()
        return cls(num_buckets, sorted(buckets_df.toArrow()["col"].to_pylist()))

    def select(self, hashed_df: DataFrame) -> DataFrame:
        """Project the hashed `_features` vectors onto the non-empty buckets."""
        if self.filled is None:
            return hashed_df
        num_features = len(self.filled)
        bucket_to_feature = np.full(self.width, -1, np.int32)
        bucket_to_feature[self.filled] = np.arange(num_features)
        broadcast_lookup = hashed_df.sparkSession.sparkContext.broadcast(
            bucket_to_feature
        )

        def project_vectors(vectors: pa.Array) -> pa.Array:
            vector_type, _, buckets, counts = vectors.flatten()
            feature_indices = broadcast_lookup.value[buckets.flatten().to_numpy()]
            mask = feature_indices >= 0
            row_indices = buckets.value_parent_indices().to_numpy()[mask]
            offsets = np.searchsorted(row_indices, np.arange(len(vectors) + 1)).astype(
                np.int32
            )
            fields = [
                vector_type,
                np.full(len(vectors), num_features, np.int32),
                pa.ListArray.from_arrays(offsets, feature_indices[mask], buckets.type),
                pa.ListArray.from_arrays(
                    offsets, counts.flatten().filter(mask), counts.type
                ),
            ]
            return pa.StructArray.from_arrays(fields, fields=list(vectors.type))

        project_udf = F.arrow_udf(project_vectors, VectorUDT())
        return hashed_df.withColumn("_features", project_udf(F.unwrap_udt("_features")))


@dataclass(frozen=True)
class SalaryModel:
    """A fitted salary model. `regression` is None if there were no salaries to train on."""

    regression: LinearRegressionModel | None
    features: Features

    @classmethod
    def load(cls, tables: Tables) -> "SalaryModel":
        """Load the latest model that `estimate_salaries` trained on all folds."""
        metadata = tables.read(SALARY_MODEL).first().asDict()
        regression = metadata["folder"] and LinearRegressionModel.load(
            metadata["folder"]
        )
        # A model saved without its bucket list has a weight for every bucket.
        num_buckets = metadata.get("width") or (
            regression.numFeatures if regression else 1
        )
        return cls(regression, Features(num_buckets, metadata.get("filled")))

    def score(self, postings: DataFrame) -> DataFrame:
        """Add `estimated_salary` to postings that the model wasn't trained on."""
        hashed_df = _hash_features(
            postings.withColumn("_terms", _terms()), self.features.width
        )
        return self.estimate(self.features.select(hashed_df)).drop("_features")

    def estimate(self, df: DataFrame) -> DataFrame:
        """Add `estimated_salary` to rows that have the model's features."""
        if not self.regression:
            return df.withColumn("estimated_salary", F.lit(None).cast("double"))
        salary = F.least(
            F.greatest(F.exp("_log"), F.lit(MIN_SALARY)), F.lit(MAX_SALARY)
        )
        return (
            self.regression.transform(df)
            .withColumn("estimated_salary", salary)
            .drop("_log")
        )


def estimate_salaries(
    warehouse: Warehouse,
    jobs: DataFrame,
    max_features: int = 1 << 22,
    max_iter: int = 50,
) -> DataFrame:
    """Store a model, each job's out-of-fold estimate and error metrics; return the estimates.

    The vocabulary is never truncated: if it is too large for `max_features`, words share hash
    buckets. Each model is trained for at most `max_iter` iterations on jobs with a known salary.
    """
    salary = F.col("salary_min")
    terms_df = materialize(
        jobs.select(
            "job_id",
            F.when(salary.between(MIN_SALARY, MAX_SALARY), salary).alias(
                "known_salary"
            ),
            F.pmod(F.hash("job_id"), F.lit(NUM_FOLDS)).alias("fold"),
            _terms().alias("_terms"),
        )
    )
    num_terms = (
        terms_df.select(F.explode("_terms"))
        .agg(F.approx_count_distinct("col"))
        .first()[0]
    )
    num_buckets = min(1 << (_FEATURES_PER_TERM * num_terms).bit_length(), max_features)
    hashed_df = _hash_features(terms_df, num_buckets)
    features = Features.filled_by(
        hashed_df.filter("known_salary IS NOT NULL"), num_buckets
    )
    features_df = materialize(features.select(hashed_df))
    *fold_models, full_model = _fit_folds(
        features_df.filter("known_salary IS NOT NULL"), features, max_iter
    )
    held_out_dfs = (
        model.estimate(features_df.filter(f"fold = {n}"))
        for n, model in enumerate(fold_models)
    )
    estimates_df = reduce(DataFrame.union, held_out_dfs).select(
        "job_id", "known_salary", "estimated_salary"
    )
    staged_estimates = warehouse.stage(replace(SALARY_ESTIMATES, estimates_df))
    metrics_df = staged_estimates.rows.selectExpr(
        "count(known_salary) AS held_out_jobs",
        "avg(abs(estimated_salary - known_salary)) AS mean_absolute_error",
        "avg(abs(estimated_salary / known_salary - 1)) AS mean_relative_error",
    )
    metadata_df = create_local_df(
        warehouse.spark,
        [[_save_model(warehouse, full_model), features.width, features.filled]],
        "folder string, width int, filled array<int>",
    )
    warehouse.commit(
        staged_estimates,
        replace(SALARY_MODEL, metadata_df),
        replace(SALARY_ERROR, metrics_df),
    )
    return staged_estimates.rows


def _terms() -> Column:
    """Build an array of each field's words plus the full title, repeated by field weight."""

    def build_field_terms(name: str, weight: int) -> Column:
        words = distinct_words(F.concat_ws(" ", name))
        if name == "title":
            words = F.array_union(words, F.array(F.array_join(words, " ")))
        prefixed_words = F.transform(
            words, lambda word: F.concat(F.lit(f"{name}:"), word)
        )
        return F.flatten(F.array_repeat(prefixed_words, weight))

    return F.concat(*(build_field_terms(*field) for field in _FIELD_WEIGHTS.items()))


def _hash_features(terms_df: DataFrame, num_buckets: int) -> DataFrame:
    hasher = HashingTF(
        numFeatures=num_buckets, inputCol="_terms", outputCol="_features"
    )
    return hasher.transform(terms_df).drop("_terms")


def _fit_folds(
    labeled_df: DataFrame, features: Features, max_iter: int
) -> list[SalaryModel]:
    """Return one model per held-out fold, followed by a model trained on all examples."""
    spark = labeled_df.sparkSession
    fold_sizes = dict(labeled_df.groupBy("fold").count().collect())
    parallelism = min(
        max(_MAX_CONCURRENT_FEATURES // max(len(features.filled), 1), 1), NUM_FOLDS + 1
    )
    # Every task returns a full gradient, so base the task count on cores rather than input files.
    max_tasks = max(math.ceil(task_slots(spark) / parallelism), _MIN_TASKS)

    def fit_excluding_fold(fold: int) -> SalaryModel:
        num_examples = sum(fold_sizes.values()) - fold_sizes.get(fold, 0)
        num_tasks = min(num_examples // _EXAMPLES_PER_TASK + 1, max_tasks)
        train_df = labeled_df.filter(f"fold != {fold}").coalesce(num_tasks)
        return SalaryModel(_fit(train_df, num_examples, max_iter), features)

    with ThreadPoolExecutor(parallelism) as pool:
        return list(
            pool.map(
                inheritable_thread_target(spark)(fit_excluding_fold),
                range(NUM_FOLDS + 1),
            )
        )


def _fit(
    train_df: DataFrame, num_examples: int, max_iter: int
) -> LinearRegressionModel | None:
    if not num_examples:
        return None
    estimator = LinearRegression(
        featuresCol="_features",
        predictionCol="_log",
        regParam=_RIDGE_PENALTY / num_examples,
        standardization=False,
        solver="l-bfgs",
        maxIter=max_iter,
    )
    return estimator.fit(train_df.withColumn("label", F.ln("known_salary")))


def _save_model(warehouse: Warehouse, model: SalaryModel) -> str | None:
    if not model.regression:
        return None
    model_path = (warehouse.folder / "_models" / f"salary-{uuid.uuid4().hex[:12]}").path
    model.regression.save(model_path)
    return model_path
