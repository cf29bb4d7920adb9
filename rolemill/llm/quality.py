"""Score text quality with an interpretable additive model over text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolemill.llm.additive import AdditiveModel, fit_additive
from rolemill.llm.corpus import prepare_for_python, text_or_empty
from rolemill.llm.labels import MAX_TRAINING_ROWS, sample_labelled_texts, sigmoid
from rolemill.llm.text_features import FEATURES, text_features


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    cycles: int = 60,
    pairs: int = 8,
    learning_rate: float = 0.1,
) -> AdditiveModel:
    """Train a quality model on documents whose `label` in `labels` is 1 (good) or 0.

    Spark computes `FEATURES` for at most `max_rows` labelled documents, so no text is collected to
    the driver. Boosting runs for `cycles` rounds and fits a lookup table for each feature and for
    the top `pairs` feature interactions. With one class or no labels, every text scores the prior.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_features(texts)), pa.list_(pa.float64()))

    training_df = sample_labelled_texts(documents, labels, max_rows).select(
        F.xxhash64("text").alias("turn"),
        F.arrow_udf(extract_features, "array<double>")("text").alias("features"),
        "label",
    )
    sample = training_df.toArrow().sort_by("turn")
    features = np.asarray(sample["features"].combine_chunks().flatten()).reshape(
        -1, len(FEATURES)
    )
    return fit_additive(
        features, sample["label"].to_numpy(), cycles, pairs, learning_rate
    )


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add a quality `score` from 0 to 1, replacing any existing column of that name.

    Scoring uses only the text, without truncation, and needs no shuffle. Identical texts and
    duplicate rows get the same score. Null text is treated as empty. Empty input returns no rows.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(model.log_odds(text_features(texts))))

    return prepare_for_python(documents).withColumn(
        "score", F.arrow_udf(score_batch, "double")(text_or_empty())
    )
