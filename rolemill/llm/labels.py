"""Shared classifier utilities for sampling labelled texts and converting log-odds to scores."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolemill.llm.corpus import prepare_for_python, text_or_empty
from rolemill.sources.scratch import materialize, materialize_with_shuffle_cleanup

MAX_TRAINING_ROWS = 50_000


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return `text` and `label` for up to `max_rows` labelled documents, sampled by id hash.

    `labels` needs a `doc_id` and a `label` of 0 or 1; rows with other labels are ignored. Only the
    sampled ids are broadcast, so the corpus is scanned but not shuffled. Texts are deduplicated,
    and conflicting labels are resolved by majority vote, with ties going to 1.
    """
    majority_label = F.expr("int(avg(label) >= 0.5) AS label")
    valid_labels = labels.select("doc_id", "label").filter("label IN (0, 1)")
    matched = (
        valid_labels.groupBy("doc_id")
        .agg(majority_label)
        .join(documents, "doc_id", "left_semi")
    )
    sampled_labels = materialize(
        matched.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    texts = documents.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    sample = texts.join(F.broadcast(sampled_labels), "doc_id")
    deduped = materialize_with_shuffle_cleanup(
        sample.groupBy("text").agg(majority_label)
    )
    if deduped.count() > max_rows:
        # At least one id maps to multiple texts. Keep the texts with the lowest hashes.
        lowest_hashes = (
            deduped.selectExpr("xxhash64(text) AS turn").orderBy("turn").limit(max_rows)
        )
        deduped = deduped.filter(
            F.xxhash64("text") <= lowest_hashes.groupBy().max().first()[0]
        )
    return prepare_for_python(deduped)


def prior_log_odds(positives: int, negatives: int) -> float:
    """Return the smoothed prior log-odds of label 1, which are negative if there are no labels."""
    return float(np.log((positives + 0.5) / (negatives + 1)))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))
