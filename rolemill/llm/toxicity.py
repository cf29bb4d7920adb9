"""Score toxicity with a linear model on character n-grams scaled by naive Bayes log-count ratios.

This is NB-LR (Wang and Manning, 2012). Each feature is the count of a hashed n-gram in a text.
Counts are capped so that no single word dominates. They are not normalized by text length, so a
few abusive words carry the same weight in a long document as in a short one.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rolemill.llm.batches import run_starts, iter_text_blocks, iter_text_slices
from rolemill.llm.corpus import prepare_for_python, text_or_empty
from rolemill.llm.labels import (
    MAX_TRAINING_ROWS,
    sample_labelled_texts,
    prior_log_odds,
    sigmoid,
)
from rolemill.sources.scratch import materialize

_HASH_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BLOCK_BYTES = 1 << 16

# Critical value of the G statistic at p = 0.001.
_G_TEST_THRESHOLD = 10.83

# In a large sample even small differences are significant, so a feature must also be twice as
# frequent in toxic texts. N-grams typical of clean texts are excluded, or padding could mask abuse.
_MIN_LOG_RATIO = math.log(2)

# Cap on an n-gram's count per text. Clean texts may use a word once, but repetition signals abuse.
_SATURATION = 3


@dataclass(frozen=True)
class NgramFeatures:
    """The sorted hash buckets selected as features, with their log-count ratios."""

    lengths: Sequence[int]
    buckets: np.ndarray
    ratios: np.ndarray

    def index(self) -> np.ndarray:
        """Return a lookup array from bucket to feature index, with -1 for unselected buckets."""
        bucket_to_feature = np.full(1 << _HASH_BITS, -1, np.int32)
        bucket_to_feature[self.buckets] = np.arange(len(self.buckets))
        return bucket_to_feature


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression weights and intercept for the scaled n-gram features."""

    features: NgramFeatures
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null and '' use the intercept only."""

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            index = self.features.index()
            scaled_weights = self.weights * self.features.ratios

            def compute_log_odds(texts: pa.Array) -> np.ndarray:
                rows, features, counts = _count_ngrams(
                    texts, self.features.lengths, index
                )
                return self.intercept + np.bincount(
                    rows, counts * scaled_weights[features], len(texts)
                )

            for batch in batches:
                log_odds = map(
                    compute_log_odds,
                    iter_text_slices(batch.fill_null(""), _BLOCK_BYTES),
                )
                yield pa.array(sigmoid(np.concatenate([[], *log_odds])))

        return F.arrow_udf(score_batches, "double")(F.make_valid_utf8(text))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    lengths: Sequence[int] = (4, 5, 6),
    max_rows: int = MAX_TRAINING_ROWS,
    penalty: float = 2.0,
) -> ToxicityModel:
    """Train on the documents that have a `label` of 1 (toxic) or 0 (clean) in `labels`.

    At most `max_rows` labelled documents are used. Spark counts n-grams of the given `lengths` per
    class. All that are significantly more frequent in toxic texts become features, which prevents
    noise from accumulating over a long clean text. MLlib then fits a logistic regression with an
    L2 `penalty`. If no n-gram is discriminative, as with a single class or no labels, the model
    predicts the class prior for every text.
    """
    train_df = sample_labelled_texts(documents, labels, max_rows)
    num_toxic, num_clean = train_df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    features = _select_features(train_df, lengths, num_toxic, num_clean)
    if not len(features.buckets):
        return ToxicityModel(
            features, np.zeros(0), prior_log_odds(num_toxic, num_clean)
        )
    # Standardization would undo the log-count ratio scaling.
    estimator = LogisticRegression(
        regParam=penalty / (num_toxic + num_clean),
        standardization=False,
        maxIter=60,
        tol=1e-5,
    )
    lr_model = estimator.fit(_build_scaled_vectors(train_df, features))
    return ToxicityModel(features, lr_model.coefficients.toArray(), lr_model.intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, replacing any existing column of that name.

    The score depends only on the text, which is never truncated. Identical texts and duplicate
    rows get equal scores, null text is treated as empty, and empty input returns no rows.
    """
    return prepare_for_python(documents).withColumn(
        "score", model.score(text_or_empty())
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below `threshold`, with their columns unchanged."""
    return prepare_for_python(documents).filter(
        model.score(text_or_empty()) < threshold
    )


def _count_ngrams(
    texts: pa.Array, lengths: Sequence[int], index: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash bucket and capped count of each distinct n-gram per text.

    If `index` is given, buckets are mapped to feature indices and unselected ones are dropped.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    code_points = np.maximum(code_points, ord(" "))
    rows = np.repeat(np.arange(len(padded), dtype=np.int32), list(map(len, padded)))
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    packed_pairs = []
    for length in range(1, max(lengths) + 1):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[length - 1 :]
        ) * _HASH_MULTIPLIER
        if length in lengths:
            values = (hashes >> (32 - _HASH_BITS)).view(np.int32)
            end_rows = rows[length - 1 :]
            values = values if index is None else index.take(values)
            valid_idx = np.flatnonzero(
                (rows[: len(end_rows)] == end_rows) & (values >= 0)
            )
            packed_pairs.append(
                end_rows[valid_idx].astype(np.int64) << _HASH_BITS | values[valid_idx]
            )
    pairs = np.sort(np.concatenate(packed_pairs))
    starts = np.flatnonzero(run_starts(pairs))
    pairs, counts = pairs[starts], np.diff(starts, append=len(pairs))
    return (
        pairs >> _HASH_BITS,
        pairs & ((1 << _HASH_BITS) - 1),
        np.minimum(counts, _SATURATION),
    )


def _select_features(
    train_df: DataFrame, lengths: Sequence[int], num_toxic: int, num_clean: int
) -> NgramFeatures:
    """Select the buckets (at most 2^22) that are significantly more frequent in toxic texts."""

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << _HASH_BITS, np.int32)
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            rows, buckets, _ = _count_ngrams(block["text"], lengths)
            np.add.at(
                counts, 2 * buckets + block["label"].to_numpy()[rows], np.int32(1)
            )
        clean_freq, toxic_freq = counts[::2], counts[1::2]
        seen = np.flatnonzero(clean_freq + toxic_freq)
        yield pa.record_batch(
            {"bucket": seen, "good": clean_freq[seen], "bad": toxic_freq[seen]}
        )

    if not (num_toxic and num_clean):
        return NgramFeatures(lengths, np.zeros(0, np.int64), np.zeros(0))
    counts = train_df.mapInArrow(
        count_buckets, "bucket long, good int, bad int"
    ).groupBy("bucket")
    toxic_freq = F.sum("bad")
    clean_freq = F.sum("good")
    # Smooth both class rates equally so that a rare n-gram's log ratio shrinks towards 0.
    smoothing = 1 / (num_toxic + num_clean)
    stats_df = counts.agg(
        F.ln(
            (toxic_freq / num_toxic + smoothing) / (clean_freq / num_clean + smoothing)
        ).alias("ratio"),
        _g_statistic(toxic_freq, clean_freq, num_toxic, num_clean).alias("g"),
    )
    significant_df = stats_df.filter(
        (F.col("g") > _G_TEST_THRESHOLD) & (F.col("ratio") > _MIN_LOG_RATIO)
    )
    selected = significant_df.toArrow().sort_by("bucket")
    return NgramFeatures(
        lengths, selected["bucket"].to_numpy(), selected["ratio"].to_numpy()
    )


def _g_statistic(
    toxic_freq: Column, clean_freq: Column, num_toxic: int, num_clean: int
) -> Column:
    """Compute the G-test (likelihood ratio) statistic for independence of n-gram and label."""
    pooled_rate = (toxic_freq + clean_freq) / (num_toxic + num_clean)
    contingency_cells = [
        (toxic_freq, num_toxic * pooled_rate),
        (clean_freq, num_clean * pooled_rate),
        (num_toxic - toxic_freq, num_toxic * (1 - pooled_rate)),
        (num_clean - clean_freq, num_clean * (1 - pooled_rate)),
    ]
    return 2 * sum(
        F.when(
            observed > 0, observed * F.ln(F.try_divide(observed, expected))
        ).otherwise(0)
        for observed, expected in contingency_cells
    )


def _build_scaled_vectors(train_df: DataFrame, features: NgramFeatures) -> DataFrame:
    """Build `label` and sparse `features` for MLlib, scaling each count by its log-count ratio."""

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index = features.index()
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            rows, feature_ids, counts = _count_ngrams(
                block["text"], features.lengths, index
            )
            offsets = pa.array(
                np.searchsorted(rows, np.arange(len(block) + 1)), pa.int32()
            )
            sparse_fields = {
                "type": pa.repeat(pa.scalar(0, pa.int8()), len(block)),
                "size": pa.repeat(
                    pa.scalar(len(features.buckets), pa.int32()), len(block)
                ),
                "indices": pa.ListArray.from_arrays(
                    offsets, feature_ids.astype(np.int32)
                ),
                "values": pa.ListArray.from_arrays(
                    offsets, counts * features.ratios[feature_ids]
                ),
            }
            vectors = pa.record_batch(sparse_fields).to_struct_array()
            yield pa.record_batch({"label": block["label"], "features": vectors})

    schema = StructType().add("label", "integer").add("features", VectorUDT())
    return materialize(train_df.mapInArrow(vectorize_batches, schema))
