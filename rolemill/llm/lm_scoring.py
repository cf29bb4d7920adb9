"""Score documents with a backoff n-gram model trained on the corpus itself.

The model is never collected or pruned. Each block of documents receives the corpus-wide counts of
its n-grams, builds an automaton of its reachable states and arcs, and is scored in a single pass.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolemill.llm.automaton import Smoothing, build_automaton
from rolemill.llm.codecs import from_varints
from rolemill.llm.ngram_blocks import (
    Block,
    count_corpus_ngrams,
    repartition_and_group,
    build_token_blocks,
)

_PARTIAL_SCORES_SCHEMA = (
    "row long, doc_id long, training boolean, n_tokens long, n_known long,"
    " base_score double, score double"
)


def score_documents(
    documents: DataFrame,
    is_training: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Compute each document's log10 probability, training on rows where `is_training` is true.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Returns one
    row per document: `doc_id`, `training`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, `base_score` (add-one unigram model) and `score` (n-gram model of the given
    `order`). N-grams are identified by 64-bit hashes.

    Null or empty text has only the end token. Long documents are scored in full across blocks, one
    task per block, with context carried over from the previous block. Duplicate rows count
    separately in training and scoring. Identical texts get identical scores, up to rounding in
    multi-block documents. A null `is_training` is treated as false. Without training data, every
    token is unknown and all scores are 0. Other columns are ignored; empty input returns no rows.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    blocks = build_token_blocks(documents, is_training, order - 1, block_bytes)
    num_tokens, train_tokens = (
        n or 0 for n in blocks.groupBy().sum("size", "training_size").first()
    )
    counts = [
        count_corpus_ngrams(blocks, length, num_tokens)
        for length in range(1, order + 1)
    ]
    vocab_size = counts[0].groupBy().sum("distinct").first()[0] or 0
    root_total = train_tokens + vocab_size + 1

    def score_block(block_table: pa.Table, block_counts: pa.Table) -> pa.Table:
        (row,) = block_table.to_pylist()
        block = Block.of_row(row)
        ngram_counts = [
            _decode_ngram_counts(block_counts, length) for length in range(1, order + 1)
        ]
        automaton, word_counts = build_automaton(
            block, ngram_counts, root_total, smoothing
        )
        lengths = np.array(row["lengths"])

        def sum_by_doc(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values[-row["size"] :], lengths.cumsum() - lengths)

        return pa.table(
            {
                "row": row["rows"],
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "training": row["training"],
                "n_tokens": lengths,
                "n_known": sum_by_doc(np.sign(word_counts)[block.tokens]),
                "base_score": sum_by_doc(
                    np.log10((word_counts + 1) / root_total)[block.tokens]
                ),
                "score": sum_by_doc(automaton.read(block.tokens)),
            }
        )

    all_counts = reduce(
        DataFrame.union,
        (df.withColumn("length", F.lit(length)) for length, df in enumerate(counts, 1)),
    )
    with_counts = repartition_and_group(blocks, "block", num_tokens).cogroup(
        repartition_and_group(all_counts, "block", num_tokens)
    )
    return (
        with_counts.applyInArrow(score_block, _PARTIAL_SCORES_SCHEMA)
        .groupBy("row", "doc_id", "training")
        .agg(
            F.expr("sum(n_tokens) AS n_tokens"),
            F.expr("sum(n_known) AS n_known"),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            F.expr("sum(base_score) AS base_score"),
            F.expr("sum(score) AS score"),
        )
        .drop("row")
    )


def _decode_ngram_counts(block_counts: pa.Table, length: int) -> np.ndarray:
    shard_counts = block_counts.filter(
        pc.equal(block_counts["length"], length)
    ).sort_by("shard")
    return from_varints(shard_counts["counts"])
