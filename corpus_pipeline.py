"""Turn a table of documents into packed training sequences.

The pipeline filters out toxic documents, removes exact and near duplicates, resamples the rest to
the target source weights, and packs the result. Each stage reads the full output of the previous
one and is materialized to the shared scratch directory, so losing an executor never forces
earlier stages to be recomputed.

Every stage except the last preserves its input columns, whatever their names. Null text is treated
as empty, duplicate rows and missing ids are allowed, and empty input produces empty output.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rolemill.llm import queries
from rolemill.llm.corpus import in_fold
from rolemill.llm.exact_dedup import drop_exact_duplicates
from rolemill.llm.mixing import assign_cyclic_weights, mix_documents
from rolemill.llm.packing import pack_documents
from rolemill.llm.simhash import drop_near_duplicates
from rolemill.llm.tokens import resolve_tokenizer_path
from rolemill.llm.toxicity import drop_toxic, fit_toxicity
from rolemill.session import build_session
from rolemill.sources.scratch import materialize_with_shuffle_cleanup

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier fit on the labels in `sf_dir`. No-op without labels."""
    labels = queries.read_training_labels(
        spark, sf_dir, "toxic", in_fold(*queries.TOXICITY_HELD_OUT)
    )
    return drop_toxic(docs, fit_toxicity(docs, labels), queries.TOXICITY_THRESHOLD)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each connected component of SimHash near duplicates."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the target source weights. Each copy is a row with the original id."""
    weights = assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mix_documents(docs, weights, max_copies=queries.MAX_COPIES)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed segment with its token `ids`. Each copy has its own `doc_row`."""
    segments = pack_documents(
        docs, resolve_tokenizer_path(queries.TOKENIZER), queries.SEQUENCE_TOKENS
    )
    return queries.piece_report(segments, "doc_row", "ids")


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed segments."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_shuffle_cleanup(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line, or under spark-submit."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
