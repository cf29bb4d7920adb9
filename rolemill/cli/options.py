"""Shared subcommand options and the run context built from them."""

import argparse
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rolemill import schemas
from rolemill.functions.encoders import (
    Encoder,
    HashingEncoder,
    OnnxEncoder,
    SentenceEncoder,
)
from rolemill.plans import embed
from rolemill.rules import ChunkingConfig
from rolemill.sources.inputs import open_tables
from rolemill.sources.landing import read_landing_folder, stream_landing_folder
from rolemill.sources.warehouse import DEFAULT_NAMESPACE, Warehouse
from rolemill.streaming.runner import read_stream, replay

# Maps each option name to its `add_argument` keyword arguments.
Options = dict[str, dict[str, Any]]


@dataclass(frozen=True)
class RunContext:
    """The Spark session and parsed options, with helpers for inputs shared across jobs."""

    spark: SparkSession
    options: argparse.Namespace

    @cached_property
    def warehouse(self) -> Warehouse:
        """The target warehouse."""
        return Warehouse(self.spark, self.options.target, self.options.namespace)

    def input(self, table: schemas.Table) -> DataFrame:
        """Read the Parquet input and validate it against the table's schema."""
        return table.conform(self.spark.read.parquet(self.options.input))

    def responses(self) -> DataFrame:
        """Read feed responses from a landing directory of JSON files or a Parquet table."""
        if self.options.landing:
            return read_landing_folder(self.spark, self.options.input)
        return self.input(schemas.FEED_PAYLOADS)

    def arrivals(self, table: schemas.Table) -> DataFrame:
        """Stream Parquet files from the input directory, or replay a stored table to backfill."""
        if self.options.backfill:
            source_tables = open_tables(self.spark, self.options.input)
            return replay(source_tables, table, self.warehouse, self.options.backfill)
        return read_stream(
            self.spark, table, self.options.input, self.options.files_per_batch
        )

    def arriving_responses(self) -> DataFrame:
        """Stream feed responses from a landing directory of JSON files, or via `arrivals`."""
        options = self.options
        if options.landing:
            return stream_landing_folder(
                self.spark, options.input, options.files_per_batch
            )
        return self.arrivals(schemas.FEED_PAYLOADS)

    def encoder(self) -> Encoder:
        """Return the configured encoder, defaulting to the hashing encoder."""
        if self.options.onnx:
            return OnnxEncoder(*self.options.onnx)
        if self.options.sentence_model:
            return SentenceEncoder(self.options.sentence_model)
        return HashingEncoder()

    def model(self) -> embed.EmbeddingModel:
        """Build the embedding model from the name, encoder and chunking options."""
        chunking = ChunkingConfig(self.options.chunk_size, self.options.chunk_overlap)
        return embed.EmbeddingModel(self.options.model_name, self.encoder(), chunking)


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def option(name: str, help_text: str, **kwargs: Any) -> Options:
    """Define a CLI option. Extra keyword arguments are forwarded to `add_argument`."""
    return {name: {"help": help_text, **kwargs}}


def flag_option(name: str, help_text: str) -> Options:
    """Define a boolean flag."""
    return option(name, help_text, action="store_true")


TARGET_OPTIONS = {
    **option("--target", "root folder of the warehouse", required=True),
    **option("--namespace", "namespace in the warehouse", default=DEFAULT_NAMESPACE),
}
INPUT_OPTION = option("--input", "file or folder to read", required=True)
LANDING_OPTION = flag_option(
    "--landing", "the input holds <feed>/<payload_id>.json files"
)
RUN_ID_OPTION = option(
    "--run-id", "stamped on every row that the run writes", required=True
)
RELEVANCE_OPTION = flag_option(
    "--require-relevance", "admit only data and AI roles to gold"
)
TABLE_OPTION = option("--table", "name of the table", default=schemas.SERVED_JOBS.name)
DATABASE_OPTION = option(
    "--database", "namespace in the session's catalog", required=True
)
MODEL_NAME_OPTION = option(
    "--model-name", "name under which the vectors are stored", required=True
)
ENCODER_OPTIONS = {
    **option(
        "--onnx", "encode with an ONNX model", nargs=2, metavar=("MODEL", "TOKENIZER")
    ),
    **option("--sentence-model", "encode with this sentence-transformers model"),
}
MODEL = {
    **MODEL_NAME_OPTION,
    **ENCODER_OPTIONS,
    **option(
        "--chunk-size", "characters per chunk", type=int, default=ChunkingConfig.size
    ),
    **option(
        "--chunk-overlap",
        "characters that chunks share",
        type=int,
        default=ChunkingConfig.overlap,
    ),
}
STREAM_OPTIONS = {
    **TARGET_OPTIONS,
    **INPUT_OPTION,
    **option("--every", "interval such as '1 minute'; without it, stop once caught up"),
    **option("--files-per-batch", "the most new files that one batch takes", type=int),
    **option(
        "--backfill",
        "the input holds stored tables: replay in so many batches",
        type=int,
    ),
}

Subcommand = Callable[[RunContext], Any]


def subcommand(*groups: Options) -> Callable[[Subcommand], Subcommand]:
    """Mark a function as a subcommand with the given options. Its docstring is the help text."""

    def decorator(func: Subcommand) -> Subcommand:
        func.options = {
            name: kwargs for group in groups for name, kwargs in group.items()
        }
        return func

    return decorator
