"""Compute corpus-wide counts for the n-grams in each block of documents.

A corpus's n-grams don't fit on one machine, so documents are tokenized into bounded-size blocks.
Each block sends its distinct n-grams and their local training counts to shards partitioned by hash
range. Each shard sums the counts and returns the totals to the requesting blocks. An n-gram is
shuffled once per block regardless of frequency, so there are no hot keys. Messages are array
slices, so there is no per-message Python overhead, whatever the number of shards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from rolemill.llm.batches import (
    split_bytes,
    flatten_bytes,
    run_starts,
    split_words,
    iter_text_blocks,
)
from rolemill.llm.codecs import (
    compress_numbers,
    decompress_numbers,
    from_varints,
    to_varints,
)
from rolemill.llm.corpus import select_id_and_text
from rolemill.session import task_slots
from rolemill.sources.scratch import materialize, materialize_with_shuffle_cleanup

# End-of-document token, also used as the start token before the first word.
END = 0

_BLOCKS_SCHEMA = (
    "block long, rows array<long>, doc_ids array<long>, training array<boolean>,"
    " lengths array<long>, tokens binary, word_hashes binary, size long, training_size long"
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TOKENS_PER_SHARD = 2_000_000
_BYTES_PER_TOKEN = 8

# Maximum tasks per stage. Above this, each task processes multiple shards sequentially.
_MAX_TASKS = 1 << 17


@dataclass(frozen=True)
class Block:
    """A corpus segment prefixed with `END`, encoded as token ids in a block-local vocabulary."""

    tokens: np.ndarray
    word_hashes: np.ndarray

    @classmethod
    def of_row(cls, row: dict) -> "Block":
        """Deserialize a block from a `build_token_blocks` row."""
        return cls(
            decompress_numbers(row["tokens"]),
            np.frombuffer(row["word_hashes"], np.uint64),
        )

    @classmethod
    def of_tokens(cls, tokens: np.ndarray, word_hashes: np.ndarray) -> "Block":
        """Build a block, dropping unused words and giving frequent ones small ids for compression.

        An empty document is prepended so that `END` is present even in a mid-document block.
        """
        counts = np.bincount(tokens)
        counts[END] = len(tokens) + 1
        by_count = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        local_ids = np.empty(len(counts), np.uint32)
        local_ids[by_count] = np.arange(len(by_count))
        return cls(
            np.pad(local_ids[tokens], (2, 0), constant_values=END),
            word_hashes[by_count],
        )

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and 64-bit hash of each n-gram.

        N-grams may include a document's start token but never span documents.
        """
        hashes = token_hashes = self.word_hashes[self.tokens]
        is_valid = np.ones(len(token_hashes), bool)
        is_valid[: max(length - 1, 1)] = False
        for shift in range(1, length):
            mixed = np.roll(hashes, 1) * _HASH_MULTIPLIER
            hashes = (mixed ^ (mixed >> 29)) + token_hashes
            if shift > 1:
                is_valid &= np.roll(self.tokens, shift - 1) != END
        return np.flatnonzero(is_valid), hashes[is_valid]


def iter_block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield block rows as dicts, converting one at a time because each row is large."""
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def build_token_blocks(
    documents: DataFrame, is_training: Column, context_size: int, block_bytes: int
) -> DataFrame:
    """Tokenize documents and materialize one row per block of about `block_bytes` of text.

    Tokens are words with A-Z lowercased. Long documents span multiple blocks, so each block starts
    with the preceding `context_size` tokens. Its own `size` tokens follow, in segments given by
    `lengths`, one for each input row listed in `rows`.
    """
    max_tokens = max(block_bytes // _BYTES_PER_TOKEN, 1)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ids = None
        for batch in iter_text_blocks(batches, block_bytes):
            # Row ids are far apart across partitions, so block ids seeded from them don't collide.
            block_ids = block_ids or count(batch["row"][0].as_py())
            tokens, hashes, offsets = _tokenize(batch["text"], context_size)
            for start, end in pairwise(_cuts(offsets, max_tokens)):
                block = Block.of_tokens(tokens[start : end + context_size], hashes)
                overlaps = np.diff(offsets.clip(start, end))
                block_docs = batch.drop_columns("text").filter(overlaps > 0)
                lengths = overlaps[overlaps > 0]
                yield pa.record_batch(
                    {
                        "block": [next(block_ids)],
                        "rows": _as_list(block_docs["row"]),
                        "doc_ids": _as_list(block_docs["doc_id"]),
                        "training": _as_list(block_docs["training"]),
                        "lengths": _as_list(lengths),
                        "tokens": [compress_numbers(block.tokens)],
                        "word_hashes": [block.word_hashes.tobytes()],
                        "size": [lengths.sum()],
                        "training_size": [
                            lengths[np.asarray(block_docs["training"])].sum()
                        ],
                    }
                )

    df = select_id_and_text(
        documents, F.coalesce(is_training, F.lit(False)).alias("training")
    )
    with_row_ids = df.withColumn("row", F.monotonically_increasing_id())
    return materialize(with_row_ids.mapInArrow(tokenize, _BLOCKS_SCHEMA))


def count_corpus_ngrams(blocks: DataFrame, length: int, num_tokens: int) -> DataFrame:
    """Return corpus-wide training counts for each block's distinct n-grams of the given length.

    When sorted by `shard`, a block's rows hold varint-encoded `counts` in n-gram hash order.
    Summing `distinct` over all rows gives the number of distinct n-grams seen in training.
    """
    num_shards = _shard_count(blocks.sparkSession, num_tokens)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_block_rows(batches):
            block = Block.of_row(row)
            end_positions, hashes = block.ngrams(length)
            training_mask = np.zeros(len(block.tokens), bool)
            training_mask[-row["size"] :] = np.repeat(row["training"], row["lengths"])
            hashes, counts = _count_training_hashes(
                hashes, training_mask[end_positions]
            )
            shard_ids = ((hashes >> 32) * num_shards >> 32).astype(np.int64)
            starts = np.flatnonzero(run_starts(shard_ids))
            offsets = np.append(starts, len(hashes))
            yield pa.record_batch(
                {
                    "shard": shard_ids[starts],
                    "block": np.full(len(starts), row["block"]),
                    "hashes": split_bytes(hashes, offsets * hashes.itemsize),
                    "counts": to_varints(counts, offsets),
                }
            )

    requests = blocks.drop("rows", "doc_ids").mapInArrow(
        build_requests, "shard long, block long, hashes binary, counts binary"
    )
    global_counts = repartition_and_group(requests, "shard", num_tokens).applyInArrow(
        _aggregate_shard_counts, "shard long, block long, counts binary, distinct long"
    )
    return materialize_with_shuffle_cleanup(global_counts)


def repartition_and_group(df: DataFrame, key: str, num_tokens: int) -> GroupedData:
    """Group by `key`, scaling the partition count with corpus size to bound per-task input."""
    num_partitions = min(_shard_count(df.sparkSession, num_tokens), _MAX_TASKS)
    return df.repartition(num_partitions, key).groupBy(key)


def _shard_count(spark: SparkSession, num_tokens: int) -> int:
    return max(math.ceil(num_tokens / _TOKENS_PER_SHARD), task_slots(spark))


def _tokenize(
    texts: pa.Array, context_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token ids prefixed with `context_size` end tokens, word hashes and text offsets."""
    words, doc_indices = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    word_counts = np.bincount(doc_indices, None, len(texts))
    end_positions = np.append(np.zeros(context_size, np.int64), word_counts.cumsum())
    vocabulary = [b"", *encoded.dictionary.cast(pa.binary()).to_numpy(False)]
    return (
        np.insert(encoded.indices.to_numpy() + 1, end_positions, END),
        np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64),
        np.append(0, (word_counts + 1).cumsum()),
    )


def _cuts(offsets: np.ndarray, max_tokens: int) -> list[int]:
    """Return block boundaries: the start, the end, and every `max_tokens` in longer documents."""
    long_docs = np.flatnonzero(np.diff(offsets) > max_tokens)
    splits = chain.from_iterable(
        range(offsets[i], offsets[i + 1], max_tokens) for i in long_docs
    )
    return sorted({0, *splits, int(offsets[-1])})


def _as_list(values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _count_training_hashes(
    hashes: np.ndarray, training_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and their counts where `training_mask` is true."""
    sorted_hashes = np.sort(hashes)
    starts = np.flatnonzero(run_starts(sorted_hashes))
    distinct = sorted_hashes[starts]
    counts = np.diff(starts, append=len(sorted_hashes))
    non_training_idx = np.searchsorted(distinct, np.sort(hashes[~training_mask]))
    return distinct, counts - np.bincount(non_training_idx, None, len(distinct))


def _aggregate_shard_counts(asked: pa.Table) -> pa.Table:
    """Sum one shard's counts per n-gram and return the totals in each block's request order."""
    hashes, offsets = flatten_bytes(asked["hashes"].combine_chunks())
    ngram_ids = pa.array(hashes.view(np.uint64)).dictionary_encode().indices.to_numpy()
    totals = np.bincount(ngram_ids, from_varints(asked["counts"])).astype(np.int64)
    return pa.table(
        {
            "shard": asked["shard"],
            "block": asked["block"],
            "counts": to_varints(totals[ngram_ids], offsets // 8),
            "distinct": np.count_nonzero(totals) * (np.arange(len(asked)) == 0),
        }
    )
