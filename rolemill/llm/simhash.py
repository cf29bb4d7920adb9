"""Cluster near-duplicates by SimHash, finding every close pair with covering LSH (Pagh, 2016)."""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rolemill.llm.batches import run_starts
from rolemill.llm.corpus import select_id_and_text, row_key, filter_kept_documents
from rolemill.operators.components import connected_components
from rolemill.operators.skew import join_dimension
from rolemill.session import shuffle_partitions
from rolemill.sources.scratch import materialize, materialize_with_shuffle_cleanup

HASH_SEED = 42

_ALL_BITS = -1
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A-Z is lowercased and words are split on ASCII whitespace. A bit is set if it is set in over
    half of the XXH64 hashes of the space-joined shingles, including duplicates. A text shorter than
    `shingle_words` is a single shingle. A null text or one with no words has fingerprint 0.
    """

    def hash_text(content: bytes) -> int:
        words = content.lower().split()
        width = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hash_text(content.as_py() or b"") for content in texts], pa.int64()
        )

    column = F.col(text) if isinstance(text, str) else text
    return F.arrow_udf(hash_batch, "long")(column.cast("binary"))


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    max_bucket_size: int = 2048,
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id`, `kept` and `row_key` for each document.

    Documents are linked if their fingerprints are within Hamming distance `radius`, and
    `component_id` is the smallest id in the connected component. There are no false negatives;
    `max_bucket_size` only bounds the work per task. Fingerprints are deduplicated before the search.

    Null, empty and blank texts have fingerprint 0 and are linked normally. Long texts are not
    truncated. Exactly one row per component is `kept`, even if its smallest id is duplicated or
    null. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = materialize(
        select_id_and_text(documents).select(
            "doc_id",
            fingerprint("text", shingle_words).alias("node"),
            row_key().alias("row_key"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    nodes = materialize(fingerprints.select("node").distinct())
    labels = connected_components(find_hamming_edges(nodes, radius, max_bucket_size))
    labelled_df = join_dimension(fingerprints, labels, "node", salt_by="row")
    members = materialize(labelled_df.withColumn("label", F.coalesce("label", "node")))
    components = members.groupBy("label").agg(
        F.expr("min((doc_id IS NULL AS nameless, doc_id, row_key, row)) AS leader"),
        F.expr("count(*) AS members"),
    )
    duplicate_groups = materialize(components.filter("members > 1").drop("members"))
    return join_dimension(members, duplicate_groups, "label", salt_by="row").selectExpr(
        "doc_id",
        "node AS fingerprint",
        "coalesce(leader.doc_id, doc_id) AS component_id",
        "coalesce(leader.row, row) = row AS kept",
        "row_key",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return the documents that `find_near_duplicates` keeps, with all columns unchanged."""
    return filter_kept_documents(
        documents, find_near_duplicates(documents, shingle_words, radius)
    )


def covering_masks(bits: int, radius: int) -> list[int]:
    """Return submasks of `bits` such that any `radius` bits are all excluded by at least one mask.

    Each bit is assigned a non-zero binary vector of length `radius + 1`. Each non-zero vector v
    defines a mask of the bits whose vector has an odd dot product with v. For any `radius` vectors,
    some v is orthogonal to all of them. Unit vectors are assigned first, so no mask is empty unless
    `bits` has at most `radius` bits set. Masks are signed 64-bit integers.
    """
    vectors = sorted(range(1, 2 << radius), key=lambda vector: vector.bit_count() > 1)
    bit_values = [
        1 << pos if pos < 63 else -(1 << 63) for pos in range(64) if bits >> pos & 1
    ]
    bit_vectors = [(bit, vectors[i % len(vectors)]) for i, bit in enumerate(bit_values)]
    return [
        sum(bit for bit, vector in bit_vectors if (vector & v).bit_count() % 2)
        for v in vectors
    ]


def find_hamming_edges(
    nodes: DataFrame, radius: int, max_bucket_size: int
) -> DataFrame:
    """Return edges (`node`, `other`) with the same components as all pairs within `radius` bits.

    Distinct nodes that match under a covering mask share a bucket. A bucket larger than
    `max_bucket_size` is never shuffled to a single task. Instead, it is split by new covering masks
    over the bits that still vary within it, which loses no pairs, until all buckets fit the limit.
    """
    if max_bucket_size < 1 << radius:
        raise ValueError("bucket_size must be at least 2 to the power of radius")

    def build_masks(varying_bits: pa.Array) -> pa.Array:
        masks = [covering_masks(bits, radius) for bits in varying_bits.to_pylist()]
        return pa.array(masks, pa.list_(pa.int64()))

    masks = F.lit(covering_masks(_ALL_BITS, radius)).cast("array<long>")
    # Each node explodes into many entries, and the small input files alone would give too few tasks.
    repartitioned_df = nodes.repartition(shuffle_partitions(nodes.sparkSession), "node")
    entries = repartitioned_df.select("node", F.explode(masks).alias("mask"))
    edge_dfs = []
    while True:
        entries = entries.withColumn("key", F.expr("node & mask"))
        buckets = entries.groupBy("mask", "key").agg(
            F.expr("count(*) AS size"),
            F.expr("bit_or(node) ^ bit_and(node) AS varying"),
        )
        oversized_buckets = materialize_with_shuffle_cleanup(
            buckets.filter(F.col("size") > max_bucket_size)
        )
        small_bucket_entries = join_dimension(
            entries, oversized_buckets, ["mask", "key"], "left_anti", salt_by="node"
        )
        sorted_df = small_bucket_entries.repartition(
            "mask", "key"
        ).sortWithinPartitions("key", "mask", "node")
        edges = sorted_df.mapInArrow(
            lambda batches: _iter_bucket_edges(batches, radius), "node long, other long"
        )
        edge_dfs.append(materialize_with_shuffle_cleanup(edges))
        if oversized_buckets.isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        split_masks = oversized_buckets.withColumn(
            "finer", F.arrow_udf(build_masks, "array<long>")("varying")
        )
        entries = materialize(
            join_dimension(
                entries,
                materialize(split_masks),
                ["mask", "key"],
                "inner",
                salt_by="node",
            )
            .selectExpr(
                "node", "explode(transform(finer, more -> mask | more)) AS mask"
            )
            .distinct()
        )


def _iter_bucket_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield each bucket's edges from sorted batches, carrying the last bucket to the next batch."""
    carryover = np.empty((3, 0), np.int64)
    for batch in filter(len, batches):
        entries = np.hstack(
            [carryover, [batch[name].to_numpy() for name in ("mask", "key", "node")]]
        )
        last_bucket_start = np.flatnonzero(run_starts(*entries[:2]))[-1]
        carryover = entries[:, last_bucket_start:]
        yield _spanning_edges(*entries[:, :last_bucket_start], radius)
    yield _spanning_edges(*carryover, radius)


def _spanning_edges(
    masks: np.ndarray, keys: np.ndarray, nodes: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Run union-find per bucket and link each non-root entry to its component's first node."""
    bucket_ids = run_starts(masks, keys).cumsum()
    bits = nodes.view(np.uint64)
    root = np.arange(len(nodes))
    left = np.arange(len(nodes))
    for offset in range(1, len(nodes)):
        left = left[left + offset < len(nodes)]
        left = left[bucket_ids[left] == bucket_ids[left + offset]]
        if not len(left):
            break
        matches = left[np.bitwise_count(bits[left] ^ bits[left + offset]) <= radius]
        while len(matches := matches[root[matches] != root[matches + offset]]):
            lower, higher = np.sort([root[matches], root[matches + offset]], axis=0)
            np.minimum.at(root, higher, lower)
            while not np.array_equal(compressed := root[root], root):
                root = compressed
    non_root = root != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[non_root], "other": nodes[root[non_root]]})
