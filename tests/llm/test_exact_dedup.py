"""Tests for exact deduplication against a reference that groups by normalised text."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rolemill.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import documents, edge_case_documents, prose
from tests.rows import values

COLUMNS = "doc_id keep_id group_size kept"


def brute_force(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    results = [
        (doc_id, ids[0], len(ids), index == 0, hashlib.sha256(text.encode()).digest())
        for text, ids in groups.items()
        for index, doc_id in enumerate(ids)
    ]
    return sorted(
        results, key=lambda row: [(value is not None, value) for value in row]
    )


@pytest.fixture(scope="module")
def rows():
    long_text = prose("long", 20_000)
    whitespace_variants = [
        "a b",
        "a\t\r\n b",
        " a b",
        "\va b",
        "a b ",
        "a\xa0b",
        "A b",
        "ab",
    ]
    texts = [
        *whitespace_variants,
        long_text + "x",
        long_text + "y",
        long_text.replace(" ", "  ") + "x",
    ]
    texts += [prose("flood", 20) if n % 3 else prose(n % 100, 12) for n in range(900)]
    return [
        *edge_case_documents(),
        *enumerate(texts, 10),
        *[(5, "one row, many times")] * 300,
    ]


def test_duplicate_groups_are_exact_across_partitions_and_batches(fragmented, rows):
    result_df = find_exact_duplicates(documents(fragmented, rows, 7))
    assert values(result_df, f"{COLUMNS} digest") == brute_force(rows)


def test_hash_collisions_do_not_merge_distinct_texts(fragmented, rows, monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda column, bits: F.lit("00"))
    prefixed_rows = [(doc_id, "x" * 40 + (text or "")) for doc_id, text in rows]
    actual = values(
        find_exact_duplicates(documents(fragmented, prefixed_rows, 7)), COLUMNS
    )
    assert actual == [row[:4] for row in brute_force(prefixed_rows)]


def test_keeps_one_complete_row_per_duplicate_group(cluster_like, rows):
    input_df = documents(cluster_like, rows)
    deduplicated_df = drop_exact_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert values(deduplicated_df, "doc_id") == [
        row[0] for row in brute_force(rows) if row[3]
    ]
    assert set(values(deduplicated_df, "doc_id text")) <= set(rows)


def test_empty_input_has_no_duplicates(spark):
    empty_df = documents(spark, [])
    assert (
        find_exact_duplicates(empty_df).isEmpty()
        and drop_exact_duplicates(empty_df).isEmpty()
    )
