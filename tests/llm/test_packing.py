"""Tests for sequence packing, using tokenizer round trips and a reference differencing method."""

import random
from collections import Counter, defaultdict
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rolemill.llm import tokens
from rolemill.llm.packing import Piece, difference, fill_windows, pack_documents
from rolemill.llm.queries import TOKENIZER
from rolemill.llm.tokens import TOKEN_ID, TextEncoder, resolve_tokenizer_path
from tests.llm.corpora import documents, edge_case_documents, prose
from tests.plans import count, plan_of
from tests.rows import collect_dicts, values


def assert_round_trip(pieces: list[dict], rows: list[tuple], capacity: int) -> float:
    """Assert every token is packed exactly once, with no gaps, and return the padding ratio."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    expected, actual = Counter(), Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, len(ids), position, token) for position, token in enumerate(ids)
        )
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        ids = np.frombuffer(piece["ids"], TOKEN_ID).tolist()
        assert (
            piece["offset"] == seq_lengths[piece["sequence_id"]]
            and len(ids) == piece["length"] > 0
        )
        seq_lengths[piece["sequence_id"]] += len(ids)
        indexed_tokens = enumerate(ids, piece["start"])
        actual.update(
            (piece["doc_id"], piece["doc_tokens"], *token) for token in indexed_tokens
        )
    assert len({piece["doc_row"] for piece in pieces}) == len(rows)
    assert actual == expected and max(seq_lengths.values()) <= capacity
    return 1 - sum(seq_lengths.values()) / (capacity * len(seq_lengths))


def test_edge_case_documents_round_trip(spark):
    rows = edge_case_documents()
    pieces_df = pack_documents(
        documents(spark, rows), resolve_tokenizer_path(TOKENIZER), 64, pool_size=3
    )
    assert_round_trip(collect_dicts(pieces_df.coalesce(1)), rows, 64)


def test_packs_many_poorly_fitting_duplicates_with_low_padding(spark):
    rows = [
        (n, prose("copy", 45) if n % 3 else prose(n, 5 + n % 200)) for n in range(1200)
    ]
    pieces_df = pack_documents(
        documents(spark, rows, 2), resolve_tokenizer_path(TOKENIZER), 160
    )
    assert assert_round_trip(collect_dicts(pieces_df), rows, 160) <= 0.01


def test_packing_is_independent_of_row_order_within_a_partition(spark):
    input_df = documents(spark, [(n % 50, prose(n, n)) for n in range(80)], 1)
    original, reordered = (
        values(
            pack_documents(df, resolve_tokenizer_path(TOKENIZER), 128),
            "sequence_id offset ids",
        )
        for df in (input_df, input_df.orderBy(input_df.text.desc()).coalesce(1))
    )
    assert original == reordered


def test_packing_avoids_shuffle_and_handles_empty_input(spark):
    empty_df = spark.range(0).selectExpr("id AS doc_id", "string(id) AS text")
    pieces_df = pack_documents(empty_df, resolve_tokenizer_path(TOKENIZER))
    assert count("Exchange", plan_of(pieces_df)) == 0 and pieces_df.isEmpty()


def loads(lengths: list[int], num_windows: int) -> list[int]:
    pieces = [Piece(length, n, 0) for n, length in enumerate(lengths)]
    return sorted(load for load, _ in difference(pieces, num_windows))


def test_differencing_returns_karmarkar_karp_split_not_greedy_split():
    assert loads([8, 7, 6, 5, 4], 2) == [14, 16]


@pytest.mark.parametrize("windows", [1, 2, 7, 40])
def test_differencing_matches_reference_tuple_merge(windows):
    lengths = random.Random(windows).sample(range(1, 10**12), 100)
    partials = [[0] * (windows - 1) + [length] for length in lengths]
    while len(partials) > 1:
        partials.sort(key=lambda partial: partial[-1] - partial[0])
        partials.append(sorted(map(sum, zip(partials.pop(), reversed(partials.pop())))))
    assert loads(lengths, windows) == partials[0]


def test_adds_windows_until_none_exceeds_capacity():
    windows = fill_windows([6] * 5, capacity=10, max_padding=0.5)
    assert sorted(windows) == [[Piece(6, n, 0)] for n in range(5)]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 40)), st.integers(1, 17), st.sampled_from([0, 0.05, 0.5])
)
def test_windows_contain_every_token_within_padding_limit(
    lengths, capacity, max_padding
):
    windows = fill_windows(lengths, capacity, max_padding)
    packed = [
        (doc_idx, start + n)
        for size, doc_idx, start in chain(*windows)
        for n in range(size)
    ]
    assert sorted(packed) == [
        (doc_idx, n) for doc_idx, length in enumerate(lengths) for n in range(length)
    ]
    assert all(sum(piece.length for piece in window) <= capacity for window in windows)
    padding = capacity * len(windows) - sum(lengths)
    assert padding < capacity or padding <= max_padding * capacity * len(windows) + 1e-9


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 500)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = TextEncoder(Path(resolve_tokenizer_path(name)).read_text())
    parts = [*" \n\t\xa0\x1c\x85　᠎é😀1!", "  ", " ", "the", "'s", "<|endoftext|>"]

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(st.lists(st.sampled_from(parts)).map("".join), max_size=4))
    def assert_matches_tokenizer(texts: list[str]) -> None:
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        actual = encoder.encode(pa.array(["left out", *texts])[1:])
        assert [np.frombuffer(ids, TOKEN_ID).tolist() for ids in actual] == expected

    assert_matches_tokenizer()
