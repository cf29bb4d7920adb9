"""Pack documents into training sequences by Karmarkar-Karp multiway differencing.

Each task tokenizes its own documents and packs them one pool at a time. There is no shuffle, so a
large source or duplicate group cannot cause skew.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import batched, chain, count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from rolemill.functions.workers import get_or_load
from rolemill.llm.batches import iter_text_blocks
from rolemill.llm.corpus import select_id_and_text
from rolemill.llm.tokens import TOKEN_ID, TextEncoder

PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "doc_row": pa.int64(),
    }
)

_TEXT_BYTES_PER_CALL = 1 << 22


class Piece(NamedTuple):
    """A contiguous token span from one document in a pool."""

    length: int
    document: int
    start: int


class _Document(NamedTuple):
    row: int
    doc_id: int | None
    ids: np.ndarray


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    eos_token_id: int = 0,
    max_padding: float = 0.01,
    pool_size: int = 1024,
) -> DataFrame:
    """Tokenize documents, split them into pieces and pack those into `capacity`-token sequences.

    Each document's token ids are followed by `eos_token_id`. Returns one row per piece: `doc_id`,
    its `start` and `length` within the document's `doc_tokens`, its `ids` as little-endian uint32
    values, its `sequence_id` and its `offset` in that sequence. Pieces are contiguous within a
    sequence. Sequence ids are unique but not consecutive. In each pool of `pool_size` documents,
    padding is at most the fraction `max_padding` or less than one sequence. The tokenizer file is
    read on the driver and broadcast to the executors.

    A null or empty text yields only the EOS token. A long text fills whole sequences before its
    remainder is packed. Duplicate rows and rows with a null id are packed normally, and `doc_row`
    distinguishes their pieces. Ties in piece length are broken by document id, so the result is
    deterministic for a given input partitioning. Other columns are ignored, and empty input
    returns no rows.
    """
    if capacity < 1 or pool_size < 1 or not 0 <= max_padding < 1:
        raise ValueError(
            "capacity and pool_size must be positive, and max_padding in [0, 1)"
        )
    tokenizer_json = Path(tokenizer_path).read_bytes()
    version = hashlib.sha256(tokenizer_json).digest()
    broadcast_json = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    eos = np.array([eos_token_id], TOKEN_ID).tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[_Document]:
        encoder = get_or_load(
            "tokenizer", version, lambda: TextEncoder(broadcast_json.value.decode())
        )
        for block in iter_text_blocks(batches, _TEXT_BYTES_PER_CALL):
            tokens = (
                np.frombuffer(ids + eos, TOKEN_ID)
                for ids in encoder.encode(block["text"])
            )
            yield from map(
                _Document, block["row"].to_pylist(), block["doc_id"].to_pylist(), tokens
            )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_ids = None
        for pool in batched(tokenize(batches), pool_size):
            # Row ids are far apart across partitions, so sequence ids starting there don't collide.
            sequence_ids = sequence_ids or count(pool[0].row)
            windows = fill_windows(
                [len(document.ids) for document in pool], capacity, max_padding
            )
            rows = chain.from_iterable(
                map(partial(_window_to_rows, pool), windows, sequence_ids)
            )
            yield pa.record_batch(list(zip(*rows)), schema=PIECES_SCHEMA)

    # Sort so that a retried task assigns the same sequence ids.
    sorted_df = select_id_and_text(documents).sortWithinPartitions("doc_id", "text")
    indexed_df = sorted_df.selectExpr(
        "monotonically_increasing_id() AS row",
        "doc_id",
        "make_valid_utf8(text) AS text",
    )
    return indexed_df.mapInArrow(pack_partition, from_arrow_schema(PIECES_SCHEMA))


def fill_windows(
    lengths: Sequence[int], capacity: int, max_padding: float
) -> list[list[Piece]]:
    """Pack documents with the given token counts into windows and return each window's pieces.

    Each document first fills whole windows, and the remainders are partitioned into balanced
    windows. The window count starts at the minimum that could hold all tokens and grows whenever
    a window overflows. If growing would exceed `max_padding`, the shortest splittable piece of each
    overfull window is halved instead.
    """
    full_windows, pieces = [], []
    for doc_index, length in enumerate(lengths):
        remainder = length % capacity
        full_windows += [
            [Piece(capacity, doc_index, start)]
            for start in range(0, length - remainder, capacity)
        ]
        if remainder:
            pieces.append(Piece(remainder, doc_index, length - remainder))
    total_tokens = sum(piece.length for piece in pieces)
    num_windows = min_windows = math.ceil(total_tokens / capacity)
    max_windows = max(min_windows, int(total_tokens / (capacity * (1 - max_padding))))
    while True:
        windows = difference(pieces, num_windows)
        overfull = [(load, members) for load, members in windows if load > capacity]
        if not overfull:
            return full_windows + [members for _, members in windows]
        if num_windows < max_windows:
            excess = sum(load - capacity for load, _ in overfull)
            num_windows = min(num_windows + math.ceil(excess / capacity), max_windows)
        else:
            pieces = _halve_pieces(
                pieces, {_shortest_splittable(members) for _, members in overfull}
            )


def difference(
    pieces: Sequence[Piece], num_windows: int
) -> list[tuple[int, list[Piece]]]:
    """Return balanced `(load, pieces)` windows using Karmarkar-Karp largest differencing.

    Each piece starts as its own partial partition. The two partials with the largest spread between
    maximum and minimum load are merged, pairing the heaviest windows of one with the lightest of
    the other, until one remains. A partial stores only its non-empty windows, in a min-heap.
    """
    partials = [
        (-piece.length, index, piece.length, [(piece.length, [piece])])
        for index, piece in enumerate(pieces)
    ]
    heapify(partials)
    while len(partials) > 1:
        _, index, max_load, heap = heappop(partials)
        _, _, other_max_load, other_heap = heappop(partials)
        if len(heap) < len(other_heap):
            heap, other_heap = other_heap, heap
        # Combine the `overlap` lightest windows of each side. The rest pair with empty windows.
        overlap = len(heap) + len(other_heap) - num_windows
        ascending = [heappop(heap) for _ in range(overlap)]
        descending = reversed([heappop(other_heap) for _ in range(overlap)])
        other_heap += [
            (a + b, left + right)
            for (a, left), (b, right) in zip(ascending, descending)
        ]
        for window in other_heap:
            heappush(heap, window)
        max_load = max(max_load, other_max_load, max(other_heap)[0])
        min_load = heap[0][0] if len(heap) == num_windows else 0
        heappush(partials, (min_load - max_load, index, max_load, heap))
    return partials[0][3] if partials else []


def _window_to_rows(
    pool: Sequence[_Document], window: list[Piece], sequence_id: int
) -> Iterator[tuple]:
    """Yield a window's pieces as `PIECES_SCHEMA` rows with contiguous offsets."""
    offset = 0
    for length, doc_index, start in window:
        row_id, doc_id, ids = pool[doc_index]
        piece_ids = ids[start : start + length].tobytes()
        yield doc_id, start, length, piece_ids, len(ids), sequence_id, offset, row_id
        offset += length


def _shortest_splittable(pieces: Sequence[Piece]) -> Piece:
    return min(pieces, key=lambda piece: (piece.length == 1, piece))


def _halve_pieces(pieces: Sequence[Piece], to_split: set[Piece]) -> list[Piece]:
    """Return the pieces with those in `to_split` halved, or the longest if none is splittable."""
    to_split = {piece for piece in to_split if piece.length > 1} or {max(pieces)}
    halves = [
        half
        for length, doc_index, start in sorted(to_split)
        for half in (
            Piece(length // 2, doc_index, start),
            Piece(length - length // 2, doc_index, start + length // 2),
        )
    ]
    return [piece for piece in pieces if piece not in to_split] + halves
