"""A minimal ONNX sentence embedding model for tests that one-hot encodes each token."""

from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

_FLOAT, _INT64 = 1, 7


def write_tiny_model(output_dir: Path, vocab: list[str]) -> tuple[str, str]:
    """Write the model and tokenizer and return their paths. `vocab[0]` is the unknown token."""
    tokenizer = Tokenizer(
        models.WordLevel({word: n for n, word in enumerate(vocab)}, vocab[0])
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(output_dir / "tokenizer.json"))

    # Each tuple starts with a field number from the ONNX Protocol Buffers schema.
    weights = np.eye(len(vocab), 384, dtype="<f4")
    initializer = _message(
        (1, len(vocab)), (1, 384), (2, _FLOAT), (8, b"table"), (9, weights.tobytes())
    )
    gather_node = _message(
        (1, b"table"), (1, b"input_ids"), (2, b"tokens"), (4, b"Gather")
    )
    io_fields = (11, _tensor(b"input_ids", _INT64)), (12, _tensor(b"tokens", _FLOAT))
    graph = _message((1, gather_node), (2, b"tiny"), (5, initializer), *io_fields)
    (output_dir / "model.onnx").write_bytes(
        _message((1, 8), (7, graph), (8, _message((2, 13))))
    )
    return str(output_dir / "model.onnx"), str(output_dir / "tokenizer.json")


def _tensor(name: bytes, element_type: int) -> bytes:
    return _message((1, name), (2, _message((1, _message((1, element_type))))))


def _message(*fields: tuple[int, int | bytes]) -> bytes:
    return b"".join(
        (
            _varint(field_number << 3) + _varint(value)
            if isinstance(value, int)
            else _varint(field_number << 3 | 2) + _varint(len(value)) + value
        )
        for field_number, value in fields
    )


def _varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _varint(value >> 7)
    )
