"""Text encoders. An encoder is any object whose `load` method returns a batch encoding function."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import blake2b
from itertools import batched
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from rolemill.functions.matrices import sum_by_key, to_lists, normalize_rows
from rolemill.functions.workers import get_or_load
from rolemill.rules import EMBEDDING_DIM
from rolemill.schemas import VECTOR

EncodeBatch = Callable[[list[str]], np.ndarray]

_ENCODE_BATCH_SIZE = 1024
_HASHES_PER_WORD = 4
_PUNCTUATION = ".,;:!?'\"()[]{}"

# Positional decay halves at this word position. The minimum weight is added as a floor.
_HALF_WEIGHT_POSITION = 8
_MIN_POSITION_WEIGHT = 0.05

# English function words and job text field labels, downweighted because they carry little signal.
_STOP_WORDS = frozenset(
    "a an and are as at be by for from have in is it of on or our that the to we with you your"
    " role company location skills description".split()
)
_STOP_WORD_WEIGHT = 0.1


class Encoder(Protocol):
    """A picklable model specification. The model itself is loaded on the executors."""

    def load(self) -> EncodeBatch:
        """Return a function that maps texts to one vector per text. Called once per worker."""


@dataclass(frozen=True)
class HashingEncoder:
    """Signed feature hashing of words (Weinberger et al., 2009). Requires no model files.

    Similarity is lexical rather than semantic. Earlier words get higher weights because a job's
    text starts with its role and skills, and 384 dimensions cannot represent the full text.
    """

    def load(self) -> EncodeBatch:
        """Return the hashing function. There is no model to load."""
        return _hash_words


@dataclass(frozen=True)
class SentenceEncoder:
    """A pretrained sentence embedding model. Executors need the `sentence-transformers` package."""

    model: str
    batch_size: int = 32

    def load(self) -> EncodeBatch:
        """Load the model from the executor's cache, or from a path."""
        from sentence_transformers import SentenceTransformer

        model = SentenceTransformer(self.model)
        return lambda texts: model.encode(texts, batch_size=self.batch_size)


@dataclass(frozen=True)
class OnnxEncoder:
    """An ONNX sentence embedding model that pools token embeddings over the whole text.

    Executors need `onnxruntime`, `tokenizers` and both files, for example through `--files`.
    Texts longer than `max_tokens` are split into multiple windows for inference.
    """

    model_path: str
    tokenizer_path: str
    max_tokens: int = 256
    batch_size: int = 32

    def load(self) -> EncodeBatch:
        """Load the tokenizer and create a single-threaded inference session."""
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self.tokenizer_path)
        tokenizer.enable_truncation(self.max_tokens)
        tokenizer.no_padding()
        # Use a single thread because Spark already runs one task per core.
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(self.model_path, options)

        def sum_token_embeddings(windows: Sequence[list[int]]) -> np.ndarray:
            ids = np.zeros((len(windows), max(map(len, windows))), np.int64)
            mask = np.zeros_like(ids)
            for row, window in enumerate(windows):
                ids[row, : len(window)], mask[row, : len(window)] = window, 1
            inputs = {
                "input_ids": ids,
                "attention_mask": mask,
                "token_type_ids": 0 * ids,
            }
            input_feed = {spec.name: inputs[spec.name] for spec in session.get_inputs()}
            return np.einsum("wtd,wt->wd", session.run(None, input_feed)[0], mask)

        def encode_texts(texts: list[str]) -> np.ndarray:
            encodings = enumerate(map(tokenizer.encode, texts))
            indexed_windows = [
                (i, window.ids)
                for i, enc in encodings
                for window in (enc, *enc.overflowing)
            ]
            # Sort windows by length to minimize padding within each batch.
            text_indices, windows = zip(
                *sorted(indexed_windows, key=lambda entry: len(entry[1]))
            )
            sums = np.concatenate(
                [
                    sum_token_embeddings(batch)
                    for batch in batched(windows, self.batch_size)
                ]
            )
            return sum_by_key(np.array(text_indices), sums)[1]

        return encode_texts


def _hash_words(texts: list[str]) -> np.ndarray:
    text_indices, word_indices, weights, vocabulary = _compute_word_weights(texts)
    digest_size = 4 * _HASHES_PER_WORD
    digests = b"".join(
        blake2b(word.encode(), digest_size=digest_size).digest() for word in vocabulary
    )
    hashes, signs = np.divmod(
        np.frombuffer(digests, "<u4").reshape(-1, _HASHES_PER_WORD)[word_indices], 2
    )
    flat_indices = text_indices[:, None] * EMBEDDING_DIM + hashes % EMBEDDING_DIM
    signed_weights = weights[:, None] * np.where(signs, 1.0, -1.0)
    vectors = np.bincount(
        flat_indices.ravel(), signed_weights.ravel(), len(texts) * EMBEDDING_DIM
    )
    vectors = vectors.reshape(len(texts), EMBEDDING_DIM)
    # Signed weights can cancel out in very short texts, and a zero vector cannot be normalized.
    vectors[~vectors.any(axis=1), 0] = 1
    return vectors


def _compute_word_weights(
    texts: list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """Return the indices and weight of each distinct (text, word) pair, plus the vocabulary."""
    tokens = pc.utf8_split_whitespace(pc.utf8_lower(pa.array(texts, pa.large_string())))
    words = pc.utf8_trim(tokens.flatten(), _PUNCTUATION).dictionary_encode()
    vocabulary = words.dictionary.to_pylist()
    pair_keys = (
        tokens.value_parent_indices().to_numpy() * len(vocabulary)
        + words.indices.to_numpy()
    )
    unique_keys, first_indices, counts = np.unique(
        pair_keys, return_index=True, return_counts=True
    )
    text_indices, word_indices = np.divmod(unique_keys, len(vocabulary))

    positions = first_indices - tokens.offsets.to_numpy()[text_indices]
    position_weights = _MIN_POSITION_WEIGHT + 1 / (
        1 + positions / _HALF_WEIGHT_POSITION
    )
    vocab_weights = np.array(
        [_STOP_WORD_WEIGHT if word in _STOP_WORDS else 1 for word in vocabulary]
    )
    return (
        text_indices,
        word_indices,
        (1 + np.log(counts)) * position_weights * vocab_weights[word_indices],
        vocabulary,
    )


def _validate_vectors(vectors: np.ndarray, texts: int) -> np.ndarray:
    vectors = np.asarray(vectors, dtype=np.float64)
    if vectors.shape != (texts, EMBEDDING_DIM):
        raise ValueError(
            f"the encoder must give {EMBEDDING_DIM} values for each of {texts} texts,"
            f" not an array of shape {vectors.shape}"
        )
    if not (np.isfinite(vectors).all() and vectors.any(axis=1).all()):
        raise ValueError("the encoder gave a vector that is zero or not finite")
    return vectors


def encode(text: Column | str, encoder: Encoder) -> Column:
    """Encode text as a unit vector, treating null as ''. An invalid vector fails the job."""
    encoder_hash = blake2b(cloudpickle.dumps(encoder)).digest()

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_texts = get_or_load("encoder", encoder_hash, encoder.load)
        for batch in batches:
            vectors = np.empty((len(batch), EMBEDDING_DIM), np.float32)
            for start in range(0, len(batch), _ENCODE_BATCH_SIZE):
                texts = batch.slice(start, _ENCODE_BATCH_SIZE).fill_null("").to_pylist()
                encoded = _validate_vectors(encode_texts(texts), len(texts))
                vectors[start : start + len(texts)] = normalize_rows(encoded)
            yield to_lists(vectors)

    # Mark the UDF nondeterministic so Spark doesn't inline it into a later filter and encode twice.
    return F.arrow_udf(encode_batches, VECTOR).asNondeterministic()(text)
