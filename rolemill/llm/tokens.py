"""Encode texts as token ids using a Hugging Face `tokenizers` file."""

import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rolemill.llm.batches import split_bytes, flatten_bytes

TOKEN_ID = np.dtype("<u4")

# A byte-level pre-tokenizer starts a new token at every space followed by a non-whitespace
# character. These are the UTF-8 leading bytes that can only start such a character.
_VISIBLE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_REMEMBERED_BYTES = 32 << 20
_WORDS_PER_CALL = 256


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encoder that exactly matches the tokenizer without special tokens, truncation or padding.

    Most words in a corpus repeat. If the tokenizer never merges across word boundaries, token ids
    are cached per word, up to a size limit, which makes encoding several times faster.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known_words = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids as packed `TOKEN_ID` bytes. Texts must not be null."""
        content, offsets = flatten_bytes(texts)
        word_starts = self._word_starts(texts, content, offsets)
        # Split each text into a possibly empty prefix, followed by words with their leading spaces.
        parts = split_bytes(
            content, np.sort(np.concatenate([offsets, word_starts]), kind="stable")
        )
        prefix_indices = np.searchsorted(word_starts, offsets) + np.arange(len(offsets))
        words = parts.take(
            np.delete(np.arange(len(parts)), prefix_indices[:-1])
        ).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._of_words(words.dictionary).take(words.indices)
        )
        spans = pairwise(id_offsets[prefix_indices - np.arange(len(prefix_indices))])
        return [
            self._ids(prefix).tobytes() + ids[start:end].tobytes()
            for prefix, (start, end) in zip(
                parts.take(prefix_indices[:-1]).to_pylist(), spans
            )
        ]

    def _word_starts(
        self, texts: pa.Array, content: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the byte offsets of spaces where splitting doesn't change the tokenization."""
        text_splittable = np.full(len(texts), self._by_word)
        for token in self._added:
            text_splittable &= ~np.asarray(pc.match_substring(texts, token))
        byte_splittable = np.repeat(text_splittable, np.diff(offsets))
        byte_splittable[offsets[offsets > 0] - 1] = False
        spaces = np.flatnonzero(byte_splittable & (content == ord(" ")))
        return spaces[_VISIBLE[content[spaces + 1]]]

    def _of_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, using the cache where possible."""
        matches = pc.index_in(self._known_words, words)
        cache_hits = matches.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(words)), cache_hits)
        new_words = words.take(cache_misses)
        batch_starts = range(0, len(cache_misses), _WORDS_PER_CALL)
        new_ids = [
            self._of_new_words(new_words.slice(start, _WORDS_PER_CALL))
            for start in batch_starts
        ]
        all_ids = pa.concat_arrays(
            [self._known_ids.filter(matches.is_valid()), *new_ids]
        )
        # No eviction: common words appear early, so those first seen after the cache fills are rare.
        if self._known_words.nbytes + self._known_ids.nbytes < _REMEMBERED_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        return all_ids.take(np.argsort(np.concatenate([cache_hits, cache_misses])))

    def _of_new_words(self, words: pa.Array) -> pa.Array:
        """Encode the concatenated words, then split the ids per word using token byte lengths."""
        content, offsets = flatten_bytes(words)
        ids = self._ids(content.tobytes())
        token_offsets = np.searchsorted(
            self._token_bytes[ids].cumsum(), offsets, "right"
        )
        return split_bytes(ids, token_offsets * TOKEN_ID.itemsize)

    def _ids(self, text: bytes) -> np.ndarray:
        [encoded] = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoded.ids, TOKEN_ID)
