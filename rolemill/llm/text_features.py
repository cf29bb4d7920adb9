"""Language-agnostic text statistics used as features for quality scoring."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rolemill.llm.batches import run_starts, split_words, iter_text_slices

# Each class gives one feature: the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = {
    "lower_case": b"abcdefghijklmnopqrstuvwxyz",
    "upper_case": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "white_space": b" \t\n\v\f\r",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "brackets": b"()[]{}<>",
    "symbols": b"#$%&*+/=@\\^_`|~",
    "non_ascii": bytes(range(128, 256)),
}

FEATURES = (
    *_BYTE_CLASSES,
    "words",
    "word_length",
    "short_words",
    "long_words",
    "stuttered_words",
    "distinct_words",
    "commonest_word",
    "distinct_word_pairs",
    "commonest_word_pair",
    "lines",
    "words_per_line",
    "finished_lines",
    "distinct_lines",
    "commonest_line",
)

_BLOCK_BYTES = 1 << 18


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text, without truncation. Null or empty texts give zeros."""
    blocks = map(
        _extract_block_features, iter_text_slices(texts.fill_null(""), _BLOCK_BYTES)
    )
    return np.vstack([np.zeros((0, len(FEATURES))), *blocks])


def _extract_block_features(texts: pa.Array) -> np.ndarray:
    num_texts = len(texts)

    def mean_by_row(rows: np.ndarray, values: np.ndarray | pa.Array) -> np.ndarray:
        return np.bincount(rows, values, num_texts) / np.maximum(
            np.bincount(rows, None, num_texts), 1
        )

    words, word_rows = split_words(pc.ascii_lower(texts))
    word_lengths = pc.binary_length(words).to_numpy()
    word_ids = _dictionary_encode(words)
    same_row = word_rows[1:] == word_rows[:-1]
    first = word_ids[:-1][same_row]
    second = word_ids[1:][same_row]
    bigram_rows = word_rows[1:][same_row]

    raw_lines = pc.split_pattern(texts, "\n")
    trimmed = pc.ascii_trim_whitespace(raw_lines.flatten())
    non_empty = pc.not_equal(trimmed, "")
    lines, line_rows = trimmed.filter(non_empty), pc.list_parent_indices(
        raw_lines
    ).filter(non_empty)
    line_rows = line_rows.to_numpy()
    has_terminal_punctuation = sum(
        np.asarray(pc.ends_with(lines, mark)) for mark in '.?"'
    )

    word_count, line_count = (
        np.bincount(rows, None, num_texts) for rows in (word_rows, line_rows)
    )
    return np.column_stack(
        [
            _byte_class_ratios(texts),
            word_count,
            mean_by_row(word_rows, word_lengths),
            mean_by_row(word_rows, word_lengths <= 3),
            mean_by_row(word_rows, word_lengths >= 15),
            mean_by_row(bigram_rows, first == second),
            *_diversity_ratios(word_rows, word_ids, num_texts),
            *_diversity_ratios(
                bigram_rows,
                _dictionary_encode(pa.array(first << 32 | second)),
                num_texts,
            ),
            line_count,
            word_count / np.maximum(line_count, 1),
            mean_by_row(line_rows, has_terminal_punctuation),
            *_diversity_ratios(line_rows, _dictionary_encode(lines), num_texts),
        ]
    )


def _byte_class_ratios(texts: pa.Array) -> np.ndarray:
    class_matrix = np.zeros((256, len(_BYTE_CLASSES)), np.int64)
    for class_index, class_bytes in enumerate(_BYTE_CLASSES.values()):
        class_matrix[list(class_bytes), class_index] = 1
    byte_counts = np.array(
        [
            np.bincount(np.frombuffer(text.as_buffer(), np.uint8), None, 256)
            for text in texts
        ]
    )
    return (
        byte_counts
        @ class_matrix
        / np.maximum(byte_counts.sum(axis=1, keepdims=True), 1)
    )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    """Return the dictionary index of each value. Equal values share an index."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _diversity_ratios(
    rows: np.ndarray, item_ids: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct-item ratio and the relative frequency of its most common item."""
    pairs = np.sort(rows << 32 | item_ids)
    starts = np.flatnonzero(run_starts(pairs))
    run_rows = pairs[starts] >> 32
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, run_rows, np.diff(starts, append=len(pairs)))
    totals = np.maximum(np.bincount(rows, None, num_texts), 1)
    return np.bincount(run_rows, None, num_texts) / totals, max_counts / totals
