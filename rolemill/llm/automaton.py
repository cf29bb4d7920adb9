"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each state is a history seen in training. An arc consumes a word and is weighted by that word's
log-probability given the history. If a state has no arc for a word, its failure arc backs off to
the history without its oldest word, weighted by the log of the state's backoff weight.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from rolemill.llm.ngram_blocks import END, Block

ROOT = 0

# Long texts are split into segments of this many tokens, which are processed in lockstep.
_SEGMENT_LENGTH = 64


@dataclass(frozen=True)
class Smoothing:
    """Witten-Bell interpolation, with a history's distinct continuations estimated by Heaps' law.

    P(w | h) = (c(hw) + r P(w | shorter h)) / (c(h) + r), where r = strength * c(h) ** growth. The
    empty history uses add-one smoothing, with one extra count shared by all unknown words.
    """

    strength: float = 8.0
    growth: float = 0.75

    def reserve(self, history_counts: np.ndarray) -> np.ndarray:
        """Return the backoff pseudo-count r for each history count."""
        return self.strength * history_counts**self.growth


@dataclass(frozen=True)
class Automaton:
    """Arcs sorted by `state * words + word`, and a failure arc per state. Weights are log10."""

    order: int
    words: int
    arc_keys: np.ndarray
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one token and return the next states and accumulated weights."""
        targets = np.empty_like(states)
        weights = np.zeros(len(states))
        pending = np.argsort(states * self.words + tokens)
        states, tokens = states[pending], tokens[pending]
        while len(pending):
            keys = states * self.words + tokens
            arcs = np.searchsorted(self.arc_keys, keys).clip(max=len(self.arc_keys) - 1)
            matched = self.arc_keys[arcs] == keys
            targets[pending[matched]] = self.arc_targets[arcs[matched]]
            weights[pending[matched]] += self.arc_weights[arcs[matched]]
            pending = pending[~matched]
            states = states[~matched]
            tokens = tokens[~matched]
            weights[pending] += self.failure_weights[states]
            states = self.failure_targets[states]
        return targets, weights

    def read(self, tokens: np.ndarray) -> np.ndarray:
        """Return the weight of every token in a stateful left-to-right traversal.

        A state depends only on the last `order - 1` tokens, so the stream is split into segments
        that advance in lockstep, each deriving its initial state from the preceding tokens.
        """
        context_len = self.order - 1
        num_segments = -(-len(tokens) // _SEGMENT_LENGTH)
        padded = np.pad(
            tokens,
            (context_len, num_segments * _SEGMENT_LENGTH - len(tokens)),
            constant_values=END,
        )
        states = np.full(num_segments, ROOT)
        weights = np.empty((context_len + _SEGMENT_LENGTH, num_segments))
        for offset in range(context_len + _SEGMENT_LENGTH):
            states, weights[offset] = self.step(
                states, padded[offset::_SEGMENT_LENGTH][:num_segments]
            )
        return weights[context_len:].T.ravel()[: len(tokens)]


def build_automaton(
    block: Block, counts: Sequence[np.ndarray], root_total: int, smoothing: Smoothing
) -> tuple[Automaton, np.ndarray]:
    """Return the part of the corpus automaton that a block can reach, and each word's count.

    `counts` holds, per n-gram length, the corpus counts of the block's distinct n-grams, sorted by
    hash. `root_total` is the denominator for the empty history.
    """
    vocab_size = len(block.word_hashes)
    word_counts = counts[0][np.unique(block.word_hashes, return_inverse=True)[1]]
    arcs = []
    failures = [(np.zeros(1), np.full(1, ROOT))]
    num_states = 1

    # These describe the current-length n-grams; `ngram_ids` gives the one ending at each token.
    ngram_ids = block.tokens
    count = word_counts
    last_token = np.arange(vocab_size)
    probs = (count + 1) / root_total
    has_arc = np.ones(vocab_size, bool)
    source = np.full(vocab_size, ROOT)
    backoff_state = np.full(vocab_size, ROOT)
    for length in range(1, len(counts) + 1):
        # END is a history only as a unigram, where it marks the start of the next document.
        is_state = (
            (count > 0) & (length < len(counts)) & ((last_token != END) | (length == 1))
        )
        target = np.where(is_state, num_states + is_state.cumsum() - 1, backoff_state)
        num_states += is_state.sum()
        arcs.append(
            (
                (source * vocab_size + last_token)[has_arc],
                np.log10(probs[has_arc]),
                target[has_arc],
            )
        )
        if length == len(counts):
            break
        pseudo_count = smoothing.reserve(np.maximum(count, 1))
        backoff_weight = pseudo_count / (count + pseudo_count)
        total = count + pseudo_count
        failures.append((np.log10(backoff_weight[is_state]), backoff_state[is_state]))

        ends, hashes = block.ngrams(length + 1)
        count = counts[length]
        next_ngram_ids = np.zeros(len(ngram_ids), np.int32)
        next_ngram_ids[ends] = np.unique(hashes, return_inverse=True)[1]
        ngram_ends = np.empty(len(count), np.int64)
        ngram_ends[next_ngram_ids[ends]] = ends
        history = ngram_ids[ngram_ends - 1]
        suffix = ngram_ids[ngram_ends]
        last_token = block.tokens[ngram_ends]
        probs = count / total[history] + backoff_weight[history] * probs[suffix]
        ngram_ids = next_ngram_ids
        source = target[history]
        backoff_state = target[suffix]
        has_arc = count > 0

    keys, weights, targets = map(np.concatenate, zip(*arcs))
    sort_order = np.argsort(keys)
    failure_arcs = map(np.concatenate, zip(*failures))
    automaton = Automaton(
        len(counts),
        vocab_size,
        keys[sort_order],
        weights[sort_order],
        targets[sort_order],
        *failure_arcs
    )
    return automaton, word_counts
