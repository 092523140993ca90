"""Batched character n-gram extraction and interpolated Kneser-Ney language models (Chen and Goodman, 1998)."""

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
import pandas as pd

from clickrank.llm.batches import lengths_to_offsets
from clickrank.llm.passages import passages

# Approximate number of Unicode letters. The probability mass for unseen letters is spread uniformly over them.
ALPHABET_SIZE = 1 << 17

_WORD_BOUNDARY = ord(" ")
_DISCOUNT = 0.75
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class NGrams(NamedTuple):
    """Dictionary-encoded n-grams for a batch of texts, with one n-gram per symbol."""

    distinct: np.ndarray
    """One row of code points per distinct n-gram."""
    sequence: np.ndarray
    """The concatenated texts, encoded as row indices into ``distinct``."""
    lengths: np.ndarray
    """Number of n-grams per text; zero for a text without letters."""


class NGramReader:
    """Extracts n-grams from text normalized to lowercase letters, with one boundary symbol after each word."""

    def __init__(self, order: int):
        self.order = order

    def read_passages(self, texts: Sequence[bytes]) -> Iterator[NGrams]:
        """Yield the same n-grams as ``read``, in batches containing one passage of each text."""
        contexts = np.full((len(texts), self.order - 1), _WORD_BOUNDARY, np.uint32)
        for passage_batch in zip_longest(*map(passages, texts), fillvalue=b""):
            yield (ngrams := self.read(passage_batch, contexts))
            has_letters = ngrams.lengths > 0
            last_ngram_ids = ngrams.sequence[np.cumsum(ngrams.lengths)[has_letters] - 1]
            contexts[has_letters] = ngrams.distinct[last_ngram_ids, 1:]

    def read(
        self, texts: Sequence[bytes], contexts: np.ndarray | int = _WORD_BOUNDARY
    ) -> NGrams:
        """Extract n-grams from ``texts``, using each text's row of ``contexts`` as its left context."""
        context_offsets = np.arange(self.order - 1)
        padded = [
            " " * len(context_offsets) + text.decode(errors="replace") + " "
            for text in texts
        ]
        starts = lengths_to_offsets(list(map(len, padded)))[:-1]
        symbols = self._folded.take(
            np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        )
        is_letter = symbols != _WORD_BOUNDARY
        keep_mask = is_letter | np.roll(is_letter, 1)
        lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)
        keep_mask[starts[:, None] + context_offsets] = True
        symbols[starts[:, None] + context_offsets] = contexts

        symbols = np.pad(
            symbols[keep_mask], (0, self.order), constant_values=_WORD_BOUNDARY
        )
        windows = np.lib.stride_tricks.sliding_window_view(symbols, self.order)[:-1]
        is_within_text = np.ones(len(windows), bool)
        is_within_text[
            np.cumsum(lengths + len(context_offsets))[:, None] - 1 - context_offsets
        ] = False
        positions = np.flatnonzero(is_within_text)
        sequence, hashes = pd.factorize(
            _hash_ngrams(windows)[is_within_text], size_hint=1 << 15
        )
        distinct_positions = np.empty(len(hashes), np.int64)
        distinct_positions[sequence] = positions
        return NGrams(windows[distinct_positions], sequence, lengths)

    @cached_property
    def _folded(self) -> np.ndarray:
        """Lookup table mapping each code point to its lowercase letter, or to the word boundary for non-letters."""
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        is_letter = np.strings.isalpha(code_points.view("U1"))
        uppercase = np.flatnonzero(
            is_letter & np.strings.isupper(code_points.view("U1"))
        )
        code_points[uppercase] = [
            ord(chr(code_point).lower()[0]) for code_point in uppercase
        ]
        code_points[~is_letter] = _WORD_BOUNDARY
        return code_points


class _SortedHashIndex(NamedTuple):
    """Numeric values keyed by hash, sorted in ascending key order for binary search."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(self.keys, hashes).clip(max=len(self.keys) - 1)
        return np.where(self.keys[indices] == hashes, self.values[indices], default)


class KneserNey:
    """A model for one language, built from the counts of its ``size`` distinct highest-order n-grams.

    Lower orders use continuation counts: the number of distinct symbols preceding an n-gram. Each order stores two
    sorted hash indexes: the discounted probability of each n-gram and the backoff weight of each context.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        self.size = len(ngrams)
        self._orders: list[tuple[_SortedHashIndex, _SortedHashIndex]] = []
        for suffixes in _build_suffixes(ngrams):
            counts = np.bincount(suffixes.of_longer, counts)
            contexts, context_ids = np.unique(suffixes.contexts, return_inverse=True)
            totals = np.bincount(context_ids, counts)
            probs = _SortedHashIndex(
                suffixes.hashes, (counts - _DISCOUNT) / totals[context_ids]
            )
            self._orders.append(
                (
                    probs,
                    _SortedHashIndex(
                        contexts, _DISCOUNT * np.bincount(context_ids) / totals
                    ),
                )
            )
            counts = np.ones(len(counts))
        self.symbols_seen = len(counts)

    def _probabilities(self, suffixes_by_order: list["_Suffixes"]) -> np.ndarray:
        probability = 1 / ALPHABET_SIZE
        for (probs, backoff_weights), suffixes in zip(
            reversed(self._orders), reversed(suffixes_by_order)
        ):
            probability = (
                probs.get(suffixes.hashes, 0.0)
                + backoff_weights.get(suffixes.contexts, 1.0) * probability
            )
            probability = probability[suffixes.of_longer]
        return probability

    @staticmethod
    def probabilities(
        models: Sequence["KneserNey"], ngrams: np.ndarray
    ) -> list[np.ndarray]:
        """Return, per model, the probability of each n-gram's last symbol given its context."""
        suffixes_by_order = _build_suffixes(ngrams)
        return [model._probabilities(suffixes_by_order) for model in models]


def compute_cross_entropies(
    models: Sequence[KneserNey], batches: Iterable[NGrams]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cross-entropies (bits per symbol) and symbol counts of texts streamed in ``batches``.

    The cross-entropy matrix has one row per text and one column per model. Texts without letters score zero.
    """
    bits = lengths = 0
    for ngrams in batches:
        bits = bits + _total_bits(models, ngrams)
        lengths = lengths + ngrams.lengths
    return bits / np.maximum(lengths, 1)[:, None], lengths


def _total_bits(models: Sequence[KneserNey], ngrams: NGrams) -> np.ndarray:
    has_letters = ngrams.lengths > 0
    starts = lengths_to_offsets(ngrams.lengths)[:-1][has_letters]
    bits = np.zeros((len(ngrams.lengths), len(models)))
    for model_index, probabilities in enumerate(
        KneserNey.probabilities(models, ngrams.distinct)
    ):
        bits[has_letters, model_index] = -np.add.reduceat(
            np.log2(probabilities).take(ngrams.sequence), starts
        )
    return bits


class _Suffixes(NamedTuple):
    """Distinct suffixes of one order, sorted by hash. ``of_longer`` maps each n-gram one level up to its suffix."""

    hashes: np.ndarray
    contexts: np.ndarray
    of_longer: np.ndarray


def _build_suffixes(ngrams: np.ndarray) -> list[_Suffixes]:
    """Build the suffixes of ``ngrams`` for every order, from the highest down to unigrams."""
    suffixes_by_order = []
    while ngrams.shape[1]:
        hashes, first_indices, inverse = np.unique(
            _hash_ngrams(ngrams), return_index=True, return_inverse=True
        )
        suffixes_by_order.append(
            _Suffixes(hashes, _hash_ngrams(ngrams[first_indices, :-1]), inverse)
        )
        ngrams = ngrams[first_indices, 1:]
    return suffixes_by_order


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for symbols in ngrams.T:
        hashes += symbols
        hashes *= _HASH_BASE
    return hashes
