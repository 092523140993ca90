import math
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest

from clickrank.llm import queries
from clickrank.llm.kneser_ney import (
    ALPHABET_SIZE,
    NGramReader,
    KneserNey,
    compute_cross_entropies,
)

TRAINING_TEXTS = ["The cat sat on the mat.", "That hat, that CAT!", "", "Ça va; 42 été"]


def has_letters(text):
    return any(map(str.isalpha, text or ""))


def extract_ngrams(text, order):
    symbols = " " * (order - 1) + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [symbols[start : start + order] for start in range(len(symbols) - order + 1)]


def reference_probability(ngram, counts):
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = reference_probability(
        ngram[1:], Counter(observed[1:] for observed in counts)
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    return (
        (max(counts[ngram] - 0.75, 0) + 0.75 * len(successor_counts) * lower_order_prob)
        / sum(successor_counts)
        if successor_counts
        else lower_order_prob
    )


def fit_model(order):
    ngrams = NGramReader(order).read([text.encode() for text in TRAINING_TEXTS])
    return KneserNey(ngrams.distinct, np.bincount(ngrams.sequence))


@pytest.fixture(scope="module")
def stored_docs(spark, corpus_folder):
    return queries.DOCUMENTS.read(spark, corpus_folder)


@pytest.mark.parametrize("passage_bytes", [1, 100])
@pytest.mark.parametrize("order", [1, 2, 4])
def test_cross_entropy_matches_reference_formula(order, passage_bytes, monkeypatch):
    monkeypatch.setattr("clickrank.llm.passages.PASSAGE_BYTES", passage_bytes)
    texts = ["the cat", "...", "A zebra, 東京!", "t", ""]
    counts = Counter(
        ngram for text in TRAINING_TEXTS for ngram in extract_ngrams(text, order)
    )
    surprisals_by_text = [
        [
            -math.log2(reference_probability(ngram, counts))
            for ngram in extract_ngrams(text, order)
        ]
        for text in texts
    ]
    entropies, _ = compute_cross_entropies(
        [fit_model(order)],
        NGramReader(order).read_passages([text.encode() for text in texts]),
    )
    assert entropies[:, 0].tolist() == pytest.approx(
        [sum(surprisals) / max(len(surprisals), 1) for surprisals in surprisals_by_text]
    )


@pytest.mark.parametrize("context", ["th", "zt", "zz"])
def test_probabilities_sum_to_one(context):
    ngrams = np.tile(np.array([*map(ord, context), 0], np.uint32), (ALPHABET_SIZE, 1))
    ngrams[:, -1] = np.arange(ALPHABET_SIZE)
    assert KneserNey.probabilities([fit_model(3)], ngrams)[0].sum() == pytest.approx(1)
