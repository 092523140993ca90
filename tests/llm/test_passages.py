"""Processing a text in passages gives the same results and keeps peak memory close to the size of the text."""

import tracemalloc
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickrank.llm.decontamination import _add_findings
from clickrank.llm.kneser_ney import NGramReader, KneserNey, compute_cross_entropies
from clickrank.llm.passages import passages, stream_words
from clickrank.llm.simhash import SimHashConfig
from clickrank.llm.suffix_automaton import WindowAutomaton
from tests.llm.support import LONG_TEXT, expected_contamination, fingerprint

TEXTS = st.text("abÉ東1.  \n\t", max_size=40)
SIZES = st.integers(1, 8)
READERS = {order: NGramReader(order) for order in (1, 2, 4, 7)}


def patch_passage_size(size):
    return patch("clickrank.llm.passages.PASSAGE_BYTES", size)


def compute_findings(text, item):
    automaton = WindowAutomaton([("item", item.split())], 10)
    return _add_findings(automaton, {"text": text, "spans": None, "item_ids": None})


def count_ngrams_by_text(batches):
    return Counter(
        (text_index, *ngram)
        for ngrams in batches
        for text_index, ngram in zip(
            np.repeat(range(len(ngrams.lengths)), ngrams.lengths),
            ngrams.distinct[ngrams.sequence],
        )
    )


@given(TEXTS, SIZES)
def test_passages_reconstruct_text_without_splitting_words(text, size):
    with patch_passage_size(size):
        assert "".join(map(bytes.decode, passages(text.encode()))) == text
        assert list(stream_words(text.encode())) == text.encode().split()


@given(TEXTS, SIZES)
def test_shingles_and_benchmark_matches_span_passage_boundaries(text, size):
    with patch_passage_size(size), patch("clickrank.llm.simhash._VOTES_PER_STEP", size):
        assert SimHashConfig().fingerprint(text.encode()) % 2**64 == fingerprint(text)
        n_words, spans, item_ids, _ = compute_findings(
            f"{text} a b {text}".encode(), b"a b"
        )
    matched_positions = {position for span in spans for position in range(*span)}
    assert [(n_words, matched_positions, item_ids)] == list(
        expected_contamination([f"{text} a b {text}"], [("item", "a b")])
    )


@settings(deadline=None)
@given(
    st.lists(TEXTS.map(str.encode), min_size=1, max_size=3),
    SIZES,
    st.sampled_from(list(READERS.values())),
)
def test_character_ngrams_span_passage_boundaries(texts, size, reader):
    with patch_passage_size(size):
        assert count_ngrams_by_text(
            reader.read_passages(texts)
        ) == count_ngrams_by_text([reader.read(texts)])


def language_bits(text):
    ngrams = READERS[4].read([b"what a wonderful world"])
    return compute_cross_entropies(
        [KneserNey(ngrams.distinct, np.bincount(ngrams.sequence))],
        READERS[4].read_passages([text]),
    )


@pytest.mark.parametrize(
    "work",
    [
        SimHashConfig().fingerprint,
        lambda text: compute_findings(text, b"w0 w1 w4"),
        language_bits,
    ],
)
def test_peak_memory_is_a_small_multiple_of_text_size(work):
    text = LONG_TEXT.encode() * 10
    work(b"so that lookup tables are built")
    tracemalloc.start()
    try:
        with patch_passage_size(len(text) // 100):
            work(text)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 5 * len(text)
