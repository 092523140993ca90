import random
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, size, when

from clickrank.llm import byte_pairs, queries, tokenizing
from clickrank.llm.byte_pairs import SPLIT_PATTERN, BytePairTokenizer
from tests.llm.support import EDGE_CASE_ROWS, collect_multiset, library_encoding, sha256

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'.1²é£東😀",
    "  ",
    "the",
    "'s",
    "'LL",
    "aaa",
    "ing",
]


@pytest.fixture(scope="module")
def tokenizer():
    return BytePairTokenizer.from_file(
        tokenizing.vocabulary_path(queries.BYTE_VOCABULARY)
    )


def encode_texts(tokenizer, texts):
    return tokenizer.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    ).to_pylist()


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_token_ids_match_tiktoken(tokenizer, texts):
    assert encode_texts(tokenizer, texts) == [
        library_encoding().encode_ordinary(text) for text in texts
    ]


@pytest.mark.parametrize("seed", range(5))
def test_merges_leftmost_lowest_rank_pair_first_with_random_ranks(seed):
    rng = random.Random(seed)
    tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(40)}
    )
    rng.shuffle(tokens)
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    }
    reference_encoding = tiktoken.Encoding(
        "shuffled", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 70))) for _ in range(300)]
    assert encode_texts(BytePairTokenizer(ranks), texts) == list(
        map(reference_encoding.encode_ordinary, texts)
    )


def test_encodes_long_text_without_separators(tokenizer):
    texts = ["a" * 20_001, "".join(random.Random(1).choices("etaoin", k=20_000))]
    assert encode_texts(tokenizer, texts) == list(
        map(library_encoding().encode_ordinary, texts)
    )


@settings(deadline=None)
@given(st.lists(st.binary(), min_size=1))
def test_round_trips_arbitrary_bytes(tokenizer, values):
    assert (
        tokenizer.decode(tokenizer.encode(pa.array(values, pa.binary()))).to_pylist()
        == values
    )


def test_full_cache_does_not_change_token_ids(tokenizer, corpus, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 3000)
    for _, text in corpus[:10]:
        assert encode_texts(tokenizer, [text]) == [
            library_encoding().encode_ordinary(text)
        ]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        BytePairTokenizer({b"a": 0})


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, tokenizer):
    ids = byte_pairs.encode(col("text"), tokenizer)
    ids_or_null = when(size("ids") > 0, col("ids"))
    result_df = odd_docs.withColumn("ids", ids).select(
        "doc_id", "ids", byte_pairs.decode(ids_or_null, tokenizer)
    )
    assert collect_multiset(result_df) == Counter(
        (
            doc_id,
            tuple(library_encoding().encode_ordinary(text or "")),
            (text or "").encode(),
        )
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert no_docs.select(ids).collect() == []


def test_matches_tiktoken_on_sample_corpus(spark, corpus_folder, corpus):
    token_ids = {
        doc_id: library_encoding().encode_ordinary(text) for doc_id, text in corpus
    }
    assert collect_multiset(
        queries.byte_pair_round_trips(spark, corpus_folder)
    ) == Counter(
        (
            doc_id,
            len(token_ids[doc_id]),
            sha256(" ".join(map(str, token_ids[doc_id]))),
            sha256(text),
        )
        for doc_id, text in corpus
    )
