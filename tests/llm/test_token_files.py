import itertools
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickrank.llm import queries
from clickrank.llm.batches import lengths_to_offsets
from clickrank.llm.huffman import EncodedDocuments, HuffmanCode, compute_code_lengths
from clickrank.llm.token_files import read_token_files, write_token_files
from clickrank.llm.tokenizing import (
    LibraryTokenizer,
    LowerCaseWordTokenizer,
    vocabulary_path,
)
from tests.llm.support import EDGE_CASE_ROWS, collect_multiset

FRAGMENTS = [*" \n\t\r\x0b\x00\x1c\xa0'.,_1IJéÉΣİ東😀", "The", "ING", "'S", "'ll"]
FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>"]
FRAGMENTS += [
    "\N{COMBINING ACUTE ACCENT}",
    "\N{COMBINING CARON}",
    "\N{COMBINING DOT ABOVE}",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_path(queries.WORD_VOCABULARY))


@pytest.fixture(scope="module")
def tokenizer():
    return LowerCaseWordTokenizer(vocabulary_path(queries.WORD_VOCABULARY))


def encode_with_eos(library, text):
    return np.array(
        [*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_tokenization_matches_full_text_tokenization(
    library, tokenizer, texts
):
    ids = tokenizer.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    ).to_pylist()
    assert ids == [library.encode(text, add_special_tokens=False).ids for text in texts]


def test_tokenization_matches_library_for_low_code_points(library, tokenizer):
    text = " ".join(
        f"a{chr(code_point) * 2}b Σ{chr(code_point)}" for code_point in range(0x600)
    )
    assert tokenizer.encode(pa.array([text.encode()])).to_pylist() == [
        encode_with_eos(library, text)[:-1].tolist()
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 200), min_size=1, max_size=7), st.integers(3, 5))
def test_length_limited_code_is_optimal(counts, max_bits):
    lengths = compute_code_lengths(np.array([0, *counts]), max_bits).tolist()
    assert lengths.pop(0) == 0
    assert max(lengths) <= max_bits and sum(2.0**-length for length in lengths) <= 1
    assert np.dot(lengths, counts) == min(
        np.dot(candidate, sorted(counts, reverse=True))
        for candidate in itertools.combinations_with_replacement(
            range(1, max_bits + 1), len(counts)
        )
        if sum(2.0**-length for length in candidate) <= 1
    )


def test_rejects_insufficient_max_bits():
    with pytest.raises(ValueError, match="5 ids"):
        compute_code_lengths(np.ones(5, np.int64), 2)


def test_codes_are_canonical_and_blocks_decode_independently():
    code = HuffmanCode(np.array([3, 1, 0, 3, 2], np.uint8), block_tokens=2)
    encoded = code.encode(np.array([1, 4, 0, 3, 4]), np.array([0, 5]))
    assert encoded.data[: encoded.data_bounds[-1]].tolist() == [
        0b0_10_110_11,
        0b1_10_00000,
    ]
    assert encoded.checkpoints.tolist() == [0, 3, 9]
    second_block = EncodedDocuments(
        encoded.data, encoded.data_bounds, encoded.checkpoints[1:2], np.array([0, 1])
    )
    assert code.decode(second_block, np.array([2])).tolist() == [0, 3]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.lists(st.integers(0, 29), max_size=40), min_size=1),
    st.integers(1, 9),
    st.sampled_from([5, 11, 18]),
)
def test_encode_decode_round_trip(id_lists, block_tokens, max_bits):
    code = HuffmanCode(compute_code_lengths(1 << np.arange(30), max_bits), block_tokens)
    ids = np.array(sum(id_lists, []), np.uint16)
    counts = np.array(list(map(len, id_lists)))
    assert (
        code.decode(code.encode(ids, lengths_to_offsets(counts)), counts).tolist()
        == ids.tolist()
    )


def test_edge_case_rows_are_written_in_order(
    spark, odd_docs, library, tokenizer, tmp_path
):
    write_token_files(odd_docs, str(tmp_path), tokenizer, end_id=1)
    rows = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    expected = Counter(
        (doc_id, encode_with_eos(library, text).tobytes())
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert Counter((row.doc_id, row.ids) for row in rows) == expected
    assert [row.start for row in rows] == lengths_to_offsets(
        [row.n_tokens for row in rows]
    )[:-1].tolist()

    files = sorted((tmp_path / "documents").glob("*.parquet"))
    stored_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert (
        stored_ids
        == [row.doc_id for row in rows]
        == sorted(stored_ids, key=lambda doc_id: (doc_id is not None, doc_id))
    )
    token_range = range(rows[2].start + 1, rows[3].start + 1)
    assert collect_multiset(
        read_token_files(spark, str(tmp_path), token_range)
    ) == Counter(rows[2:4])


@pytest.mark.parametrize("count", [0, 1])
def test_empty_input_and_single_symbol_code(spark, odd_docs, tmp_path, count):
    tokenizer = LibraryTokenizer(vocabulary_path(queries.WORD_VOCABULARY))
    write_token_files(
        odd_docs.filter("text IS NULL").limit(count),
        str(tmp_path),
        tokenizer,
        end_id=70_000,
    )
    assert (
        read_token_files(spark, str(tmp_path)).collect()
        == [(1, 0, 1, (70_000).to_bytes(4, "little"))] * count
    )


def test_stored_corpus_matches_reference(spark, corpus_folder, corpus, library):
    id_lists = [encode_with_eos(library, text) for _, text in corpus]
    starts = lengths_to_offsets(list(map(len, id_lists))).tolist()
    assert collect_multiset(
        queries.token_file_contents(spark, corpus_folder)
    ) == Counter(
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, _), start, ids in zip(corpus, starts, id_lists)
    )
