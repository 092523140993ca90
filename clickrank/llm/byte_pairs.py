"""Column functions for byte-level BPE encoding and decoding.

Text is pre-tokenized into pieces. Within each piece, the adjacent token pair with the lowest merge rank is merged until
no merges remain, with ties going to the leftmost pair. A segment tree over the piece's byte positions holds that pair
at its root, and each merge updates three leaves. An n-byte piece therefore takes O(n log n), even if it spans a whole
document.

No shuffle is required. Each task receives the vocabulary, whose size is independent of the corpus.
"""

import base64
from collections.abc import Callable, Mapping
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column

from clickrank.llm.batches import (
    build_binary_array,
    lengths_to_offsets,
    flatten_binary_array,
    flatten_list_array,
    build_list_array,
    map_batches,
)
from clickrank.llm.columns import encode_utf8
from clickrank.llm.tokenizing import TOKENIZER_SLICE_BYTES, WordCache

# The pre-tokenization pattern used to build the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)
# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))
# Sentinel for both an empty token slot and the rank of an unmergeable pair.
_NO_MERGE_RANK = 1 << 30
# Below this many pieces, NumPy call overhead outweighs the benefit of vectorization.
_MIN_VECTORIZED_BATCH = 16


def encode(text: Column, tokenizer: "BytePairTokenizer") -> Column:
    """Encode the full text as token ids, without special tokens. Null or empty text yields an empty array."""
    return map_batches(
        encode_utf8(text), tokenizer.encode, "array<int>", TOKENIZER_SLICE_BYTES
    )


def decode(ids: Column, tokenizer: "BytePairTokenizer") -> Column:
    """Decode an array of in-vocabulary token ids to bytes. A null or empty array yields empty bytes."""
    return map_batches(ids, tokenizer.decode, "binary")


def round_trip(text: Column, tokenizer: "BytePairTokenizer") -> Column:
    """Return a struct of the text's token ``ids`` and their ``decoded`` bytes, computed in a single UDF."""

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = tokenizer.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, tokenizer.decode(ids)], ["ids", "decoded"]
        )

    return map_batches(
        encode_utf8(text),
        encode_and_decode,
        "struct<ids: array<int>, decoded: binary>",
        TOKENIZER_SLICE_BYTES,
    )


class BytePairTokenizer:
    """A byte-level BPE tokenizer in which a token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.vocabulary_size = max(ranks.values()) + 1
        self._ranks = dict(ranks)
        self._byte_tokens = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._pair_ranks = {
            ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]]: rank
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        }
        self._memo = WordCache()

    @classmethod
    def from_file(cls, path: str) -> "BytePairTokenizer":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_binary_array(texts)
        # A space followed by non-whitespace always starts a piece, so words split there can be encoded independently.
        is_word_start = data == ord(" ")
        is_word_start[:-1] &= ~_IS_WHITESPACE_LEAD_BYTE[data[1:]]
        return self._memo.encode(data, offsets, is_word_start, self._encode_words)

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        ids, offsets = flatten_list_array(id_lists)
        data, token_offsets = flatten_binary_array(self._token_bytes.take(ids))
        return build_binary_array(data, token_offsets[offsets])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, word_offsets = flatten_binary_array(words)
        pieces = [
            piece.encode("utf-8", "surrogateescape")
            for word in words.to_pylist()
            for piece in _SPLIT_REGEX.findall(word.decode("utf-8", "surrogateescape"))
        ]
        lengths = np.array(list(map(len, pieces)))
        starts = lengths_to_offsets(lengths)[:-1]
        tokens = np.full(len(data), _NO_MERGE_RANK, np.int32)
        tokens[starts] = [self._ranks.get(piece, _NO_MERGE_RANK) for piece in pieces]

        is_multi_token = tokens[starts] == _NO_MERGE_RANK
        tree_heights = np.ceil(np.log2(lengths)).astype(int)
        for height in np.unique(tree_heights[is_multi_token]).tolist():
            piece_mask = is_multi_token & (tree_heights == height)
            byte_mask = np.arange(1 << height) < lengths[piece_mask, None]
            positions = (starts[piece_mask, None] + np.arange(1 << height))[byte_mask]
            leaves = np.full(byte_mask.shape, _NO_MERGE_RANK)
            leaves[byte_mask] = self._byte_tokens[data[positions]]
            tokens[positions] = self._merged(leaves)[byte_mask]
        has_token = tokens != _NO_MERGE_RANK
        return build_list_array(
            tokens[has_token], lengths_to_offsets(has_token)[word_offsets]
        )

    def _merged(self, leaves: np.ndarray) -> np.ndarray:
        """Apply BPE merges to each row until none remain. Each token is stored at the position of its first byte."""
        forest = _Forest.over(leaves, self._ranks_of)
        tree_offsets = np.arange(len(leaves)) * forest.size
        no_merge_key = _NO_MERGE_RANK * forest.size
        while (
            len(
                tree_offsets := tree_offsets[
                    forest.best[tree_offsets + 1] < no_merge_key
                ]
            )
            >= _MIN_VECTORIZED_BATCH
        ):
            forest.merge_best(tree_offsets, self._ranks_of, np.minimum)

        scalar_forest = _Forest(forest.size, *map(memoryview, forest[1:]))
        for offset in tree_offsets.tolist():
            while scalar_forest.best[offset + 1] < no_merge_key:
                scalar_forest.merge_best(
                    offset, lambda pair: self._pair_ranks.get(pair, _NO_MERGE_RANK), min
                )
        return forest.tokens.reshape(-1, forest.size)[:, forest.size // 2 :]

    def _ranks_of(self, pairs: np.ndarray) -> np.ndarray:
        index, ranks = self._pair_index
        return ranks[index.get_indexer(pairs)]

    @cached_property
    def _pair_index(self) -> tuple[pd.Index, np.ndarray]:
        return pd.Index(list(self._pair_ranks), dtype=np.int64), np.array(
            [*self._pair_ranks.values(), _NO_MERGE_RANK]
        )

    @cached_property
    def _token_bytes(self) -> pa.Array:
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [tokens_by_rank.get(rank, b"") for rank in range(self.vocabulary_size)],
            pa.large_binary(),
        )


class _Forest(NamedTuple):
    """Segment trees of ``size`` nodes each, stored contiguously. Node 1 is the root; the second half are the leaves.

    Each leaf represents the pair of its token and the next remaining token. ``best`` holds the minimum key
    ``rank * size + leaf`` in each subtree, which selects the lowest rank and breaks ties by leftmost position.
    Node 0 is a sentinel that follows the last leaf and has no token.
    """

    size: int
    best: np.ndarray
    tokens: np.ndarray
    following: np.ndarray
    preceding: np.ndarray

    @classmethod
    def over(cls, leaves: np.ndarray, rank_func: Callable) -> "_Forest":
        num_trees, width = leaves.shape
        size, nodes = 2 * width, np.arange(2 * width)
        tokens = np.hstack([np.full_like(leaves, _NO_MERGE_RANK), leaves])
        best = np.full((num_trees, size), _NO_MERGE_RANK * size)
        pairs = leaves[:, :-1] << 32 | leaves[:, 1:]
        best[:, width:-1] = (
            rank_func(pairs.ravel()).reshape(pairs.shape) * size + nodes[width:-1]
        )
        level_start = width
        while level_start := level_start // 2:
            children = best[:, 2 * level_start : 4 * level_start]
            best[:, level_start : 2 * level_start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        following = (nodes + 1) % size
        preceding = np.maximum(nodes - 1, width)
        return cls(
            size,
            best.ravel(),
            tokens.ravel(),
            np.tile(following, num_trees),
            np.tile(preceding, num_trees),
        )

    def merge_best(
        self, offset: int | np.ndarray, rank_func: Callable, min_func: Callable
    ) -> None:
        """Merge the lowest-rank pair in the tree at ``offset``. An array of offsets updates many trees at once."""
        size, best, tokens, following, preceding = self
        rank, left = divmod(best[offset + 1], size)
        right = following[offset + left]
        successor = following[offset + right]
        tokens[offset + left], tokens[offset + right] = rank, _NO_MERGE_RANK
        following[offset + left], preceding[offset + successor] = successor, left

        for node in (right, left, preceding[offset + left]):
            min_key = (
                rank_func(
                    tokens[offset + node] << 32
                    | tokens[offset + following[offset + node]]
                )
                * size
                + node
            )
            for _ in range(size.bit_length() - 2):
                best[offset + node] = min_key
                min_key = min_func(min_key, best[offset + (node ^ 1)])
                node = node >> 1
            best[offset + 1] = min_key
