"""Canonical length-limited Huffman coding of token ids, vectorized across documents."""

from functools import cached_property
from typing import NamedTuple

import numpy as np

from clickrank.llm.batches import lengths_to_offsets

# A code must fit in four bytes regardless of its bit offset within the first byte.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` from token frequencies. Unused ids get length zero.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990).
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"max_bits must be at most {MAX_CODE_BITS}, and enough to tell {len(used_ids)} ids apart"
        )
    ids_by_frequency = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights, levels = counts[:0], []
    for _ in range(max_bits):
        weights = np.concatenate(
            [counts[ids_by_frequency], weights[:-1:2] + weights[1::2]]
        )
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        levels.append(order < len(used_ids))

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(levels):
        num_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[ids_by_frequency[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class EncodedDocuments(NamedTuple):
    """Huffman-encoded documents. Each document is byte-aligned and has one checkpoint per block."""

    data: np.ndarray
    data_bounds: np.ndarray
    checkpoints: np.ndarray
    """Bit offset of each block, relative to the start of its document."""
    checkpoint_bounds: np.ndarray


class HuffmanCode:
    """A canonical Huffman code built from code lengths: ordered by length then id, most significant bit first."""

    def __init__(self, lengths: np.ndarray, block_tokens: int):
        self._lengths = lengths
        self._block_tokens = block_tokens
        self._bits = int(lengths.max(initial=1))
        self._ids = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
        self._table_rows = 1 << (self._bits - lengths[self._ids].astype(np.int64))

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> EncodedDocuments:
        """Encode documents from a flat array of token ids delimited by ``offsets``."""
        token_counts = np.diff(offsets)
        unpadded_offsets = lengths_to_offsets(self._lengths.take(ids))
        byte_offsets = lengths_to_offsets((np.diff(unpadded_offsets[offsets]) + 7) // 8)
        bit_offsets = unpadded_offsets[:-1] + np.repeat(
            (8 * byte_offsets - unpadded_offsets[offsets])[:-1], token_counts
        )

        # Add each code to a 64-bit buffer starting at its 32-bit word; the lower half carries over to the next word.
        bit_buffers = np.zeros(byte_offsets[-1] // 4 + 2, np.uint64)
        np.add.at(
            bit_buffers,
            bit_offsets >> 5,
            self._left_aligned.take(ids) >> (bit_offsets & 31).view(np.uint64),
        )
        data = (
            (bit_buffers >> 32 | np.roll(bit_buffers, 1)).astype(">u4").view(np.uint8)
        )

        doc_indices, block_starts, block_offsets = self._blocks(token_counts)
        checkpoints = (
            unpadded_offsets[offsets[doc_indices] + block_starts]
            - unpadded_offsets[offsets[doc_indices]]
        )
        return EncodedDocuments(data, byte_offsets, checkpoints, block_offsets)

    def decode(self, encoded: EncodedDocuments, token_counts: np.ndarray) -> np.ndarray:
        """Decode documents to a flat array of token ids, vectorized across blocks with one table lookup per step."""
        doc_indices, block_starts, _ = self._blocks(token_counts)
        bit_offsets = 8 * encoded.data_bounds[doc_indices] + encoded.checkpoints
        num_steps = min(self._block_tokens, int(token_counts.max(initial=0)))
        padded = np.pad(encoded.data, (0, num_steps * MAX_CODE_BITS // 8 + 4))
        words = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(np.int64)

        table_ids, table_lengths = self._table
        ids = np.empty((num_steps, len(bit_offsets)), "<u4")
        for step in range(num_steps):
            lookahead = words.take(bit_offsets >> 3) >> (
                32 - self._bits - (bit_offsets & 7)
            ) & (len(table_ids) - 1)
            ids[step] = table_ids.take(lookahead)
            bit_offsets += table_lengths.take(lookahead)
        return ids.T[
            np.arange(num_steps) < (token_counts[doc_indices] - block_starts)[:, None]
        ]

    def _blocks(
        self, token_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each block's document index and token offset in that document, plus per-document block offsets."""
        block_counts = -(-token_counts // self._block_tokens)
        offsets = lengths_to_offsets(block_counts)
        doc_indices = np.repeat(np.arange(len(token_counts)), block_counts)
        return (
            doc_indices,
            (np.arange(offsets[-1]) - offsets[doc_indices]) * self._block_tokens,
            offsets,
        )

    @cached_property
    def _left_aligned(self) -> np.ndarray:
        codes = np.zeros(len(self._lengths), np.uint64)
        codes[self._ids] = lengths_to_offsets(self._table_rows)[:-1].view(
            np.uint64
        ) << (64 - self._bits)
        return codes

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        """Decoding table mapping each bit pattern of the longest code length to its leading code's id and length."""
        ids = np.resize(np.repeat(self._ids, self._table_rows), 1 << self._bits)
        return ids.astype(np.uint32), self._lengths[ids]
