"""Shared tokenizer utilities and an adapter for the ``tokenizers`` library."""

import os
import string
from collections.abc import Callable
from functools import cached_property
from itertools import compress
from typing import Protocol

import numpy as np
import pyarrow as pa
import tokenizers

from clickrank.llm.batches import (
    BATCH_BYTES,
    build_binary_array,
    flatten_binary_array,
    build_list_array,
    iter_slices,
)

# Larger slices contain more repeated words, so tokenizers process each batch without splitting it.
TOKENIZER_SLICE_BYTES = 2 * BATCH_BYTES

_MEMO_BYTES = 12 << 20
_NEW_WORD_BYTES = 256 << 10
_ID_LISTS = pa.list_(pa.int32())
# Latin, Greek and Cyrillic letters, which normalize independently of adjacent letters.
_PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
# Punctuation that starts a new pre-token after a letter. "|" is excluded because special tokens contain it.
_ENDS_LETTERS = np.isin(
    np.arange(256), list(string.punctuation.replace("|", "").encode())
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


class Tokenizer(Protocol):
    vocabulary_size: int

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each UTF-8 encoded text."""


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder`` (default: ``$TOKENIZER_DIR``). Executors never read it."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Per-task cache of token ids by word, cleared when it exceeds its size limit."""

    def __init__(self):
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array([], _ID_LISTS)

    def encode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        is_word_start: np.ndarray,
        encode_uncached: Callable[[pa.Array], pa.Array],
    ) -> pa.ListArray:
        """Tokenize the texts in ``data`` delimited by ``offsets``, calling ``encode_uncached`` only for cache misses."""
        if self._words.nbytes > _MEMO_BYTES:
            self._forget()
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, build_binary_array(data, word_offsets)]
        ).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *map(
                    encode_uncached,
                    iter_slices(self._words[n_cached:], _NEW_WORD_BYTES),
                ),
            ]
        )
        ids_by_word = self._ids.take(dict_encoded.indices[n_cached:])
        return build_list_array(
            ids_by_word.values,
            ids_by_word.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )


class LibraryTokenizer:
    """Wraps any tokenizer file from the ``tokenizers`` library and encodes without adding special tokens."""

    def __init__(self, path: str):
        self._tokenizer = tokenizers.Tokenizer.from_file(path)
        self.vocabulary_size = self._tokenizer.get_vocab_size()

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        # Disable the library's word cache: it outlives its model, so a reused worker would leak one cache per task.
        if resize_cache := getattr(self._tokenizer.model, "_resize_cache", None):
            resize_cache(0)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [self._ids(text.decode(errors="replace")) for text in texts.to_pylist()],
            _ID_LISTS,
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class LowerCaseWordTokenizer(LibraryTokenizer):
    """Faster ``LibraryTokenizer`` for tokenizers that mark word ends, drop whitespace and split on punctuation.

    Produces identical token ids. These tokenizers encode a word independently of its context, so each distinct word is
    encoded once and cached. A run of plain letters is a single pre-token, so it is normalized with a per-letter
    translation table derived from the library and passed directly to the model.
    """

    def __init__(self, path: str):
        super().__init__(path)
        self._memo = WordCache()
        normalize = self._tokenizer.normalizer.normalize_str
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        pre_tokens = {
            letter: pre_tokenize(normalize(letter)) for letter in _PLAIN_LETTERS
        }
        self._letters = frozenset(
            letter for letter in pre_tokens if len(pre_tokens[letter]) == 1
        )
        self._spellings = {
            ord(letter): pre_tokens[letter][0][0] for letter in self._letters
        } | {ord(" "): " "}
        if not (word_suffix := self._tokenizer.model.end_of_word_suffix):
            raise ValueError(f"{path} does not mark the ends of words")
        tokens = map(self._tokenizer.id_to_token, range(self.vocabulary_size))
        self._ends_word = np.array([token.endswith(word_suffix) for token in tokens])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_binary_array(texts)
        data = np.frombuffer(data.tobytes().replace(b"\n", b" "), np.uint8)
        is_word_start = data == ord(" ")
        punct_positions = 1 + np.flatnonzero(
            np.frombuffer(data[1:].tobytes().translate(_ENDS_LETTERS), bool)
        )
        is_word_start[punct_positions] = _IS_LETTER[data[punct_positions - 1]]
        return self._memo.encode(data, offsets, is_word_start, self._encode_words)

    def _encode_words(self, raw_words: pa.Array) -> pa.ListArray:
        words = [
            word.lstrip().decode("utf-8", "replace")
            for word in raw_words.to_numpy(zero_copy_only=False)
        ]
        is_plain = np.array(
            [bool(word) and self._letters.issuperset(word) for word in words]
        )
        normalized = " ".join(compress(words, is_plain)).translate(self._spellings)
        ids = np.array(
            self._model_alone.encode_batch_fast([normalized], add_special_tokens=False)[
                0
            ].ids,
            np.int32,
        )
        plain_ids = build_list_array(
            ids, np.append(0, 1 + np.flatnonzero(self._ends_word[ids]))
        )
        fallback_ids = pa.array(
            list(map(self._ids, compress(words, ~is_plain))), _ID_LISTS
        )
        original_order = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_ids, fallback_ids]).take(original_order)

    @cached_property
    def _model_alone(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer(self._tokenizer.model)
        tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.WhitespaceSplit()
        return tokenizer
