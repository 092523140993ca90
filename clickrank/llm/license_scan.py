"""License notice detection using conditional compression.

The words around each cue keyword form a candidate block, which is compressed with each template as a Zstandard
dictionary. The more bytes a template saves, the more of its wording the block contains. Compression cannot distinguish
version 2 from version 3, so the top-ranked templates are verified by word-level alignment with the text.

Case, punctuation, comment markers and line breaks are ignored. The scan is a single pass with no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_sort

from clickrank.llm.batches import map_values
from clickrank.llm.columns import encode_utf8
from clickrank.llm.license_templates import (
    LICENSE_KEYWORDS,
    NEGATIONS,
    QUALIFIERS,
    TEMPLATES,
)

_WORD_REGEX = re.compile(r"[^\W_]+")
_BLOCK_MARGIN = 12
_MIN_SAVED_BYTES = 4
# Negative levels disable entropy coding of literals, so any savings come from matches alone.
_COMPRESSION_LEVEL = -1
_NOTICES_SCHEMA = (
    "array<struct<license: string, start: long, end: long, saved_bytes: int, similarity: double, "
    "differences: array<struct<expected: string, found: string>>>>"
)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    cues: Sequence[str] = LICENSE_KEYWORDS,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, sorted distinct ``licenses`` and ``notices`` per row, including duplicate rows and null ids.

    ``templates`` holds (license, text) pairs. Each notice contains its ``license``, its ``start`` and exclusive ``end``
    in code points, the ``saved_bytes`` used to rank it, and its ``differences`` from the template as ``expected`` and
    ``found`` words, either of which may be null. ``similarity`` is 1 - differences / template words.
    Ties go to the first template. Null or empty text has no notices.
    """
    notices = map_values(
        encode_utf8(),
        _Scanner(templates, cues, min_similarity).notices,
        _NOTICES_SCHEMA,
    )
    licenses = array_sort(array_distinct("notices.license"))
    return docs.select("doc_id", notices.alias("notices")).select(
        "doc_id", licenses.alias("licenses"), "notices"
    )


class _Template(NamedTuple):
    license: str
    words: list[str]
    naming_words: frozenset[str]


class _Match(NamedTuple):
    template: _Template
    saved_bytes: int
    start: int
    end: int
    differences: list[tuple[str | None, str | None]]

    @property
    def similarity(self) -> float:
        return (len(self.template.words) - len(self.differences)) / len(
            self.template.words
        )

    @property
    def evidence(self) -> int:
        return len(self.template.words) - 2 * len(self.differences)

    @property
    def changes_the_terms(self) -> bool:
        return any(
            expected in self.template.naming_words
            or {expected, found} & (NEGATIONS | QUALIFIERS)
            for expected, found in self.differences
        )


class _Scanner:
    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        cues: Sequence[str],
        min_similarity: float,
    ):
        self._templates = [
            _Template(name, _words(text), frozenset(_words(name)))
            for name, text in templates
        ]
        self._cues = tuple(cue.lower() for cue in cues)
        self._min_similarity = min_similarity
        for template in self._templates:
            if not any(word.startswith(self._cues) for word in template.words):
                raise ValueError(
                    f"a template of {template.license} contains no cue, so it could never be found"
                )

    def notices(self, data: bytes) -> list[tuple]:
        text = data.decode(errors="replace")
        lowercase_text = text.lower()
        if not any(cue in lowercase_text for cue in self._cues):
            return []
        matches = list(self._matches(_words(text)))
        word_spans = (
            [word.span() for word in _WORD_REGEX.finditer(text)] if matches else []
        )
        return [
            (
                match.template.license,
                word_spans[match.start][0],
                word_spans[match.end - 1][1],
                match.saved_bytes,
                match.similarity,
                match.differences,
            )
            for match in matches
        ]

    def _matches(self, words: list[str]) -> Iterator[_Match]:
        search_start = 0
        for position, word in enumerate(words):
            if position >= search_start and word.startswith(self._cues):
                if match := self._best_match(words, position, search_start):
                    yield match
                    search_start = match.end

    def _best_match(
        self, words: list[str], cue_pos: int, search_start: int
    ) -> _Match | None:
        """Verify templates in descending order of bytes saved, stopping below half the best match's savings."""
        best = None
        for savings, template in self._ranked(
            words[
                max(cue_pos - _BLOCK_MARGIN, search_start) : cue_pos + _BLOCK_MARGIN + 1
            ]
        ):
            if savings < (best.saved_bytes / 2 if best else _MIN_SAVED_BYTES):
                break
            radius = round(len(template.words) * (2 - self._min_similarity))
            offset = max(cue_pos - radius, search_start)
            start, end, differences = _align(
                template.words, words[offset : cue_pos + radius + 1], cue_pos - offset
            )
            match = _Match(template, savings, offset + start, offset + end, differences)
            is_negated = match.start > 0 and words[match.start - 1] in NEGATIONS
            is_valid = (
                match.similarity >= self._min_similarity
                and not match.changes_the_terms
                and not is_negated
            )
            if is_valid and (not best or match.evidence > best.evidence):
                best = match
        return best

    def _ranked(self, block: list[str]) -> list[tuple[int, _Template]]:
        data = " ".join(block).encode()
        baseline_size, *sizes = (
            len(compressor.compress(data)) for compressor in self._compressors
        )
        return sorted(
            zip((baseline_size - size for size in sizes), self._templates),
            key=lambda entry: -entry[0],
        )

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        """A baseline compressor with no dictionary, followed by one compressor per template."""
        dictionaries = (
            zstandard.ZstdCompressionDict(
                " ".join(template.words).encode(), zstandard.DICT_TYPE_RAWCONTENT
            )
            for template in self._templates
        )
        return [
            zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dictionary)
            for dictionary in (None, *dictionaries)
        ]


def _words(text: str) -> list[str]:
    return list(map(str.lower, _WORD_REGEX.findall(text)))


def _align(
    template: list[str], words: list[str], cue_pos: int
) -> tuple[int, int, list[tuple[str | None, str | None]]]:
    """Return (start, end, differences) for the span around ``cue_pos`` with minimum edit distance to ``template``."""
    columns = np.arange(len(words) + 1)
    word_array = np.array(words, dtype=object)
    distances = [np.maximum(columns - cue_pos, 0)]
    for expected in template:
        row = distances[-1] + 1
        row[1:] = np.minimum(row[1:], distances[-1][:-1] + (word_array != expected))
        distances.append(np.minimum.accumulate(row - columns) + columns)

    end = cue_pos + 1 + int(distances[-1][cue_pos + 1 :].argmin())
    remaining = len(template)
    start = end
    differences = []
    while remaining or start > cue_pos:
        expected = template[remaining - 1]
        found = words[start - 1]
        if (
            remaining
            and start
            and distances[remaining][start]
            == distances[remaining - 1][start - 1] + (expected != found)
        ):
            remaining, start = remaining - 1, start - 1
        elif (
            remaining
            and distances[remaining][start] == distances[remaining - 1][start] + 1
        ):
            remaining, found = remaining - 1, None
        else:
            start, expected = start - 1, None
        if expected != found:
            differences.append((expected, found))
    return start, end, differences[::-1]
