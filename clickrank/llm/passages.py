"""Split text into passages so that it can be processed in chunks.

Words and n-grams use about thirty times the memory of their source text, so materializing them all at once for a very
long document would run a task out of memory.
"""

import re
from collections.abc import Iterator
from itertools import chain

PASSAGE_BYTES = 1 << 20

_WHITESPACE_REGEX = re.compile(rb"\s")


def passages(text: bytes) -> Iterator[bytes]:
    """Yield ``text`` as one or more chunks, ending each at the first ASCII whitespace after ``PASSAGE_BYTES``."""
    start = 0
    while match := _WHITESPACE_REGEX.search(text, start + PASSAGE_BYTES):
        yield text[start : match.end()]
        start = match.end()
    yield text[start:]


def stream_words(text: bytes) -> Iterator[bytes]:
    """Iterate over the words of ``text.split()``, keeping only one passage's words in memory at a time."""
    return chain.from_iterable(map(bytes.split, passages(text)))
