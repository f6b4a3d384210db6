"""Words of texts as bytes, taken in slices so that long texts stay small in memory."""

from __future__ import annotations

import re
from collections.abc import Iterator

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_SLICE = 1 << 20


def split_words(text: bytes) -> Iterator[list[bytes]]:
    """The runs without ASCII white space, in lists of about a megabyte."""
    start = 0
    while start < len(text):
        gap = _SPACE.search(text, start + _SLICE)
        end = gap.start() if gap else len(text)
        yield text[start:end].split()
        start = end
