"""Words and word shingles of a text as arrays of 64-bit fingerprints.

Fingerprints let whole batches of text be compared with vector operations
inside a task.  Two different words share one with probability 2**-64.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_U = np.uint64
_POWER_TABLE = 4096


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _U(0x9E3779B97F4A7C15))
_BASE = _U(0xD6E8FEB86659FD93)
_POWERS = np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(_POWER_TABLE - 1, _BASE)]))
_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_FOREIGN_PUNCTUATION = re.compile(r"[^\w\x00-\x7f]+")


def word_hashes(text: str) -> np.ndarray:
    """One fingerprint per word: a run of letters and digits, in lower case."""
    text = text.lower()
    if not text.isascii():
        text = _FOREIGN_PUNCTUATION.sub(" ", text)
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    at = np.flatnonzero(_WORD_BYTE[data])
    if not len(at):
        return np.empty(0, np.uint64)
    starts = np.concatenate([[0], np.flatnonzero(np.diff(at) != 1) + 1])
    offset = np.arange(len(at)) - np.repeat(starts, np.diff(starts, append=len(at)))
    return mix(np.add.reduceat(BYTE_VALUES[data[at]] * _POWERS[offset & (_POWER_TABLE - 1)], starts))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of every run of ``size`` words, in order."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, size):
        out *= _BASE
        out += words[k:n + k]
    return mix(out)


def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str]]:
    """``(id, text)`` of every row of two-column batches, one at a time, so
    that a batch of very long texts is not copied whole; null is empty."""
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        for i in range(batch.num_rows):
            yield ids[i].as_py(), texts[i].as_py() or ""
