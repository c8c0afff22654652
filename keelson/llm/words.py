"""Hashes the words of whole batches of texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_SEPARATOR = 255  # never a byte of UTF-8 text
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def byte_classes(separators: bytes) -> np.ndarray:
    """What each byte counts as: A-Z as a-z, separators as the end of a word."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    table[list(separators)] = _SEPARATOR
    return table


WHITE_SPACE = byte_classes(b" \t\n\v\f\r")


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _factor_powers(count: int) -> np.ndarray:
    global _powers
    if count > len(_powers):
        _powers = np.cumprod(np.full(2 * count, _FACTOR)) * np.uint64(0xD6E8FEB86659FD93)
    return _powers


def hashed_words(texts: pa.Array, classes: np.ndarray = WHITE_SPACE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of texts: the 64-bit hashes of their words, and the word offset at
    which each text begins, with the total at the end.  NULL counts as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset:binary.offset + len(binary) + 1]
    data = np.frombuffer(binary.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(binary):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        begins = offsets[first:last + 1] - offsets[first]
        chars = classes[data[offsets[first]:offsets[last]]]
        inside = chars != _SEPARATOR
        after_gap = np.ones(len(chars) + 1, bool)
        after_gap[1:] = ~np.append(inside, False)[:-1]
        after_gap[begins] = True  # a text's first character never continues a word
        starts = np.flatnonzero(inside & after_gap[:-1])
        if len(starts):
            at = np.arange(len(chars)) - np.repeat(starts, np.diff(np.append(starts, len(chars)))) if (
                starts[0] == 0) else np.arange(len(chars)) - np.repeat(
                np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(chars)]])))
            terms = (chars.astype(np.uint64) + np.uint64(1)) * _factor_powers(int(at.max()) + 1)[at]
            terms[~inside] = 0
            hashes = mix(np.add.reduceat(terms, starts))
        else:
            hashes = np.empty(0, np.uint64)
        yield hashes, np.searchsorted(starts, begins)
        first = last


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; fewer words make
    one run, none make none."""
    runs = max(1, len(words) - width + 1) if len(words) else 0
    total = np.full(runs, np.uint64(min(len(words), width)))
    for i in range(min(len(words), width)):
        total = mix(total + words[i:i + runs])
    return np.unique(total)
