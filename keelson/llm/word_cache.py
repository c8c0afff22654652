"""Encodes texts word by word, remembering words already seen.

Both tokenizers used here cut a text into pieces that never reach over a white
space that follows other characters, so a text's ids are those of its words,
one after another.  Natural text repeats most words, which makes a look-up much
cheaper than encoding the word again.
"""

from __future__ import annotations

import re
from array import array
from collections import ChainMap
from collections.abc import Callable, Iterator
from itertools import chain

# The characters with Unicode's White_Space property.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACED_WORD = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
_BARE_WORD = re.compile(f"[^{WHITE_SPACE}]+")
_RUN_WITH_SPACE = re.compile(f"[{WHITE_SPACE}] ")
_SEPARATORS = re.compile("[\x1c-\x1f]")  # white space for str.split() alone


def spaced_words(text: str) -> list[str]:
    """Cut ``text`` before white space that follows another character."""
    if text[:1] == " " or _RUN_WITH_SPACE.search(text):
        return _SPACED_WORD.findall(text)
    first, *others = text.split(" ")
    return [first, *map(" ".__add__, others)]


def bare_words(text: str) -> list[str]:
    """The words of ``text`` without the white space around them."""
    return _BARE_WORD.findall(text) if _SEPARATORS.search(text) else text.split()


class WordCache:
    """Ids of texts, from the ids of their words.

    ``split`` cuts a text into words and ``encode_words`` gives the ids of each
    word of a list.  Ids are held and
    returned as the bytes of 32-bit little-endian integers, which join quickly
    and give Python's garbage collector nothing to follow.  The cache starts
    anew when it holds ``limit`` words, so its memory is bounded; words longer
    than ``longest`` characters are encoded but not kept.
    """

    def __init__(self, split: Callable[[str], list[str]],
                 encode_words: Callable[[list[str]], list[list[int]]],
                 limit: int = 1_000_000, longest: int = 64):
        self.split, self.encode_words, self.limit, self.longest = split, encode_words, limit, longest
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; words new to the cache are encoded together."""
        if len(self.known) > self.limit:
            self.known = {}
        known, rare = self.known, {}
        split = [self.split(text) for text in texts]
        new = [w for w in dict.fromkeys(chain.from_iterable(split)) if w not in known]
        for word, ids in zip(new, self.encode_words(new) if new else []):
            (known if len(word) <= self.longest else rare)[word] = array("i", ids).tobytes()
        found = known if not rare else ChainMap(known, rare)
        return [b"".join(map(found.__getitem__, words)) for words in split]


def in_slices(texts: list, size: int = 64) -> Iterator[list]:
    """The texts in runs of ``size``, which bounds what is held split at once."""
    for first in range(0, len(texts), size):
        yield texts[first:first + size]
