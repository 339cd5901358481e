"""Per-task tables of distinct text chunks.

Running text repeats its words, so a tokenizer's work is done once for each
distinct chunk and the results are joined back by position. A chunk is a run of
white space with the word behind it. Tokenizers that split at the start of white
space treat every chunk alone exactly as they treat it inside its text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from typing import Any

#: Characters with Unicode's White_Space property, as a regular expression class body.
WHITE_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_CHUNK = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")


#: Longer chunks are solved each time: they seldom repeat, and text without spaces is one chunk.
LONGEST_CHUNK = 128
#: About what a chunk takes in a table besides its characters, and each character with its ids.
CHUNK_BYTES, CHARACTER_BYTES = 200, 5


class ChunkMemory:
    """Values of distinct chunks, within about ``limit_bytes``; when full it starts afresh."""

    def __init__(self, limit_bytes: int):
        self._limit, self._bytes = limit_bytes, 0
        self._values: dict[str, Any] = {}

    def join(self, texts: list[list[str]], distinct: set[str], solve: Callable[[list[str]], Iterable[Any]]) -> list[list[Any]]:
        """For each text, given as chunks, their values; ``solve`` is asked for those not known yet."""
        missing = list(distinct.difference(self._values))
        self._bytes += sum(map(len, missing)) * CHARACTER_BYTES + len(missing) * CHUNK_BYTES
        if self._bytes > self._limit:
            missing, self._values, self._bytes = list(distinct), {}, 0
        self._values.update(zip(missing, solve(missing), strict=True))
        value = self._values.__getitem__
        found = [list(map(value, chunks)) for chunks in texts]
        for chunk in missing:
            if len(chunk) > LONGEST_CHUNK:
                del self._values[chunk]
                self._bytes -= len(chunk) * CHARACTER_BYTES + CHUNK_BYTES
        return found


class ChunkTable:
    """Solves each distinct chunk of the texts once, as far as its memory goes.

    ``solve`` takes a list of chunks and returns their values in order.
    ``special`` are strings that the tokenizer cuts out of a text before anything else.
    """

    def __init__(self, solve: Callable[[list[str]], list[Any]], special: tuple[str, ...] = (), limit_bytes: int = 350_000_000):
        self._solve, self._memory = solve, ChunkMemory(limit_bytes)
        # A cut before a single space is exact unless white space goes on behind that space.
        ends = "|".join([f"[{WHITE_SPACE}]", "$", *map(re.escape, special)])
        self._unsure = re.compile(f" (?:{ends})").match

    def values(self, texts: list[str]) -> list[list[Any]]:
        """For each text, the values of its chunks in order."""
        found = [text.replace(" ", "\0 ").split("\0") if "\0" not in text else _CHUNK.findall(text) for text in texts]
        distinct = set().union(*found)
        if unsure := {chunk for chunk in distinct if self._unsure(chunk)}:
            found = [chunks if unsure.isdisjoint(chunks) else _CHUNK.findall(text) for chunks, text in zip(found, texts, strict=True)]
            distinct = set().union(*found)
        return self._memory.join(found, distinct, self._solve)
