"""Token ids of whole texts, as the ``tokenizers`` library gives them."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from keyline.llm.chunks import ChunkTable


class IdEncoder:
    """Encodes each distinct chunk once and joins the ids back by position.

    Holds for vocabularies whose splitting rule never joins the end of a word
    with the white space behind it. No begin, end or other tokens are added;
    special strings inside a text become their own ids, as the library does.
    """

    def __init__(self, vocabulary: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
        self._tokenizer = Tokenizer.from_str(vocabulary.decode())
        added = self._tokenizer.get_added_tokens_decoder()
        self._break_id, token = next(iter(added.items()))
        self._break = token.content
        special = tuple(t.content for t in added.values())
        self._has_special = lambda chunk: any(s in chunk for s in special)
        self._table = ChunkTable(self._solve, special)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _solve(self, chunks: list[str]) -> list[bytes]:
        """Ids of each chunk as little-endian integers; many chunks go to the library as one text."""
        out = [b""] * len(chunks)
        plain = []
        for i, chunk in enumerate(chunks):
            if self._has_special(chunk):
                out[i] = self._ids(chunk).tobytes()
            else:
                plain.append(i)
        for first in range(0, len(plain), 20_000):
            some = plain[first : first + 20_000]
            ids = self._ids(self._break.join([chunks[i] for i in some]))
            ends = np.append(np.flatnonzero(ids == self._break_id), len(ids)) * 4
            data, start = ids.tobytes(), 0
            for i, end in zip(some, ends.tolist(), strict=True):
                out[i] = data[start:end]
                start = end + 4
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        return [b"".join(values) for values in self._table.values(texts)]


@lru_cache(maxsize=2)
def id_encoder(vocabulary: bytes) -> IdEncoder:
    return IdEncoder(vocabulary)
