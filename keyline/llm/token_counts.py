"""Token counts of whole texts by byte-pair merging, without producing token ids."""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.batches import text_slices
from keyline.llm.chunks import ChunkTable
from keyline.llm.vocabulary import load_vocabulary

#: How byte-level vocabularies split a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class MergeCounter:
    """Counts the tokens of a text under a byte-level byte-pair vocabulary."""

    def __init__(self, vocabulary: bytes):
        spec = json.loads(vocabulary)
        ids = spec["model"]["vocab"]
        self._start = [ids[symbol] for _, symbol in sorted(byte_symbols().items())]
        # (left id, right id) -> (rank, merged id), each pair packed into one integer.
        self._merges = {ids[a] << 32 | ids[b]: rank << 32 | ids[a + b] for rank, (a, b) in enumerate(spec["model"]["merges"])}
        self._special = tuple(token["content"] for token in spec["added_tokens"])
        self._cut = regex.compile("|".join(map(regex.escape, self._special)) or r"(?!)")
        self._words = regex.compile(WORDS)
        self._known: dict[str, int] = {}
        self._table = ChunkTable(self._count_chunks, self._special)

    def count_word(self, word: bytes) -> int:
        """Initial symbols minus merges: pop the lowest-rank adjacent pair until none is left.

        Symbols form a linked list over positions. A popped pair is stale, and
        skipped, when its two symbols have changed since it was pushed.
        """
        symbols = [self._start[b] for b in word]
        size, merges = len(symbols), self._merges
        following, previous = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(merge, i) for i in range(size - 1) if (merge := merges.get(symbols[i] << 32 | symbols[i + 1])) is not None]
        heapq.heapify(heap)
        left = size
        while heap:
            merge, i = heapq.heappop(heap)
            j = following[i]
            if j >= size or symbols[i] < 0 or merges.get(symbols[i] << 32 | symbols[j]) != merge:
                continue
            symbols[i], symbols[j] = merge & 0xFFFFFFFF, -1
            left -= 1
            following[i] = after = following[j]
            if after < size:
                previous[after] = i
                if (pair := merges.get(symbols[i] << 32 | symbols[after])) is not None:
                    heapq.heappush(heap, (pair, i))
            before = previous[i]
            if before >= 0 and (pair := merges.get(symbols[before] << 32 | symbols[i])) is not None:
                heapq.heappush(heap, (pair, before))
        return left

    def _count_chunks(self, chunks: list[str]) -> list[int]:
        if len(self._known) > 500_000:
            self._known = {}
        known, out = self._known, []
        for chunk in chunks:
            parts = self._cut.split(chunk)
            total = len(parts) - 1
            for part in parts:
                for word in self._words.findall(part):
                    count = known.get(word)
                    if count is None:
                        count = self.count_word(word.encode())
                        if len(word) < 50:
                            known[word] = count
                    total += count
            out.append(total)
        return out

    def count(self, texts: list[str]) -> list[int]:
        return [sum(values) for values in self._table.values(texts)]


@lru_cache(maxsize=1)
def _counter(vocabulary: bytes) -> MergeCounter:
    return MergeCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary: Broadcast[bytes], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Count each text's bytes and tokens: (key, n_bytes, n_tokens).

    Every row gives one row, repeated rows included. A null text counts as empty
    (0 bytes, 0 tokens); a null key is kept. Other columns are not read. Special
    strings of the vocabulary inside a text count as one token each.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary.value)
        for batch, texts in text_slices(batches):
            sizes = pa.array([len(t.encode()) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(counter.count(texts), pa.int64())], [key, "n_bytes", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(rows, f"`{key}` {kind}, n_bytes bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a 512-token context."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    counts = count_tokens(docs, load_vocabulary(spark, "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)
