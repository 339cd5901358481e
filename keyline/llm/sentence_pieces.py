"""SentencePiece encoding and decoding through a table of distinct marked words."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from keyline.llm.batches import text_slices
from keyline.llm.chunks import ChunkMemory
from keyline.llm.vocabulary import load_vocabulary

#: The character that stands for a space inside pieces.
MARK = "▁"
_WORD = re.compile(f"[ {MARK}]*[^ {MARK}]+|[ {MARK}]+")


class WordSegmenter:
    """Segments each distinct marked word once.

    A word begins with its space mark, so words can be segmented alone if no
    piece holds a mark behind another character. A vocabulary that breaks this
    is refused.
    """

    def __init__(self, model: bytes, limit_bytes: int = 150_000_000):
        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        if any(MARK in piece.lstrip(MARK) for piece in pieces):
            raise ValueError("pieces of this vocabulary cross word marks")
        self._space = np.array([self.processor.piece_to_id(MARK)], np.int32).tobytes()
        self._end = np.array([self.processor.eos_id()], np.int32).tobytes()
        self._memory = ChunkMemory(limit_bytes)

    def _segment(self, words: list[str]) -> Iterator[bytes]:
        """Ids of words given without their leading mark, which the library puts back."""
        for word, ids in zip(words, self.processor.encode(words, num_threads=1), strict=True):
            yield np.array(ids, np.int32).tobytes() if word else self._space

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids and the end id, as native 32-bit integers."""
        found = []
        for text in texts:
            if not text:
                found.append([])
            elif "  " in text or MARK in text or text[0] == " " or text[-1] == " ":
                found.append([word[1:] for word in _WORD.findall(" " + text)])
            else:
                found.append(text.split(" "))
        return [b"".join(ids) + self._end for ids in self._memory.join(found, set().union(*found), self._segment)]


@lru_cache(maxsize=1)
def _segmenter(model: bytes) -> WordSegmenter:
    return WordSegmenter(model)


def encode_pieces(docs: DataFrame, model: Broadcast[bytes], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode each text: (key, ids array<int>), an end id last.

    Every row gives one row. A null or empty text gives the end id alone. Other
    columns are not read.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = _segmenter(model.value)
        for batch, texts in text_slices(batches):
            found = segmenter.encode(texts)
            ends = np.cumsum([0, *(len(ids) // 4 for ids in found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], [key, "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(rows, f"`{key}` {kind}, ids array<int>")


def decode_pieces(encoded: DataFrame, model: Broadcast[bytes], ids: str = "ids") -> DataFrame:
    """Replace the id column by the text it stands for, in column ``text``; null ids give null."""

    @F.pandas_udf("string")
    def texts(column):
        decode = _segmenter(model.value).processor.decode
        return column.map(lambda row: None if row is None else decode(row.tolist()))

    return encoded.withColumn("text", texts(ids)).drop(ids)


def piece_digests(docs: DataFrame, model: Broadcast[bytes], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode each text at once: (key, n_tokens, ids_sha256, decoded_sha256).

    The digests are of the ids in decimal, joined by spaces, and of the decoded
    text. Rows and empty texts are treated as in ``encode_pieces``.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = _segmenter(model.value)
        for batch, texts in text_slices(batches):
            counts, digests, decoded = [], [], []
            for found in segmenter.encode(texts):
                ids = np.frombuffer(found, np.int32).tolist()
                counts.append(len(ids))
                digests.append(hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
                decoded.append(hashlib.sha256(segmenter.processor.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(digests), pa.array(decoded)],
                                             [key, "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(rows, f"`{key}` {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_piece_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Length and digest of every document's piece ids, and the digest of the text they decode to."""
    return piece_digests(spark.read.parquet(f"{tables}/documents.parquet"), load_vocabulary(spark, "piece_bpe_32k.model"))
