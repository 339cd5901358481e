"""Token ids of a corpus as compact binary files, and their reading.

A folder of ids is a Parquet table. Each row, a segment, holds whole documents
in ascending key order: their keys and lengths, and all their ids coded by the
adaptive range coder in ``range_coder``. Spark's writer makes the files appear
whole or not at all, on any store.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.batches import text_slices
from keyline.llm.range_coder import decode, encode
from keyline.llm.token_ids import id_encoder
from keyline.llm.vocabulary import load_vocabulary
from keyline.session import job_dir

#: Ids after which a segment is closed; a document is never split between segments.
SEGMENT_IDS = 4_000_000


def write_ids(docs: DataFrame, vocabulary: Broadcast[bytes], folder: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Tokenise whole texts and write their ids to a new ``folder``, ``end_id`` behind each document.

    Keys are whole numbers; null keys come first, and rows of one key follow each
    other by text. A null or empty text is the end id alone. No rows give an
    empty folder of ids. Other columns are not read.
    """
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = id_encoder(vocabulary.value), TaskContext.get().partitionId()
        keys, ids, waiting, before = [], [], 0, 0

        def close() -> pa.RecordBatch:
            nonlocal keys, ids, waiting, before
            row = {"part": part, "before": before, "keys": keys, "lengths": [len(x) // 4 for x in ids],
                   "ids": encode(np.frombuffer(b"".join(ids), "<u4"))}
            before += waiting
            keys, ids, waiting = [], [], 0
            return pa.RecordBatch.from_pylist([row], schema)

        for batch, texts in text_slices(batches):
            for doc, data in zip(batch.column(0).to_pylist(), encoder.encode(texts)):
                keys.append(doc)
                ids.append(data + end)
                waiting += len(data) // 4 + 1
                if waiting >= SEGMENT_IDS:
                    yield close()
        if keys:
            yield close()

    schema = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("keys", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("ids", pa.binary())])
    ordered = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text")).repartitionByRange("key")
    (ordered.sortWithinPartitions("key", "text")
     .mapInArrow(segments, "part int, before bigint, keys array<bigint>, lengths array<bigint>, ids binary")
     .write.option("compression", "uncompressed").parquet(folder))


def read_ids(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """Documents of a folder of ids: (key, start, n_tokens, ids).

    ``start`` counts the ids of all documents before. ``ids`` are little-endian
    unsigned 32-bit integers, the end id last. Damaged blocks are an error.
    """
    files = spark.read.schema("part int, before bigint, keys array<bigint>, lengths array<bigint>, ids binary").parquet(folder)
    # One number for each file written; the sums give every file its first place.
    sizes = files.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda total, n: total + n))).orderBy("part").collect()
    first = dict(zip([part for part, _ in sizes], np.cumsum([0, *(size for _, size in sizes)]).tolist()))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, before, keys, lengths, data in map(dict.values, batch.to_pylist()):
                ids, ends = decode(data).tobytes(), np.cumsum(lengths)
                for at in range(0, len(keys), 1000):
                    some = slice(at, at + 1000)
                    size, end = np.array(lengths[some]), ends[some]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[some], pa.int64()), pa.array(end - size + before + first[part]), pa.array(size),
                         pa.array([ids[4 * a : 4 * b] for a, b in zip(end - size, end)], pa.binary())],
                        [key, "start", "n_tokens", "ids"])

    return files.mapInArrow(documents, f"`{key}` bigint, start bigint, n_tokens bigint, ids binary")


def document_id_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents' ids as files, read them back, and give each document's place and checksum."""
    folder = job_dir(spark, "token_ids")
    write_ids(spark.read.parquet(f"{tables}/documents.parquet"), load_vocabulary(spark, "word_bpe_49k.json"), folder, end_id=1)
    return read_ids(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
