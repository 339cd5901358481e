"""Packing tokenised documents into training sequences with few gaps."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from keyline.llm.batches import text_slices
from keyline.llm.token_ids import id_encoder
from keyline.llm.vocabulary import load_vocabulary

#: Pieces packed together by one task.
GROUP_PIECES = 4096


def cut_documents(docs: DataFrame, vocabulary: Broadcast[bytes], context: int = 2048, end_id: int = 0,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise texts and cut those longer than a sequence.

    Gives (key, piece, start, length, ids): ids are little-endian unsigned
    32-bit integers, an end id last. Pieces of a cut document have ``context``
    tokens, but for the first, which takes the rest. A null or empty text is one
    piece holding the end id.
    """
    end = np.array([end_id], "<u4").tobytes()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = id_encoder(vocabulary.value)
        for batch, texts in text_slices(batches):
            source, piece, start, ids = [], [], [], []
            for row, data in enumerate(encoder.encode(texts)):
                data += end
                size = len(data) // 4
                cuts = [0, *range(size % context or context, size + 1, context)] if size > context else [0, size]
                for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    source.append(row)
                    piece.append(number)
                    start.append(a)
                    ids.append(data[4 * a : 4 * b])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(source)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                [key, "piece", "start", "length", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(rows, f"`{key}` {kind}, piece int, start bigint, length bigint, ids binary")


def best_two_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Pack items into bins; gives each item's bin and its offset there.

    A bin is filled greedily with the longest item that still fits. If a gap
    stays, the bin's smallest item goes back and two unpacked items take its
    place whenever together they fill the widened gap more tightly.

    The lengths still unpacked are the bits of one integer, ``there``, and
    ``mirrored`` holds them counted from ``capacity`` down, so that shifting one
    against the other shows all pairs with a given sum at once.
    """
    waiting: dict[int, list[int]] = {}
    for item, length in enumerate(lengths):
        if not 0 < length <= capacity:
            raise ValueError(f"an item of length {length} does not fit a bin of {capacity}")
        waiting.setdefault(length, []).append(item)
    there = sum(1 << length for length in waiting)
    mirrored = sum(1 << (capacity - length) for length in waiting)

    def take(length: int) -> int:
        nonlocal there, mirrored
        item = waiting[length].pop()
        if not waiting[length]:
            there ^= 1 << length
            mirrored ^= 1 << (capacity - length)
        return item

    def put_back(item: int) -> None:
        nonlocal there, mirrored
        length = lengths[item]
        waiting[length].append(item)
        there |= 1 << length
        mirrored |= 1 << (capacity - length)

    bins, offsets, number = [0] * len(lengths), [0] * len(lengths), 0
    while there:
        gap, chosen = capacity, []
        while fitting := there & ((2 << gap) - 1):
            length = fitting.bit_length() - 1
            chosen.append(take(length))
            gap -= length
        smallest = lengths[chosen[-1]]
        for total in range(gap + smallest, smallest, -1) if gap else ():
            pairs = there & (mirrored >> (capacity - total))
            if total % 2 == 0 and pairs >> (total // 2) & 1 and len(waiting[total // 2]) < 2:
                pairs ^= 1 << (total // 2)
            if pairs:
                longer = pairs.bit_length() - 1
                back = chosen.pop()
                chosen += [take(longer), take(total - longer)]
                put_back(back)
                break
        offset = 0
        for item in chosen:
            bins[item], offsets[item] = number, offset
            offset += lengths[item]
        number += 1
    return bins, offsets


def pack_pieces(pieces: DataFrame, context: int = 2048, length: str = "length", group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row, by best-two-fit over its length.

    Rows are dealt by hash to groups of about ``group_pieces``, each packed by
    one task; a group leaves at most about one sequence partly filled. Rows keep
    all columns; existing columns of these two names are replaced. Rows with a
    length outside 1..``context`` are an error. ``pieces`` is read twice.
    """
    pieces = pieces.drop("sequence_id", "offset")
    groups = max(1, math.ceil(pieces.count() / group_pieces))
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.drop_columns(["_group"])
        bins, offsets = best_two_fit(table[length].to_pylist(), context)
        ids = np.array(bins, np.int64) + (key[0].as_py() << 32)
        return table.append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offsets, pa.int64()))

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)).cast(IntegerType()))
    return dealt.groupBy("_group").applyInArrow(pack, schema)


def pack_documents(docs: DataFrame, vocabulary: Broadcast[bytes]) -> DataFrame:
    """Place every document's pieces in 2048-token sequences, with a checksum of each piece's ids."""
    pieces = cut_documents(docs, vocabulary)
    placed = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(placed.checkpoint())


def document_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), load_vocabulary(spark, "byte_bpe_50k.json"))
