"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

Sorted by Gray rank, neighbouring fingerprints share many bits. The index
factors the bits that all fingerprints below a node share into that node. A
search adds up differences from the root down and drops a whole group once they
exceed the limit. Distinct fingerprints are dealt by ranges of Gray rank; the
shared bits of each range are the upper nodes, known to every task, and tell
which ranges a fingerprint has to visit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.batches import text_slices
from keyline.llm.components import components, local_forest

#: Fingerprints of one range. Larger ranges mean fewer visits between ranges.
RANGE_FINGERPRINTS = 50_000
_OPEN_LINKS = 2_000_000
_FAN_OUT = 8
_ALL = np.uint64(2**64 - 1)


def fingerprint(text: str, shingle_words: int, seed: int = 42) -> int:
    """SimHash of a text's word shingles; a bit is 1 if more than half the shingle hashes have it.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A
    text of fewer words is one shingle; a text without words gives 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])[: len(words) - size + 1].tolist()
    stops = (ends[size - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, stops)], "<u8")
    ones = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 65_536):
        some = hashes[first : first + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


class GrayIndex:
    """A tree over bit patterns in Gray order; each node holds the shared bits its parent lacks."""

    def __init__(self, patterns: np.ndarray, masks: np.ndarray):
        levels = [(patterns & masks, masks)]
        while len(levels[-1][0]) > 1:
            patterns, masks = levels[-1]
            first = np.arange(0, len(patterns), _FAN_OUT)
            ones = np.bitwise_and.reduceat(patterns | ~masks, first)
            zeros = np.bitwise_and.reduceat(~patterns | ~masks, first)
            shared = np.bitwise_and.reduceat(masks, first) & (ones | zeros)
            levels.append((patterns[first] & shared, shared))
        self._levels = levels[::-1]

    def search(self, queries: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """(query row, pattern row) of all pairs that differ in at most ``most`` of the pattern's bits."""
        query, node = np.arange(len(queries)), np.zeros(len(queries), np.int64)
        differing = np.zeros(len(queries), np.int64)
        known = np.zeros(1, np.uint64)  # masks of the level above
        for depth, (patterns, masks) in enumerate(self._levels):
            if depth:
                query, differing = np.repeat(query, _FAN_OUT), np.repeat(differing, _FAN_OUT)
                node = (node[:, None] * _FAN_OUT + np.arange(_FAN_OUT)).reshape(-1)
                inside = node < len(patterns)
                query, node, differing = query[inside], node[inside], differing[inside]
            new = masks[node] & ~known[node // _FAN_OUT if depth else node]
            differing = differing + np.bitwise_count((queries[query] ^ patterns[node]) & new)
            near = differing <= most
            query, node, differing, known = query[near], node[near], differing[near], masks
        return query, node


def _gray_rank(bits):
    """Place of a 64-bit pattern in Gray order, as a bigint that sorts like an unsigned one."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits.bitwiseXOR(F.lit(-(2**63)))


def _unsigned(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)


def near_fingerprints(prints: DataFrame, most: int, ranges: int | None = None) -> DataFrame:
    """Link distinct fingerprints, (bits, head), that differ in at most ``most`` bits: edges (a, b) between heads.

    The edges join exactly the heads that chains of links connect; links that add
    no connection within a range are left out.
    """
    ranges = ranges or max(1, math.ceil(prints.count() / RANGE_FINGERPRINTS))
    ranked = prints.select("bits", "head", _gray_rank(F.col("bits")).alias("rank"))
    shares = [i / ranges for i in range(1, ranges)]
    borders = ranked.agg(F.percentile_approx("rank", shares, 100 * ranges + 10_000)).first()[0] if shares else None

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home = np.searchsorted(np.array(borders or [], np.int64), batch["rank"].to_numpy()).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["bits"], batch["head"], pa.array(home)], ["bits", "head", "home"])

    dealt = ranked.mapInArrow(deal, "bits bigint, head bigint, home int")
    nodes = dealt.groupBy("home").agg(F.bit_and("bits").alias("ones"), F.bit_or("bits").alias("any")).orderBy("home").collect()
    homes = np.array([n.home for n in nodes], np.int32)
    ones, some = (np.array([n[i] for n in nodes], np.int64).view(np.uint64) for i in (1, 2))
    masks = ~(ones ^ some)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        upper = GrayIndex(ones, masks)
        for batch in batches:
            for first in range(0, batch.num_rows, 4096):
                rows = batch.slice(first, 4096)
                query, node = upper.search(_unsigned(rows.column(0)), most)
                home = rows.column(2).to_numpy()
                earlier = homes[node] <= home[query]  # each pair of ranges meets once, in the earlier one
                query, to = query[earlier], homes[node[earlier]]
                taken = rows.take(pa.array(query))
                yield pa.RecordBatch.from_arrays([taken.column(0), taken.column(1), pa.array(to == home[query]), pa.array(to)],
                                                 ["bits", "head", "member", "home"])

    def link(table: pa.Table) -> pa.Table:
        bits, member, head = _unsigned(table["bits"]), table["member"].to_numpy(), table["head"].to_numpy()
        members = np.flatnonzero(member)
        rank = bits[members]
        for shift in (1, 2, 4, 8, 16, 32):
            rank = rank ^ (rank >> np.uint64(shift))
        members = members[np.argsort(rank)]
        index = GrayIndex(bits[members], np.full(len(members), _ALL))
        every = label = np.arange(len(bits))
        links, waiting = [], 0
        for first in range(0, len(bits), 1024):
            query, found = index.search(bits[first : first + 1024], most)
            pairs = np.stack([query + first, members[found]])
            links.append(pairs[:, pairs[0] != pairs[1]])
            waiting += links[-1].shape[1]
            if waiting > _OPEN_LINKS or first + 1024 >= len(bits):
                label = local_forest(*np.concatenate([*links, np.stack([every, label])], axis=1), len(bits))
                links, waiting = [], 0
        tied = np.flatnonzero(label != every)
        return pa.table({"a": head[tied], "b": head[label[tied]]})

    visits = dealt.mapInArrow(visit, "bits bigint, head bigint, member boolean, home int")
    return visits.groupBy("home").applyInArrow(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, most: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents by fingerprint: (key, fingerprint, component_id).

    Documents link if their fingerprints differ in at most ``most`` bits;
    ``component_id`` is the smallest key reachable over links, a document's own
    included. Texts without words (null and empty ones too) have fingerprint zero
    and link like any other. Every row gives one row. Keys are whole numbers; a
    null key has no component unless others share its fingerprint. Other columns
    are not read.
    """

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            bits = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], ["id", "bits"])

    found = docs.select(F.col(key).cast("bigint"), text).mapInArrow(prints, "id bigint, bits bigint").checkpoint()
    heads = found.groupBy("bits").agg(F.min("id").alias("head")).where("head is not null").checkpoint()
    groups = components(near_fingerprints(heads, most))
    named = heads.join(groups, F.col("head") == F.col("node"), "left").select("bits", F.coalesce("component", "head").alias("component_id"))
    return found.join(named, "bits", "left").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most two differing bits."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
