"""Removal of passages that occurred earlier in the corpus, by suffix automata.

A passage is a window of consecutive words. Windows are judged by matching
statistics: a text streams through a suffix automaton of earlier text, and where
the longest match reaches the window's length, the window is a repeat.

The corpus is its own reference and has no size bound, so its automata are not
sent to all tasks. Every window names an anchor instead: of the short word runs
in it, the one with the smallest hash. Equal windows name equal anchors. The
corpus splits into shards by anchor; a shard's automaton and all text that can
match it meet in one task. Only text around anchors that occur twice or more is
sent there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.batches import text_slices
from keyline.llm.suffix_automaton import SuffixAutomaton

WINDOW_WORDS = 20
ANCHOR_WORDS = 6
#: Places of an anchor above which each of its windows becomes a shard of its own.
FREQUENT = 1000
_WAITING = 50_000
_FACTORS = np.random.default_rng(11).integers(2**63, size=64, dtype=np.uint64) | np.uint64(1)


def split_words(text: str) -> list[bytes]:
    """Runs of anything but ASCII white space."""
    return text.encode().split()


def find_anchors(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """The place of each window's anchor, and the hashes of the word runs at all places."""
    run = min(ANCHOR_WORDS, window)
    if len(words) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = len(words) - run + 1
    runs = sum(hashes[i : i + size] * _FACTORS[i] for i in range(run))
    runs = (runs ^ (runs >> np.uint64(32))) * _FACTORS[-1]
    runs ^= runs >> np.uint64(29)
    first = np.lib.stride_tricks.sliding_window_view(runs, window - run + 1).argmin(axis=1)
    return first + np.arange(len(first)), runs


def _groups(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First window and number of windows of each anchor place."""
    first = np.flatnonzero(np.diff(places, prepend=-1))
    return first, np.diff(first, append=len(places))


def repeated_anchors(docs: DataFrame, window: int) -> DataFrame:
    """Places of anchors that occur more than once, by document: (id, places, frequent)."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            rows, found, at = [], [], []
            for row, text in enumerate(texts):
                places, runs = find_anchors(split_words(text), window)
                places = places[_groups(places)[0]]
                rows.append(np.full(len(places), row))
                found.append(runs[places])
                at.append(places)
            ids = batch.column(0).take(pa.array(np.concatenate(rows)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), ids, pa.array(np.concatenate(at), pa.int32())],
                                             ["anchor", "id", "place"])

    every = docs.select("id", "text").mapInArrow(anchors, "anchor bigint, id bigint, place int")
    shared = every.groupBy("anchor").agg(F.count("*").alias("places")).where("places > 1").select("anchor", (F.col("places") > FREQUENT).alias("frequent"))
    shared = shared.checkpoint()  # Spark splits a frequent anchor's places only if both sides are shuffled for the join itself
    return every.join(shared, "anchor").groupBy("id").agg(
        F.collect_list("place").alias("places"), F.collect_list(F.when(F.col("frequent"), F.col("place"))).alias("frequent"))


def _shard_text(window: int):
    """Cut out the text around shared anchors: (anchor, id, start, words), keeping the first of equal ones met so far."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first: dict[tuple[int, bytes], tuple[int, int]] = {}

        def send() -> pa.RecordBatch:
            keys, places = list(first), list(first.values())
            first.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in keys], pa.int64()), pa.array([p[0] for p in places], pa.int64()),
                 pa.array([p[1] for p in places], pa.int32()), pa.array([k[1] for k in keys], pa.binary())],
                ["anchor", "id", "start", "words"])

        def note(anchor: int, words: list[bytes], doc: int, start: int) -> None:
            key = anchor, b" ".join(words)
            if key not in first or (doc, start) < first[key]:
                first[key] = doc, start

        for batch, texts in text_slices(batches):
            for doc, shared, frequent, text in zip(*(batch[name].to_pylist() for name in ("id", "places", "frequent")), texts):
                words = split_words(text)
                places, runs = find_anchors(words, window)
                starts, sizes = _groups(places)
                shared, frequent = set(shared), set(frequent)
                for start, size, place in zip(starts.tolist(), sizes.tolist(), places[starts].tolist()):
                    if place in frequent:
                        for i in range(start, start + size):
                            some = words[i : i + window]
                            note(xxhash.xxh64_intdigest(b" ".join(some)) - 2**63, some, doc, i)
                    elif place in shared:
                        note(int(runs[place].view(np.int64)), words[start : start + size + window - 1], doc, start)
                if len(first) > _WAITING:
                    yield send()
        yield send()

    return rows


def _judge(window: int):
    """Stream each shard's text, earliest first, through the automaton of what came before.

    Gives the windows that do not repeat: (id, start, fresh), a bit for each window from ``start`` on.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, seen, automaton, waiting = None, set(), None, None
        for batch in batches:
            ids, starts, masks = [], [], []
            for anchor, doc, start, text in zip(*(column.to_pylist() for column in batch.columns)):
                if anchor != shard:
                    shard, seen, automaton, waiting = anchor, set(), None, None
                if text in seen:
                    continue
                seen.add(text)
                words = text.split(b" ")
                fresh = (1 << (len(words) - window + 1)) - 1
                if waiting is not None:  # most shards end with their first text and need no automaton
                    automaton = automaton or SuffixAutomaton()
                    automaton.add(waiting)
                    for i, length in enumerate(automaton.matching_statistics(words)[window - 1 :]):
                        if length >= window:
                            fresh &= ~(1 << i)
                waiting = words
                if fresh:
                    ids.append(doc)
                    starts.append(start)
                    masks.append(fresh)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(masks, pa.int64())],
                                             ["id", "start", "fresh"])

    return rows


def _keep(window: int, spared: bool, others: list[str]):
    """Take the words of repeated windows out of each text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            sizes, removed, kept = [], [], []
            for shared, starts, masks, text in zip(*(batch[name].to_pylist() for name in ("places", "starts", "fresh")), texts):
                words = split_words(text)
                gone = np.zeros(len(words) + 1, np.int64)
                if shared:
                    places, _ = find_anchors(words, window)
                    repeat = np.isin(places, shared)
                    for start, mask in zip(starts or (), masks or ()):
                        for i in range(start, min(start + mask.bit_length(), len(repeat))):
                            if mask >> (i - start) & 1:
                                repeat[i] = False
                    first = np.flatnonzero(repeat)
                    np.add.at(gone, first, 1)
                    np.add.at(gone, first + window, -1)
                gone = np.cumsum(gone[:-1]) > 0
                sizes.append(len(words))
                removed.append(int(gone.sum()))
                if removed[-1]:
                    words = [words[i] for i in np.flatnonzero(~gone)]
                kept.append(text if spared and not removed[-1] else b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string()), *(batch[c] for c in others)],
                ["id", "n_words", "n_removed", "kept", *others])

    return rows


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, key: str = "doc_id", text: str = "text",
                   others: tuple[str, ...] = (), spared: bool = False) -> DataFrame:
    """Remove words covered by a window that starts earlier in the corpus: (key, n_words, n_removed, kept, *others).

    Earlier means in a document with a smaller key, or in the same document
    further up. Windows are judged on the input, not on what is left. ``kept``
    joins the words that stay by single spaces. Every row gives one row; null
    and empty texts have no words. Keys are whole numbers, a null key comes before
    all others; rows that share a key count as the same document. Windows have at
    most 60 words. ``others`` names columns to carry along; the rest are not read.
    """
    least = F.lit(-(2**63))
    carried = [f"other{i}" for i in range(len(others))]
    rows = docs.select(F.coalesce(F.col(key).cast("bigint"), least).alias("id"),
                       *(F.col(c).alias(name) for c, name in zip(others, carried)), F.col(text).alias("text"))
    shared = repeated_anchors(rows, window).checkpoint()
    # Both joins below need the same columns of the texts, so that Spark shuffles them once.
    around = rows.join(shared, "id").select("id", "places", "frequent", *carried, "text")
    sent = around.mapInArrow(_shard_text(window), "anchor bigint, id bigint, start int, words binary")
    fresh = (sent.repartition("anchor").sortWithinPartitions("anchor", "id", "start")
             .mapInArrow(_judge(window), "id bigint, start int, fresh bigint")
             .groupBy("id").agg(F.collect_list("start").alias("starts"), F.collect_list("fresh").alias("fresh")))
    whole = rows.join(shared.select("id", "places"), "id", "left").join(fresh, "id", "left")
    kinds = "".join(f", {name} {docs.schema[c].dataType.simpleString()}" for c, name in zip(others, carried))
    kept = whole.select("id", "places", "starts", "fresh", *carried, "text").mapInArrow(
        _keep(window, spared, carried), "id bigint, n_words bigint, n_removed bigint, kept string" + kinds)
    return kept.select(F.nullif("id", least).alias(key), "n_words", "n_removed", "kept", *(F.col(name).alias(c) for c, name in zip(others, carried)))


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Words removed from every document as repeats of 20 words or more, and a digest of what stays."""
    kept = remove_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
