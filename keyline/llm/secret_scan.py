"""Secrets in text: fixed patterns, and random-looking strings by character statistics.

The patterns find assigned credentials, access key ids and long hexadecimal
strings. A key of another form has no pattern, but its characters follow each
other at random, while those of identifiers follow each other as in words. Two
character Markov models, of secrets and of ordinary text, tell them apart: a string
is reported if its log-likelihood ratio is high enough. Both models learn from
labelled samples; by default the patterns label the texts that are scanned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.batches import text_slices

#: Kinds of patterns in the order of their report: expression, the group that is measured and its least length.
#: A credential that is too short still uses up its text; the other kinds find whole runs, whose length is in the expression.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]{14,}"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
#: One of these is in every assignment, in some case; most texts have none and are spared the expression.
_ASSIGNED = ("passw", "secret", "token", "api")
RANDOM = "random"
CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Strings that the models judge: long enough to guess at, with a letter and a digit.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_MIXED = re.compile(r"[0-9].*[A-Za-z]|[A-Za-z].*[0-9]")
#: The share of even chance in each model: secrets also have forms the samples lack, ordinary text rarely surprises.
SECRET_CHANCE, ORDINARY_CHANCE = 0.5, 0.01
#: Log-likelihood ratio from which a string is reported.
LEAST_EVIDENCE = 20.0

#: Each byte's place in ``CHARACTERS`` counted from 1; 0 for all others, which end a string.
_CODES = np.zeros(256, np.int64)
_CODES[np.frombuffer(CHARACTERS.encode(), np.uint8)] = np.arange(1, len(CHARACTERS) + 1)
_WIDTH = len(CHARACTERS) + 1

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of every pattern's matches, leftmost and without overlap within a kind."""
    low = text.lower()
    kinds = [kind for kind in PATTERNS if kind != "assign" or any(word in low for word in _ASSIGNED)]
    return [(kind, *match.span()) for kind, (pattern, group, least) in zip(kinds, map(PATTERNS.get, kinds), strict=True)
            for match in pattern.finditer(text) if match.end(group) - match.start(group) >= least]


def _outside(text: str, spans: list[Span]) -> Iterator[tuple[int, str]]:
    """The stretches of ``text`` that no span covers, with their places."""
    at = 0
    for _, start, end in sorted(spans, key=lambda span: span[1]):
        if start > at:
            yield at, text[at:start]
        at = max(at, end)
    yield at, text[at:]


def _pairs(text: str) -> np.ndarray:
    """A code for each character with the one before it; strings begin and end with code 0."""
    codes = _CODES[np.frombuffer(f" {text} ".encode("ascii", "replace"), np.uint8)]
    return codes[:-1] * _WIDTH + codes[1:]


def pattern_labels(text: str) -> list[tuple[bool, str]]:
    """Labelled samples (secret, text) from an unlabelled text: what patterns match, and the rest."""
    spans = pattern_spans(text)
    secrets = [PATTERNS[kind][0].match(text, start, end)[PATTERNS[kind][1]] for kind, start, end in spans]
    return [(True, " ".join(secrets)), (False, " ".join(part for _, part in _outside(text, spans)))]


def learn_ratio(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratios of character pairs, secret against ordinary, from all of ``samples`` (secret, text).

    A sample may hold many strings; any character outside ``CHARACTERS`` parts them.
    The patterns label texts whose ``secret`` is null. Without samples of a kind, its
    model is even chance.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, _WIDTH * _WIDTH), np.int64)
        for rows, texts in text_slices(batches):
            for label, text in zip(rows.column(0).to_pylist(), texts, strict=True):
                for secret, part in pattern_labels(text) if label is None else [(label, text)]:
                    counts[int(secret)] += np.bincount(_pairs(part), minlength=_WIDTH * _WIDTH)
        secret, pair = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(secret == 1), pa.array(pair), pa.array(counts[secret, pair])], ["secret", "pair", "n"])

    found = (samples.select(F.col("secret").cast("boolean"), "text").mapInArrow(count, "secret boolean, pair bigint, n bigint")
             .groupBy("secret", "pair").agg(F.sum("n").alias("n")))
    counts = np.zeros((2, _WIDTH, _WIDTH))
    for secret, pair, n in found.collect():  # at most one row for each pair of characters and label
        counts[int(secret), pair // _WIDTH, pair % _WIDTH] = n
    counts[:, 0, 0] = 0
    totals = counts.sum(axis=2, keepdims=True)
    seen = np.divide(counts, totals, out=np.full_like(counts, 1 / _WIDTH), where=totals > 0)
    chance = np.array([ORDINARY_CHANCE, SECRET_CHANCE])[:, None, None]
    ordinary, secret = np.log((1 - chance) * seen + chance / _WIDTH)
    return (secret - ordinary).reshape(-1)


def random_spans(text: str, spans: list[Span], ratio: np.ndarray, least: float = LEAST_EVIDENCE) -> list[Span]:
    """Strings outside ``spans`` that look random to the models."""
    return [(RANDOM, at + match.start(), at + match.end()) for at, part in _outside(text, spans) for match in _CANDIDATE.finditer(part)
            if _MIXED.search(match[0]) and ratio[_pairs(match[0])].sum() >= least]


def find_secrets(documents: DataFrame, ratio: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, spans): for each document its secrets as (kind, start, end) by start, then kind.

    Places count characters, the end is exclusive. Patterns of different kinds may
    overlap; ``random`` strings lie outside them. A null text has no secrets;
    repeated rows are scanned each; other columns are not read.
    """
    order = [*PATTERNS, RANDOM]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for rows, texts in text_slices(batches):
            out = []
            for one in texts:
                spans = pattern_spans(one)
                spans += random_spans(one, spans, ratio)
                spans.sort(key=lambda span: (span[1], order.index(span[0])))
                out.append([{"kind": kind, "start": start, "end": end} for kind, start, end in spans])
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(out, kinds)], [key, "spans"])

    rows = documents.select(key, text)
    return rows.mapInArrow(scan, f"`{key}` {rows.schema[0].dataType.simpleString()}, spans array<struct<kind: string, start: bigint, end: bigint>>")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Counts by pattern, a digest of the patterns' spans and all spans of every document."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    found = find_secrets(documents, learn_ratio(documents.select(F.lit(None).alias("secret"), "text")))

    def line(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, PATTERNS), F.sha2(line(F.filter("spans", lambda s: s.kind != RANDOM)), 256).alias("base_sha256"), line("spans").alias("spans"))
