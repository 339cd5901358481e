"""Text quality by positive-unlabelled learning.

Trusted good texts are the positives; ordinary web text, good and bad mixed, is
unlabelled. With the share of good texts among the unlabelled (the class prior),
the risk of calling bad text good can be estimated without a single trusted bad
text: it is the unlabelled risk less the positives' part. That difference can't
be negative; where training drives it below zero, the model has begun to learn
the positives by heart, and the step goes the other way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.batches import text_slices

SAMPLE_ROWS = 8000  # most positives, and about most unlabelled texts, used for fitting
_STEPS = 400

# Kinds of bytes: letter, capital, digit, space, line end, sentence mark, other mark, bytes of non-ASCII characters.
_KIND = np.full(256, 6, np.int64)
_KIND[[*b"abcdefghijklmnopqrstuvwxyz"]] = 0
_KIND[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 1
_KIND[[*b"0123456789"]] = 2
_KIND[[*b" \t"]] = 3
_KIND[[*b"\n\r"]] = 4
_KIND[[*b".,"]] = 5
_KIND[128:] = 7
FEATURES = 512 + 5


def features(texts: list[str]) -> np.ndarray:
    """Style of each text: how often each triple of byte kinds occurs, repetition and length."""
    out = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in zip(out, texts):
        data = text.encode()
        kinds = _KIND[np.frombuffer(data, np.uint8)]
        if len(kinds) > 2:
            triples = np.bincount(kinds[:-2] * 64 + kinds[1:-1] * 8 + kinds[2:], minlength=512)
            row[:512] = np.log1p(triples * (1000 / len(kinds)))
        words = data.split()
        if words:
            lines = data.splitlines()
            size = np.log1p(len(words))
            row[512:] = (size, 3 * np.log1p(len(set(words))) / size, 3 * len(set(lines)) / len(lines),
                         3 * sum(map(bytes.__eq__, words, words[1:])) / len(words), 3 * np.log1p(len(data) / len(words)))
    return out


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> np.ndarray:
    """Weights (the last one constant) of the linear model with the least non-negative unbiased risk."""
    both = np.concatenate([positive, unlabelled])
    centre, spread = both.mean(axis=0), both.std(axis=0) + 0.5  # rare traits must not outweigh all others
    positive, unlabelled = ((np.c_[(x - centre) / spread, np.ones(len(x))]).astype(np.float32) for x in (positive, unlabelled))
    weights = np.zeros(positive.shape[1], np.float32)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, _STEPS + 1):
        # Sigmoid loss: l(+) = s(-f), l(-) = s(f), with slope s(f) s(-f) either way.
        p, u = (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) for x in (positive, unlabelled))
        bad_risk = u.mean() - prior * p.mean()
        p_slope = (p * (1 - p)) @ positive / len(p)
        bad_slope = (u * (1 - u)) @ unlabelled / len(u) - prior * p_slope
        slope = bad_slope - prior * p_slope if bad_risk >= 0 else -bad_slope
        slope = slope + 1e-4 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    scaled = weights[:-1] / spread
    return np.append(scaled, weights[-1] - scaled @ centre).astype(np.float64)


def learn_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                  sample_rows: int = SAMPLE_ROWS) -> np.ndarray | None:
    """Fit the model on at most ``sample_rows`` labelled texts and about as many unlabelled ones, drawn by hash.

    ``labels`` (key, label) holds the rows that may be learnt from: texts labelled
    1 are the positives, and the share of ones estimates the class prior. None if
    there is no positive or no document.
    """
    labels = labels.select(F.col(key).alias("id"), F.col(label).alias("label")).where("id is not null and label is not null")
    prior, total = labels.agg(F.avg("label"), F.count("*")).first()
    size = docs.count()
    if not prior or not size:
        return None
    sample = labels.where("label = 1").orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("id").distinct()
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    unlabelled = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(2**30)) < int(min(1, sample_rows / size) * 2**30)
    chosen = (rows.join(F.broadcast(sample.withColumn("good", F.lit(True))), "id", "left")
              .select(F.coalesce("good", F.lit(False)).alias("good"), F.coalesce(unlabelled, F.lit(False)).alias("drawn"), "text")
              .where("good or drawn"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            data = [row.tobytes() for row in features(texts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(data, pa.binary())], ["good", "drawn", "data"])

    found = chosen.mapInArrow(measure, "good boolean, drawn boolean, data binary").toArrow()
    data = np.frombuffer(b"".join(found["data"].to_pylist()), np.float32).reshape(-1, FEATURES)
    good, drawn = found["good"].to_numpy(), found["drawn"].to_numpy()
    if not good.any() or not drawn.any():
        return None
    return fit(data[good], data[drawn], min(float(prior), 0.99))


def quality_score(weights: np.ndarray | None, text: str = "text") -> Column:
    """A column from 0 to 1, higher for better text; without weights it is 0.5.

    Only the whole text enters the score. A null text counts as empty, and empty
    texts are scored like others.
    """

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        texts = [t or "" for t in column]
        value = np.concatenate([features(texts[i : i + 500]) @ weights[:-1] for i in range(0, len(texts), 500)] or [[]]) + weights[-1]
        return pd.Series(1 / (1 + np.exp(-np.clip(value, -30, 30))))

    return F.lit(0.5) if weights is None else score(text)


def held_out(key: str = "doc_id"):
    """Whether a row belongs to the third that is kept from learning."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learnt from the labels outside the held-out third."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out())
    scores = docs.select("doc_id", quality_score(learn_quality(docs.where(~held_out()), labels)).alias("score"))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
