"""Turn raw documents into packed training sequences.

Low-quality documents go, one document of each near-duplicate group stays,
passages that repeat earlier text are cut out, and what is left is tokenised and
packed. Every stage takes (spark, docs, sf_dir) and all that the stage before it
kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.own_ids import with_own_ids
from keyline.llm.packing import pack_documents
from keyline.llm.quality import held_out, learn_quality, quality_score
from keyline.llm.repeats import remove_repeats
from keyline.llm.simhash import near_duplicates
from keyline.llm.vocabulary import load_vocabulary
from keyline.session import job_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects; it learns from the labelled ones outside the held-out third.

    Null and empty texts are scored like others. Rows without an id are scored
    but not learnt from. Without usable labels all documents stay.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    weights = learn_quality(docs.where(~held_out()), labels)
    return docs.where(quality_score(weights) >= 0.5)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    Rows that share an id are judged each by its own text. Rows without an id
    give way to those with one; of several such rows one stays. Texts without
    words form one group.
    """
    rows = with_own_ids(docs)
    groups = near_duplicates(rows.select("own_id", "row.text"), key="own_id")
    further = groups.where("own_id > component_id").select("own_id")
    return rows.join(further, "own_id", "left_anti").select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages of 20 words or more that occurred earlier; other documents keep their text as it is.

    Earlier means in a document with a smaller id. Rows without an id, or with
    one that another row has, are documents of their own and come last. A null
    text becomes an empty one.
    """
    carried = {c: f"column{i}" for i, c in enumerate(docs.columns) if c not in ("text", "n_chars")}
    rows = with_own_ids(docs).select("own_id", "row.text", *[F.col("row")[c].alias(name) for c, name in carried.items()])
    cut = remove_repeats(rows, key="own_id", others=tuple(carried.values()), spared=True)
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast("bigint")}
    return cut.select(*[(new[c] if c in new else F.col(carried[c])).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents' tokens in sequences of at most 2048, one row a piece.

    Null and empty texts are one end id. Rows that share an id, or have none, are
    packed each on its own; other columns are not read.
    """
    return pack_documents(docs, load_vocabulary(spark, "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeats", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each result written and read again."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), job_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
