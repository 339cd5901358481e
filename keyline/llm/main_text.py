"""Main text of web pages by wrapper induction.

Pages of one host share a template. Their trees are matched with each other, and
each slot of the common tree is judged by all pages of the host: text that most
of them repeat there belongs to the template, the rest is content. The counts are
plain aggregates, so the result does not depend on the order of pages, and a host
of any size is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.batches import text_slices
from keyline.llm.page_tree import article_blocks, parse, slots, text_key
from keyline.session import job_dir

#: Different articles beside which a text must stand in its slot to count as template.
LEAST_PAGES = 4
#: Share of the articles with text in a slot that must repeat a template text there.
LEAST_SHARE = 0.5


def host_constants(pages: DataFrame) -> DataFrame:
    """Template texts of each host that has any: (host, fixed), from (host, html) rows.

    Copies of an article teach nothing about the template, so pages with the same
    text outside page furniture count once.
    """

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in text_slices(batches):
            rows: dict[tuple, None] = {}
            for host, html in zip(batch.column(0).to_pylist(), found):
                root, blocks = parse(html)
                article = crc32("\n".join([blocks[i] for i in article_blocks(root, blocks, set())]).encode())
                for slot, _, i in slots(root):
                    rows[host, slot, None, article] = rows[host, slot, text_key(slot, blocks[i]), article] = None
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), *[pa.int64()] * 3))],
                                             ["host", "slot", "text", "article"])

    rows = pages.where("host is not null").mapInArrow(texts, "host string, slot bigint, text bigint, article bigint")
    # A row without a text counts all articles of its slot.
    counts = rows.distinct().groupBy("host", "slot", "text").agg(F.count(F.lit(1)).alias("n")).where(F.col("text").isNull() | (F.col("n") >= LEAST_PAGES))
    by_slot = counts.groupBy("host", "slot").agg(
        F.max(F.when(F.col("text").isNull(), F.col("n"))).alias("articles"),
        F.collect_list(F.when(F.col("text").isNotNull(), F.struct("text", "n"))).alias("texts"))
    fixed = by_slot.select("host", F.explode("texts").alias("t"), "articles").where(F.col("t.n") >= F.col("articles") * LEAST_SHARE)
    return fixed.groupBy("host").agg(F.collect_list("t.text").alias("fixed"))


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The article of each page: (key, url, text), blocks in page order joined by line ends.

    Every row gives one row. A null or empty page, and one without article text,
    gives an empty text. Pages without a host are judged by their own markup
    alone. Other columns are not read.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.lower(F.regexp_extract(url, "^[^/]*//([^/?#]+)", 1)).alias("host"),
                        F.col(html).alias("html"))
    # Written out, so that Spark knows the table's size when it chooses the join.
    folder = job_dir(spark, "page_templates")
    host_constants(rows.select("host", "html")).write.parquet(folder)
    fixed = spark.read.schema("host string, fixed array<bigint>").parquet(folder)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in text_slices(batches):
            out = []
            for html, keys in zip(found, batch.column(2).to_pylist()):
                root, blocks = parse(html)
                out.append("\n".join([blocks[i] for i in article_blocks(root, blocks, set(keys or ()))]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(out, pa.string())], [key, url, "text"])

    kinds = {name: pages.schema[name].dataType.simpleString() for name in (key, url)}
    joined = rows.join(fixed, "host", "left").select("key", "url", "fixed", "html")
    return joined.mapInArrow(texts, f"`{key}` {kinds[key]}, `{url}` {kinds[url]}, text string")


def page_main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page and its number of characters."""
    texts = extract_main_text(spark.read.parquet(f"{tables}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
