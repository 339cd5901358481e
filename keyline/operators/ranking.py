"""Top-k per group and ranked text lines.

``row_number() <= k`` over a window partitioned by the group lets Spark insert a
``WindowGroupLimit`` before the shuffle, so each task keeps at most k rows per
group and a hot group costs k rows, not all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties broken by ``order`` too)."""
    w = Window.partitionBy(*[F.col(g) for g in group]).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def grouped_thousands(n: Column) -> Column:
    """An integer as text with ',' every three digits and no decimals."""
    return F.format_number(n.cast("double"), 0)


def ranked_line(df: DataFrame, group: Sequence[str], rank_col: str, label: Column,
                score_text: Column, out: str) -> DataFrame:
    """One line per group: '<rank>)<label>:<score> ' for each ranked row, in rank order."""
    entry = F.struct(F.col(rank_col).alias("r"),
                     F.concat(F.col(rank_col).cast("string"), F.lit(")"), label,
                              F.lit(":"), score_text, F.lit(" ")).alias("t"))
    return df.groupBy(*group).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["t"]), "")
        .alias(out))
