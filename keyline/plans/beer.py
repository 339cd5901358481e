"""Beer sales: convert foreign currencies to dollars and route by market.

Dollar sales go to the domestic output unchanged. Euro and pound sales are
divided by their rate, rounded half-even to cents and go to the international
output. Any other currency text (other case, unknown, missing) is invalid and
quarantined. One pass labels every record; the routed write then splits the
labels into folders with ``partitionBy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions import columns as C
from keyline.sources import sinks, topics


def labelled_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = topics.distinct_records(topics.read_table(spark, tables_dir, "beer_orders"))
    foreign = F.col("currency").isin(list(C.CURRENCY_RATES))
    route = (F.when(F.col("currency") == C.DOMESTIC_CURRENCY, F.lit("domestic"))
             .when(foreign, F.lit("international")).otherwise(F.lit("invalid")))
    return df.withColumn("route", route).withColumn(
        "total_sale", F.when(foreign, C.convert_to_dollars("total_sale", "currency"))
        .otherwise(F.col("total_sale")))


def route_beer_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales labelled domestic or international, foreign amounts in dollars."""
    return labelled_orders(spark, tables_dir).where(F.col("route") != "invalid").select(
        "topic_partition", "log_offset", "route", "currency", "total_sale", "number_cases",
        "beer_type")


def run_beer_routes(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write domestic and international sales to separate folders and quarantine the rest."""
    df = labelled_orders(spark, tables_dir)
    return {
        "routes": sinks.write_routes(df.where(F.col("route") != "invalid"), f"{out_dir}/sales"),
        "quarantine": sinks.write_table(df.where(F.col("route") == "invalid"),
                                        f"{out_dir}/quarantine"),
    }
