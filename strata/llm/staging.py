"""Intermediate tables in the cluster's shared folder.

A staged table cuts lineage: later stages, and tasks rerun after an executor
is lost, read files that every executor can reach instead of repeating the
work that made them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import new_run_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back."""
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, column: str, *order: Column) -> DataFrame:
    """``df`` with its rows' positions, from 0, in a total order.

    Rows are range-sorted and numbered within each sorted partition; the only
    rows that meet in one task are one count per partition.
    """
    placed = stage(df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()), "numbered")
    part, row = F.shiftright("_place", 33), F.col("_place").bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
              .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    return (placed.withColumn("_part", part).join(starts, "_part")
            .withColumn(column, F.col("_start") + row).drop("_part", "_place", "_start"))


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")
