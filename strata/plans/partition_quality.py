"""Quality of Silver partition by partition, kept up to date by small measurements.

Two small tables hold what was measured: counts of examined and failing rows per
rule and partition, and, for uniqueness rules, how often each value occurs in each
partition.  After a merge only the partitions it rewrote are read again.  Counts
add up, so the verdicts over the whole table come from the stored counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schema as S
from strata.operators import quality as Q
from strata.plans import quality, refine
from strata.session import new_run_dir
from strata.sources import layers, tables

PARTS = list(S.SILVER_PARTITIONS)
_PART_FIELDS = [S.SILVER_SCHEMA[p] for p in PARTS]
COUNTS = T.StructType([T.StructField("rule_no", T.IntegerType()), T.StructField("column_name", T.StringType()),
                       T.StructField("examined", T.LongType()), T.StructField("failing", T.LongType()), *_PART_FIELDS])
VALUES = T.StructType([T.StructField("rule_no", T.IntegerType()), T.StructField("value", T.StringType()),
                       T.StructField("n", T.LongType()), *_PART_FIELDS])


def measure(spark: SparkSession, silver: DataFrame, suite: Q.Suite, root: str, partitions: list[dict] | None = None) -> None:
    """Measure the listed partitions (as :func:`tables.partition_values` gives them),
    or all, and replace what is stored about them under ``root``."""
    if partitions is not None:
        silver = silver.where(tables.partition_predicate(partitions, S.SILVER_SCHEMA))
    tables.overwrite_partitions(Q.partition_counts(silver, suite, PARTS), f"{root}/counts", PARTS)
    tables.overwrite_partitions(Q.value_counts(silver, suite, PARTS), f"{root}/values", PARTS)
    if partitions is not None:
        filled = tables.partition_values(silver, PARTS)
        emptied = [p for p in partitions if p not in filled]
        for name, schema in (("counts", COUNTS), ("values", VALUES)):
            tables.clear_partitions(spark, f"{root}/{name}", schema, PARTS, emptied)


def report(spark: SparkSession, root: str) -> DataFrame:
    """(rule_no, column_name, partition, examined, failing) from what is stored under ``root``.

    A value counts as repeated when it occurs twice anywhere, and each copy fails in its own partition."""
    counts, values = (tables.read_table(spark, f"{root}/{name}", schema) for name, schema in (("counts", COUNTS), ("values", VALUES)))
    repeated = values.groupBy("rule_no", "value").agg(F.sum("n").alias("copies")).where("copies > 1")
    failing = (values.join(repeated, ["rule_no", "value"], "left_semi").groupBy("rule_no", *PARTS).agg(F.sum("n").alias("repeats")))
    return counts.join(failing, ["rule_no", *PARTS], "left").select(
        "rule_no", "column_name", *PARTS, "examined", (F.col("failing") + F.coalesce("repeats", F.lit(0))).alias("failing"))


def totals(stored: DataFrame) -> DataFrame:
    """Examined and failing rows of each rule over all partitions of a :func:`report`."""
    return stored.groupBy("rule_no", "column_name").agg(F.sum("examined").alias("examined"), F.sum("failing").alias("failing"))


def silver_quality_by_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which Silver partitions break which rule after a merge; only those it rewrote are measured again."""
    root = new_run_dir(spark, "partition-quality")
    suite = quality.suite(spark, base_dir, "silver")
    refine.adopt_table(layers.load(spark, base_dir, "claim_current"), f"{root}/silver", PARTS)
    refine.adopt_table(layers.load(spark, base_dir, "claim_rejects"), f"{root}/quarantine")
    measure(spark, refine.read_silver(spark, f"{root}/silver"), suite, f"{root}/quality")
    outcome = refine.run_refine(spark, layers.load(spark, base_dir, "claim_events"), f"{root}/silver", f"{root}/quarantine", f"{root}/run")
    if outcome.touched:
        measure(spark, refine.read_silver(spark, f"{root}/silver"), suite, f"{root}/quality", outcome.touched)
    share = F.try_divide(F.col("examined") - F.col("failing"), F.col("examined")).cast("double")
    return report(spark, f"{root}/quality").select(
        "rule_no", "column_name", *PARTS, "examined", "failing", share.alias("pass_share"),
        F.coalesce(tables.partition_predicate(outcome.touched or [], S.SILVER_SCHEMA), F.lit(False)).alias("remeasured"))
