"""Quarterly payer figures from monthly summaries stored with Gold.

A summary holds, for a payer and month, counts and sums and two sketches: the
amounts, for percentiles (KLL), and the members, for distinct counts and overlaps
(theta).  Sketches of several months merge without the claims, so a quarter is
answered from its months, and a merge into Silver renews only the months it changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import new_run_dir
from strata.sources import layers, tables

TABLE = "payer_month_summary"
SCHEMA = T.StructType([
    T.StructField("payer_id", T.StringType()), T.StructField("claim_count", T.LongType()),
    T.StructField("total_claim_amount", T.DoubleType()), T.StructField("amounts", T.BinaryType()),
    T.StructField("members", T.BinaryType()), T.StructField("claim_month", T.TimestampType())])
# Rank errors stay well below 1 % of the claims, member counts below 5 % of the members;
# groups of up to this many claims, or 2 to this power members, are exact.
AMOUNTS_KEPT, MEMBER_BITS = 800, 14


def publish_months(silver: DataFrame, gold_root: str, months: Sequence[str] | None = None) -> None:
    """Store the summaries of all claim months, or renew the listed ones ('YYYY-MM-DD' text)."""
    if months is not None:
        silver = silver.where(F.col("claim_month").isin(*[F.lit(m).cast("timestamp") for m in months]))
    summary = silver.groupBy("payer_id", "claim_month").agg(
        F.count(F.lit(1)).alias("claim_count"), F.sum("claim_amount").alias("total_claim_amount"),
        F.kll_sketch_agg_double("claim_amount", AMOUNTS_KEPT).alias("amounts"), F.theta_sketch_agg("member_id", MEMBER_BITS).alias("members"))
    path = f"{gold_root}/{TABLE}"
    tables.overwrite_partitions(summary.select(*SCHEMA.fieldNames()), path, ["claim_month"])
    if months is not None:
        kept = {p["claim_month"] for p in tables.partition_values(silver.select("claim_month"), ["claim_month"])}
        wanted = tables.partition_values(silver.sparkSession.createDataFrame([(m,) for m in months], "claim_month string").select(
            F.col("claim_month").cast("timestamp")), ["claim_month"])
        tables.clear_partitions(silver.sparkSession, path, SCHEMA, ["claim_month"], [p for p in wanted if p["claim_month"] not in kept])


def quarters(summary: DataFrame) -> DataFrame:
    """Claims, spend, typical amounts and member turnover per payer and calendar quarter."""
    merged = summary.groupBy("payer_id", F.date_trunc("quarter", "claim_month").alias("quarter")).agg(
        F.sum("claim_count").alias("claim_count"), F.sum("total_claim_amount").alias("total_claim_amount"),
        F.kll_merge_agg_double("amounts", AMOUNTS_KEPT).alias("amounts"), F.theta_union_agg("members", MEMBER_BITS).alias("members"))
    before = merged.select(F.col("payer_id").alias("_payer"), (F.col("quarter") + F.expr("INTERVAL 3 MONTH")).alias("_next"),
                           F.col("members").alias("earlier"))
    joined = merged.join(before, F.col("payer_id").eqNullSafe(F.col("_payer")) & (F.col("quarter") == F.col("_next")), "left")
    none, members = F.lit(0).cast("long"), F.theta_sketch_estimate("members")

    def turnover(overlap, otherwise):
        return F.when(F.col("earlier").isNull(), otherwise).otherwise(F.theta_sketch_estimate(overlap))

    amount = lambda rank: F.kll_sketch_get_quantile_double("amounts", F.lit(rank))
    return joined.select(
        "payer_id", "quarter", "claim_count", "total_claim_amount", amount(0.5).alias("median_claim_amount"), amount(0.95).alias("p95_claim_amount"),
        members.alias("unique_members"), turnover(F.theta_intersection("members", "earlier"), none).alias("retained_members"),
        turnover(F.theta_difference("members", "earlier"), members).alias("new_members"),
        turnover(F.theta_difference("earlier", "members"), none).alias("lost_members"))


def payer_quarter_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarterly report, from summaries that are first stored from current claims."""
    gold = f"{new_run_dir(spark, 'payer-quarters')}/gold"
    publish_months(layers.load(spark, base_dir, "claim_current"), gold)
    return quarters(tables.read_table(spark, f"{gold}/{TABLE}", SCHEMA))
