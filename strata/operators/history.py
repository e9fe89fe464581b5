"""Amendment-history analytics over the append-only event log.

All of these are aggregations keyed by claim (or by the whole row), so hot
claims and replayed copies are collapsed map-side before any shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import month_start, version_order
from strata.operators.percentiles import attach, exact_percentiles


def latest_row(fields: list[str]):
    """``min`` over the version order carrying ``fields`` of the winning row."""
    keys = [k.alias(f"_k{i}") for i, k in enumerate(version_order())]
    return F.min(F.struct(*keys, F.struct(*[F.col(f) for f in fields]).alias("_row")))["_row"]


def version_history(events: DataFrame) -> DataFrame:
    """Per claim: distinct versions, NULL-time versions, first and last
    receipt, distinct statuses and the current status and amount."""
    versions = events.dropDuplicates()
    latest = latest_row(["status", "claim_amount"])
    out = versions.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("received_at").isNull()).alias("null_received_versions"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count_distinct("status").alias("distinct_statuses"),
        latest.alias("_latest"),
    )
    return out.select(
        "claim_id", "versions", "null_received_versions", "first_received_at", "last_received_at",
        "distinct_statuses", F.col("_latest.status").alias("latest_status"),
        F.col("_latest.claim_amount").alias("latest_amount"),
    )


def cross_month_claims(events: DataFrame) -> DataFrame:
    """Claims whose versions fall in two or more service months."""
    latest = latest_row(["service_date"])
    out = events.groupBy("claim_id").agg(
        F.array_sort(F.collect_set(month_start("service_date"))).alias("claim_months"),
        latest.alias("_latest"),
    )
    out = out.withColumn("month_count", F.size("claim_months").cast("long"))
    return out.where(F.col("month_count") >= 2).select(
        "claim_id", "month_count", "claim_months", month_start("_latest.service_date").alias("latest_claim_month")
    )


def exact_copies(events: DataFrame) -> DataFrame:
    """Rows present more than once, compared on every column."""
    counted = events.groupBy(*events.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2).select("claim_id", "received_at", "_ingested_at", "copies")


def months_touched_since(events: DataFrame, since: _dt.datetime) -> DataFrame:
    """Claim months of events loaded after ``since``, with event and claim
    counts: the Gold months to recompute."""
    recent = events.where(F.col("_ingested_at") > F.lit(since).cast("timestamp"))
    return recent.groupBy(month_start("service_date").alias("claim_month")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("claim_id").alias("claims")
    )


def reason_counts(quarantine: DataFrame) -> DataFrame:
    """Quarantined claims per failure label and claim month."""
    exploded = quarantine.select("claim_id", "claim_month", F.explode("_failure_reasons").alias("reason"))
    return exploded.groupBy("reason", "claim_month").agg(F.count_distinct("claim_id").alias("claims"))


def arrival_lag(events: DataFrame) -> DataFrame:
    """Seconds from receipt to broker per payer and UTC receipt day: count,
    exact median and 95th percentile, and maximum.  Sizes watermarks and
    late-arrival allowances."""
    lagged = events.where(F.col("received_at").isNotNull() & F.col("enqueued_at").isNotNull()).select(
        "payer_id", F.to_date("received_at").alias("received_day"),
        (F.unix_micros("enqueued_at") - F.unix_micros("received_at")).cast("double").alias("_lag_us"),
    ).withColumn("lag_seconds", F.col("_lag_us") / F.lit(1e6))
    keys = ["payer_id", "received_day"]
    base = lagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("events"), F.max("lag_seconds").alias("max_lag_seconds"))
    pct = exact_percentiles(lagged, keys, "lag_seconds", {"median_lag_seconds": 0.5, "p95_lag_seconds": 0.95})
    return attach(base, pct, keys).select(*keys, "events", "median_lag_seconds", "p95_lag_seconds",
                                          "max_lag_seconds")


def provider_share(silver: DataFrame) -> DataFrame:
    """Each provider's claims and spend per payer and month, with its share
    of the payer-month totals.  Totals come from a second aggregation joined
    on (month, payer), so no group is ranked or collected in one task."""
    keys = ["claim_month", "payer_id"]
    known = silver.where(F.col("provider_npi").isNotNull())
    per = known.groupBy(*keys, "provider_npi").agg(
        F.count("claim_id").alias("claims"), F.sum("claim_amount").alias("spend"))
    totals = silver.groupBy(*keys).agg(
        F.count("claim_id").alias("_all_claims"), F.sum("claim_amount").alias("_all_spend"))
    joined = attach(per, totals, keys)
    return joined.select(
        *keys, "provider_npi", "claims", "spend",
        F.try_divide(F.col("claims"), F.col("_all_claims")).cast("double").alias("claim_share"),
        F.try_divide(F.col("spend"), F.col("_all_spend")).cast("double").alias("spend_share"),
    )


def top_members_by_spend(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` members with the highest spend per payer and claim month
    (ties by member id), with their claims and spend.  Spend is summed per
    member first; the rank limit then runs before and after the shuffle."""
    keys = ["payer_id", "claim_month"]
    per = silver.groupBy(*keys, "member_id").agg(
        F.count("claim_id").alias("claims"), F.sum("claim_amount").alias("spend"))
    order = Window.partitionBy(*keys).orderBy(F.col("spend").desc_nulls_last(), F.col("member_id").asc_nulls_last())
    ranked = per.withColumn("spend_rank", F.row_number().over(order)).where(F.col("spend_rank") <= k)
    return ranked.select(*keys, "spend_rank", "member_id", "claims", "spend")


def payer_id_variants(events: DataFrame) -> DataFrame:
    """Raw payer id spellings under each canonical id (outer spaces removed,
    upper-cased), with row counts, to fix spellings upstream."""
    return events.where(F.col("payer_id").isNotNull()).groupBy(
        F.upper(F.trim("payer_id")).alias("canonical_payer_id"), F.col("payer_id").alias("raw_payer_id")
    ).agg(F.count(F.lit(1)).alias("row_count"))
