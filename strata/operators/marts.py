"""Gold summaries of current-state claims.

Each builder is one ``groupBy().agg()`` with partial aggregation before the
shuffle.  Totals include every status, denied and voided too.  Status and
category tests are exact, case-sensitive matches.  Rates use ``try_divide``
so an empty group yields NULL instead of failing under ANSI mode.

Percentiles come in two flavours: the default uses Spark's approximate
quantile sketch (rank error at most n / 10,000); ``exact=True`` uses the
distributed exact selection of :mod:`strata.operators.percentiles`.
Distinct providers are estimated with HyperLogLog++ by default and counted
exactly with ``exact=True``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.percentiles import attach, exact_percentiles

DAILY_KEYS = ["payer_id", "claim_type", "service_date_dt", "claim_month"]
MEMBER_KEYS = ["member_id", "payer_id", "claim_month"]
PROVIDER_KEYS = ["provider_npi", "payer_id", "claim_month"]


def _loaded(df: DataFrame, table: str, clock: _dt.datetime | None) -> DataFrame:
    stamp = F.lit(clock).cast("timestamp") if clock is not None else F.current_timestamp()
    return df.withColumns({"_gold_loaded_at": stamp, "_gold_table": F.lit(table)})


def _approximate_percentiles(claims: DataFrame, keys: list[str], wanted: dict[str, float]) -> DataFrame:
    """Amount percentiles per group, apart from distinct counts: together with
    those, Spark would build and shuffle a sketch for every member of a group."""
    return claims.groupBy(*keys).agg(*[F.percentile_approx("claim_amount", p).alias(name) for name, p in wanted.items()])


def _status_is(value: str) -> Column:
    return F.count_if(F.col("status") == F.lit(value))


def daily_summary(silver: DataFrame, exact: bool = False, clock: _dt.datetime | None = None,
                  with_load_columns: bool = True) -> DataFrame:
    """Volume, spend, amount percentiles and denial rate per payer, claim
    type and service day (table ``claims_daily_summary``)."""
    measures = [
        F.count("claim_id").alias("claim_count"),
        F.count_distinct("member_id").alias("unique_members"),
        F.sum("claim_amount").alias("total_claim_amount"),
        F.avg("claim_amount").alias("avg_claim_amount"),
    ]
    measures.append(_status_is("denied").alias("denied_count"))
    out = silver.groupBy(*DAILY_KEYS).agg(*measures)
    if exact:
        pct = exact_percentiles(
            silver, DAILY_KEYS, "claim_amount", {"median_claim_amount": 0.5, "p95_claim_amount": 0.95}
        )
    else:
        pct = _approximate_percentiles(silver, DAILY_KEYS, {"median_claim_amount": 0.5, "p95_claim_amount": 0.95})
    out = attach(out, pct, DAILY_KEYS)
    out = out.withColumn("denial_rate", F.try_divide(F.col("denied_count"), F.col("claim_count")).cast("double"))
    cols = DAILY_KEYS + ["claim_count", "unique_members", "total_claim_amount", "avg_claim_amount",
                         "median_claim_amount", "p95_claim_amount", "denied_count", "denial_rate"]
    out = out.select(*cols)
    return _loaded(out, "claims_daily_summary", clock) if with_load_columns else out


def member_utilization(silver: DataFrame, exact: bool = False, clock: _dt.datetime | None = None,
                       with_load_columns: bool = True) -> DataFrame:
    """Spend and service mix per member, payer and month (table
    ``member_monthly_utilization``)."""
    providers = (F.count_distinct("provider_npi") if exact else F.approx_count_distinct("provider_npi"))
    out = silver.groupBy(*MEMBER_KEYS).agg(
        F.count("claim_id").alias("claim_count"),
        F.sum("claim_amount").alias("total_spend"),
        F.count_distinct("claim_type").alias("distinct_service_types"),
        providers.cast("long").alias("distinct_providers"),
        F.count_if(F.col("claim_type") == F.lit("PHARMACY")).alias("pharmacy_claim_count"),
        F.count_if(F.col("claim_type") == F.lit("MEDICAL")).alias("medical_claim_count"),
    )
    out = out.withColumn("avg_spend_per_claim", F.try_divide(F.col("total_spend"), F.col("claim_count")))
    return _loaded(out, "member_monthly_utilization", clock) if with_load_columns else out


def provider_scorecard(silver: DataFrame, exact: bool = False, clock: _dt.datetime | None = None,
                       with_load_columns: bool = True) -> DataFrame:
    """Volume, billing, median amount, denial and adjustment rates per
    provider, payer and month (table ``provider_scorecard``); claims without
    a provider are left out."""
    known = silver.filter(F.col("provider_npi").isNotNull())
    measures = [
        F.count("claim_id").alias("total_claims"),
        F.count_distinct("member_id").alias("unique_patients"),
        F.sum("claim_amount").alias("total_billed"),
        F.avg("claim_amount").alias("avg_claim_amount"),
    ]
    measures += [_status_is("denied").alias("denied_claims"), _status_is("adjusted").alias("adjusted_claims")]
    out = known.groupBy(*PROVIDER_KEYS).agg(*measures)
    if exact:
        pct = exact_percentiles(known, PROVIDER_KEYS, "claim_amount", {"median_claim_amount": 0.5})
    else:
        pct = _approximate_percentiles(known, PROVIDER_KEYS, {"median_claim_amount": 0.5})
    out = attach(out, pct, PROVIDER_KEYS)
    out = out.withColumns({
        "denial_rate": F.try_divide(F.col("denied_claims"), F.col("total_claims")).cast("double"),
        "adjustment_rate": F.try_divide(F.col("adjusted_claims"), F.col("total_claims")).cast("double"),
    })
    cols = PROVIDER_KEYS + ["total_claims", "unique_patients", "total_billed", "avg_claim_amount",
                            "median_claim_amount", "denied_claims", "adjusted_claims", "denial_rate",
                            "adjustment_rate"]
    out = out.select(*cols)
    return _loaded(out, "provider_scorecard", clock) if with_load_columns else out


def payer_daily_denials(claims: DataFrame) -> DataFrame:
    """Daily volume, spend and denial rate per payer and claim type, without
    percentiles or distinct counts: a one-shuffle view for monitoring."""
    out = claims.groupBy(*DAILY_KEYS).agg(
        F.count("claim_id").alias("claim_count"),
        F.sum("claim_amount").alias("total_claim_amount"),
        _status_is("denied").alias("denied_count"),
    )
    return out.withColumn("denial_rate", F.try_divide(F.col("denied_count"), F.col("claim_count")).cast("double"))


BUILDERS = {
    "claims_daily_summary": daily_summary,
    "member_monthly_utilization": member_utilization,
    "provider_scorecard": provider_scorecard,
}
