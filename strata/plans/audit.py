"""Audit views of the event log: amendment history, moves between months,
replayed copies, the months a new load touches, and claims' way to a decision."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from strata.operators import history, lifecycle
from strata.sources import layers

# Default cut-off of the last publish for months_to_republish (UTC).
LAST_PUBLISH = _dt.datetime(2024, 12, 1, 0, 0, 0)


def claim_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amendment history of each claim."""
    return history.version_history(layers.load(spark, base_dir, "claim_events"))


def cross_month_amendments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims whose versions fall in more than one service month."""
    return history.cross_month_claims(layers.load(spark, base_dir, "claim_events"))


def exact_duplicate_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event rows loaded more than once."""
    return history.exact_copies(layers.load(spark, base_dir, "claim_events"))


def months_to_republish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim months touched by events loaded after the last publish."""
    return history.months_touched_since(layers.load(spark, base_dir, "claim_events"), LAST_PUBLISH)


def claim_arrival_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipt-to-broker lag per payer and receipt day."""
    return history.arrival_lag(layers.load(spark, base_dir, "claim_events"))


def provider_share_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Provider share of claims and spend per payer and month of stored Silver."""
    return history.provider_share(layers.load(spark, base_dir, "claim_current"))


def top_members_by_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten highest-spending members per payer and month of stored Silver."""
    return history.top_members_by_spend(layers.load(spark, base_dir, "claim_current"))


def payer_id_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw payer id spellings per canonical payer id in the event log."""
    return history.payer_id_variants(layers.load(spark, base_dir, "claim_events"))


def out_of_order_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versions that reached the broker after a newer version of their claim."""
    return lifecycle.late_arrivals(layers.load(spark, base_dir, "claim_events"))


def adjudication_turnaround(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from first receipt to a decision, open and overturned claims."""
    return lifecycle.adjudication_turnaround(layers.load(spark, base_dir, "claim_events"))


def open_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined claims that no later valid version has put right."""
    return lifecycle.open_quarantine(layers.load(spark, base_dir, "claim_rejects"),
                                     layers.load(spark, base_dir, "claim_current"))


def denials_by_procedure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Denial rates per payer and procedure, with the most frequent diagnosis."""
    return lifecycle.denials_by_procedure(layers.load(spark, base_dir, "claim_current"))


def claims_development_triangle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims and spend of each service month as later versions came in."""
    return lifecycle.development_triangle(layers.load(spark, base_dir, "claim_events"))
