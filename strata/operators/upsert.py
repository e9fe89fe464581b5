"""Keyed upsert of current-state claims (newer version wins).

The merge runs on Parquet without a transaction log, so it is planned in
two steps.  First, only the key columns of stored Silver are scanned and
aggregated per claim; joined with the incoming rows they classify every
claim as ``insert``, ``update``, ``stale`` or ``keep`` and name the stored
copies to drop.  Second, only the partitions that gain or lose a row are
rebuilt: their stored rows minus the dropped copies, plus the incoming rows
that land there.

A claim found in more than one stored partition (left behind when an earlier
run stopped between replacing two partitions) keeps its preferred copy and
the others are dropped when the claim is merged again, so rerunning a
stopped merge with the same input repairs the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata import schema as S
from strata.functions import greatest_first, newest_first

PARTS = list(S.SILVER_PARTITIONS)
KEY = S.CLAIM_KEY
# A partition with more rows than this is merged by several tasks.
ROWS_PER_TASK = 1_000_000


def incoming_wins(incoming_ts: Column, stored_ts: Column) -> Column:
    """The incoming version replaces the stored one when strictly newer, or
    when only the stored version time is missing (NULL counts as oldest)."""
    return (incoming_ts > stored_ts) | (stored_ts.isNull() & incoming_ts.isNotNull())


def stored_keys(stored: DataFrame, only_for: DataFrame | None = None) -> DataFrame:
    """Per stored claim: number of copies, the partitions holding them, and
    the version time and partition of the copy that is kept.  ``only_for``
    limits this to the claims of another DataFrame: a semi-join on claim id,
    which adaptive execution turns into a broadcast when the incoming ids are
    small, so stored keys of untouched claims are never shuffled."""
    order = newest_first("received_at") + greatest_first("claim_amount")
    kept = F.min(F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(order)],
                          F.struct("received_at", *PARTS).alias("_row")))["_row"]
    keys = stored.select(KEY, "received_at", "claim_amount", *PARTS)
    if only_for is not None:
        keys = keys.join(only_for.select(KEY).distinct(), KEY, "left_semi")
    return keys.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.collect_set(F.struct(*PARTS)).alias("_parts"),
        kept.alias("_kept"),
    )


def classify(incoming: DataFrame, stored: DataFrame, include_kept: bool = True) -> DataFrame:
    """Classification with the stored partitions of each claim (``_parts``)
    and copies (``_copies``): one row per claim in either side, or, with
    ``include_kept=False``, only the incoming claims (all a merge needs)."""
    inc = incoming.select(
        F.col(KEY), F.lit(True).alias("_incoming"), F.col("received_at").alias("_i_received_at"),
        *[F.col(p).alias(f"_i_{p}") for p in PARTS],
    )
    if include_kept:
        joined = inc.join(stored_keys(stored), KEY, "full_outer")
    else:
        joined = inc.join(stored_keys(stored, incoming), KEY, "left_outer")
    s_ts = F.col("_kept.received_at")
    action = (
        F.when(F.col("_copies").isNull(), F.lit("insert"))
        .when(F.col("_incoming").isNull(), F.lit("keep"))
        .when(incoming_wins(F.col("_i_received_at"), s_ts), F.lit("update"))
        .otherwise(F.lit("stale"))
    )
    joined = joined.withColumn("action", action)
    takes_new = F.col("action").isin("insert", "update")
    return joined.select(
        KEY, "action",
        *[F.col(f"_kept.{p}").alias(f"old_{p}") for p in PARTS],
        *[F.when(takes_new, F.col(f"_i_{p}")).otherwise(F.col(f"_kept.{p}")).alias(f"new_{p}") for p in PARTS],
        "_parts", "_copies",
    )


def change_classification(classified: DataFrame) -> DataFrame:
    return classified.select(KEY, "action", "old_claim_month", "old_claim_type", "new_claim_month", "new_claim_type")


def dropped_copies(classified: DataFrame) -> DataFrame:
    """(claim_id, claim_month, claim_type) of stored copies the merge removes:
    every copy of an updated claim, and surplus copies of other claims."""
    needs = (F.col("action") == "update") | (F.col("_copies") > 1)
    exploded = classified.where(needs).select(KEY, "action", "old_claim_month", "old_claim_type",
                                              F.explode("_parts").alias("_p"))
    is_kept_copy = (F.col("_p.claim_month") == F.col("old_claim_month")) & (
        F.col("_p.claim_type") == F.col("old_claim_type"))
    return exploded.where((F.col("action") == "update") | ~is_kept_copy).select(
        KEY, *[F.col(f"_p.{p}").alias(p) for p in PARTS])


def landing_rows(incoming: DataFrame, classified: DataFrame) -> DataFrame:
    """Incoming rows that the merge writes (inserts and winning updates)."""
    winners = classified.where(F.col("action").isin("insert", "update")).select(KEY)
    return incoming.join(winners, KEY, "left_semi")


@dataclass
class MergePlan:
    classified: DataFrame
    dropped: DataFrame
    landing: DataFrame

    def affected_partitions(self) -> DataFrame:
        """Partitions that lose or gain a row, from the classification alone."""
        gained = self.classified.where(F.col("action").isin("insert", "update")).select(
            *[F.col(f"new_{p}").alias(p) for p in PARTS])
        return self.dropped.select(*PARTS).unionByName(gained).distinct()

    def merged(self, stored: DataFrame) -> DataFrame:
        """The whole table after the merge, as a DataFrame."""
        kept = stored.join(self.dropped, [KEY, *PARTS], "left_anti")
        return kept.unionByName(self.landing.select(*stored.columns))

    def rebuilt_partitions(self, stored_in_affected: DataFrame) -> DataFrame:
        """New content of the affected partitions, given their stored rows."""
        kept = stored_in_affected.join(self.dropped, [KEY, *PARTS], "left_anti")
        return kept.unionByName(self.landing.select(*stored_in_affected.columns))

    def gathered_partitions(self, incoming: DataFrame, stored_in_affected: DataFrame) -> DataFrame:
        """The rows of :meth:`rebuilt_partitions`, gathered by partition, ready to be written.

        Joins would shuffle whole rows by claim, and the write once more by partition.
        Here stored rows, incoming rows and the short decisions about them meet in
        the task that writes their partition, so each row is shuffled once."""
        columns, mark = stored_in_affected.columns, F.col("_mark")
        landing = self.classified.where(F.col("action").isin("insert", "update")).select(
            KEY, *[F.col(f"new_{p}").alias(p) for p in PARTS]).dropna(subset=[KEY])
        largest = (stored_in_affected.select(*PARTS).unionByName(incoming.select(*PARTS))
                   .groupBy(*PARTS).count().agg(F.max("count")).first()[0] or 0)
        rows = stored_in_affected.withColumn("_mark", F.lit("stored"))
        for other, name in ((incoming.select(*columns), "incoming"), (self.dropped.dropna(), "drop"), (landing, "land")):
            rows = rows.unionByName(other.withColumn("_mark", F.lit(name)), allowMissingColumns=True)
        share = F.pmod(F.xxhash64(KEY), F.lit(1 + largest // ROWS_PER_TASK))
        claim = Window.partitionBy(*PARTS, "_share", KEY)
        decided = rows.withColumn("_share", share).repartition(*PARTS, "_share").withColumns({
            "_drop": F.max(mark == "drop").over(claim), "_land": F.max(mark == "land").over(claim)})
        return decided.where(((mark == "stored") & ~F.col("_drop")) | ((mark == "incoming") & F.col("_land"))).select(*columns)


def plan_from(incoming: DataFrame, classified: DataFrame) -> MergePlan:
    """A merge plan from a (possibly staged) classification."""
    return MergePlan(classified, dropped_copies(classified), landing_rows(incoming, classified))


def plan_merge(incoming: DataFrame, stored: DataFrame) -> MergePlan:
    return plan_from(incoming, classify(incoming, stored, include_kept=False))


def partition_counts(before: DataFrame, after: DataFrame, affected: DataFrame) -> DataFrame:
    """rows_before, rows_after and becomes_empty for each affected partition."""
    b = before.groupBy(*PARTS).agg(F.count(F.lit(1)).alias("rows_before"))
    a = after.groupBy(*PARTS).agg(F.count(F.lit(1)).alias("rows_after"))
    out = affected.join(b, PARTS, "left").join(a, PARTS, "left").select(
        *PARTS,
        F.coalesce(F.col("rows_before"), F.lit(0)).cast("long").alias("rows_before"),
        F.coalesce(F.col("rows_after"), F.lit(0)).cast("long").alias("rows_after"),
    )
    return out.withColumn("becomes_empty", (F.col("rows_after") == 0) & (F.col("rows_before") > 0))
