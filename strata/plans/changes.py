"""What a merge into Silver means for others: which summary rows a downstream
warehouse must change, and what became of each broker message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schema as S
from strata.operators import marts, upsert, validate
from strata.operators import messages as M
from strata.operators.percentiles import attach, null_safe_join
from strata.plans.refine import latest_versions, refine_candidates
from strata.session import new_run_dir
from strata.sources import layers


def summary_changes(incoming: DataFrame, stored: DataFrame, run_dir: str) -> DataFrame:
    """Daily summary rows to replace, add or delete after merging ``incoming``,
    one row per claim, into ``stored``.  Only the groups that an inserted or
    updated claim leaves or enters are summarised again."""
    spark, keys = incoming.sparkSession, marts.DAILY_KEYS
    incoming.write.parquet(f"{run_dir}/incoming")
    incoming = spark.read.schema(incoming.schema).parquet(f"{run_dir}/incoming")
    plan = upsert.plan_merge(incoming, stored)
    updated = plan.classified.where(F.col("action") == "update").select(S.CLAIM_KEY)
    left = stored.join(updated, S.CLAIM_KEY, "left_semi").select(*keys)
    touched = left.unionByName(plan.landing.select(*keys)).distinct()
    touched.write.parquet(f"{run_dir}/touched")
    touched = spark.read.schema(touched.schema).parquet(f"{run_dir}/touched")
    summary = marts.daily_summary(null_safe_join(plan.merged(stored), touched, keys, "inner"), exact=True,
                                  with_load_columns=False)
    action = F.when(F.col("claim_count").isNull(), "delete").otherwise("upsert").alias("action")
    return attach(touched, summary, keys).select(*keys, action, *[c for c in summary.columns if c not in keys])


def message_outcomes(messages: DataFrame, events: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per message: dead_letter, superseded, quarantined, or the action
    (insert, update, stale) that the merge takes for its claim."""
    fields = S.CLAIM_EVENT_SCHEMA.fieldNames()
    decoded = M.decode(messages)
    bronze = events.unionByName(M.accepted_events(decoded).select(*events.columns))
    kept = latest_versions(bronze).select("claim_id", F.struct(*fields).alias("kept"))
    incoming = refine_candidates(bronze)
    actions = upsert.classify(validate.valid_rows(incoming), stored, include_kept=False).select("claim_id", "action")
    judged = kept.join(actions, "claim_id", "left")
    parsed = M.parsed_messages(messages).select("partition_id", "sequence_number", F.struct(*fields).alias("event"), "claim_id")
    outcome = (F.when(F.col("event.claim_id").isNull() | F.col("event.member_id").isNull(), "dead_letter")
               .when(~F.col("event").eqNullSafe(F.col("kept")), "superseded")
               .otherwise(F.coalesce("action", F.lit("quarantined"))))
    return parsed.join(judged, "claim_id", "left").select("partition_id", "sequence_number", "claim_id",
                                                          outcome.alias("outcome"))


def warehouse_summary_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily summary rows that a merge of the event log into Silver changes."""
    incoming = validate.valid_rows(refine_candidates(layers.load(spark, base_dir, "claim_events")))
    return summary_changes(incoming, layers.load(spark, base_dir, "claim_current"), new_run_dir(spark, "summary-feed"))


def message_outcome_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a full refresh makes of every broker message."""
    return message_outcomes(*[layers.load(spark, base_dir, t) for t in ("claim_messages", "claim_events", "claim_current")])
