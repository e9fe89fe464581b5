"""How claims move from first receipt to a decision, and what stays open.

Every per-claim fact is an aggregate that is combined before its shuffle, so a
claim with very many versions is no bottleneck.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import failure_reasons, month_start, row_digest, version_sort
from strata.operators.history import latest_row
from strata.operators.latest import latest_per_key
from strata.operators.percentiles import attach, exact_percentiles

MICROS_PER_DAY = 86_400_000_000
# Arrivals are counted in slices of 2**30 microseconds, about 18 minutes.
SLICE_BITS = 30


# Claims with at most this many versions have them compared pair by pair.
MOST_PAIRED = 200


def late_arrivals(events: DataFrame, most_paired: int = MOST_PAIRED) -> DataFrame:
    """Versions that reached the broker after a newer version of their claim,
    with the number of newer versions that came first.

    The few versions of an ordinary claim are compared with each other.  Claims
    with more than ``most_paired`` are counted without pairs, spread over tasks.
    Exact copies of a row are recognised by a 128-bit hash, so only times and
    hashes are shuffled.
    """
    versions = (events.dropna(subset=["claim_id", "received_at", "enqueued_at"])
                .select("claim_id", F.unix_micros("received_at").alias("version"), F.unix_micros("enqueued_at").alias("arrival"),
                        row_digest(events.schema).alias("_row")).distinct()
                .groupBy("claim_id", "version", "arrival").agg(F.count("*").alias("copies")))
    many = F.broadcast(versions.groupBy("claim_id").agg(F.count("*").alias("n")).where(F.col("n") > most_paired).select("claim_id"))
    late = _late_by_pairs(versions.join(many, "claim_id", "left_anti")).unionByName(
        _late_by_bits(versions.join(many, "claim_id", "left_semi")))
    return (late.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("claim_id", F.timestamp_micros("version").alias("received_at"),
                    F.timestamp_micros("arrival").alias("enqueued_at"), "newer_versions"))


def _late_by_pairs(versions: DataFrame) -> DataFrame:
    """Late versions of claims that have few."""
    def overtook(r: Column) -> Column:
        newer = F.filter("all", lambda s: (s["version"] > r["version"]) & (s["arrival"] < r["arrival"]))
        return F.aggregate(newer, F.lit(0).cast("long"), lambda total, s: total + s["copies"])

    claims = versions.groupBy("claim_id").agg(F.collect_list(F.struct("version", "arrival", "copies")).alias("all")).where(F.size("all") > 1)
    counted = F.transform("all", lambda r: F.struct(*[r[c].alias(c) for c in ("version", "arrival", "copies")], overtook(r).alias("newer_versions")))
    return claims.select("claim_id", F.inline(counted)).where("newer_versions > 0")


def _late_by_bits(versions: DataFrame) -> DataFrame:
    """Late versions of claims that have very many.

    Version times are compared bit by bit: of two times, the later one has the
    first bit in which they differ.  At each bit, versions with equal leading
    bits form a group, in which earlier arrivals are a running count.  Most
    groups arrived in order and are dropped at once.  Versions are never paired,
    and a claim with very many of them is spread over groups and time slices.
    """
    amended = (versions.groupBy("claim_id").agg(F.min("version").alias("first"), F.max("version").alias("last"))
               .where("last > first"))
    bits = F.sequence(F.lit(0), F.ceil(F.log2(F.col("last") - F.col("first"))).cast("int"))
    placed = (versions.join(amended, "claim_id").withColumn("bit", F.explode(bits))
              .withColumns({"lead": F.expr("shiftright(version - first, bit + 1)"),
                            "newer": F.expr("shiftright(version - first, bit) % 2 = 1")}))
    group = ["claim_id", "bit", "lead"]
    disordered = placed.groupBy(*group).agg(
        F.min(F.when(F.col("newer"), F.col("arrival"))).alias("first_newer"),
        F.max(F.when(~F.col("newer"), F.col("arrival"))).alias("last_older")).where("first_newer < last_older")
    mixed = (placed.join(disordered, group).where("IF(newer, arrival < last_older, arrival > first_newer)")
             .withColumns({"slice": F.shiftright("arrival", SLICE_BITS),
                           "newer_copies": F.when(F.col("newer"), F.col("copies")).otherwise(0)}))
    earlier = Window.partitionBy(*group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = mixed.groupBy(*group, "slice").agg(F.sum("newer_copies").alias("in_slice")).select(
        *group, "slice", F.coalesce(F.sum("in_slice").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy(*group, "slice").orderBy("arrival").rangeBetween(Window.unboundedPreceding, -1)
    return (mixed.join(slices, [*group, "slice"])
            .withColumn("overtook", F.col("before") + F.coalesce(F.sum("newer_copies").over(inside), F.lit(0)))
            .where("NOT newer").groupBy("claim_id", "version", "arrival", "copies")
            .agg(F.sum("overtook").alias("newer_versions")).where("newer_versions > 0"))


def adjudication_turnaround(events: DataFrame) -> DataFrame:
    """Per payer and month of first receipt: claims, decisions, open and
    overturned claims, and exact days from first receipt to the first decision."""
    def received(status: str) -> Column:
        return F.when(F.col("status") == status, F.col("received_at"))

    claims = events.where(F.col("received_at").isNotNull()).groupBy("claim_id").agg(
        F.min("received_at").alias("first"), F.min(F.when(F.col("status").isin("paid", "denied"), F.col("received_at"))).alias("decided"),
        (F.max(received("paid")) > F.min(received("denied"))).alias("overturned"),
        latest_row(["payer_id"])["payer_id"].alias("payer_id"))
    days = (F.unix_micros("decided") - F.unix_micros("first")) / F.lit(float(MICROS_PER_DAY))
    claims = claims.select("payer_id", month_start("first").alias("received_month"), "overturned", days.alias("days"))
    keys = ["payer_id", "received_month"]
    counts = claims.groupBy(*keys).agg(
        F.count("*").alias("claims"), F.count("days").alias("decided_claims"),
        F.count_if(F.col("days").isNull()).alias("open_claims"), F.count_if("overturned").alias("overturned_claims"))
    return attach(counts, exact_percentiles(claims, keys, "days", {"median_days": 0.5, "p90_days": 0.9}), keys)


def open_quarantine(rejects: DataFrame, silver: DataFrame) -> DataFrame:
    """The latest reject of each claim that Silver holds no later version of."""
    latest = rejects.groupBy("claim_id").agg(
        F.max(F.struct("received_at", "_silver_loaded_at", "payer_id", "claim_amount", "_failure_reasons")).alias("r"),
        F.min("_silver_loaded_at").alias("first_rejected_at"))
    stored = silver.groupBy("claim_id").agg(F.max(F.struct("received_at", "claim_amount")).alias("s"))
    newer = F.col("s.received_at").isNotNull() & (
        F.col("r.received_at").isNull() | (F.col("s.received_at") > F.col("r.received_at")))
    return latest.join(stored, "claim_id", "left").where(~F.coalesce(newer, F.lit(False))).select(
        "claim_id", "r.payer_id", "r.received_at", "r.claim_amount", "r._failure_reasons", "first_rejected_at",
        F.col("s.claim_amount").alias("stored_amount"))


def _codes(column: str) -> Column:
    return F.array_distinct(F.filter(F.transform(column, lambda c: F.trim(c)), lambda c: c != ""))


def denials_by_procedure(silver: DataFrame) -> DataFrame:
    """Per payer and procedure: claims, spend, denials and the diagnosis most
    frequent on denied claims (ties to the smallest code)."""
    keys = ["payer_id", "procedure_code"]
    claims = silver.select("payer_id", "claim_amount", (F.col("status") == "denied").alias("denied"),
                           _codes("diagnosis_codes").alias("diagnoses"),
                           F.explode(_codes("procedure_codes")).alias("procedure_code"))
    totals = claims.groupBy(*keys).agg(
        F.count("*").alias("claims"), F.sum("claim_amount").alias("total_claim_amount"),
        F.count_if("denied").alias("denied_claims"))
    top = (claims.where("denied").select(*keys, F.explode("diagnoses").alias("diagnosis"))
           .groupBy(*keys, "diagnosis").agg(F.count("*").alias("n"))
           .groupBy(*keys).agg(F.min(F.struct(-F.col("n"), "diagnosis"))["diagnosis"].alias("top_denied_diagnosis")))
    return attach(totals, top, keys).select(
        *keys, "claims", "total_claim_amount", "denied_claims",
        (F.col("denied_claims") / F.col("claims")).alias("denial_rate"), "top_denied_diagnosis")


def _month_number(ts: str) -> Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def development_triangle(events: DataFrame) -> DataFrame:
    """Claims and spend per payer and service month as they stood at the end of
    each receipt month.

    A claim's state changes only in months with a new version, so each state is
    summed once with the months in which it holds, and only the sums are spread
    over those months.
    """
    received = events.where(F.col("received_at").isNotNull()).withColumn("since", _month_number("received_at"))
    last = received.agg(F.max("since")).first()[0] or 0
    states = latest_per_key(received, ["claim_id", "since"], version_sort())
    until = F.lead("since", 1, last + 1).over(Window.partitionBy("claim_id").orderBy("since"))
    valid = states.withColumn("until", until).where(F.size(failure_reasons()) == 0)
    keys = ["payer_id", "claim_month"]
    paid = F.when(F.col("status") == "paid", F.col("claim_amount")).otherwise(0.0)
    sums = valid.groupBy("payer_id", month_start("service_date").alias("claim_month"), "since", "until").agg(
        F.count("*").alias("n"), F.sum("claim_amount").alias("amount"), F.sum(paid).alias("paid"))
    spread = sums.withColumn("at", F.explode(F.sequence("since", F.col("until") - 1)))
    return spread.groupBy(*keys, "at").agg(
        F.sum("n").alias("claim_count"), F.sum("amount").alias("total_claim_amount"), F.sum("paid").alias("paid_amount")
    ).select(*keys, F.make_date(F.floor(F.col("at") / 12).cast("int"), F.col("at") % 12 + 1, F.lit(1)).cast("timestamp").alias("valuation_month"),
             (F.col("at") - _month_number("claim_month")).alias("development_month"),
             "claim_count", "total_claim_amount", "paid_amount")
