"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue that the mix serves in proportion to its weight.  A
document's virtual finish time is its source's words up to it, in shuffled
order, divided by the source's weight.  Half of its own words count, so that
rounding to whole documents favours no source.  Sorting all documents by
finish time interleaves the sources at the wanted rates, and cutting that
order where the word budget is used up gives each source its share.  A source
with too few words is replayed, up to ``max_repeats`` times; what it still
can't fill goes to the others by weight, because they go on being served until
the budget ends.

Edge cases: a NULL source is a source of its own.  NULL or zero sizes add no
words.  Documents with no words are taken once when their source is served.
Exact repeats of a row are separate documents.  An empty table gives an empty
mix.  Extra columns are carried along; names that start with ``mix_`` are
reserved for the operator's own columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.staging import numbered, stage

# Shuffled documents of a source are summed in this many slices, so that even a
# source with most of the corpus is ordered by many tasks.
SLICE_BITS = 12


def word_count(text: Column | str) -> Column:
    """Words of a text: runs of anything but space, tab and line breaks."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(docs: DataFrame, source: str, size: str, weights: Sequence[float]) -> DataFrame:
    """(source, mix_source_size, mix_weight): sources in code point order, NULL
    last, weigh ``weights`` in turn, from the start again when they run out."""
    sources = docs.groupBy(source).agg(F.sum(F.coalesce(F.col(size), F.lit(0))).cast("long").alias("mix_source_size"))
    ranked = numbered(sources, "_rank", F.col(source).asc_nulls_last())
    turn = (F.col("_rank") % len(weights)).cast("int")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
    return ranked.select(source, "mix_source_size", weight.alias("mix_weight"))


def target_time(sources: DataFrame, budget_share: float, max_repeats: int) -> float:
    """The virtual time up to which each source's target reaches.

    Starts as if no source ran dry; each step takes out the sources that do
    by then and shares their unmet part among the rest by weight.
    """
    cap = F.col("mix_source_size") * float(max_repeats)
    time, dry = 0.0, -1
    while True:
        runs_dry = cap <= F.col("mix_weight") * time
        row = sources.agg(F.count_if(runs_dry).alias("dry"),
                          F.sum("mix_source_size").alias("words"),
                          F.sum(F.when(runs_dry, cap)).alias("served"),
                          F.sum(F.when(~runs_dry, F.col("mix_weight"))).alias("open")).first()
        if row["dry"] == dry or not row["open"]:
            return time
        dry, time = row["dry"], (budget_share * row["words"] - (row["served"] or 0.0)) / row["open"]


def cut_time(served: DataFrame, budget: float) -> float:
    """The finish time at which the documents served so far use up the budget.

    ``served`` has a ``finish`` time and ``words`` for every copy of a document.
    Copies are range-sorted; totals of the sorted partitions show in which one
    the budget ends, and only that one is added up row by row.
    """
    ordered = stage(served.orderBy("finish").withColumn("part", F.spark_partition_id()), "mix-order")
    so_far = Window.rowsBetween(Window.unboundedPreceding, 0)
    last = (ordered.groupBy("part").agg(F.sum("words").alias("words"), F.max("finish").alias("finish"))
            .withColumn("total", F.sum("words").over(so_far.orderBy("part")))
            .withColumn("before", F.lag("finish", 1, -1.0).over(Window.orderBy("part")))
            .where(F.col("total") >= budget).orderBy("part").first())
    if last is None:
        return float("inf")
    left = budget - (last["total"] - last["words"])
    inside = ordered.where(F.col("part") == last["part"]).withColumn("total", F.sum("words").over(so_far.orderBy("finish")))
    # The document that crosses the end of the budget is in when at least half of it fits.
    fits = F.col("total") - F.col("words") / 2 <= left
    return inside.agg(F.coalesce(F.max(F.when(fits, F.col("finish"))), F.lit(last["before"]))).first()[0]


def mix(docs: DataFrame, sources: DataFrame, size: str, id_col: str = "doc_id", source: str = "source",
        budget_share: float = 1.0, max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """Documents with their part in the mix; ``sources`` as from ``cycled_weights``.

    Adds mix_source_size, mix_target (words wanted of the source), mix_copies
    (how often the document is taken, 0 to ``max_repeats``) and mix_finish (the
    virtual finish time of its first copy).  The order of a mix is mix_finish
    plus the source's round time for each further copy.
    """
    sources = stage(sources, "mix-sources")
    wanted = target_time(sources, budget_share, max_repeats)
    words = F.coalesce(F.col(size), F.lit(0))
    shuffled = F.xxhash64(F.lit(seed), F.col(id_col), words)
    lane = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    placed = docs.withColumns({"mix_lane": lane, "mix_order": shuffled,
                               "mix_slice": F.shiftrightunsigned(shuffled, 64 - SLICE_BITS)})
    earlier = Window.partitionBy("mix_lane").orderBy("mix_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (placed.groupBy("mix_lane", "mix_slice").agg(F.sum(words).alias("mix_words"))
              .select("mix_lane", "mix_slice", F.coalesce(F.sum("mix_words").over(earlier), F.lit(0)).alias("mix_before"))
              .join(sources.select(lane.alias("mix_lane"), "mix_source_size", "mix_weight"), "mix_lane"))
    inside = (Window.partitionBy("mix_lane", "mix_slice").orderBy("mix_order", id_col, words)
              .rowsBetween(Window.unboundedPreceding, 0))
    queued = (placed.join(slices, ["mix_lane", "mix_slice"])
              .withColumn("mix_done", F.col("mix_before") + F.sum(words).over(inside)))
    weight, round_size = F.col("mix_weight"), F.col("mix_source_size")
    finishes = [(F.col("mix_done") - words / 2 + round_size * copy) / weight for copy in range(max_repeats)]
    served = queued.where(words > 0).select(words.alias("words"), F.explode(F.array(*finishes)).alias("finish"))
    total = sources.agg(F.coalesce(F.sum("mix_source_size"), F.lit(0))).first()[0]
    end = F.lit(cut_time(served, budget_share * total))
    taken = [(finish <= end).cast("int") for finish in finishes]
    return queued.withColumns({
        "mix_copies": sum(taken[1:], taken[0]),
        "mix_target": F.least(round_size * float(max_repeats), weight * wanted),
        "mix_finish": finishes[0],
        "mix_round": round_size / weight,
    }).drop("mix_lane", "mix_order", "mix_slice", "mix_before", "mix_done")


def mixed_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: one row per taken copy, in order of virtual finish time."""
    copies = F.explode(F.when(F.col("mix_copies") > 0, F.sequence(F.lit(0), F.col("mix_copies") - 1)))
    kept = [c for c in mixed.columns if not c.startswith("mix_")]
    return (mixed.select("*", copies.alias("mix_copy"))
            .orderBy(F.col("mix_finish") + F.col("mix_copy") * F.col("mix_round"))
            .select(*kept))
