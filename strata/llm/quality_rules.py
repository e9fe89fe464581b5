"""Quality verdicts from text statistics and an n-gram likelihood ratio.

A document is scored by how much likelier its tokens and token pairs are under
a trusted target text than under the raw corpus.  Both are multinomials over
hashed bins; the score is the mean log ratio per n-gram, so it does not depend
on length, and every document is judged by the same threshold.  The raw counts
cover all documents; the target is a bounded sample of trusted ones.

Edge cases: a NULL or empty text has no words, all counts are zero and it fails
the base rules.  Repeated rows are judged each on their own.  Without trusted
documents the ratio is the same for every n-gram and no text fails by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import stage

BINS = 1 << 16
# At most this many trusted documents make the target, picked by a hash of their id.
TRUSTED_ROWS = 20_000
THRESHOLD = -0.1
# Added to a bin's count in the target and to what the raw corpus lets expect
# there, so that bins with little evidence say little.
SMOOTHING = 5.0

_SPACE = r"[\x20\x09-\x0D]+"


def _after(column: str, places: int) -> Column:
    """An array without its first ``places`` items."""
    return F.slice(column, places + 1, F.greatest(F.size(column), F.lit(1)))


def _equal_neighbours(column: str, same, place) -> Column:
    """Places of items of a sorted array that equal the one before or after."""
    pairs = F.zip_with(column, _after(column, 1), lambda a, b: F.when(same(a, b), F.array(place(a), place(b))))
    return F.flatten(F.array_compact(pairs))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and word_hashes."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    pairs = F.zip_with("word_hashes", _after("word_hashes", 1), lambda a, b: F.xxhash64(a, b))
    windows = F.slice(F.zip_with(pairs, _after("word_hashes", 2), lambda a, b: F.xxhash64(a, b)),
                      1, F.greatest(F.col("n_words").cast("int") - 2, F.lit(0)))
    # Sorting brings equal windows together; each carries its position.
    placed = F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.cast("long").alias("i")))
    repeated = _equal_neighbours("_placed", lambda a, b: a["h"] == b["h"], lambda x: x["i"])
    covered = F.array_distinct(F.flatten(F.transform(repeated, lambda i: F.array(i, i + 1, i + 2))))
    return (docs.withColumns({"_words": F.array_remove(F.split(text, _SPACE), ""), "_lines": lines,
                              "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long")})
            .withColumns({"n_words": F.size("_words").cast("long"), "word_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
                          "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                          "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")})
            .withColumn("_windows", windows)
            .withColumn("_placed", F.sort_array(placed))
            .withColumn("n_repeat_words", F.size(covered).cast("long"))
            .drop("_words", "_lines", "_windows", "_placed"))


def _ngram_bins(docs: DataFrame, *kept: str) -> DataFrame:
    """``kept`` and ``bin``: a row for each word and each pair of neighbours in word_hashes."""
    paired = F.explode_outer(F.arrays_zip(F.col("word_hashes").alias("one"), _after("word_hashes", 1).alias("two")))
    both = F.explode(F.array("w.one", F.xxhash64("w.one", "w.two")))
    return docs.select(*kept, paired.alias("w")).select(*kept, both.alias("h")).select(
        *kept, F.pmod("h", F.lit(BINS)).cast("int").alias("bin"))


def log_ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with an array: by bin, the log of the target's over the raw corpus' share.

    ``trusted`` lists the ids of trusted documents, at most ``TRUSTED_ROWS``.
    """
    hashes = F.transform(F.array_remove(F.split("text", _SPACE), ""), lambda w: F.xxhash64(w))
    marked = docs.join(F.broadcast(trusted.withColumn("_target", F.lit(1))), "doc_id", "left")
    counts = (_ngram_bins(marked.select("_target", hashes.alias("word_hashes")), "_target").groupBy("bin")
              .agg(F.count("*").alias("raw"), F.count("_target").alias("target")))
    bins = docs.sparkSession.range(BINS).select(F.col("id").cast("int").alias("bin"))
    counts = stage(bins.join(counts, "bin", "left").na.fill(0), "ngram-bins")
    total = counts.agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).first()
    expected = F.col("raw") * ((total["target"] or 0) / max(1, total["raw"]))
    ratio = F.log((F.col("target") + SMOOTHING) / (expected + SMOOTHING))
    listed = F.array_sort(F.collect_list(F.struct("bin", ratio.cast("float").alias("ratio"))))
    return counts.agg(F.transform(listed, lambda item: item["ratio"]).alias("ratios"))


def trusted_ids(labels: DataFrame, rows: int = TRUSTED_ROWS) -> DataFrame:
    """Ids of documents labelled good, never bad; the same ones in every run."""
    return (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("q"))
            .where("q = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select("doc_id"))


def judge(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, the text statistics, base_failed, ratio (the score) and kept."""
    ratios = log_ratios(docs, trusted)
    facts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    measured = text_statistics(docs.select("doc_id", "text")).withColumn("row", F.monotonically_increasing_id())
    scored = (_ngram_bins(measured, "row", *facts).select("row", *facts, F.get(ratios.scalar(), "bin").alias("ratio"))
              .groupBy("row", *facts).agg(F.avg("ratio").alias("ratio")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return scored.select(*facts, failed.alias("base_failed"), "ratio",
                         (~failed & (F.coalesce("ratio", F.lit(0.0)) >= threshold)).alias("kept"))
