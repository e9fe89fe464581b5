"""How far apart the sources of a language are in the terms they use.

Every source of a language, and the language as a whole, is a distribution over
the language's common terms, smoothed and held in integers.  The distance of two
sources is the sum of their differences over all common terms, rare and absent
ones included.  These sums are computed as a cube: a task owns one cell, made of
two blocks of sources and one block of terms, gets the counts of those sources
over those terms, and returns partial sums, which are then added up over the
blocks of terms.  No task ever holds a whole language.

Edge cases: a NULL text, language or source counts as empty.  Repeated documents
count each on their own.  A source without common terms has the distribution
that smoothing alone gives.  A language without common terms has distances of
zero.  A language with one source has no pairs.  Empty tables give empty results.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.staging import stage

# Terms of lower-cased UTF-8: runs of letters a to z and of all characters beyond ASCII.
TERM = re.compile(rb"[a-z\x80-\xff]+")
SCALE, SMOOTHING = 10**9, 5
SOURCE_BLOCK, TERM_BLOCK = 64, 1 << 11
# Different terms that a task counts before it hands them on.
_HELD_TERMS = 300_000


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents): occurrences and documents, added up within each task."""
    def count(frames):
        occurrences, documents = defaultdict(Counter), defaultdict(Counter)
        for frame in frames:
            for lang, source, text in zip(frame["lang"], frame["source"], frame["text"]):
                terms = TERM.findall(text.encode("utf-8", "replace").lower())
                occurrences[lang, source].update(terms)
                documents[lang, source].update(set(terms))
            if sum(map(len, documents.values())) > _HELD_TERMS:
                yield from counted(occurrences, documents)
                occurrences.clear(), documents.clear()
        yield from counted(occurrences, documents)

    def counted(occurrences, documents):
        for (lang, source), found in documents.items():
            if found:
                yield pd.DataFrame({"lang": lang, "source": source, "term": [term.decode("utf-8", "replace") for term in found],
                                    "n": [occurrences[lang, source][term] for term in found], "documents": list(found.values())})

    return docs.select("lang", "source", "text").mapInPandas(
        count, "lang string, source string, term string, n long, documents long")


def _share(n: str | Column, total: str, terms: str) -> Column:
    """A smoothed share in units of 1 / SCALE, rounded down, plus one; exact at any size."""
    whole = lambda c: (F.col(c) if isinstance(c, str) else c).cast("decimal(20,0)")
    return 1 + F.call_function("div", (whole(n) + SMOOTHING) * F.lit(SCALE), whole(total) + whole(terms) * SMOOTHING)


def _partial_sums(sources: pd.DataFrame, shares: pd.DataFrame) -> pd.DataFrame:
    """One cell: distances between its two blocks of sources over its block of terms."""
    lang, first, second = (sources[c].iat[0] for c in ("lang", "first", "second"))
    absent = sources["absent"].to_numpy(dtype=np.int64)
    names, block = sources["source"].to_numpy(), sources["block"].to_numpy()
    at, terms = pd.factorize(shares["term"])
    held = np.repeat(absent[:, None], len(terms), axis=1)
    held[pd.Index(names).get_indexer(shares["source"]), at] = shares["share"]
    unseen = int(sources["terms"].iat[0]) - len(terms)
    out = []
    for i in np.flatnonzero(block == first):
        others = np.flatnonzero((block == second) & (np.arange(len(names)) != i))
        value = np.abs(held[others] - held[i]).sum(axis=1) + unseen * np.abs(absent[others] - absent[i])
        out.append(pd.DataFrame({"source": names[i], "item": names[others], "value": value}))
        if first != second:
            out.append(pd.DataFrame({"source": names[others], "item": names[i], "value": value}))
    return pd.concat(out, ignore_index=True).assign(lang=lang) if out else pd.DataFrame(columns=["lang", "source", "item", "value"])


def audit(docs: DataFrame, least_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    ``pair`` rows give the distance to each other source of the language, and
    ``term`` rows the ``top_terms`` terms that the source uses most beyond the
    language's own share.  Terms in fewer than ``least_documents`` documents of
    the language are left out.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = stage(count_terms(docs).groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents")), "source-terms")
    common = (counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
              .where(F.col("documents") >= least_documents).drop("documents"))
    counts = stage(counts.drop("documents").join(common, ["lang", "term"]), "common-terms")
    langs = (counts.select("lang", "term", "lang_n").distinct().groupBy("lang")
             .agg(F.count("*").alias("lang_terms"), F.sum("lang_n").alias("lang_total")))
    found = docs.select("lang", "source").distinct()
    blocks = found.groupBy("lang").agg(F.ceil(F.count("*") / SOURCE_BLOCK).cast("int").alias("source_blocks"))
    none = F.lit(0).cast("long")
    sources = stage(
        found.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(blocks, "lang").join(langs, "lang", "left")
        .withColumns({c: F.coalesce(c, none) for c in ("total", "lang_terms", "lang_total")})
        .withColumn("term_blocks", F.greatest(F.lit(1), F.ceil(F.col("lang_terms") / TERM_BLOCK)).cast("int"))
        .withColumn("block", F.pmod(F.xxhash64("source"), "source_blocks").cast("int")), "sources")

    shares = (counts.join(sources, ["lang", "source"])
              .withColumn("share", _share("n", "total", "lang_terms"))
              .withColumn("term_block", F.pmod(F.xxhash64("term"), "term_blocks").cast("int")))
    cell = ["lang", "first", "second", "term_block"]

    def replicated(slices: DataFrame) -> DataFrame:
        """Each slice, sent to every cell that its block of sources is part of."""
        return (slices.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("source_blocks") - 1)))
                .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other")))

    sizes = shares.select("lang", "term_block", "term").distinct().groupBy("lang", "term_block").agg(F.count("*").alias("terms"))
    members = (sources.withColumn("term_block", F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)))
               .join(sizes, ["lang", "term_block"], "left").withColumn("terms", F.coalesce("terms", none))
               .withColumn("absent", F.when(F.col("lang_terms") > 0, _share(none, "total", "lang_terms")).otherwise(none)))
    partial = (replicated(members).select(*cell, "block", "source", "absent", "terms").groupBy(*cell)
               .cogroup(replicated(shares).select(*cell, "source", "term", "share").groupBy(*cell))
               .applyInPandas(_partial_sums, "lang string, source string, item string, value long"))
    pairs = partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))
    terms = (shares.withColumn("value", F.col("share") - _share("lang_n", "lang_total", "lang_terms"))
             .where("value > 0").select("lang", "source", F.col("term").alias("item"), "value", F.lit("term").alias("part")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = (pairs.withColumn("rank", rank)
              .unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top_terms)))
    return ranked.select("lang", "source", "part", "item", "value", "rank")
