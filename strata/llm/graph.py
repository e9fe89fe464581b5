"""Groups of linked items, found without gathering a group in one place."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import stage


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For a symmetric boolean matrix, each row's smallest reachable index."""
    n = len(linked)
    roots = np.arange(n)
    with_links = np.flatnonzero(linked.any(axis=1))
    open_ = np.zeros(n, dtype=bool)
    open_[with_links] = True
    for start in with_links:
        if not open_[start]:
            continue
        open_[start] = False
        frontier = np.array([start])
        while len(frontier):
            reached = linked[frontier].any(axis=0) & open_
            frontier = np.flatnonzero(reached)
            open_[frontier] = False
            roots[frontier] = start
    return roots


def in_blocks(members: DataFrame, group: str, item: str, block_rows: int) -> DataFrame:
    """Split each group into blocks and give every pair of blocks its own task key.

    Adds ``block`` (the member's own block) and ``first``, ``second`` (the pair
    of blocks that it is sent to).  A group of up to ``block_rows`` members has
    one block.  Larger ones are spread over tasks of at most about two blocks,
    and each pair of members still meets exactly once among different blocks,
    or in the task (b, b) of its own.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64(item), F.col("blocks")).cast("int")
    return (members.join(sizes, group).withColumn("block", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other"))
            .drop("blocks", "other"))


def components(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each linked node can reach.

    ``links`` has two columns of node ids.  Alternates between linking every
    node's larger neighbours, then its smaller ones, to its smallest neighbour
    until only stars are left.  Work per round is proportional to the links;
    minima are combined before the shuffle, so a node with very many links is
    no bottleneck.
    """
    a, b = links.columns
    edges = stage(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = stage(large, "large-star")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))))
        edges = stage(small.distinct(), "small-star")
