"""Near-duplicate vectors by a forest of random-projection trees.

Every tree splits the vectors again and again by random hyperplanes through
their mean.  Vectors close to a hyperplane go to both sides, so that a close
pair is seldom parted, and further trees make up for those that are.  Larger
tables need deeper trees, and get more of them, so that the share of pairs that
no tree keeps together stays the same.  So do tables in which a large group lies
close to the mean.  Vectors are compared within leaves, in double precision, so
every reported link is real.  A pair that shares several leaves counts in the first of them only.

Edge cases: NULL, empty and all-zero vectors, and vectors with NULL, NaN or
infinite components, link with nothing and are components of their own.
Vectors of different length never link.  Identical vectors link, and are
compared once for all their copies.  An empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.graph import components, in_blocks, local_roots
from strata.llm.staging import stage

LEAF_ROWS = 1000
# Width of the band beside a hyperplane that goes to both sides, in standard
# deviations of a random projection, and the share of rows each side then gets.
SPILL, CHILD_SHARE = 0.1, 0.54
# Share of the pairs just at the threshold that may be parted in every tree.
MISSED = 0.0005
# Share of the vectors that may lie closer to the centre than trees are planned for.
CLOSER = 0.001


def _trees(threshold: float, centre: np.ndarray, depth: int, nearest: float) -> int:
    """How many trees of a depth part at most ``MISSED`` of the pairs at the threshold.

    ``nearest`` is how close to the centre vectors come: a large group pulls the
    centre towards itself, and hyperplanes then cut its pairs more often.
    """
    spread = math.sqrt(max(1e-6, 1 - centre @ centre))
    reach = max(1e-3, min(spread, nearest))
    # Half a pair's distance, along a random line; no more than that of any two vectors.
    half = min(math.sqrt(max(1e-12, 1 - threshold) / 2), reach / math.sqrt(2))
    middle = math.sqrt(max(reach ** 2 - half ** 2, 1e-6))
    # A split parts a pair if its middle lies at x and its halves reach over the band on both sides.
    at = np.linspace(0, 6 * middle, 2000)
    beyond = np.array([math.erfc((SPILL * spread + x) / half / math.sqrt(2)) for x in at])
    density = np.exp(-(at / middle) ** 2 / 2) / (middle * math.sqrt(2 * math.pi))
    parted = 1 - (1 - min(0.5, 2 * float((beyond * density).sum() * (at[1] - at[0])))) ** depth
    return max(1, math.ceil(math.log(MISSED) / math.log(parted))) if parted > MISSED else 1


def _leaves(units: np.ndarray, centre: np.ndarray, trees: int, depth: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """(leaf, index of the vector) for every leaf that a vector belongs to."""
    size = units.shape[1]
    planes = np.random.default_rng([seed, size]).normal(size=(size, trees * depth))
    sides = (units - centre) @ planes
    band, found = SPILL * math.sqrt(max(0.0, 1 - centre @ centre)), []
    for tree in range(trees):
        at = np.arange(len(units))
        node = np.ones(len(units), dtype=np.int64)
        for level in range(depth):
            side = sides[at, tree * depth + level]
            low, high = side <= band, side > -band
            at = np.concatenate([at[low], at[high]])
            node = np.concatenate([node[low] * 2, node[high] * 2 + 1])
        found.append(((node * trees + tree) * 4096 + size % 4096, at))
    return np.concatenate([n for n, _ in found]), np.concatenate([a for _, a in found])


def _unseen(leaves: list[np.ndarray], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Which pairs have no common leaf among the given ones, each vector's before this leaf."""
    widest = max(map(len, leaves))
    earlier = np.full((len(leaves), widest), -1, dtype=np.int64)
    for row, own in enumerate(leaves):
        earlier[row, :len(own)] = own
    fresh = np.ones(len(one), dtype=bool)
    for start in range(0, len(one), 20_000):
        a, b = earlier[one[start:start + 20_000]], earlier[other[start:start + 20_000]]
        for column in range(widest):
            fresh[start:start + 20_000] &= ~((a == b[:, column, None]) & (a >= 0)).any(axis=1)
    return fresh


def link_vectors(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding",
                 seed: int = 0) -> DataFrame:
    """``vectors``' ids with n_links and component_id for cosine >= ``threshold``."""
    usable = (F.expr(f"size({vector_col}) > 0") & F.expr(f"exists({vector_col}, x -> x <> 0)")
              & F.expr(f"forall({vector_col}, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"))
    rows = vectors.select(F.col(id_col), F.when(usable, F.col(vector_col)).alias("vector"))
    classes = stage(rows.where("vector IS NOT NULL").groupBy("vector")
                    .agg(F.min(id_col).alias("first_id"), F.count("*").alias("copies"))
                    .withColumn("node", F.xxhash64("vector")), "vectors")
    # Scaled by the largest component first, since squares of tiny ones would be zero.
    largest = F.array_max(F.transform("vector", lambda x: F.abs(x.cast("double"))))
    scaled = (classes.select("vector", largest.alias("largest"))
              .select(F.transform("vector", lambda x: x.cast("double") / F.col("largest")).alias("vector")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    means = (scaled.select(F.size("vector").alias("size"), length.alias("length"), F.posexplode("vector"))
             .groupBy("size", "pos").agg(F.avg(F.col("col") / F.col("length")).alias("mean"), F.count("*").alias("rows"))
             .orderBy("size", "pos").toPandas())
    centres = {size: part["mean"].to_numpy() for size, part in means.groupby("size")}

    def units_of(vectors: pd.Series) -> np.ndarray:
        raw = np.stack(vectors.to_numpy()).astype(np.float64)
        raw /= np.abs(raw).max(axis=1, keepdims=True)
        return raw / np.linalg.norm(raw, axis=1, keepdims=True)

    def distances(frames):
        for frame in frames:
            for size, part in frame.groupby(frame["vector"].map(len)):
                for start in range(0, len(part), 2000):
                    apart = np.linalg.norm(units_of(part["vector"].iloc[start:start + 2000]) - centres[size], axis=1)
                    yield pd.DataFrame({"size": size, "distance": apart})

    nearest = {r["size"]: r["nearest"] for r in classes.select("vector").mapInPandas(distances, "size int, distance double")
               .groupBy("size").agg(F.percentile_approx("distance", CLOSER).alias("nearest")).collect()}
    forests = {}  # by vector size: centre, trees and their depth
    for size, part in means.groupby("size"):
        depth = max(0, math.ceil(math.log(part["rows"].iat[0] / LEAF_ROWS) / -math.log(CHILD_SHARE)))
        forests[size] = centres[size], _trees(threshold, centres[size], depth, nearest[size]), depth

    def place(frames):
        for frame in frames:
            for size, part in frame.groupby(frame["vector"].map(len)):
                for start in range(0, len(part), 2000):
                    some = part.iloc[start:start + 2000]
                    leaf, at = _leaves(units_of(some["vector"]), *forests[size], seed)
                    order = np.argsort(at, kind="stable")
                    own = np.split(leaf[order], np.cumsum(np.bincount(at, minlength=len(some)))[:-1])
                    yield pd.DataFrame({"leaf": leaf, "node": some["node"].to_numpy()[at],
                                        "copies": some["copies"].to_numpy()[at],
                                        "vector": some["vector"].to_numpy()[at],
                                        "earlier": [own[i][own[i] < here] for here, i in zip(leaf, at)]})

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("node", ignore_index=True)
        node, copies, block = (frame[c].to_numpy() for c in ("node", "copies", "block"))
        units = units_of(frame["vector"])
        near = units @ units.T >= threshold
        near |= near.T
        if frame["first"].iat[0] != frame["second"].iat[0]:
            near &= block[:, None] != block[None, :]
        np.fill_diagonal(near, False)
        one, other = np.nonzero(np.triu(near))
        new = _unseen(frame["earlier"].tolist(), one, other) if len(one) else np.zeros(0, dtype=bool)
        links = (np.bincount(one[new], copies[other[new]], len(frame)) + np.bincount(other[new], copies[one[new]], len(frame)))
        roots, linked = local_roots(near), near.any(axis=1)
        return pd.DataFrame({"node": node[linked], "root": node[roots[linked]], "links": links[linked].astype(np.int64)})

    leaves = stage(classes.select("vector", "node", "copies").mapInPandas(
        place, f"leaf long, node long, copies long, vector {classes.schema['vector'].dataType.simpleString()}, "
               "earlier array<long>"), "leaves")
    found = stage(in_blocks(leaves, "leaf", "node", 2 * LEAF_ROWS).groupBy("leaf", "first", "second")
                  .applyInPandas(compare, "node long, root long, links long"), "vector-links")
    roots = components(found.select("node", "root"))
    grouped = (classes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
               .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = (grouped.join(smallest, "root")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"))
    return (rows.where("vector IS NOT NULL").join(known, "vector").select(id_col, "n_links", "component_id")
            .unionByName(rows.where("vector IS NULL")
                         .select(id_col, F.lit(0).cast("long").alias("n_links"), F.col(id_col).alias("component_id"))))
