"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Distinct fingerprints are searched, not documents, so exact copies cost
nothing more.  Two fingerprints that differ in at most ``max_bits`` bits differ
in at most ``max_bits // blocks`` bits in one of ``blocks`` slices of the bits.
Each slice has a vantage-point tree: every node has a vantage point and splits
fingerprints by their Hamming distance to it.  By the triangle inequality, two
fingerprints within r bits of each other lie within r of the same distance, so
those inside the boundary plus r go in, those beyond it go out, and a close
pair always shares a shard.  Shards are compared exactly.

Edge cases: NULL and empty texts, and texts without words, have fingerprint
zero and link like any other.  A text shorter than a shingle is one shingle.
Repeated rows share a fingerprint.  A group in which no row has an id has a
NULL component.  An empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.graph import components, in_blocks, local_roots
from strata.llm.staging import stage
from strata.llm.textbytes import scramble

HASH_SEED = 42
SHARD_ROWS = 2000
# Share of a node's fingerprints that its larger child gets, overlap included.
CHILD_SHARE = 0.6
_CHUNK = 1 << 16


def _fingerprint(text: str | None, shingle: int) -> int:
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, len(ends), _CHUNK):
        part = np.array([digest(joined[s:e], HASH_SEED) for s, e in zip(starts[at:at + _CHUNK], ends[at:at + _CHUNK])],
                        dtype="<u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle: int) -> Column:
    """64-bit SimHash of a text's lower-cased word shingles, as a long."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t, shingle) for t in texts], dtype="int64")
    return simhash(text)


def _shards(prints: np.ndarray, max_bits: int, blocks: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """(shard, index of the fingerprint) for every shard that it belongs to."""
    radius, found = max_bits // blocks, []
    bounds = [64 * b // blocks for b in range(blocks + 1)]
    for tree, (low, high) in enumerate(zip(bounds, bounds[1:])):
        mask = np.uint64((1 << high) - (1 << low))
        at = np.arange(len(prints))
        node = np.full(len(prints), blocks + tree, dtype=np.uint64)
        for _ in range(depth):
            distance = np.bitwise_count((prints[at] ^ scramble(node)) & mask)
            inner, outer = distance <= (high - low) // 2 + radius, distance > (high - low) // 2
            at = np.concatenate([at[inner], at[outer]])
            node = np.concatenate([node[inner] * np.uint64(2), node[outer] * np.uint64(2) + np.uint64(1)])
        found.append((node * np.uint64(blocks) + np.uint64(tree), at))
    return np.concatenate([n for n, _ in found]), np.concatenate([a for _, a in found])


def close_pairs(prints: DataFrame, max_bits: int, blocks: int = 3) -> DataFrame:
    """Links (fp, root) that connect all distinct fingerprints within ``max_bits``.

    ``prints`` has one column ``fp`` of distinct values.  Each shard links its
    members to the smallest one they reach there; pairs are never listed.
    """
    depth = max(0, math.ceil(math.log(max(1, prints.count()) / SHARD_ROWS) / -math.log(CHILD_SHARE)))

    def place(frames):
        for frame in frames:
            values = frame["fp"].to_numpy()
            shard, at = _shards(values.view(np.uint64), max_bits, blocks, depth)
            yield pd.DataFrame({"shard": shard.view(np.int64), "fp": values[at]})

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("fp")
        values, block = frame["fp"].to_numpy(), frame["block"].to_numpy()
        bits = values.view(np.uint64)
        near = np.empty((len(bits), len(bits)), dtype=bool)
        for i in range(0, len(bits), 512):
            near[i:i + 512] = np.bitwise_count(bits[i:i + 512, None] ^ bits[None, :]) <= max_bits
        if frame["first"].iat[0] != frame["second"].iat[0]:
            near &= block[:, None] != block[None, :]
        np.fill_diagonal(near, False)
        roots = local_roots(near)
        linked = roots != np.arange(len(roots))
        return pd.DataFrame({"fp": values[linked], "root": values[roots[linked]]})

    placed = in_blocks(stage(prints.mapInPandas(place, "shard long, fp long"), "shards"), "shard", "fp", SHARD_ROWS * 2)
    return placed.groupBy("shard", "first", "second").applyInPandas(compare, "fp long, root long")


def near_duplicates(docs: DataFrame, shingle: int, max_bits: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: id, body (hash of the text), fp, root and component.

    ``component`` is the smallest document id that links of at most
    ``max_bits`` differing bits reach, the document's own included.  ``root`` is
    the group's smallest fingerprint, which tells groups apart whatever their ids.
    """
    marked = stage(docs.select(F.col(id_col), F.xxhash64(text_col).alias("body"),
                               fingerprint(text_col, shingle).alias("fp")), "fingerprints")
    classes = stage(marked.groupBy("fp").agg(F.min(id_col).alias("first_id")), "fingerprint-classes")
    roots = components(close_pairs(classes.select("fp"), max_bits))
    rooted = classes.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component"))
    return marked.join(rooted.join(smallest, "root").select("fp", "root", "component"), "fp")


def without_duplicates(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: its smallest id, a NULL id last."""
    columns = docs.columns
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "body")).alias("first")
    kept = (near_duplicates(docs, shingle, max_bits).groupBy("root").agg(first)
            .select(F.col("first.doc_id").alias("_id"), F.col("first.body").alias("_kept")))
    bodies = docs.withColumn("_body", F.xxhash64("text"))
    return (bodies.join(kept, bodies["doc_id"].eqNullSafe(kept["_id"]) & (bodies["_body"] == kept["_kept"]), "left_semi")
            .dropDuplicates(["doc_id", "_body"]).select(*columns))
