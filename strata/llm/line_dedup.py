"""Lines that many documents repeat, dropped from all of them, reversibly.

An index knows, for every line, how many documents hold it.  This exact table of
reference counts backs a cuckoo filter of the lines that are repeated often
enough to be dropped.  Adding documents raises the counts and removing documents
lowers them; lines that cross the threshold either way enter or leave the filter,
so a line comes back once too few documents share it.  The filter is sharded by
line, and a shard grows by further segments.

To clean documents, their lines are sent to the shards.  Only lines that the
filter may hold go on to the exact table, which settles them.  The most frequent
lines are known to every worker (their number is bounded), so none of them is
sent around for each document.

Lines are compared without surrounding ASCII white space and with A-Z in lower
case, by a 128-bit hash.  Edge cases: a NULL or empty text is one empty line.
Lines shorter than ``least_chars`` are never dropped.  A line counts once for each
document, and repeated rows are documents of their own.  An empty table gives an
empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import stage
from strata.llm.textbytes import scramble

BLANKS = b" \t\n\x0b\x0c\r"
# A segment of the filter: buckets of four 16-bit fingerprints, filled up to a share.
BUCKETS, SLOTS, FULL = 1 << 15, 4, 0.9
MOST_MOVES = 500
LINES_PER_SHARD = 1 << 18
FREQUENT_LINES = 1 << 16
_HELD_LINES = 500_000


@dataclass
class LineIndex:
    """Reference counts (key, documents) of all lines, and the filter (shard,
    segment, slots) of those in at least ``least_documents`` documents."""
    references: DataFrame
    filters: DataFrame
    shards: int
    least_documents: int
    least_chars: int


def line_keys(text: str | None, least_chars: int) -> Iterator[tuple[bytes, bytes | None]]:
    """Each line with its key; None for lines that are too short to be dropped."""
    for line in (text or "").encode("utf-8", "replace").split(b"\n"):
        bare = line.strip(BLANKS).lower()
        short = len(bare) < least_chars or least_chars > 1 and len(bare.decode("utf-8", "replace")) < least_chars
        yield line, None if short else xxhash.xxh3_128_digest(bare)


def _documents_per_line(docs: DataFrame, least_chars: int) -> DataFrame:
    """(key, documents), added up within each task."""
    def count(frames):
        held = Counter()
        for frame in frames:
            for text in frame["text"]:
                held.update({key for _, key in line_keys(text, least_chars) if key is not None})
                if len(held) > _HELD_LINES:
                    yield pd.DataFrame({"key": list(held), "documents": list(held.values())})
                    held.clear()
        if held:
            yield pd.DataFrame({"key": list(held), "documents": list(held.values())})

    return docs.select("text").mapInPandas(count, "key binary, documents long")


def _places(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints, never 0, and the two buckets of each key."""
    halves = np.frombuffer(b"".join(keys), dtype=np.uint64).reshape(-1, 2)
    prints = (halves[:, 0] % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
    one = (halves[:, 1] % np.uint64(BUCKETS)).astype(np.int64)
    return prints, one, _other(one, prints)


def _other(bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
    return bucket ^ (scramble(prints.astype(np.uint64)) % np.uint64(BUCKETS)).astype(np.int64)


def insert(slots: np.ndarray, prints: np.ndarray, bucket: np.ndarray) -> np.ndarray | None:
    """``slots`` with the fingerprints added, or None if they find no room."""
    slots, prints, bucket = slots.copy(), prints.copy(), bucket.copy()
    for move in range(MOST_MOVES):
        if not len(prints):
            return slots
        _, turn = np.unique(bucket, return_index=True)
        free = slots[bucket[turn]] == 0
        room = free.any(axis=1)
        placed, full = turn[room], turn[~room]
        slots[bucket[placed], free[room].argmax(axis=1)] = prints[placed]
        pushed = slots[bucket[full], move % SLOTS]
        slots[bucket[full], move % SLOTS] = prints[full]
        prints[full], bucket[full] = pushed, _other(bucket[full], pushed)
        prints, bucket = np.delete(prints, placed), np.delete(bucket, placed)
    return None


def remove(segments: list[np.ndarray], keys: list[bytes]) -> None:
    """Take one fingerprint of each key out of the segments.  Keys with equal
    fingerprints and buckets have a copy each, and any copy serves for all."""
    prints, one, two = _places(keys)
    for slots in segments:
        left = np.ones(len(prints), dtype=bool)
        turns = np.arange(len(prints))
        while len(turns):
            # Keys that may share a copy take turns.
            _, first = np.unique(np.minimum(one[turns], two[turns]) << 16 | prints[turns], return_index=True)
            now, open_ = turns[first], np.ones(len(first), dtype=bool)
            for bucket in (one, two):
                held = slots[bucket[now]] == prints[now, None]
                hit = held.any(axis=1) & open_
                slots[bucket[now[hit]], held[hit].argmax(axis=1)] = 0
                left[now[hit]], open_[hit] = False, False
            turns = np.delete(turns, first)
        prints, one, two = prints[left], one[left], two[left]


def may_hold(segments: list[np.ndarray], keys: list[bytes]) -> np.ndarray:
    prints, one, two = _places(keys)
    found = np.zeros(len(keys), dtype=bool)
    for slots in segments:
        found |= ((slots[one] == prints[:, None]) | (slots[two] == prints[:, None])).any(axis=1)
    return found


def _segments(stored: pd.Series) -> list[np.ndarray]:
    return [np.frombuffer(slots, dtype=np.uint16).reshape(BUCKETS, SLOTS).copy() for slots in stored]


def _changed_shard(key: tuple, stored: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    """One shard's segments after some keys entered and others left."""
    segments = _segments(stored.sort_values("segment")["slots"])
    gone = list(changes.loc[~changes["enters"], "key"])
    if gone:
        remove(segments, gone)
    prints, one, _ = _places(list(changes.loc[changes["enters"], "key"]))
    segments = segments or [np.zeros((BUCKETS, SLOTS), dtype=np.uint16)]
    while len(prints):
        # The last segment takes what it has room for, new ones the rest.
        take = min(len(prints), max(0, int(FULL * BUCKETS * SLOTS) - np.count_nonzero(segments[-1])))
        while take and (grown := insert(segments[-1], prints[:take], one[:take])) is None:
            take //= 2
        if take:
            segments[-1], prints, one = grown, prints[take:], one[take:]
        if len(prints):
            segments.append(np.zeros((BUCKETS, SLOTS), dtype=np.uint16))
    segments = [slots for slots in segments if slots.any()]
    return pd.DataFrame({"shard": key[0], "segment": range(len(segments)), "slots": [s.tobytes() for s in segments]})


def _shard(shards: int):
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")


def update(index: LineIndex, added: DataFrame | None = None, removed: DataFrame | None = None) -> LineIndex:
    """The index after documents (with a column ``text``) came or went."""
    counts = index.references.select("key", F.col("documents").alias("before"), F.lit(0).cast("long").alias("change"))
    for docs, sign in ((added, 1), (removed, -1)):
        if docs is not None:
            counted = _documents_per_line(docs, index.least_chars)
            counts = counts.unionByName(counted.select(
                "key", F.lit(0).cast("long").alias("before"), (F.col("documents") * sign).alias("change")))
    counts = counts.groupBy("key").agg(F.sum("before").alias("before"), (F.sum("before") + F.sum("change")).alias("documents"))
    counts = stage(counts, "line-references")
    enters = F.col("documents") >= index.least_documents
    changes = counts.where(enters != (F.col("before") >= index.least_documents)).select(
        _shard(index.shards).alias("shard"), "key", enters.alias("enters"))
    filters = (index.filters.groupBy("shard").cogroup(changes.groupBy("shard"))
               .applyInPandas(_changed_shard, "shard int, segment int, slots binary"))
    return replace(index, references=counts.where("documents > 0").select("key", "documents"),
                   filters=stage(filters, "line-filter"))


def build_index(docs: DataFrame, least_documents: int = 10, least_chars: int = 1) -> LineIndex:
    """An index of the lines of ``docs``."""
    spark = docs.sparkSession
    lines = docs.agg(F.sum(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1)).first()[0] or 0
    empty = LineIndex(spark.createDataFrame([], "key binary, documents long"),
                      spark.createDataFrame([], "shard int, segment int, slots binary"),
                      lines // LINES_PER_SHARD + 1, least_documents, least_chars)
    return update(empty, added=docs)


def drop_repeated_lines(docs: DataFrame, index: LineIndex, id_col: str = "doc_id") -> DataFrame:
    """One row per document: id, ``kept_text``, ``n_lines`` before dropping and ``n_dropped``."""
    docs = stage(docs.select(F.col(id_col).alias("id"), "text").withColumn("row", F.monotonically_increasing_id()), "numbered-texts")
    repeated = index.references.where(F.col("documents") >= index.least_documents)
    top = repeated.orderBy(F.desc("documents"), "key").limit(FREQUENT_LINES).collect()
    frequent = docs.sparkSession.sparkContext.broadcast({bytes(row["key"]) for row in top})
    least_chars = index.least_chars

    def others(frames):
        for frame in frames:
            rows, keys = [], []
            for row, text in zip(frame["row"], frame["text"]):
                own = {key for _, key in line_keys(text, least_chars) if key is not None} - frequent.value
                rows += [row] * len(own)
                keys += own
            if rows:
                yield pd.DataFrame({"row": rows, "key": keys})

    def candidates(frames):
        """Lines that their shard's filter may hold; a shard's segments come before its lines."""
        shard, segments = None, []
        for frame in frames:
            for own, part in frame.groupby("shard", sort=False):
                if own != shard:
                    shard, segments = own, []
                lines = part["slots"].isna()
                segments += _segments(part.loc[~lines, "slots"])
                part = part[lines]
                if len(part):
                    yield part.loc[may_hold(segments, list(part["key"])), ["row", "key"]]

    lines = docs.select("row", "text").mapInPandas(others, "row long, key binary").withColumn("shard", _shard(index.shards))
    met = (index.filters.select("shard", "slots").unionByName(lines, allowMissingColumns=True)
           .repartition("shard").sortWithinPartitions("shard", F.col("slots").isNull()))
    found = (met.select("shard", "slots", "row", "key").mapInPandas(candidates, "row long, key binary")
             .join(repeated, "key", "left_semi").groupBy("row").agg(F.collect_list("key").alias("keys")))

    def clean(frames):
        for frame in frames:
            out = []
            for text, keys in zip(frame["text"], frame["keys"]):
                drop = set() if keys is None else set(map(bytes, keys))
                lines = list(line_keys(text, least_chars))
                kept = [line for line, key in lines if key not in frequent.value and key not in drop]
                out.append((b"\n".join(kept).decode("utf-8"), len(lines), len(lines) - len(kept)))
            yield pd.DataFrame(out, columns=["kept_text", "n_lines", "n_dropped"]).assign(id=frame["id"].array)

    kind = docs.schema["id"].dataType.simpleString()
    cleaned = docs.join(found, "row", "left").select("id", "text", "keys").mapInPandas(
        clean, f"id {kind}, kept_text string, n_lines long, n_dropped long")
    return cleaned.withColumnRenamed("id", id_col)
