"""Short codes for vectors: product quantisation with pivots.

A vector is turned into integers and cut into parts.  Each part position has a
codebook, fitted in rounds over all vectors: every part goes to its nearest entry,
and entries move to the middle of their parts.  A vector's code names its nearest
entry at each position.  All distances are exact integers, so the result does not
depend on how the rows are spread.

The search for the nearest entry works by pivots (LAESA).  Distances from all
parts to a few fixed pivots are computed once.  In each round the distances from
pivots to entries give, by the triangle inequality, a lower bound for every part
and entry.  Entries are tried in the order of these bounds, and the search stops
where no other entry can be as near.

Edge cases: vectors that are NULL, empty, or hold NULL, NaN or infinite
components are left out.  So are vectors of another length than the first one's,
and those with components so large that distances exceed 64 bits (beyond 32,768
at 64 components).  Vectors whose length the parts don't divide are filled up
with zeros.  With few vectors the codebooks have fewer entries.  Repeated rows
count each on their own.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import stage

UNIT = 4096
PIVOTS = 4
# Room for rounding in the bounds, which are kept in single precision.
SLACK = 1e-5


def _pivots(entries: np.ndarray) -> np.ndarray:
    """A few entries far from each other."""
    chosen = [0]
    for _ in range(min(PIVOTS, len(entries)) - 1):
        gaps = ((entries[:, None] - entries[chosen][None]) ** 2).sum(axis=2).min(axis=1)
        chosen.append(int(gaps.argmax()))
    return entries[chosen]


def _lengths(parts: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(((parts[:, None] - pivots[None]) ** 2).sum(axis=2).astype(np.float64))


def nearest(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of, and squared distance to, each part's nearest entry; the lower index wins ties."""
    from_pivots = _lengths(entries, pivots)
    bounds = np.zeros((len(parts), len(entries)))
    for p in range(len(pivots)):
        mine, theirs = to_pivots[:, p, None].astype(np.float64), from_pivots[None, :, p]
        np.maximum(bounds, np.abs(mine - theirs) - SLACK * (mine + theirs), out=bounds)
    bounds **= 2
    order = np.argsort(bounds, axis=1, kind="stable")
    best, index = np.full(len(parts), np.iinfo(np.int64).max), np.full(len(parts), len(entries))
    open_ = np.arange(len(parts))
    for turn in range(len(entries)):
        entry = order[open_, turn]
        near = bounds[open_, entry] <= best[open_]
        open_, entry = open_[near], entry[near]
        if not len(open_):
            break
        distance = ((parts[open_] - entries[entry]) ** 2).sum(axis=1)
        better = (distance < best[open_]) | ((distance == best[open_]) & (entry < index[open_]))
        best[open_[better]], index[open_[better]] = distance[better], entry[better]
    return index, best


def _stacked(cells: pd.Series, kind: type, parts: int, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(cells), dtype=kind).reshape(len(cells), parts, width)


def encode(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 8, entries: int = 16,
           rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks by part, entry and component.

    The rows have the id, ``label`` where the table has one, ``code`` (two hex
    digits for each part) and ``error``, the squared distance between the vector
    and what its code stands for.  Codebooks start from the vectors of smallest id.
    """
    label = F.col("label") if "label" in vectors.columns else F.lit(None).cast("int")
    vectors = vectors.select(F.col(id_col).alias("id"), label.alias("label"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < float("inf"))
    usable = vectors.where(finite & (F.size("vector") > 0))
    order = (F.col("id").asc_nulls_last(), "vector")
    head = usable.orderBy(*order).first()
    length = len(head["vector"]) if head else parts
    largest = math.isqrt(2**62 // length) // 2 // UNIT
    usable = usable.where((F.size("vector") == length) & F.forall("vector", lambda x: F.abs(x.cast("double")) < largest))
    width = -(-length // parts)

    def whole(cells) -> np.ndarray:
        scaled = np.floor(np.array(list(cells), dtype=np.float64).reshape(-1, length) * UNIT).astype(np.int64)
        return np.pad(scaled, ((0, 0), (0, parts * width - length))).reshape(-1, parts, width)

    first = whole([row["vector"] for row in usable.orderBy(*order).limit(entries).collect()])
    books = first.transpose(1, 0, 2).copy()
    names = ", ".join(f"{c} {vectors.schema[c].dataType.simpleString()}" for c in ("id", "label"))
    if not len(first):
        return vectors.sparkSession.createDataFrame([], f"{names}, code string, error long").withColumnRenamed("id", id_col), books
    pivots = [_pivots(book) for book in books]

    def measure(frames):
        for frame in frames:
            if len(frame):
                cut = whole(frame["vector"])
                far = np.stack([_lengths(cut[:, p], pivots[p]) for p in range(parts)], axis=1).astype(np.float32)
                yield pd.DataFrame({"id": frame["id"], "label": frame["label"], "parts": [v.tobytes() for v in cut.astype(np.int32)],
                                    "pivots": [v.tobytes() for v in far]})

    measured = stage(usable.mapInPandas(measure, f"{names}, parts binary, pivots binary"), "vector-parts")

    def assigned(frame: pd.DataFrame):
        """Parts, and for each position the nearest entries and distances."""
        cut = _stacked(frame["parts"], np.int32, parts, width).astype(np.int64)
        far = _stacked(frame["pivots"], np.float32, parts, len(pivots[0]))
        return cut, [nearest(cut[:, p], far[:, p], books[p], pivots[p]) for p in range(parts)]

    def gather(frames):
        """Sums of the parts that went to each entry; their number stands at position -1."""
        sums = np.zeros((parts, len(first), width + 1), dtype=np.int64)
        for frame in frames:
            if len(frame):
                cut, found = assigned(frame)
                for p, (index, _) in enumerate(found):
                    np.add.at(sums[p], index, np.pad(cut[:, p], ((0, 0), (0, 1)), constant_values=1))
        part, entry, position = np.indices(sums.shape)
        yield pd.DataFrame({"part": part.ravel(), "entry": entry.ravel(), "position": position.ravel(), "total": sums.ravel()})

    for _ in range(rounds):
        # A codebook's worth of sums comes back, whatever the number of vectors.
        totals = (measured.mapInPandas(gather, "part int, entry int, position int, total long")
                  .groupBy("part", "entry", "position").agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total")).collect())
        total = {(row["part"], row["entry"], row["position"]): int(row["total"]) for row in totals}
        books = books.copy()
        for p, entry, at in np.ndindex(books.shape):
            if total[p, entry, width]:
                books[p, entry, at] = total[p, entry, at] // total[p, entry, width]

    def code(frames):
        for frame in frames:
            if len(frame):
                _, found = assigned(frame)
                digits = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
                yield pd.DataFrame({"id": frame["id"], "label": frame["label"], "code": [row.tobytes().hex() for row in digits],
                                    "error": np.sum([distance for _, distance in found], axis=0)})

    return measured.mapInPandas(code, f"{names}, code string, error long").withColumnRenamed("id", id_col), books


def digest(books: np.ndarray) -> str:
    """Checksum of the codebooks' components, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
