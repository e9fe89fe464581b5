"""Text quality by logistic regression over hashed word n-grams.

Tokens are words and runs of punctuation; single tokens and neighbouring pairs
are hashed to a fixed number of bins.  A word that repeats one of the two
tokens before it counts as "repeated" whatever it is.  The weights are trained
by follow-the-regularised-leader updates on a bounded sample of the labelled
documents; a score is the sigmoid of a sparse dot product, over whole texts.

Edge cases: NULL and empty texts get the score of the bias alone.  Labels that
are NULL, or whose document also has the other label, are left out; repeated
ones count once.  Without any usable label every score is 0.5.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.textbytes import BY_KIND, WORD, batches, scramble, tokens

BINS = 1 << 18
# At most this many labelled documents train the weights, picked by a hash of their id.
TRAINING_ROWS = 12_000
ALPHA, BETA, L1, L2, PASSES = 0.3, 1.0, 0.02, 0.1, 3
_REPEATED = np.uint64(0x5851F42D4C957F2D)


def ngram_bins(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(bin, document) of every token and every pair of neighbouring tokens."""
    hashes, kinds, doc = tokens(texts, BY_KIND)
    said = hashes.copy()
    for back in (1, 2):
        again = (hashes[back:] == hashes[:-back]) & (doc[back:] == doc[:-back]) & (kinds[back:] == WORD)
        said[back:][again] = _REPEATED
    pairs = scramble(said[:-1] * np.uint64(3) + said[1:])[doc[1:] == doc[:-1]]
    bins = np.concatenate([said, pairs]) & np.uint64(BINS - 1)
    return bins.astype(np.int64), np.concatenate([doc, doc[1:][doc[1:] == doc[:-1]]])


def _examples(frames):
    """Sparse vectors of labelled texts: bins with their counts over the root of the n-gram count."""
    for frame in frames:
        for first, texts in batches(frame["text"]):
            bins, doc = ngram_bins(texts)
            order = np.argsort(doc, kind="stable")
            parts = np.split(bins[order], np.cumsum(np.bincount(doc, minlength=len(texts)))[:-1])
            unique = [np.unique(p, return_counts=True) for p in parts]
            part = frame.iloc[first:first + len(texts)]
            yield pd.DataFrame({
                "place": part["place"], "label": part["label"],
                "bins": [b.astype(np.int32).tobytes() for b, _ in unique],
                "values": [(c / np.sqrt(max(1, c.sum()))).astype(np.float32).tobytes() for _, c in unique]})


def _train(frames):
    """Weights, by bin, after ``PASSES`` passes in a fixed order; the bias comes last."""
    rows = sorted((r for f in frames for r in f.itertuples(index=False)), key=lambda r: r.place)
    z, n = np.zeros(BINS + 1), np.zeros(BINS + 1)

    def weights(at):
        return np.where(np.abs(z[at]) <= L1, 0.0,
                        (np.sign(z[at]) * L1 - z[at]) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    for _ in range(PASSES):
        for row in rows:
            at = np.append(np.frombuffer(row.bins, dtype=np.int32), BINS)
            x = np.append(np.frombuffer(row.values, dtype=np.float32), 1.0)
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - row.label) * x
            step = (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / ALPHA
            z[at] += gradient - step * w
            n[at] += gradient ** 2
    w = weights(np.arange(BINS + 1))
    used = np.flatnonzero(w)
    yield pd.DataFrame({"bin": used, "weight": w[used]})


def train(docs: DataFrame, labels: DataFrame, label_col: str, training_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights learned from ``labels`` (doc_id and a 0/1 label) and their documents' texts."""
    place = F.xxhash64("doc_id")
    chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min(label_col).alias("label"), F.max(label_col).alias("_most"))
              .where("label = _most").select("doc_id", "label", place.alias("place"))
              .orderBy("place").limit(training_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("place", "label", "text")
    rows = (texts.mapInPandas(_examples, "place long, label int, bins binary, values binary")
            .repartition(1).mapInPandas(_train, "bin long, weight double").toPandas())
    out = np.zeros(BINS + 1)
    out[rows["bin"].to_numpy(dtype=np.int64)] = rows["weight"].to_numpy()
    return out


def score(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> Column:
    """A text's probability of label 1 under ``weights``."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        w, out = shared.value, np.empty(len(texts))
        for first, some in batches(texts):
            bins, doc = ngram_bins(some)
            total = np.bincount(doc, w[bins], len(some)) / np.sqrt(np.maximum(1, np.bincount(doc, minlength=len(some))))
            out[first:first + len(some)] = 1 / (1 + np.exp(-np.clip(total + w[BINS], -35, 35)))
        return pd.Series(out)
    return quality(F.col(text_col))
