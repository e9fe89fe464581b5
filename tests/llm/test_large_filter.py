"""Language-model scores from a filter of several slices, against a plain bigram model."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import language_model

END = None


def corpus():
    rng = np.random.default_rng(4)
    rows = [(i, " ".join(f"w{n}" for n in rng.zipf(1.3, 1000) % 50_000)) for i in range(400)]
    return rows + [(900, None), (901, ""), (None, "w1 w2"), (902, "W1\tw2"), (902, "W1\tw2")]


def middle(count):
    """The count that stands for all counts of the same logarithmic level."""
    if not count:
        return 0.0
    level = 1 + math.floor(math.log(count) / math.log(1.5) + 1e-9)
    low, after = math.ceil(1.5 ** (level - 1) - 1e-9), math.ceil(1.5 ** level - 1e-9)
    return math.sqrt(low * max(low, after - 1))


def by_hand(rows, trains):
    said = lambda text: [*(text or "").lower().split(), END]
    words, pairs = Counter(), Counter()
    for i, text in rows:
        if trains(i):
            tokens = said(text)
            words.update(tokens)
            pairs.update(zip([END, *tokens], tokens))
    space = sum(words.values()) + len(words) + 1
    scores = []
    for i, text in rows:
        tokens, score = said(text), 0.0
        for before, word in zip([END, *tokens], tokens):
            own, context = middle(words[word]), middle(words[before])
            both = min(middle(pairs[before, word]), own, context)
            score += math.log10(min(1.0, (both + 30 * (own + 1) / space) / (context + 30)))
        scores.append((i, len(tokens), score))
    return scores


@pytest.mark.parametrize("slice_bits", [22, 18])
def test_scores_match_a_plain_bigram_model(spark, monkeypatch, slice_bits):
    # The smaller setting makes for many slices, as a large corpus has.
    monkeypatch.setattr(language_model, "SLICE_BITS", slice_bits)
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = language_model.score_documents(docs, F.col("doc_id") % 7 != 2).collect()
    want = by_hand(rows, lambda i: i is not None and i % 7 != 2)
    key = lambda r: (r[0] is None, r[0] or 0, r[2])
    errors = []
    for g, w in zip(sorted([(r.doc_id, r.n_tokens, r.score) for r in got], key=key), sorted(want, key=key), strict=True):
        assert g[:2] == w[:2]
        errors.append(abs(g[2] - w[2]) / max(1, -w[2]))
    # The filter takes a few unseen n-grams for seen ones.
    assert max(errors) < 0.05 and np.mean(errors) < 0.01
