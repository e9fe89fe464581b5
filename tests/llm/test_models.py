"""Packing, classifier, language model and URL filter on small built tables."""

import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import language_model, packing, quality_classifier, url_filter

from .rows import documents, empty_documents, texts

FOLDER = os.environ["TOKENIZER_DIR"]


def test_packing_is_an_exact_round_trip(spark):
    docs = documents(spark, ["<|endoftext|> marks\r\n\r\n  the end\u00a0\u3000x ʼn ①½", "word " * 5000])
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    want = Counter(tuple(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]) for r in docs.collect())
    rows = packing.pack(docs, FOLDER, 256, keep_ids=True).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == r.length and zlib.crc32(np.array(r.ids, dtype="<u4")) == r.ids_crc32
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, tuple(r.ids)))
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 256
    repeated = {d for d, n in Counter(r.doc_id for r in docs.collect()).items() if n > 1}
    joined = Counter(sum((ids for _, ids in sorted(parts)), ()) for doc, parts in pieces.items() if doc not in repeated)
    assert not joined - want
    assert sum(r.length for r in rows) == sum(len(ids) * n for ids, n in want.items())
    assert packing.pack(empty_documents(spark), FOLDER).count() == 0


def test_best_fit_takes_the_tightest_sequence():
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 101, 400)
    sequence, offset = packing.best_fit_decreasing(lengths, 100)
    used = []
    for piece in np.argsort(-lengths, kind="stable"):
        room = [(100 - u, -i) for i, u in enumerate(used) if 100 - u >= lengths[piece]]
        if room:
            left = min(room)[0]
            used[next(i for i, u in enumerate(used) if 100 - u == left)] += lengths[piece]
        else:
            used.append(lengths[piece])
    assert sorted(np.bincount(sequence, lengths)) == sorted(used)
    assert (offset + lengths <= 100).all()


def test_classifier_tells_held_out_junk_from_prose(spark):
    good = [t for t in texts(300, seed=8) if len(t) > 100]
    junk = [" | ".join(w.upper() + "!!" for w in t.split()) for t in good]
    rows = [(i, t, int(i < len(good))) for i, t in enumerate(good + junk)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(9999, None), (9998, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 2] + [(0, 1), (0, 0), (None, 1), (1, None)],
                                   "doc_id long, quality int")
    weights = quality_classifier.train(docs, labels, "quality")
    got = {r.doc_id: r.score for r in docs.select("doc_id", quality_classifier.score(docs, weights).alias("score")).collect()}
    held = [(got[i] >= 0.5) == bool(q) for i, _, q in rows if i % 2 == 0]
    assert sum(held) / len(held) > 0.95
    assert all(0 <= s <= 1 for s in got.values()) and got[9999] == got[9998]
    none = quality_classifier.train(docs, labels.where("false"), "quality")
    assert {r[0] for r in docs.select(quality_classifier.score(docs, none)).collect()} == {0.5}


def test_language_model_matches_exact_counts(spark):
    docs = documents(spark)
    trains = F.col("doc_id") % 3 != 0
    said = lambda text: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]
    counts = Counter()
    for row in docs.where(trains).collect():
        counts.update(said(row.text))
    total, distinct = sum(counts.values()), len(counts)
    by_id = {r.doc_id: r.text for r in docs.collect()}
    got = language_model.score_documents(docs, trains).collect()
    assert len(got) == docs.count()
    for r in got:
        tokens = said(by_id[r.doc_id])
        want = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert abs(r.base_score - want) < 1e-6 * max(1, -want) and r.score <= 0
    assert sum(r.score for r in got) > sum(r.base_score for r in got)
    assert language_model.score_documents(empty_documents(spark), trains).count() == 0


def test_filter_counts_are_close():
    rng = np.random.default_rng(1)
    hashes, counts = rng.integers(0, 2**64, 20_000, dtype=np.uint64), rng.zipf(1.6, 20_000).clip(max=100_000)
    bits = np.zeros(1 << language_model.SLICE_BITS, dtype=bool)
    language_model.enter(bits, hashes, counts)
    found = language_model.middle(language_model.look_up(bits, hashes))
    assert (np.abs(np.log(found / counts)) < np.log(1.5) + 1e-9).mean() > 0.99
    assert (language_model.look_up(bits, rng.integers(0, 2**64, 20_000, dtype=np.uint64)) > 0).mean() < 0.05


def test_urls_follow_rules_then_words(spark):
    # Addresses and page texts invented for the test.
    prose = "<p>free bets and casino news about garden and river house win farm</p>" * 30
    urls = ["http://www.Example.org/es/1", "https://example.org/en/12?x", "https://x.example.org/fr/a#b", "http://a.com/de/1",
            "http://a.com/fr/", "https://casino-win.net/a", "https://casinowin.net/b", "https://gardenhouse.net/c", None,
            "no scheme", "http://org", "ftp://u@h:1/p://q?r"] + [f"https://riverhouse{i}.net/garden" for i in range(40)]
    pages = spark.createDataFrame([(i, u, prose, "x") for i, u in enumerate(urls)], "page_id long, url string, html string, row string")
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]
    got = [tuple(r[c] for c in ("host", "path", "rule", "verdict"))
           for r in url_filter.judge_urls(pages, rules).orderBy("page_id").collect()]
    assert got[:5] == [("www.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"),
                       ("x.example.org", "/fr/a", "org/", "allow"), ("a.com", "/de/1", "com/de/", "block"), ("a.com", "/fr/", "com/fr/", "allow")]
    assert [v for *_, v in got[5:8]] == ["block", "block", "allow"]
    assert got[8:12] == [("", "", None, "allow"), ("", "", None, "allow"), ("org", "", None, "allow"), ("u@h:1", "/p://q", None, "allow")]
    assert {v for *_, v in got[12:]} == {"allow"} and len(got) == len(urls)
    assert url_filter.judge_urls(pages.where("false"), rules).count() == 0


def test_very_long_names_in_urls(spark):
    pages = spark.createDataFrame([(1, "http://" + "casino" * 5000 + ".com/a", None), (2, None, "x")], "page_id long, url string, html string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, []).collect()}
    assert got[1].verdict == "block" and "".join(got[1].words).count("casino") > 4500
    assert (got[2].host, got[2].path, got[2].verdict) == ("", "", "allow")
