import random
import re
from collections import Counter

from strata.llm import jobs, source_divergence

from .rows import empty_documents

# Words invented for these tests; some hold letters beyond ASCII or digits.
WORDS = "river stone Über l'été walk42home house OVER night token ſet naïve 東京 zebra".split() + [f"w{a}{b}" for a in "abc" for b in "xyz"]


def corpus(seed, count=400):
    rng = random.Random(seed)
    rows = [(i, " ".join(rng.choices(WORDS, weights=range(1, len(WORDS) + 1), k=rng.randrange(12))), rng.choice(["en", "de", None]),
             rng.choice(["a", "b", "ü", None, "z"])) for i in range(count)]
    return rows + [(900, None, "xx", "a"), (901, "rare words only", "xx", "b"), (902, "", "yy", "a"), rows[0]]


def by_hand(rows, least, top):
    letters = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    groups, seen = {}, {}
    for _, text, lang, source in rows:
        terms = [t.translate(lower) for t in letters.findall(text or "")]
        groups.setdefault((lang or "", source or ""), Counter()).update(terms)
        seen.setdefault(lang or "", Counter()).update(set(terms))
    out = []
    for lang, documents in seen.items():
        kept = [t for t, n in documents.items() if n >= least]
        sources = {s: c for (l, s), c in groups.items() if l == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own, whole = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s, p in own.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), o.encode(), o) for o, q in own.items() if o != s]
            terms = [(whole[t] - p[t], t.encode(), t) for t in kept if sources[s][t] and p[t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)]
    return out


def test_differences_match_a_plain_count(spark, tmp_path, monkeypatch):
    rows = corpus(3)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(4).write.parquet(
        f"{tmp_path}/documents.parquet")
    got = jobs.source_differences(spark, str(tmp_path))
    assert got.dtypes == [("lang", "string"), ("source", "string"), ("part", "string"), ("item", "string"), ("value", "bigint"), ("rank", "int")]
    want = sorted(by_hand(rows, 30, 50))
    assert sorted(map(tuple, got.collect())) == want
    # Many cells: several blocks of sources and of terms.
    monkeypatch.setattr(source_divergence, "SOURCE_BLOCK", 2)
    monkeypatch.setattr(source_divergence, "TERM_BLOCK", 4)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(map(tuple, source_divergence.audit(docs, 5, 3).collect())) == sorted(by_hand(rows, 5, 3))


def test_an_empty_table_has_no_differences(spark):
    assert source_divergence.audit(empty_documents(spark)).count() == 0
