import hashlib
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from strata.llm import jobs, line_dedup

from .rows import empty_documents

SCHEMA = "doc_id long, text string, keys string"


def corpus(seed, count=200):
    """Documents invented for this test: some lines are repeated in many, with other case and blanks."""
    rng = random.Random(seed)
    lines = [f"Line {n} über" for n in range(60)] + ["", "  ", "\x0b\r", "x"]
    made = [[rng.choice(lines) + rng.choice(["", " ", "\t"]) if rng.random() < 0.6 else f"only {i} {rng.random()}" for _ in range(rng.randrange(1, 9))]
            for i in range(count)]
    texts = ["\n".join(line.upper() if rng.random() < 0.2 and "ü" not in line else line for line in own) for own in made]
    return [(i, text, "k") for i, text in enumerate([*texts, None, "", "\n", "\n\n x \n"])] + [(None, "x\ny", None), (3, texts[3], "k")]


def key(line):
    return line.strip(" \t\n\x0b\x0c\r").encode().lower()


def by_hand(rows, counted, least=10, chars=1):
    documents = Counter(k for _, text, _ in counted for k in {key(line) for line in (text or "").split("\n")} if len(k.decode()) >= chars)
    out = []
    for i, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if documents[key(line)] < least]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_lines_of_many_documents_go(spark, tmp_path, monkeypatch):
    # Few lines are known to all workers, so that others take the way through the filter.
    monkeypatch.setattr(line_dedup, "FREQUENT_LINES", 7)
    monkeypatch.setattr(line_dedup, "LINES_PER_SHARD", 100)
    rows = corpus(2)
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.repeated_lines(spark, str(tmp_path))
    assert got.dtypes == [("doc_id", "bigint"), ("n_lines", "bigint"), ("n_dropped", "bigint"), ("kept_sha256", "string")]
    want = [(i, n, dropped, hashlib.sha256(text.encode()).hexdigest()) for i, text, n, dropped in by_hand(rows, rows)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_added_and_removed_documents_change_the_index(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "FREQUENT_LINES", 3)
    rows = corpus(5)
    docs = spark.createDataFrame(rows, SCHEMA)
    early, late = docs.where("doc_id % 2 = 0"), docs.where("doc_id % 2 = 1")
    index = line_dedup.update(line_dedup.build_index(early, 10, 3), added=late)

    def state(of):
        return (sorted((bytes(r.key), r.documents) for r in of.references.collect()),
                [np.count_nonzero(np.frombuffer(r.slots, dtype=np.uint16)) for r in of.filters.orderBy("shard", "segment").collect()])

    def cleaned(of):
        return sorted(map(tuple, line_dedup.drop_repeated_lines(docs, of).collect()), key=str)

    whole = [row for row in rows if row[0] is not None]
    assert cleaned(index) == by_hand(rows, whole, 10, 3)
    assert state(index) == state(line_dedup.build_index(docs.where("doc_id IS NOT NULL"), 10, 3))
    # Taking the later documents out again gives the index of the early ones.
    back = line_dedup.update(index, removed=late)
    assert state(back) == state(line_dedup.build_index(early, 10, 3))
    assert cleaned(back) == by_hand(rows, [row for row in whole if row[0] % 2 == 0], 10, 3)


def test_filter_segments_hold_and_release_keys():
    rng = np.random.default_rng(1)
    keys = [rng.bytes(16) for _ in range(150_000)] + [b"same key 16 byte"] * 20
    import pandas as pd
    none = pd.DataFrame({"shard": [], "segment": [], "slots": []})
    filled = line_dedup._changed_shard((0,), none, pd.DataFrame({"key": keys, "enters": True}))
    assert len(filled) >= 2
    assert line_dedup.may_hold(line_dedup._segments(filled["slots"]), keys).all()
    gone = keys[:100_000]
    left = line_dedup._changed_shard((0,), filled, pd.DataFrame({"key": gone, "enters": False}))
    segments = line_dedup._segments(left["slots"])
    assert sum(np.count_nonzero(s) for s in segments) == len(keys) - len(gone)
    assert line_dedup.may_hold(segments, keys[100_000:]).all()
    assert line_dedup.may_hold(segments, gone).mean() < 0.01


def test_an_empty_table_gives_an_empty_result(spark):
    docs = empty_documents(spark)
    assert line_dedup.drop_repeated_lines(docs, line_dedup.build_index(docs)).count() == 0
    assert line_dedup.build_index(docs.withColumn("row", F.lit(1))).references.count() == 0
