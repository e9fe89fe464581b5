import hashlib
import math
from itertools import islice

from strata.llm import jobs, vector_codes

SCHEMA = "vec_id long, embedding array<double>, label int"


def by_hand(rows, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks with plain integers."""
    good = sorted((i, v, label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(good[0][1]) // parts
    cut = [[tuple(math.floor(4096 * x) for x in v[p * width:(p + 1) * width]) for p in range(parts)] for _, v, _ in good]
    books = [[c[p] for c in islice(cut, entries)] for p in range(parts)]

    def closest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), at) for at, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for c in cut:
                members[closest(c[p], book)[1]].append(c[p])
            books[p] = [tuple(sum(xs) // len(own) for xs in zip(*own)) if own else old for own, old in zip(members, book)]
    found = [[closest(c[p], books[p]) for p in range(parts)] for c in cut]
    codes = {i: ("".join(f"{at:02x}" for _, at in f), sum(d for d, _ in f)) for (i, _, _), f in zip(good, found)}
    return codes, hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()


def vectors(seed, count=300):
    import random
    rng = random.Random(seed)
    rows = [(i * 3, [rng.choice([-1, 0, 1]) + rng.gauss(0, 0.2) for _ in range(16)], rng.choice([1, 2, None])) for i in range(count)]
    odd = [None, [], [float("nan")] * 16, [float("inf")] + [0.0] * 15, [None] + [0.0] * 15]
    return rows + [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, [0.0] * 16, None), (2001, list(rows[5][1]), 2)]


def test_codes_match_plain_integers(spark, tmp_path):
    rows = vectors(4)
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = jobs.vector_code_book(spark, str(tmp_path))
    assert got.dtypes == [("vec_id", "bigint"), ("code", "string"), ("error", "bigint"), ("label_error", "bigint"),
                          ("codebooks_sha256", "string")]
    want, digest = by_hand(rows)
    got = got.collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == want and len(got) == len(want)
    assert {r.codebooks_sha256 for r in got} == {digest}
    labels = {i: label for i, _, label in rows}
    for r in got:
        assert r.label_error == sum(error for i, (_, error) in want.items() if labels[i] == labels[r.vec_id])


def test_few_repeated_and_uneven_vectors(spark):
    few = spark.createDataFrame([(1, [0.5] * 9, 0), (1, [0.5] * 9, 0), (2, [0.5] * 9, 1), (3, [1.0], 1), (4, [1e300] * 9, 1)], SCHEMA)
    coded, books = vector_codes.encode(few)
    assert books.shape == (8, 3, 2)
    assert sorted((r.vec_id, r.code, r.error) for r in coded.collect()) == [(1, "00" * 8, 0), (1, "00" * 8, 0), (2, "00" * 8, 0)]
    none, _ = vector_codes.encode(spark.createDataFrame([], SCHEMA))
    assert none.count() == 0
