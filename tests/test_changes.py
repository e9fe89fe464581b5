"""Summary changes, message outcomes and late arrivals."""

import datetime as dt
import random

import pytest

from strata.operators import lifecycle
from strata.plans import changes


def test_late_arrivals_match_brute_force(spark):
    draw = random.Random(3)
    start = dt.datetime(2024, 5, 1)

    def some_time():
        return None if draw.random() < 0.05 else start + dt.timedelta(minutes=draw.randrange(400), microseconds=draw.randrange(2))

    rows = [(draw.choice(["hot", "hot", "hot", "a", "b", None]), some_time(), some_time(), draw.randrange(3)) for _ in range(500)]
    rows += rows[:20]
    got = lifecycle.late_arrivals(spark.createDataFrame(
        rows, "claim_id string, received_at timestamp, enqueued_at timestamp, amount int"))
    whole = [r for r in set(rows) if None not in r]
    want = [(r[0], r[1], r[2], n) for r in whole
            if (n := sum(s[0] == r[0] and s[1] > r[1] and s[2] < r[2] for s in whole))]
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


@pytest.mark.parametrize("most_paired", [1, 20])
def test_late_arrivals_are_the_same_with_and_without_pairs(spark, most_paired):
    draw, start = random.Random(5), dt.datetime(2024, 5, 1)
    rows = [(draw.choice("aaaabc"), *(start + dt.timedelta(minutes=draw.randrange(90)) for _ in "rq"), draw.choice([None, "x"]), draw.choice([None, "x"]))
            for _ in range(80)]
    events = spark.createDataFrame(rows, "claim_id string, received_at timestamp, enqueued_at timestamp, payer_id string, status string")
    got, want = (sorted(map(tuple, lifecycle.late_arrivals(events, n).collect())) for n in (most_paired, 1000))
    assert got == want != []
