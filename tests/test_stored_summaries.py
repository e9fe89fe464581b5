"""Quality counts and payer summaries that are stored once and renewed in part."""

import datetime as dt
import random

import pytest
from strata.plans import payer_quarters
from strata.session import new_run_dir
from strata.sources import tables


def test_payer_quarters_are_exact_when_small_and_close_when_large(spark):
    rng, gold = random.Random(1), f"{new_run_dir(spark, 'quarters-test')}/gold"
    months = [dt.datetime(2024, m, 1) for m in (1, 2, 5, 12)]
    rows = [("big", rng.choice(months[:3]), float(rng.randrange(1, 10**6)), f"m{rng.randrange(30_000)}") for _ in range(60_000)]
    rows += [("small", months[0], 5.0, "A"), ("small", months[1], 7.0, "B")] + [("small", months[2], a, m) for a, m in ((1.0, "B"), (2.0, "C"), (3.0, "D"))]
    rows += [("small", months[3], 9.0, "A")]
    claims = spark.createDataFrame(rows, "payer_id string, claim_month timestamp, claim_amount double, member_id string")
    payer_quarters.publish_months(claims, gold)
    read = lambda: {(r.payer_id, r.quarter.month): r[2:] for r in payer_quarters.quarters(
        tables.read_table(spark, f"{gold}/{payer_quarters.TABLE}", payer_quarters.SCHEMA)).collect()}
    got = read()
    assert got["small", 1] == (2, 12.0, 5.0, 7.0, 2, 0, 2, 0)
    assert got["small", 4] == (3, 6.0, 2.0, 3.0, 3, 1, 2, 1)
    assert got["small", 10] == (1, 9.0, 9.0, 9.0, 1, 0, 1, 0)
    own = {q: [r for r in rows if r[0] == "big" and (r[1].month - 1) // 3 == q] for q in (0, 1)}
    members = {q: {r[3] for r in of} for q, of in own.items()}
    count, total, median, p95, unique, retained, new, lost = got["big", 4]
    assert count == len(own[1])
    for p, value in ((0.5, median), (0.95, p95)):
        below = sum(r[2] <= value for r in own[1])
        assert abs(below - p * count) <= count / 100
    for estimate, exact in ((unique, members[1]), (retained, members[0] & members[1]), (new, members[1] - members[0]), (lost, members[0] - members[1])):
        assert abs(estimate - len(exact)) <= 0.05 * len(members[0] | members[1])
    # One month is renewed; it has lost its claims of one payer.
    payer_quarters.publish_months(claims.where("payer_id = 'big'"), gold, ["2024-05-01", "2024-12-01"])
    assert set(read()) == {("big", 1), ("big", 4), ("small", 1)}
