"""Quality rules, suites and the gate."""

from collections import Counter

import pytest

from strata.operators import quality as Q
from strata.operators.sampling import capped_sample
from strata.plans import quality
from tests.conftest import scale_dir


def values(spark, vals, dtype="string"):
    return spark.createDataFrame([(v,) for v in vals], f"c {dtype}")


def verdict(df, rule):
    return Q.single_rule(df, rule).collect()[0]


def test_not_null_mostly_boundary(spark):
    rule = Q.Rule(1, Q.NOT_NULL, "c", mostly=0.95)
    assert verdict(values(spark, ["x"] * 95 + [None] * 5), rule).success
    assert not verdict(values(spark, ["x"] * 94 + [None] * 6), rule).success


def test_nan_counts_as_missing_and_is_not_examined_by_range(spark):
    df = values(spark, [1.0, float("nan"), None, -1.0, 0.0, 10_000_000.0], "double")
    nn = verdict(df, Q.Rule(1, Q.NOT_NULL, "c"))
    assert (nn.examined, nn.failing) == (6, 2)
    rng = verdict(df, Q.Rule(1, Q.BETWEEN, "c", min_value=0.0, max_value=10_000_000.0, mostly=0.5))
    assert (rng.examined, rng.failing, rng.success) == (4, 1, True)


def test_in_set_is_exact(spark):
    df = values(spark, ["paid", " paid", "DENIED", None])
    v = verdict(df, Q.Rule(1, Q.IN_SET, "c", value_set=("paid", "denied"), mostly=0.99))
    assert (v.examined, v.failing) == (3, 2)


def test_unique_counts_every_copy(spark):
    v = verdict(values(spark, ["a", "a", "b", None]), Q.Rule(1, Q.UNIQUE, "c"))
    assert (v.examined, v.failing, v.success) == (3, 2, False)
    assert v.pass_share == pytest.approx(1 / 3)


def test_empty_table_passes_with_null_share(spark):
    v = verdict(values(spark, []), Q.Rule(1, Q.IN_SET, "c", value_set=("a",)))
    assert (v.examined, v.pass_share, v.success) == (0, None, True)


def test_missing_column_fails_without_stopping(spark):
    df = values(spark, ["a"])
    suite = Q.Suite("t", [Q.Rule(1, Q.NOT_NULL, "nope"), Q.Rule(2, Q.NOT_NULL, "c"), Q.Rule(3, Q.EXISTS, "c"),
                          Q.Rule(4, Q.EXISTS, "nope"), Q.Rule(5, Q.UNIQUE, "nope")])
    rows = {r.rule_no: r for r in Q.rule_verdicts(df, suite).collect()}
    assert rows[1].examined is None and not rows[1].success
    assert rows[2].success and rows[3].success and (rows[3].examined, rows[3].failing) == (0, 0)
    assert not rows[4].success and not rows[5].success


def test_gate_rate_is_share_of_rules_and_raises(spark):
    df = values(spark, ["a", None])
    rules = [Q.Rule(i, Q.EXISTS, "c") for i in range(1, 7)] + [Q.Rule(7, Q.NOT_NULL, "c")]
    gate = Q.gate_summary(Q.rule_verdicts(df, Q.Suite("t", rules)), "bronze", 0.01)
    row = gate.collect()[0]
    assert (row.failed_expectations, row.passed_expectations, row.total_records) == (1, 6, 2)
    assert row.failure_rate == pytest.approx(1 / 7) and not row.passed and row.failed_columns == ["c"]
    with pytest.raises(Q.QualityGateError, match="14.2857%"):
        Q.enforce_gate(gate)


def test_gate_with_no_rules_passes(spark):
    gate = Q.gate_summary(Q.rule_verdicts(values(spark, ["a"]), Q.Suite("t", [])), "silver", 0.01).collect()[0]
    assert gate.failure_rate == 0.0 and gate.passed and gate.failed_columns == []


def test_unexpected_values_sum_to_failing(spark):
    df = values(spark, ["paid", "Paid", "Paid", " paid", None])
    suite = Q.Suite("t", [Q.Rule(1, Q.IN_SET, "c", value_set=("paid",))])
    got = {r.value: r.row_count for r in Q.unexpected_values(df, suite).collect()}
    assert got == {"Paid": 2, " paid": 1}


def test_suite_is_one_scan(spark):
    df = values(spark, ["a", None])
    suite = Q.Suite("t", [Q.Rule(1, Q.NOT_NULL, "c"), Q.Rule(2, Q.IN_SET, "c", value_set=("a",))])
    plan = Q.rule_verdicts(df, suite)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LocalRelation") + plan.count("Relation") <= 2


def test_check_layer_raises_on_failed_gate(spark):
    from strata.plans.quality import check_layer
    rules = spark.createDataFrame(
        [("t", 1, Q.NOT_NULL, "c", None, None, None, 1.0)],
        "suite string, rule_no int, expectation_type string, column_name string, min_value double, "
        "max_value double, value_set array<string>, mostly double")
    ok = check_layer(values(spark, ["a"]), rules, "t")
    assert ok["passed"]
    with pytest.raises(Q.QualityGateError):
        check_layer(values(spark, ["a", None]), rules, "t")


def test_checks_see_the_columns_that_files_have(spark, tmp_path):
    source = scale_dir("sf0.001")
    spark.read.parquet(f"{source}/quality_rules.parquet").write.parquet(f"{tmp_path}/quality_rules.parquet")
    (spark.read.parquet(f"{source}/claim_current.parquet").drop("claim_month", "diagnosis_codes")
     .write.parquet(f"{tmp_path}/claim_current.parquet"))
    exists = {r.column_name: r.success for r in quality.expect_column_exists(spark, str(tmp_path)).collect()}
    assert exists == {"claim_month": False, "service_date_dt": True, "place_of_service": True, "remarks": False}
    rules = {r.column_name: r for r in quality.silver_rule_results(spark, str(tmp_path)).collect()}
    assert not rules["claim_month"].success
    assert rules["diagnosis_codes"].examined is None and not rules["diagnosis_codes"].success


def test_copies_are_sampled_one_by_one_and_repeatably(spark):
    rows = [(i % 500, "x", None) for i in range(5000)]
    df = spark.createDataFrame(rows, "n int, t string, empty double")
    drawn = []
    for parts in (1, 7):
        sample, fraction = capped_sample(df.repartition(parts), cap=1500, seed=3)
        drawn.append(sorted(tuple(r) for r in sample.collect()))
    assert fraction == 0.3 and drawn[0] == drawn[1]
    assert abs(len(drawn[0]) - 1500) < 5 * (5000 * 0.3 * 0.7) ** 0.5
    kept = Counter(n for n, *_ in drawn[0])
    # Ten copies each: with draws of their own, next to no value keeps none or all, and counts vary as in ten coin tosses.
    variance = sum((kept[n] - 3) ** 2 for n in range(500)) / 500
    assert max(kept.values()) < 10 and 1.5 < variance < 2.8
