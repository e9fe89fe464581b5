"""Row transforms: category, code lists, calendar, validation, latest version."""

import datetime as dt
import random

import pytest

from strata.functions import version_sort
from strata.operators import cleanse, validate
from strata.operators.latest import latest_per_key
from tests.rows import DAY, bronze, event


def categories(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "claim_type string")
    return [r.claim_type for r in cleanse.normalize_claim_type(df).collect()]


def test_only_known_names_in_any_case_and_spacing_are_categories(spark):
    rng = random.Random(1)
    known = ["medical", "pharmacy", "dental", "vision", "behavioral"]
    words = [rng.choice([*known, "lab", "", "den tal"]) for _ in range(200)]
    spelled = [" " * rng.randrange(3) + "".join(rng.choice([c, c.upper()]) for c in w) + " " * rng.randrange(3) for w in words]
    assert categories(spark, spelled) == [w.upper() if w in known else "OTHER" for w in words]


def test_null_empty_and_tab_padded_types_are_other(spark):
    assert categories(spark, [None, "", "\tmedical", "Behavioural", "MEDICAL "]) == ["OTHER"] * 5


def test_only_six_categories_come_out(spark):
    out = set(categories(spark, ["Vision", " dental ", "LAB", "BEHAVIORAL", "x", None]))
    assert out <= {"MEDICAL", "PHARMACY", "DENTAL", "VISION", "BEHAVIORAL", "OTHER"}


def codes(spark, values):
    df = spark.createDataFrame([(v, None) for v in values], "diagnosis_codes string, procedure_codes string")
    return [r.diagnosis_codes for r in cleanse.split_code_lists(df).collect()]


def test_each_code_is_listed_once_where_it_first_stood(spark):
    rng = random.Random(2)
    lists = [[rng.choice("A1 B2 C3 D4 e".split()) for _ in range(rng.randrange(1, 12))] for _ in range(100)]
    got = codes(spark, ["|".join(own) for own in lists] + [None])
    assert got == [list(dict.fromkeys(own)) for own in lists] + [None]


@pytest.mark.parametrize("raw, expected", [
    ("", [""]), ("A||B|", ["A", "", "B"]), ("A | B", ["A ", " B"]), ("  A|B  ", ["A", "B"]), ("a|A", ["a", "A"]),
])
def test_code_edge_cases(spark, raw, expected):
    assert codes(spark, [raw]) == [expected]


def test_raw_code_strings_are_kept(spark):
    df = spark.createDataFrame([("A|A", "1|2")], "diagnosis_codes string, procedure_codes string")
    row = cleanse.split_code_lists(df).collect()[0]
    assert row._raw_diagnosis_codes == "A|A" and row._raw_procedure_codes == "1|2"
    assert row.procedure_codes == ["1", "2"]


def test_calendar_uses_utc_day_and_month(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 23, 30),), (None,)], "service_date timestamp")
    rows = cleanse.add_service_calendar(df).collect()
    assert rows[0].service_date_dt == dt.date(2024, 3, 31)
    assert rows[0].claim_month == dt.datetime(2024, 3, 1)
    assert rows[1].service_date_dt is None and rows[1].claim_month is None


def reasons(spark, rows):
    checked = validate.with_failure_reasons(bronze(spark, rows))
    return [r._failure_reasons for r in checked.collect()]


def test_rows_are_valid_or_quarantined_by_their_reasons(spark):
    rng = random.Random(3)
    some = lambda value, odds=0.8: value if rng.random() < odds else None
    rows = [event(claim_id=some(f"c{i}"), member_id=some("m"), payer_id=some("p"), status=some("paid"), provider_npi=some("n", 0.5),
                  claim_amount=rng.choice([5.0, 5.0, -5.0, 2e7])) for i in range(200)]
    checked = validate.with_failure_reasons(bronze(spark, rows))
    bad = [None in (r[0], r[1], r[2], r[10]) or not 0 < r[5] <= 10_000_000 for r in rows]
    assert [bool(r._failure_reasons) for r in checked.collect()] == bad
    assert validate.quarantined_rows(checked).count() == sum(bad)
    assert validate.valid_rows(checked).count() == len(bad) - sum(bad)


@pytest.mark.parametrize("amount, expected", [
    (0.0, ["invalid:claim_amount_not_positive"]), (0.01, []), (10_000_000.0, []),
    (10_000_000.01, ["suspect:claim_amount_exceeds_10M"]), (float("nan"), ["suspect:claim_amount_exceeds_10M"]),
    (None, ["null:claim_amount"]),
])
def test_amount_range(spark, amount, expected):
    assert reasons(spark, [event(claim_amount=amount)]) == [expected]


def test_reasons_keep_rule_order(spark):
    got = reasons(spark, [event(payer_id=None, claim_amount=-1.0)])
    assert got == [["null:payer_id", "invalid:claim_amount_not_positive"]]


def test_all_required_fields_reported(spark):
    got = reasons(spark, [event(claim_id=None, member_id=None, payer_id=None, claim_amount=None, service_date=None,
                                status=None)])
    assert got == [["null:claim_id", "null:member_id", "null:payer_id", "null:claim_amount",
                    "null:service_date", "null:status"]]


def test_empty_strings_are_not_missing(spark):
    assert reasons(spark, [event(claim_id="", member_id="", payer_id="", status="")]) == [[]]


def latest(spark, rows):
    return latest_per_key(bronze(spark, rows), ["claim_id"], version_sort()).collect()


def test_every_claim_keeps_the_version_that_no_other_is_newer_than(spark):
    rng = random.Random(4)
    rows = [event(claim_id=f"c{rng.randrange(40)}", claim_amount=float(i), received_at=DAY + dt.timedelta(minutes=rng.randrange(10**6)))
            for i in range(300)]
    newest = {}
    for r in sorted(rows, key=lambda r: r[7]):
        newest[r[0]] = r[7]
    assert {r.claim_id: r.received_at for r in latest(spark, rows)} == newest


def test_tie_on_time_goes_to_greater_amount(spark):
    rows = [event(claim_amount=10.0), event(claim_amount=20.0), event(claim_amount=float("nan")),
            event(claim_amount=None)]
    for order in (rows, rows[::-1]):
        got = latest(spark, order)[0].claim_amount
        assert got != got  # NaN sorts above every number


def test_dated_version_beats_null_time(spark):
    rows = [event(received_at=None, claim_amount=999.0), event(received_at=DAY, claim_amount=1.0)]
    assert latest(spark, rows)[0].claim_amount == 1.0


def test_keys_compare_as_exact_text_and_null_is_a_group(spark):
    rows = [event(claim_id=""), event(claim_id=" C1"), event(claim_id="C1"), event(claim_id=None),
            event(claim_id=None, claim_amount=5.0)]
    assert len(latest(spark, rows)) == 4


def test_latest_independent_of_partitioning(spark):
    rows = [event(claim_id=f"C{i % 7}", claim_amount=float(i % 5), received_at=DAY + dt.timedelta(hours=i % 3),
                  status=["paid", "denied", None][i % 3]) for i in range(300)]
    df = bronze(spark, rows)
    a = latest_per_key(df.repartition(1), ["claim_id"], version_sort()).orderBy("claim_id").collect()
    b = latest_per_key(df.repartition(13), ["claim_id"], version_sort()).orderBy("claim_id").collect()
    assert a == b


def test_latest_plan_limits_each_key_before_the_shuffle(spark):
    df = latest_per_key(bronze(spark, [event()]), ["claim_id"], version_sort())
    plan = df._jdf.queryExecution().executedPlan().toString()
    before_exchange = plan.split("Exchange")[-1]
    assert "WindowGroupLimit" in before_exchange
    assert "Python" not in plan
