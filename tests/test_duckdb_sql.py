"""Each view stated in DuckDB SQL returns the same rows in Spark and DuckDB."""

import pytest

from strata.plans import audit, duckdb_sql, quality
from tests.compare import assert_same, duck, duck_rows, spark_rows
from tests.conftest import scale_dir

QUERIES = {
    "expect_not_null": quality.expect_not_null,
    "expect_between": quality.expect_between,
    "expect_in_set": quality.expect_in_set,
    "expect_unique": quality.expect_unique,
    "bronze_rule_results": quality.bronze_rule_results,
    "silver_rule_results": quality.silver_rule_results,
    "unexpected_values_report": quality.unexpected_values_report,
    "claim_version_history": audit.claim_version_history,
    "cross_month_amendments": audit.cross_month_amendments,
    "exact_duplicate_events": audit.exact_duplicate_events,
    "months_to_republish": audit.months_to_republish,
    "top_members_by_spend": audit.top_members_by_spend,
    "payer_id_variants": audit.payer_id_variants,
    "claim_arrival_lag": audit.claim_arrival_lag,
    "provider_share_by_month": audit.provider_share_by_month,
    "out_of_order_versions": audit.out_of_order_versions,
    "adjudication_turnaround": audit.adjudication_turnaround,
    "open_quarantine": audit.open_quarantine,
    "denials_by_procedure": audit.denials_by_procedure,
    "claims_development_triangle": audit.claims_development_triangle,
}


def test_every_statement_has_a_view():
    assert set(QUERIES) == set(duckdb_sql.all_queries())


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_view_matches_duckdb(spark, name, scale):
    base = scale_dir(scale)
    got = spark_rows(QUERIES[name](spark, base))
    want = duck_rows(duck(base), duckdb_sql.all_queries()[name])
    assert_same(got, want)
