"""Quality checks of the Bronze and Silver layers.

Every check runs over the whole table as one distributed aggregation; the
sampled variant exists to compare with the original sampled checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schema as S
from strata.operators import quality as Q
from strata.operators.sampling import capped_sample as _capped_sample
from strata.sources import layers

SAMPLE_SEED = 20240101


def suite(spark: SparkSession, base_dir: str, name: str) -> Q.Suite:
    return Q.load_suite(layers.load(spark, base_dir, "quality_rules"), name)


def expect_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of event rows with a payer (NaN counts as missing)."""
    rule = Q.Rule(1, Q.NOT_NULL, "payer_id", mostly=1.0)
    return Q.single_rule(layers.load_as_stored(spark, base_dir, "claim_events"), rule)


def expect_between(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of event amounts within [0, 10,000,000]."""
    rule = Q.Rule(1, Q.BETWEEN, "claim_amount", min_value=0.0, max_value=float(S.MAX_CLAIM_AMOUNT), mostly=0.999)
    return Q.single_rule(layers.load_as_stored(spark, base_dir, "claim_events"), rule)


def expect_in_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of event statuses spelled exactly as one of the five statuses."""
    rule = Q.Rule(1, Q.IN_SET, "status", value_set=tuple(S.CLAIM_STATUSES), mostly=0.99)
    return Q.single_rule(layers.load_as_stored(spark, base_dir, "claim_events"), rule)


EXISTENCE_COLUMNS = ("claim_month", "service_date_dt", "place_of_service", "remarks")


def expect_column_exists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether stored Silver has each named column; reads no rows."""
    return Q.column_exists(layers.load_as_stored(spark, base_dir, "claim_current"), EXISTENCE_COLUMNS)


def expect_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether claim ids in the event log occur once (they repeat per version)."""
    rule = Q.Rule(1, Q.UNIQUE, "claim_id", mostly=1.0)
    return Q.single_rule(layers.load_as_stored(spark, base_dir, "claim_events"), rule)


def _verdicts(df: DataFrame, s: Q.Suite) -> DataFrame:
    return Q.rule_verdicts(df, s).select(
        "rule_no", "expectation_type", "column_name", "examined", "failing", "pass_share", "success")


def bronze_rule_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze suite verdicts over the whole event log."""
    return _verdicts(layers.load_as_stored(spark, base_dir, "claim_events"), suite(spark, base_dir, "bronze"))


def silver_rule_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver suite verdicts over the whole stored Silver table."""
    return _verdicts(layers.load_as_stored(spark, base_dir, "claim_current"), suite(spark, base_dir, "silver"))


def gate(df: DataFrame, s: Q.Suite, layer: str, threshold: float = S.DEFAULT_GATE_THRESHOLD) -> DataFrame:
    return Q.gate_summary(Q.rule_verdicts(df, s), layer, threshold)


def bronze_quality_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gate row of the Bronze layer (pass or fail; a job would then raise)."""
    return gate(layers.load_as_stored(spark, base_dir, "claim_events"), suite(spark, base_dir, "bronze"), "bronze")


def silver_quality_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gate row of the Silver layer."""
    return gate(layers.load_as_stored(spark, base_dir, "claim_current"), suite(spark, base_dir, "silver"), "silver")


def sampled_bronze_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze suite on a capped random sample of the event log."""
    events = layers.load_as_stored(spark, base_dir, "claim_events")
    sample, _ = _capped_sample(events, S.SAMPLE_CAP, SAMPLE_SEED)
    verdicts = Q.rule_verdicts(sample, suite(spark, base_dir, "bronze"))
    return verdicts.select("rule_no", "column_name", F.col("total_rows").alias("sample_rows"),
                           "examined", "failing", "pass_share", "success")


def capped_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """A repeatable sample of the event log of expected size at most 500,000."""
    sample, _ = _capped_sample(layers.load(spark, base_dir, "claim_events"), S.SAMPLE_CAP, SAMPLE_SEED)
    return sample


def unexpected_values_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values outside the allowed set of each Bronze set rule, with counts."""
    return Q.unexpected_values(layers.load_as_stored(spark, base_dir, "claim_events"), suite(spark, base_dir, "bronze"))


def check_layer(df: DataFrame, rules: DataFrame, layer: str, threshold: float = S.DEFAULT_GATE_THRESHOLD,
                raise_on_failure: bool = True) -> dict:
    """Validate a stored layer with its suite and return the gate row;
    raise ``QualityGateError`` (rate and failed columns only) when it fails,
    and ``ValueError`` when there are no rules for the layer."""
    rules_of_layer = Q.load_suite(rules, layer)
    if not rules_of_layer.rules:
        raise ValueError(f"there are no quality rules for a layer named {layer!r}")
    row = gate(df, rules_of_layer, layer, threshold).first().asDict()
    if raise_on_failure:
        Q.enforce_gate(row)
    return row
