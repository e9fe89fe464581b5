"""Data-quality expectations evaluated as Spark aggregates over whole tables.

A suite is a list of :class:`Rule`.  All NULL, range and set rules of a suite
are folded into a single ``agg`` (one scan); each uniqueness rule adds one
``groupBy`` of its column; existence rules only look at the schema.  The
verdicts come back as a small DataFrame, one row per rule, and the gate
summarises them.  Only counts and column names leave the executors, never
row values.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NOT_NULL = "expect_column_values_to_not_be_null"
BETWEEN = "expect_column_values_to_be_between"
IN_SET = "expect_column_values_to_be_in_set"
EXISTS = "expect_column_to_exist"
UNIQUE = "expect_column_values_to_be_unique"

VERDICT_SCHEMA = T.StructType([
    T.StructField("rule_no", T.IntegerType(), True),
    T.StructField("expectation_type", T.StringType(), True),
    T.StructField("column_name", T.StringType(), True),
    T.StructField("examined", T.LongType(), True),
    T.StructField("failing", T.LongType(), True),
    T.StructField("mostly", T.DoubleType(), True),
    T.StructField("present", T.BooleanType(), True),
])


class QualityGateError(RuntimeError):
    """Raised when a layer's share of failed rules exceeds the threshold."""


@dataclass(frozen=True)
class Rule:
    rule_no: int
    expectation_type: str
    column_name: str
    min_value: float | None = None
    max_value: float | None = None
    value_set: tuple[str, ...] | None = None
    mostly: float | None = 1.0


@dataclass
class Suite:
    name: str
    rules: list[Rule] = field(default_factory=list)


def load_suite(rules_table: DataFrame, suite: str) -> Suite:
    """Read one suite from a rules table.  The table holds a few dozen rows
    of configuration, so it is brought to the driver to build expressions."""
    rows = rules_table.filter(F.col("suite") == suite).orderBy("rule_no").collect()
    seen: dict[int, Rule] = {}
    for r in rows:
        seen.setdefault(int(r["rule_no"]), Rule(
            rule_no=int(r["rule_no"]),
            expectation_type=r["expectation_type"],
            column_name=r["column_name"],
            min_value=r["min_value"],
            max_value=r["max_value"],
            value_set=tuple(r["value_set"]) if r["value_set"] is not None else None,
            mostly=r["mostly"],
        ))
    return Suite(suite, [seen[k] for k in sorted(seen)])


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _missing(value: Column, dtype: T.DataType) -> Column:
    """NULL, or NaN in floating point columns, counts as missing."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return value.isNull() | F.isnan(value)
    return value.isNull()


def _value_measures(rule: Rule, dtype: T.DataType) -> tuple[Column, Column]:
    c = _quoted(rule.column_name)
    if rule.expectation_type == NOT_NULL:
        return F.count(F.lit(1)), F.count_if(_missing(c, dtype))
    if rule.expectation_type == BETWEEN:
        present = ~_missing(c, dtype)
        outside = F.lit(False)
        if rule.min_value is not None:
            outside = outside | (c < F.lit(rule.min_value))
        if rule.max_value is not None:
            outside = outside | (c > F.lit(rule.max_value))
        return F.count_if(present), F.count_if(present & outside)
    if rule.expectation_type == IN_SET:
        allowed = list(rule.value_set or ())
        return F.count(c), F.count_if(c.isNotNull() & ~c.isin(allowed))
    raise ValueError(f"not a value rule: {rule.expectation_type}")


def rule_verdicts(df: DataFrame, suite: Suite) -> DataFrame:
    """One row per rule: rule_no, expectation_type, column_name, examined,
    failing, pass_share and success, plus ``total_rows`` of ``df``."""
    spark = df.sparkSession
    types = {f.name: f.dataType for f in df.schema.fields}
    value_rules = [r for r in suite.rules if r.expectation_type in (NOT_NULL, BETWEEN, IN_SET)]

    measures: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    entries: list[Column] = []
    for r in value_rules:
        if r.column_name in types:
            examined, failing = _value_measures(r, types[r.column_name])
            measures += [examined.alias(f"_e{r.rule_no}"), failing.alias(f"_f{r.rule_no}")]
            e, f, present = F.col(f"_e{r.rule_no}"), F.col(f"_f{r.rule_no}"), F.lit(True)
        else:
            e, f, present = F.lit(None).cast("long"), F.lit(None).cast("long"), F.lit(False)
        entries.append(_entry(r, e, f, present))

    totals = df.agg(*measures)
    parts = []
    if entries:
        parts.append(totals.select("_rows", F.inline(F.array(*entries))))
    for r in suite.rules:
        if r.expectation_type == UNIQUE:
            parts.append(_unique_verdict(df, r, types, totals))
        elif r.expectation_type == EXISTS:
            present = F.lit(r.column_name in types)
            parts.append(totals.select("_rows", F.inline(F.array(
                _entry(r, F.lit(0).cast("long"), F.lit(0).cast("long"), present)))))
        elif r.expectation_type not in (NOT_NULL, BETWEEN, IN_SET):
            raise ValueError(f"unknown expectation type {r.expectation_type!r}")
    if not parts:
        empty = spark.createDataFrame([], VERDICT_SCHEMA)
        return _finish(empty.withColumn("_rows", F.lit(None).cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return _finish(out)


def partition_counts(df: DataFrame, suite: Suite, keys: list[str]) -> DataFrame:
    """rule_no, column_name, examined and failing for each value of ``keys``, in one
    scan.  Uniqueness rules only count what they examine here; which values repeat
    is known once all partitions meet, see :func:`value_counts`.  A rule on a
    missing column has NULL counts; existence rules are left out."""
    types = {f.name: f.dataType for f in df.schema.fields}
    measures, entries, none = [F.count(F.lit(1)).alias("_rows")], [], F.lit(None).cast("long")
    for r in suite.rules:
        if r.expectation_type == EXISTS:
            continue
        examined, failing = none, none
        if r.column_name in types:
            counted = ((F.count(_quoted(r.column_name)), F.lit(0).cast("long")) if r.expectation_type == UNIQUE
                       else _value_measures(r, types[r.column_name]))
            measures += [counted[0].alias(f"_e{r.rule_no}"), counted[1].alias(f"_f{r.rule_no}")]
            examined, failing = F.col(f"_e{r.rule_no}"), F.col(f"_f{r.rule_no}")
        entries.append(F.struct(F.lit(r.rule_no).cast("int").alias("rule_no"), F.lit(r.column_name).alias("column_name"),
                                examined.alias("examined"), failing.alias("failing")))
    return df.groupBy(*keys).agg(*measures).select(F.inline(F.array(*entries)), *keys)


def value_counts(df: DataFrame, suite: Suite, keys: list[str]) -> DataFrame:
    """rule_no, value and ``n``: how often each value of a uniqueness rule's column occurs for each value of ``keys``."""
    ruled = [r for r in suite.rules if r.expectation_type == UNIQUE and r.column_name in df.columns]
    pairs = F.array(*[F.struct(F.lit(r.rule_no).cast("int").alias("rule_no"), _quoted(r.column_name).cast("string").alias("value"))
                      for r in ruled]).cast("array<struct<rule_no:int,value:string>>")
    return (df.select(F.inline(pairs), *keys).where("value IS NOT NULL").groupBy("rule_no", "value", *keys)
            .agg(F.count(F.lit(1)).alias("n")).select("rule_no", "value", "n", *keys))


def key_and_rate_checks(df: DataFrame, keys: list[str], rates: list[str]) -> DataFrame:
    """rule, examined, failing and success of a summary table: its keys are unique
    (NULL equal to NULL), and its rates lie within 0 and 1."""
    copies = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    unique = copies.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("examined"), F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("failing"))
    checks = unique.select(F.lit("unique_key").alias("rule"), "examined", "failing")
    if rates:
        measured = df.agg(*[m for c in rates for m in (F.count(c).alias(f"_e_{c}"), F.count_if(~F.col(c).between(0.0, 1.0)).alias(f"_f_{c}"))])
        checks = checks.unionByName(measured.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("rule"), F.col(f"_e_{c}").alias("examined"), F.col(f"_f_{c}").alias("failing")) for c in rates]))))
    return checks.withColumn("success", F.col("failing") == 0)


def _entry(r: Rule, examined: Column, failing: Column, present: Column) -> Column:
    return F.struct(
        F.lit(r.rule_no).cast("int").alias("rule_no"),
        F.lit(r.expectation_type).alias("expectation_type"),
        F.lit(r.column_name).alias("column_name"),
        examined.cast("long").alias("examined"),
        failing.cast("long").alias("failing"),
        F.lit(r.mostly).cast("double").alias("mostly"),
        present.alias("present"),
    )


def _unique_verdict(df: DataFrame, r: Rule, types: dict, totals: DataFrame) -> DataFrame:
    if r.column_name not in types:
        return totals.select("_rows", F.inline(F.array(
            _entry(r, F.lit(None), F.lit(None), F.lit(False)))))
    c = _quoted(r.column_name)
    counts = df.select(c.alias("_v")).where(F.col("_v").isNotNull()).groupBy("_v").agg(
        F.count(F.lit(1)).alias("_n"))
    summary = counts.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_e"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("_f"),
    )
    return summary.crossJoin(totals.select("_rows")).select(
        "_rows", F.inline(F.array(_entry(r, F.col("_e"), F.col("_f"), F.lit(True)))))


def _finish(v: DataFrame) -> DataFrame:
    share = F.try_divide(F.col("examined") - F.col("failing"), F.col("examined")).cast("double")
    success = (
        F.when(~F.col("present"), F.lit(False))
        .when(F.col("examined") == 0, F.lit(True))
        .otherwise(F.coalesce(share >= F.coalesce(F.col("mostly"), F.lit(1.0)), F.lit(False)))
    )
    return v.select(
        "rule_no", "expectation_type", "column_name", "examined", "failing",
        share.alias("pass_share"), success.alias("success"), F.col("_rows").alias("total_rows"),
    )


def column_exists(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """One row per named column: whether the schema has it (exact case)."""
    names = set(df.columns)
    rows = [(c, c in names) for c in columns]
    return df.sparkSession.createDataFrame(rows, "column_name string, success boolean")


def single_rule(df: DataFrame, rule: Rule) -> DataFrame:
    """Evaluate one rule: column_name, examined, failing, pass_share, success."""
    return rule_verdicts(df, Suite("single", [rule])).select(
        "column_name", "examined", "failing", "pass_share", "success")


def gate_summary(verdicts: DataFrame, layer: str, threshold: float,
                 run_time: _dt.datetime | None = None) -> DataFrame:
    """Fold rule verdicts into one gate row.  ``failure_rate`` is the share
    of failed rules (0 with no rules), so any failed rule fails a gate whose
    threshold is below 1 / number of rules."""
    when = run_time or _dt.datetime.now(_dt.timezone.utc)
    stamp = when.astimezone(_dt.timezone.utc).replace(tzinfo=None).isoformat()
    agg = verdicts.agg(
        F.max("total_rows").alias("total_records"),
        F.count_if(F.col("success")).alias("passed_expectations"),
        F.count_if(~F.col("success")).alias("failed_expectations"),
        F.array_sort(F.collect_set(F.when(~F.col("success"), F.col("column_name")))).alias("failed_columns"),
    )
    rules = F.col("passed_expectations") + F.col("failed_expectations")
    rate = F.when(rules == 0, F.lit(0.0)).otherwise(F.col("failed_expectations") / rules)
    return agg.select(
        F.lit(layer).alias("layer"),
        F.lit(stamp).alias("run_time"),
        F.coalesce(F.col("total_records"), F.lit(0)).cast("long").alias("total_records"),
        "passed_expectations",
        "failed_expectations",
        rate.cast("double").alias("failure_rate"),
        "failed_columns",
        (rate <= F.lit(float(threshold))).alias("passed"),
    )


def enforce_gate(gate: DataFrame | dict) -> None:
    """Raise :class:`QualityGateError` naming the failure rate and the failed
    columns when the gate row did not pass."""
    row = gate if isinstance(gate, dict) else gate.first().asDict()
    if not row["passed"]:
        raise QualityGateError(
            f"quality gate failed for layer {row['layer']}: "
            f"{row['failure_rate']:.4%} of rules failed; columns: {list(row['failed_columns'])}"
        )


def unexpected_values(df: DataFrame, suite: Suite) -> DataFrame:
    """For each set rule, every distinct non-NULL value outside its allowed
    set with its row count."""
    spark = df.sparkSession
    parts = []
    for r in suite.rules:
        if r.expectation_type != IN_SET or r.column_name not in df.columns:
            continue
        c = _quoted(r.column_name)
        bad = df.where(c.isNotNull() & ~c.isin(list(r.value_set or ()))).groupBy(c.cast("string").alias("value"))
        parts.append(bad.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(r.rule_no).cast("int").alias("rule_no"), F.lit(r.column_name).alias("column_name"),
            "value", "row_count"))
    if not parts:
        return spark.createDataFrame([], "rule_no int, column_name string, value string, row_count long")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


