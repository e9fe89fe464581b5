"""Gold publishing: partition replacement and removal of emptied partitions."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from strata.operators.sampling import capped_sample, sample_fraction
from strata.session import shared_dir

JAN = dt.datetime(2024, 1, 10)
FEB = dt.datetime(2024, 2, 10)


def fresh(spark, name):
    return f"{shared_dir(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}"


def test_capped_sample_is_repeatable_and_sized(spark):
    df = spark.range(20_000).withColumn("k", F.col("id") % 7)
    sample, f = capped_sample(df, cap=5_000, seed=11)
    again, _ = capped_sample(df, cap=5_000, seed=11)
    assert f == sample_fraction(20_000, 5_000) == 0.25
    n = sample.count()
    assert abs(n - 5_000) <= 5 * (20_000 * 0.25 * 0.75) ** 0.5
    assert sorted(r.id for r in sample.collect()) == sorted(r.id for r in again.collect())
    whole, f1 = capped_sample(df, cap=50_000, seed=11)
    assert f1 == 1.0 and whole.count() == 20_000


def test_sample_does_not_depend_on_file_splits(spark):
    df = spark.range(20_000).withColumn("x", F.col("id") % 7)
    one, _ = capped_sample(df.repartition(3), cap=2_000, seed=5)
    other, _ = capped_sample(df.repartition(11), cap=2_000, seed=5)
    assert {r.id for r in one.collect()} == {r.id for r in other.collect()}
