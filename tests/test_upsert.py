"""Keyed upsert into partitioned Silver, partition overwrite and the
quarantine append."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from strata import schema as S
from strata.operators import latest, upsert
from strata.operators.latest import rows_of_keys
from strata.session import shared_dir
from strata.sources import tables as T

JAN = dt.datetime(2024, 1, 10)
FEB = dt.datetime(2024, 2, 10)


def fresh(spark, name):
    return f"{shared_dir(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}"


def test_gathered_rows_replace_only_their_partitions(spark):
    path, staged = fresh(spark, "gathered"), fresh(spark, "gathered-staged")
    T.write_partitioned(spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "n int, p string"), path, ["p"])
    T.write_partitioned(spark.createDataFrame([(4, "b"), (5, "c")], "n int, p string"), staged, ["p"])
    T.overwrite_partitions(spark.read.parquet(staged), path, ["p"], gathered=True)
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [(1, "a"), (4, "b"), (5, "c")]


@pytest.fixture
def large_joins(spark):
    """Joins as Spark plans them on large tables."""
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield
    for k, value in before.items():
        spark.conf.unset(k) if value is None else spark.conf.set(k, value)


def test_keys_whose_hashes_share_a_bit_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(latest, "FILTER_BITS", 64)
    keys = spark.range(500).select(F.col("id").cast("string").alias("k"))
    got = rows_of_keys(keys, "k", keys.where("k % 7 = 0"))
    assert {int(r.k) for r in got.collect()} == set(range(0, 500, 7))
