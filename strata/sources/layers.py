"""Named input tables of the claim jobs, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata import schema as S
from strata.session import require_utc

EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType(), True),
    T.StructField("ts", T.TimestampNTZType(), True),
    T.StructField("user_id", T.LongType(), True),
    T.StructField("event_type", T.StringType(), True),
    T.StructField("value", T.DoubleType(), True),
    T.StructField("props", T.StringType(), True),
])

TABLE_SCHEMAS = {
    "claim_events": S.BRONZE_SCHEMA,
    "claim_messages": S.MESSAGE_SCHEMA,
    "claim_current": S.SILVER_SCHEMA,
    "claim_rejects": S.QUARANTINE_SCHEMA,
    "quality_rules": S.QUALITY_RULE_SCHEMA,
    "events": EVENTS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``base_dir`` with its declared schema."""
    require_utc(spark)
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name)).select(*schema.fieldNames())


def load_as_stored(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with the columns that its files have: declared types
    where a column is declared, and no column that is missing from the files."""
    require_utc(spark)
    path, declared = table_path(base_dir, name), {f.name: f for f in TABLE_SCHEMAS[name].fields}
    stored = spark.read.parquet(path).schema
    return spark.read.schema(T.StructType([declared.get(f.name, f) for f in stored.fields])).parquet(path)
