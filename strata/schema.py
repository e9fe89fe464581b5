"""Claim data model: event schema, layer schemas and the claims vocabulary."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one claim event as the producers send it, in wire order.
CLAIM_EVENT_FIELDS = [
    ("claim_id", T.StringType()),
    ("member_id", T.StringType()),
    ("payer_id", T.StringType()),
    ("provider_npi", T.StringType()),
    ("claim_type", T.StringType()),
    ("claim_amount", T.DoubleType()),
    ("service_date", T.TimestampType()),
    ("received_at", T.TimestampType()),
    ("diagnosis_codes", T.StringType()),
    ("procedure_codes", T.StringType()),
    ("status", T.StringType()),
]

CLAIM_EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CLAIM_EVENT_FIELDS])

# Optional payload fields that producers added later; Bronze carries them when present.
PLACE_OF_SERVICE = T.StructField("place_of_service", T.StringType(), True)
REMARKS = T.StructField("remarks", T.StringType(), True)

# Columns the ingest job adds to each accepted event.
BRONZE_AUDIT_FIELDS = [
    T.StructField("enqueued_at", T.TimestampType(), True),
    T.StructField("_ingested_at", T.TimestampType(), True),
    T.StructField("_source", T.StringType(), True),
]

BRONZE_SCHEMA = T.StructType(list(CLAIM_EVENT_SCHEMA.fields) + BRONZE_AUDIT_FIELDS + [PLACE_OF_SERVICE])
BRONZE_COLUMNS = BRONZE_SCHEMA.fieldNames()

DEAD_LETTER_SCHEMA = T.StructType([
    T.StructField("raw_body", T.StringType(), True),
    T.StructField("enqueued_at", T.TimestampType(), True),
    T.StructField("_ingested_at", T.TimestampType(), True),
    T.StructField("_failure_reason", T.StringType(), True),
])

# Broker envelope as a capture of the message stream stores it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("body", T.BinaryType(), True),
    T.StructField("partition_id", T.IntegerType(), True),
    T.StructField("offset", T.StringType(), True),
    T.StructField("sequence_number", T.LongType(), True),
    T.StructField("enqueued_time", T.TimestampType(), True),
    T.StructField("partition_key", T.StringType(), True),
])

_CODES = T.ArrayType(T.StringType(), True)

SILVER_SCHEMA = T.StructType([
    T.StructField("claim_id", T.StringType(), True),
    T.StructField("member_id", T.StringType(), True),
    T.StructField("payer_id", T.StringType(), True),
    T.StructField("provider_npi", T.StringType(), True),
    T.StructField("claim_type", T.StringType(), True),
    T.StructField("claim_amount", T.DoubleType(), True),
    T.StructField("service_date", T.TimestampType(), True),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("_raw_diagnosis_codes", T.StringType(), True),
    T.StructField("_raw_procedure_codes", T.StringType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("enqueued_at", T.TimestampType(), True),
    T.StructField("_ingested_at", T.TimestampType(), True),
    T.StructField("_source", T.StringType(), True),
    T.StructField("place_of_service", T.StringType(), True),
    T.StructField("diagnosis_codes", _CODES, True),
    T.StructField("procedure_codes", _CODES, True),
    T.StructField("service_date_dt", T.DateType(), True),
    T.StructField("claim_month", T.TimestampType(), True),
    T.StructField("_silver_loaded_at", T.TimestampType(), True),
])
SILVER_COLUMNS = SILVER_SCHEMA.fieldNames()

QUARANTINE_SCHEMA = T.StructType(
    list(SILVER_SCHEMA.fields) + [T.StructField("_failure_reasons", _CODES, True)]
)
QUARANTINE_COLUMNS = QUARANTINE_SCHEMA.fieldNames()

QUALITY_RULE_SCHEMA = T.StructType([
    T.StructField("suite", T.StringType(), True),
    T.StructField("rule_no", T.IntegerType(), True),
    T.StructField("expectation_type", T.StringType(), True),
    T.StructField("column_name", T.StringType(), True),
    T.StructField("min_value", T.DoubleType(), True),
    T.StructField("max_value", T.DoubleType(), True),
    T.StructField("value_set", _CODES, True),
    T.StructField("mostly", T.DoubleType(), True),
])

# Business key and version order of a claim.
CLAIM_KEY = "claim_id"
VERSION_COLUMN = "received_at"

# The five claim categories kept after normalising; everything else is OTHER.
CLAIM_CATEGORIES = ["MEDICAL", "PHARMACY", "DENTAL", "VISION", "BEHAVIORAL"]
OTHER_CATEGORY = "OTHER"

# The five statuses producers may send.
CLAIM_STATUSES = ["submitted", "adjusted", "denied", "paid", "voided"]

# Required fields of a valid claim, in the order their labels are reported.
REQUIRED_FIELDS = ["claim_id", "member_id", "payer_id", "claim_amount", "service_date", "status"]
# Largest plausible claim amount; anything above is held for review.
MAX_CLAIM_AMOUNT = 10_000_000

SOURCE_NAME = "event_hubs"
DEAD_LETTER_REASON = "schema_validation_failure"

# Silver is partitioned by month and category; Gold tables by these keys.
SILVER_PARTITIONS = ["claim_month", "claim_type"]
GOLD_TABLES = {
    "claims_daily_summary": ["claim_month", "payer_id", "claim_type"],
    "member_monthly_utilization": ["claim_month", "payer_id"],
    "provider_scorecard": ["claim_month", "payer_id"],
}

# Tie-breaks after received_at and claim_amount when two versions of a claim
# carry the same version time; ascending, NULLs last.
VERSION_TIE_BREAKERS = [
    "status", "member_id", "payer_id", "provider_npi", "claim_type", "service_date",
    "diagnosis_codes", "procedure_codes", "place_of_service", "enqueued_at", "_ingested_at",
]

# Environment presets of the ingest stream: per-batch message cap and trigger interval.
INGEST_PRESETS = {
    "dev": {"max_messages_per_batch": 10_000, "trigger_interval": "60 seconds"},
    "prod": {"max_messages_per_batch": 50_000, "trigger_interval": "30 seconds"},
}
DEFAULT_MAX_MESSAGES_PER_BATCH = 50_000

# Quality gate thresholds: the highest tolerated share of failed rules.
GATE_THRESHOLDS = {"dev": 0.01, "prod": 0.005}
DEFAULT_GATE_THRESHOLD = 0.01

# Expected sample size of the capped sampling check.
SAMPLE_CAP = 500_000
