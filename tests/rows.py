"""Builders of small, made-up claim rows for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata import schema as S

DAY = dt.datetime(2024, 1, 15)


def event(claim_id="C001", member_id="M001", payer_id="P001", provider_npi="1000000001", claim_type="MEDICAL",
          claim_amount=100.0, service_date=DAY, received_at=DAY, diagnosis_codes=None, procedure_codes=None,
          status="submitted", enqueued_at=None, ingested_at=None, source="event_hubs", place_of_service=None):
    return (claim_id, member_id, payer_id, provider_npi, claim_type, claim_amount, service_date, received_at,
            diagnosis_codes, procedure_codes, status, enqueued_at, ingested_at or DAY, source, place_of_service)


def bronze(spark, rows):
    """A Bronze DataFrame from made-up event tuples."""
    return spark.createDataFrame(rows, S.BRONZE_SCHEMA)


def column(df, name):
    return [r[name] for r in df.orderBy(F.col("claim_id").asc_nulls_first()).collect()]
