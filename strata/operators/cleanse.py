"""Row-level cleansing of claim events: category, code lists, calendar and
load stamps.  Each function is ``DataFrame -> DataFrame`` without I/O, so it
applies to batches and streams alike."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import code_array, month_start, normalized_category, service_day


def normalize_claim_type(df: DataFrame, column: str = "claim_type") -> DataFrame:
    """Replace free-text claim types by one of the six canonical categories."""
    return df.withColumn(column, normalized_category(column))


def split_code_lists(
    df: DataFrame, columns: Sequence[str] = ("diagnosis_codes", "procedure_codes")
) -> DataFrame:
    """Keep each code string as ``_raw_<name>`` and put a repeat-free array in
    ``<name>``, appended after the other columns."""
    out = df.withColumnsRenamed({c: f"_raw_{c}" for c in columns})
    return out.withColumns({c: code_array(f"_raw_{c}") for c in columns})


def add_service_calendar(df: DataFrame, ts: str = "service_date") -> DataFrame:
    """Add ``service_date_dt`` (day) and ``claim_month`` (first instant of the
    month), the partition and grouping keys of Silver and Gold."""
    return df.withColumns({"service_date_dt": service_day(ts), "claim_month": month_start(ts)})


def stamp_load_time(df: DataFrame, column: str, clock: _dt.datetime | None = None) -> DataFrame:
    """Stamp a load-time column; ``clock`` fixes it for repeatable runs."""
    value = F.lit(clock).cast("timestamp") if clock is not None else F.current_timestamp()
    return df.withColumn(column, value)
