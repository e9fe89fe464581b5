"""Row validation: list the broken rules of each claim and split valid rows
from quarantined ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import failure_reasons

REASONS = "_failure_reasons"


def with_failure_reasons(df: DataFrame) -> DataFrame:
    """Append ``_failure_reasons``: the labels of the rules the row breaks."""
    return df.withColumn(REASONS, failure_reasons())


def valid_rows(checked: DataFrame) -> DataFrame:
    """Rows without a broken rule, without the reasons column."""
    return checked.filter(F.size(REASONS) == 0).drop(REASONS)


def quarantined_rows(checked: DataFrame) -> DataFrame:
    """Rows with at least one broken rule, keeping their reasons."""
    return checked.filter(F.size(REASONS) > 0)
