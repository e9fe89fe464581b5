"""Comparing two tables row by row, whatever their order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import row_digest


def compared(got: DataFrame, want: DataFrame) -> DataFrame:
    """One row: ``row_count`` of ``got``, and the ``missing_rows`` and ``extra_rows``
    by which it differs from ``want``, equal rows counted as often as they occur.

    Only a 128-bit hash of each row is shuffled, once for both tables."""
    got_rows = got.select(row_digest(got.schema).alias("_row"), F.lit(1).alias("_side"))
    want_rows = want.select(row_digest(want.schema).alias("_row"), F.lit(-1).alias("_side"))
    rows = got_rows.unionByName(want_rows).groupBy("_row").agg(
        F.count_if(F.col("_side") == 1).alias("copies"), F.sum("_side").alias("surplus"))
    zero = F.lit(0).cast("long")
    return rows.agg(F.coalesce(F.sum("copies"), zero).alias("row_count"),
                    F.coalesce(F.sum(F.greatest(-F.col("surplus"), zero)), zero).alias("missing_rows"),
                    F.coalesce(F.sum(F.greatest(F.col("surplus"), zero)), zero).alias("extra_rows"))
