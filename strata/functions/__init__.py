"""Column expressions used by the claim operators."""

from strata.functions.columns import (
    code_array,
    failure_reasons,
    greatest_first,
    month_start,
    nan_as_null,
    newest_first,
    normalized_category,
    row_digest,
    row_fingerprint,
    service_day,
    smallest_first,
    version_order,
    version_sort,
)

__all__ = [
    "code_array",
    "failure_reasons",
    "greatest_first",
    "month_start",
    "nan_as_null",
    "newest_first",
    "normalized_category",
    "row_digest",
    "row_fingerprint",
    "service_day",
    "smallest_first",
    "version_order",
    "version_sort",
]
