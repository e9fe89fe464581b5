"""Column expressions shared by the claim operators.

Every function returns a ``Column`` built from Spark built-ins, so it runs
inside whole-stage code generation on batches and streams alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schema as S


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_category(
    c: str | Column,
    allowed: Sequence[str] = tuple(S.CLAIM_CATEGORIES),
    fallback: str = S.OTHER_CATEGORY,
) -> Column:
    """Upper-cased text without surrounding U+0020 spaces if it is an allowed
    category, else ``fallback`` (NULL and '' included).  Tabs and other white
    space are kept, so a tab-padded value is not recognised."""
    cleaned = F.upper(F.trim(as_col(c)))
    return F.when(cleaned.isin(list(allowed)), cleaned).otherwise(F.lit(fallback))


def code_array(c: str | Column, delimiter: str = "|") -> Column:
    """Split a delimited code string into a repeat-free array in first-seen
    order.  Only the whole string loses its outer spaces; tokens are kept as
    they are, empty ones included.  NULL stays NULL."""
    col = as_col(c)
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in delimiter)
    return F.when(col.isNotNull(), F.array_distinct(F.split(F.trim(col), pattern)))


def service_day(ts: str | Column) -> Column:
    """Calendar day of a timestamp in the session time zone (UTC for jobs)."""
    return F.to_date(as_col(ts))


def month_start(ts: str | Column) -> Column:
    """First instant of the timestamp's month in the session time zone."""
    return F.date_trunc("month", as_col(ts))


def failure_reasons(
    required: Sequence[str] = tuple(S.REQUIRED_FIELDS),
    amount: str = "claim_amount",
    max_amount: float = S.MAX_CLAIM_AMOUNT,
) -> Column:
    """Labels of the row rules a claim breaks, in a fixed order.

    ``null:<field>`` for each missing required field, then
    ``invalid:claim_amount_not_positive`` for amounts <= 0 and
    ``suspect:claim_amount_exceeds_10M`` for amounts above the cap.  NaN sorts
    above every number in Spark, so it breaks the cap rule; a NULL amount
    only gets its ``null:`` label."""
    amt = F.col(amount)
    checks = [F.when(F.col(f).isNull(), F.lit(f"null:{f}")) for f in required]
    checks.append(F.when(amt <= 0, F.lit(f"invalid:{amount}_not_positive")))
    checks.append(F.when(amt > F.lit(float(max_amount)), F.lit(f"suspect:{amount}_exceeds_10M")))
    return F.array_compact(F.array(*checks))


# Sort keys.  Each helper returns columns whose ascending order puts the
# preferred row first, so a plain ``min(struct(...))`` picks it.  Keys are
# split into a NULL flag and a value so that NULL placement is explicit.

def newest_first(ts: str | Column) -> list[Column]:
    """Latest timestamp first, NULL last (NULL counts as oldest)."""
    col = as_col(ts)
    return [col.isNull(), -F.unix_micros(col.cast("timestamp"))]


def greatest_first(x: str | Column) -> list[Column]:
    """Greatest number first; NaN above every number; NULL last."""
    col = as_col(x)
    return [col.isNull(), ~F.isnan(col), -col]


def smallest_first(x: str | Column) -> list[Column]:
    """Smallest value first, NULL last."""
    col = as_col(x)
    return [col.isNull(), col]


def version_order(
    version: str = S.VERSION_COLUMN,
    amount: str = "claim_amount",
    tie_breakers: Iterable[str] = tuple(S.VERSION_TIE_BREAKERS),
) -> list[Column]:
    """Preference order of claim versions: newest ``received_at``, then the
    greater amount, then the tie-break columns ascending."""
    keys = newest_first(version) + greatest_first(amount)
    for c in tie_breakers:
        keys += smallest_first(c)
    return keys


def version_sort(
    version: str = S.VERSION_COLUMN,
    amount: str = "claim_amount",
    tie_breakers: Iterable[str] = tuple(S.VERSION_TIE_BREAKERS),
) -> list[Column]:
    """The same preference order as :func:`version_order`, as sort
    expressions: newest version time (NULL last), greater amount (Spark
    orders NaN above every number; NULL last), then tie-breaks ascending
    with NULLs last."""
    return ([F.col(version).desc_nulls_last(), F.col(amount).desc_nulls_last()]
            + [F.col(c).asc_nulls_last() for c in tie_breakers])


def nan_as_null(c: str | Column, is_floating: bool) -> Column:
    """Treat NaN as missing in floating point columns, as quality checks do."""
    col = as_col(c)
    return F.when(~F.isnan(col), col) if is_floating else col


def row_fingerprint(columns: Sequence[str]) -> Column:
    """A NULL-safe, NaN-safe value identifying a row by the given columns.

    Built with ``struct`` so that equality follows Spark's rules: NULL
    fields compare equal inside a struct grouping key, NaN equals NaN, and
    arrays compare element by element in order."""
    return F.struct(*[F.col(c) for c in columns])


def row_digest(schema: T.StructType) -> Column:
    """A 128-bit hash of a row of plain columns and arrays, in place of the row
    where it would be shuffled only to be compared.  NULL differs from every value."""
    values = [F.to_json(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f.name) for f in schema.fields]
    content = [*values, *[F.col(f.name).isNull() for f in schema.fields]]
    return F.struct(F.xxhash64(*content).alias("a"), F.xxhash64(F.lit(1), *content).alias("b"))
