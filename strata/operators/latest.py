"""Latest version per key.

The winner of each key is the first row of ``row_number()`` over a window
partitioned by the key, filtered to rank 1.  Spark plans this filter as a
``WindowGroupLimit`` on both sides of the shuffle: every map task keeps only
its best row per key before rows are exchanged, so a key holding a large
share of all rows reaches the final task as at most one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """One row per distinct key (NULL keys form one group): the row that
    sorts first by ``order`` (sort expressions with direction and NULL
    placement).  Rows tied on every sort expression are assumed identical in
    the columns that matter; one of them is kept.  Column order is kept."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


FILTER_BITS = 1 << 26


def rows_of_keys(df: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``key`` occurs in ``wanted``, NULL included.

    A bitmap of the wanted keys' hashes, at most 8 MiB of bits, goes to every task
    first.  It drops most other rows where they are read, and the exact join after
    it shuffles what is left."""
    def word_and_bit(name: str) -> tuple[Column, Column]:
        slot = F.pmod(F.xxhash64(name), F.lit(FILTER_BITS))
        return F.shiftright(slot, 6), F.pmod(slot, F.lit(64)).cast("int")

    named = wanted.select(F.col(key).alias("_named")).distinct()
    word, bit = word_and_bit("_named")
    bitmap = named.groupBy(word.alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    word, bit = word_and_bit(key)
    likely = df.join(F.broadcast(bitmap), (word == F.col("_word")) & (F.getbit("_bits", bit) == 1), "left_semi")
    return likely.join(named, F.col(key).eqNullSafe(F.col("_named")), "left_semi")
