"""Capped Bernoulli sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import schema as S


def sample_fraction(rows: int, cap: int = S.SAMPLE_CAP) -> float:
    """Keep-probability that makes the expected sample size at most ``cap``."""
    return min(1.0, cap / max(rows, 1))


def capped_sample(df: DataFrame, cap: int = S.SAMPLE_CAP, seed: int = 17) -> tuple[DataFrame, float]:
    """Keep rows with probability ``min(1, cap / rows)``.

    The cap bounds the expected size, not the actual one.  A row is kept by a
    hash of the seed, its own values and its number among its exact copies, so
    every copy has a draw of its own, and the sample does not depend on how the
    input is split into files and tasks.  Copies are counted before the shuffle."""
    fraction = sample_fraction(df.count(), cap)
    if fraction >= 1.0:
        return df, 1.0
    rows = df.groupBy(*df.columns).agg(F.count("*").alias("_copies")).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
    place = F.pmod(F.xxhash64(F.lit(seed), "_copy", *df.columns), F.lit(1 << 30))
    return rows.where(place < fraction * (1 << 30)).select(*df.columns), fraction
