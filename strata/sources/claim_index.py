"""Index from each claim to the Silver partition that holds it.

The index lies beside Silver and has one row per stored claim: its version time
and amount, which decide merges, and its partition.  Rows are dealt to buckets by
claim id, one folder each, so that a merge or a lookup of a few claims reads a few
small files instead of the claim ids of all Silver.  The number of buckets is fixed
when the index is built, and part of its path.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schema as S
from strata.sources import tables

COLUMNS = [S.CLAIM_KEY, S.VERSION_COLUMN, "claim_amount", *S.SILVER_PARTITIONS]
SCHEMA = T.StructType([*[S.SILVER_SCHEMA[c] for c in COLUMNS], T.StructField("bucket", T.IntegerType())])
CLAIMS_PER_BUCKET = 1_000_000
LEAST_BUCKETS = 16


@dataclass(frozen=True)
class ClaimIndex:
    path: str
    buckets: int

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(S.CLAIM_KEY), F.lit(self.buckets)).cast("int")

    def entries(self, spark: SparkSession, of: DataFrame | None = None) -> DataFrame:
        """All entries, or those in the buckets of the claims in ``of``; Spark reads no other bucket."""
        rows = tables.read_table(spark, self.path, SCHEMA)
        if of is None:
            return rows
        wanted = [r[0] for r in of.select(self.bucket()).distinct().collect()]
        return rows.where(F.col("bucket").isin(wanted))


def _root(silver_path: str) -> str:
    return silver_path.rstrip("/") + "_index"


def find(spark: SparkSession, silver_path: str) -> ClaimIndex | None:
    """The complete index of a Silver table; the finest, if it was built again."""
    root = _root(silver_path)
    found = [(int(name.partition("-")[0]), name) for name in tables.subfolders(spark, root)
             if tables.path_exists(spark, f"{root}/{name}/_SUCCESS")]
    return ClaimIndex(f"{root}/{max(found)[1]}", max(found)[0]) if found else None


def build(spark: SparkSession, silver_path: str, stored: DataFrame) -> ClaimIndex:
    """Index the claims of ``stored``.  A build that was stopped leaves a folder that no one reads."""
    buckets = max(LEAST_BUCKETS, stored.count() // CLAIMS_PER_BUCKET)
    index = ClaimIndex(f"{_root(silver_path)}/{buckets}-{uuid.uuid4().hex[:12]}", buckets)
    tables.write_partitioned(stored.select(*COLUMNS).withColumn("bucket", index.bucket()), index.path, ["bucket"])
    return index


def find_claims(spark: SparkSession, silver_path: str, claims: DataFrame) -> DataFrame:
    """Silver rows of the claims in ``claims``, read from the partitions that hold them only."""
    ids, silver = claims.select(S.CLAIM_KEY).distinct(), tables.read_table(spark, silver_path, S.SILVER_SCHEMA)
    index = find(spark, silver_path)
    if index is not None:
        held = index.entries(spark, ids).join(ids, S.CLAIM_KEY, "left_semi")
        silver = silver.where(tables.partition_predicate(tables.partition_values(held, S.SILVER_PARTITIONS), S.SILVER_SCHEMA))
    return silver.join(ids, S.CLAIM_KEY, "left_semi")
