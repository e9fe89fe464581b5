"""Reading and writing the Parquet tables of each layer.

Tables are plain Parquet folders, partitioned with Hive-style directories.
Reads always pass the declared schema (inference would turn a partition
value like ``'001'`` into a number).  Writes go through Spark's own commit
protocol; the only files this module asks Spark to replace are partitions
named by the data being written.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Merges write most rows of a table anew, which zstd stores in fewer bytes than the default.
CODEC = "zstd"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the cluster file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def read_table(spark: SparkSession, path: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """Scan one table folder, or several folders of one layer, with the
    declared schema, columns in schema order.  Folders written by a
    streaming file sink are read through their commit log."""
    paths = [path] if isinstance(path, str) else list(path)
    frames = [spark.read.schema(schema).parquet(p).select(*schema.fieldNames()) for p in paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str], mode: str = "errorifexists",
                      max_records_per_file: int = 5_000_000, gathered: bool = False) -> None:
    """Write a new partitioned table.  ``rebalance`` lets adaptive execution
    size the write tasks by data volume, so a large partition is split over
    several files and small ones are not scattered over many tasks.

    ``gathered`` tells that the rows of a partition are in few tasks already."""
    rows = df if gathered else df.hint("rebalance", *partition_cols)
    (rows.write.mode(mode).option("compression", CODEC)
       .option("maxRecordsPerFile", max_records_per_file)
       .partitionBy(*partition_cols).parquet(path))


def overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str],
                         max_records_per_file: int = 5_000_000, gathered: bool = False) -> None:
    """Replace exactly the partitions present in ``df``; all other partitions
    of the table stay as they are.  ``df`` must not read from ``path``.

    ``gathered`` tells that ``df`` reads a table with the same partitions.  Its
    files already hold one partition each, so the rows aren't shuffled again."""
    rows = df if gathered else df.hint("rebalance", *partition_cols)
    (rows.write.mode("overwrite").option("compression", CODEC)
       .option("partitionOverwriteMode", "dynamic")
       .option("maxRecordsPerFile", max_records_per_file)
       .partitionBy(*partition_cols).parquet(path))


def append_rows(df: DataFrame, path: str) -> None:
    """Append to an unpartitioned table without touching stored files."""
    df.write.mode("append").option("compression", CODEC).parquet(path)


def _sql_literal(value: str | None, dtype: T.DataType) -> str:
    """A typed SQL literal for a partition value given as Spark's text."""
    if value is None:
        return "NULL"
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    if isinstance(dtype, T.TimestampType):
        return f"TIMESTAMP'{escaped}'"
    if isinstance(dtype, T.TimestampNTZType):
        return f"TIMESTAMP_NTZ'{escaped}'"
    if isinstance(dtype, T.DateType):
        return f"DATE'{escaped}'"
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return str(int(value))
    return f"'{escaped}'"


def partition_values(partitions: DataFrame, partition_cols: Sequence[str]) -> list[dict]:
    """Distinct partition values as text, rendered by Spark in the session
    time zone.  Partition lists are table metadata (one row per partition,
    bounded by the calendar and the category list), so they are brought to
    the driver."""
    as_text = partitions.select(*[F.col(c).cast("string").alias(c) for c in partition_cols]).distinct()
    return [r.asDict() for r in as_text.collect()]


def partition_predicate(values: Sequence[dict], schema: T.StructType):
    """A filter matching exactly the listed partitions; on a partitioned
    scan Spark prunes every other partition folder."""
    types = {f.name: f.dataType for f in schema.fields}
    cond = F.lit(False)
    for v in values:
        term = F.lit(True)
        for c, text in v.items():
            term = term & (F.col(c).isNull() if text is None else F.col(c) == F.lit(text).cast(types[c]))
        cond = cond | term
    return cond


def clear_partitions(spark: SparkSession, path: str, schema: T.StructType, partition_cols: Sequence[str],
                     partitions: Sequence[dict]) -> int:
    """Remove the rows of the listed partitions, as ``INSERT OVERWRITE ...
    PARTITION (...)`` with no rows does, so that a partition left without
    rows disappears from the table.  ``partitions`` comes from
    :func:`partition_values`.  Returns how many partitions were cleared."""
    parts = list(partitions)
    if not parts:
        return 0
    table = f"strata_tbl_{uuid.uuid4().hex[:12]}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    pcols = ", ".join(f"`{c}`" for c in partition_cols)
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet PARTITIONED BY ({pcols}) LOCATION '{location}'")
    try:
        types = {f.name: f.dataType for f in schema.fields}
        data_cols = [f for f in schema.fields if f.name not in partition_cols]
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
        for p in parts:
            spec = ", ".join(f"`{c}` = {_sql_literal(p[c], types[c])}" for c in partition_cols)
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) SELECT {nothing} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    return len(parts)


def stored_partitions(spark: SparkSession, path: str, schema: T.StructType,
                      partition_cols: Sequence[str]) -> DataFrame:
    """Distinct partition values holding rows; reads no data columns."""
    if not path_exists(spark, path):
        fields = [f for f in schema.fields if f.name in partition_cols]
        return spark.createDataFrame([], T.StructType(fields))
    return read_table(spark, path, schema).select(*partition_cols).distinct()
