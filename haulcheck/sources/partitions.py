"""Parquet tables that are kept current by replacing whole partitions.

A batch rewrites only the partitions it touches, so its cost follows the batch
and not the table. The result stays a plain partitioned Parquet folder.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import StoredTable

#: Replacements on their way into the table. Readers of the table skip folders that begin with "_".
_STAGED = "_staged"
#: Parts of a table split by key. For large tables choose a number that leaves about a GB in each.
PARTS = 32
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _exists(spark: SparkSession, path: str) -> bool:
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(file)


def _children(spark: SparkSession, path: str) -> list[str]:
    if not _exists(spark, path):
        return []
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f.getPath().toString() for f in fs.listStatus(folder))


def has_table(spark: SparkSession, path: str) -> bool:
    """Whether a partitioned table has been written at ``path``."""
    return any("=" in child.rsplit("/", 1)[1] for child in _children(spark, path))


def among(column: str, values: Sequence) -> Column:
    """Test for the given partition values, null included."""
    known = F.col(column).isin([v for v in values if v is not None])
    return known | F.col(column).isNull() if None in values else known


def _write(rows: DataFrame, path: str, column: str) -> None:
    """Write ``rows`` over the partitions they belong to; other partitions stay.

    The rebalance gathers each partition into few files, and adaptive execution
    splits one that is too large for a task.
    """
    (rows.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def _carry_out(spark: SparkSession, path: str, staged: str) -> None:
    wanted = spark.read.parquet(f"{staged}/partitions")
    column = wanted.columns[0]
    rows = spark.read.parquet(f"{staged}/rows")
    _write(rows, path, column)
    filled = {r[0] for r in rows.select(column).distinct().collect()}
    for value in {r[0] for r in wanted.collect()} - filled:
        old = f"{path}/{column}={_NO_VALUE if value is None else value}"
        if _exists(spark, old):
            rows.drop(column).limit(0).write.mode("overwrite").parquet(old)
    wanted.limit(0).write.parquet(f"{staged}/done")


def finish_replacements(spark: SparkSession, path: str) -> None:
    """Carry out what an earlier run had staged completely when it stopped. Safe to repeat."""
    for staged in _children(spark, f"{path}/{_STAGED}"):
        if _exists(spark, f"{staged}/partitions/_SUCCESS") and not _exists(spark, f"{staged}/done/_SUCCESS"):
            _carry_out(spark, path, staged)


def replace_partitions(rows: DataFrame, path: str, column: str, values: Sequence) -> None:
    """Let the partitions ``values`` of the table at ``path`` hold just ``rows``.

    ``rows`` may be computed from the table itself: they are staged first. A run
    that stops before the staging is complete changes nothing; one that stops
    later leaves work that ``finish_replacements`` completes. Partitions without
    rows are emptied. ``values`` is a short list: the partitions of one batch.
    One writer at a time.
    """
    spark = rows.sparkSession
    if not values:
        return
    if not has_table(spark, path):
        _write(rows, path, column)
        return
    staged = f"{path}/{_STAGED}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    rows.write.parquet(f"{staged}/rows")
    # Written last: it marks the replacement as complete.
    listed = F.array(*[F.lit(v).cast(rows.schema[column].dataType) for v in values])
    spark.range(1).select(F.explode(listed).alias(column)).coalesce(1).write.parquet(f"{staged}/partitions")
    _carry_out(spark, path, staged)
    StoredTable(rows, staged).discard()


def part_column(parts: int) -> str:
    """Name of the partition column of a table split by key. It carries the number of parts,
    so a table cannot be merged with another number by mistake."""
    return f"part_of_{parts}"


def part_of(key: str, parts: int) -> Column:
    """The part that holds ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int").alias(part_column(parts))


def touched_parts(batch: DataFrame, key: str, parts: int) -> list[int]:
    """Parts that hold keys of ``batch``, at most ``parts`` numbers."""
    return [r[0] for r in batch.select(part_of(key, parts)).distinct().collect()]


def merge_by_key(batch: DataFrame, path: str, key: str, fold: Callable[[DataFrame], DataFrame],
                 parts: int = PARTS) -> list[int]:
    """Merge ``batch`` into the table at ``path``, which is split into ``parts`` by a hash of ``key``.

    ``fold`` turns all known rows into the rows to keep, key by key. When folding
    twice, or in another order, gives the same rows, so does merging: batches may
    then be split, swapped and repeated. Returns the touched parts.
    """
    spark, column = batch.sparkSession, part_column(parts)
    finish_replacements(spark, path)
    touched = touched_parts(batch, key, parts)
    rows = batch
    if has_table(spark, path):
        rows = read_parts(spark, path, batch, column).where(among(column, touched)).select(
            *batch.columns).unionByName(batch)
    replace_partitions(fold(rows).withColumn(column, part_of(key, parts)), path, column, touched)
    return touched


def read_parts(spark: SparkSession, path: str, like: DataFrame, column: str) -> DataFrame:
    """The table at ``path`` with the columns of ``like`` and its partition column."""
    fields = [f for f in like.schema.fields if f.name != column]
    return spark.read.schema(T.StructType([*fields, T.StructField(column, T.IntegerType())])).parquet(path)
