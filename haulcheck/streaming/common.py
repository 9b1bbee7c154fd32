"""Stream sources and writers shared by the streaming jobs.

Every streaming job keeps its progress in a checkpoint folder next to its
output, so a stopped job restarted with the same folders continues where it
stopped: files already processed are not read again, and a micro-batch cut
short by a failure is replayed with the same input. Outputs are written so a
replayed micro-batch cannot change the result:

* ``keep_batch`` keeps what a micro-batch brought in partitions that carry its
  number, so a replay writes over its own first attempt;
* ``renew`` then recomputes the touched partitions of the result table from all
  that is kept for them. The result is a plain Parquet table that holds the
  answer for everything processed so far, however late or out of order it came.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.partitions import among, finish_replacements, has_table, replace_partitions
from ..sources.schemas import SCHEMAS


def table_glob(base_dir: str, name: str) -> str:
    """Glob of the table ``name`` of a data folder, matching it as one file or as a folder."""
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"


def table_stream(spark: SparkSession, source: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of table ``name`` under ``source`` (a folder or glob), as a stream with
    the table's declared schema. New files landing there are picked up as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def trigger_args(continuous: bool, interval: str = "1 minute") -> dict:
    """Process everything available then stop, or keep polling at ``interval``."""
    return {"processingTime": interval} if continuous else {"availableNow": True}


def keep_batch(rows: DataFrame, path: str, column: str, batch_id: int) -> None:
    """Write the rows of one micro-batch to the table at ``path``, by ``column`` and batch number."""
    (rows.withColumn("batch", F.lit(batch_id).cast("long")).hint("rebalance", column)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column, "batch").parquet(path))


def kept_rows(like: DataFrame, path: str, column: str, values: list) -> DataFrame:
    """All rows with the columns of ``like`` that micro-batches have kept for the partitions ``values``."""
    return like.sparkSession.read.schema(like.schema).parquet(path).where(among(column, values)).select(
        *like.columns)


def renew(result: Callable[[DataFrame], DataFrame], rows: DataFrame, out_dir: str, table: str, column: str,
          batch_id: int) -> None:
    """Keep the rows of a micro-batch in ``out_dir/kept`` and renew ``out_dir/table`` where they belong.

    ``result`` computes whole partitions of the table from all rows kept for them.
    """
    finish_replacements(rows.sparkSession, f"{out_dir}/{table}")
    touched = [r[0] for r in rows.select(column).distinct().collect()]
    if touched:
        keep_batch(rows, f"{out_dir}/kept", column, batch_id)
        replace_partitions(result(kept_rows(rows, f"{out_dir}/kept", column, touched)), f"{out_dir}/{table}", column, touched)


def read_result(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """A result table with the given columns; empty if no micro-batch has written it yet."""
    empty = spark.createDataFrame([], columns)
    return spark.read.schema(empty.schema).parquet(path).select(*empty.columns) if has_table(spark, path) else empty


def each_batch(rows: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
               continuous: bool = False, output_mode: str = "append") -> StreamingQuery:
    """Run ``fn(batch, batch_id)`` on every micro-batch; the batch is cached while ``fn`` runs."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            fn(batch, batch_id)
        finally:
            batch.unpersist()

    return (rows.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
            .outputMode(output_mode).trigger(**trigger_args(continuous)).start())


def finish(*queries: StreamingQuery) -> None:
    """Wait until queries started with ``availableNow`` have processed all their input."""
    for q in queries:
        q.awaitTermination()
