"""Landing credit files: validate, quarantine and add each new credit row exactly once.

New ``shipment_activity`` files are validated as in the batch ingestion. The raw
rows are kept by credit date, and each micro-batch renews the clean table and the
quarantine for the dates that it touches. A replayed batch, a file landed twice
under another name and a repeat across files therefore add nothing, while two
raw rows that differ only in padding stay two rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.ingest import clean_shipment_activity, shipment_activity_rejects
from ..sources.partitions import finish_replacements, replace_partitions
from ..sources.schemas import SCHEMAS
from .common import each_batch, keep_batch, kept_rows, table_stream

DATE = "activitydate"


def start_activity_files(spark: SparkSession, landing: str, out_dir: str, continuous: bool = False,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Watch ``landing`` for credit files; clean rows go to ``out_dir/clean``, invalid rows with their
    reason to ``out_dir/quarantine``, both by ``activitydate``."""
    source = table_stream(spark, landing, "shipment_activity", max_files_per_trigger).withColumn(
        DATE, F.to_date("activitydatetime"))

    def step(batch: DataFrame, batch_id: int) -> None:
        for table in ("clean", "quarantine"):
            finish_replacements(spark, f"{out_dir}/{table}")
        dates = [r[0] for r in batch.select(DATE).distinct().collect()]
        if not dates:
            return
        keep_batch(batch, f"{out_dir}/kept", DATE, batch_id)
        raw = kept_rows(batch, f"{out_dir}/kept", DATE, dates).drop(DATE)
        replace_partitions(clean_shipment_activity(raw), f"{out_dir}/clean", DATE, dates)
        replace_partitions(shipment_activity_rejects(raw.distinct()).withColumn(DATE, F.to_date("activitydatetime")),
                           f"{out_dir}/quarantine", DATE, dates)

    return each_batch(source, step, f"{out_dir}/_checkpoint", continuous)


def read_credit_table(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = clean_shipment_activity(spark.createDataFrame([], SCHEMAS["shipment_activity"])).schema
    return spark.read.schema(schema).parquet(f"{out_dir}/clean")
