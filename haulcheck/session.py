"""Session settings the jobs depend on."""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """A folder every executor sees: the checkpoint folder if one is configured, else the warehouse."""
    return (spark.conf.get("spark.checkpoint.dir", None) or warehouse_dir(spark)).rstrip("/")


@dataclass(frozen=True)
class StoredTable:
    """A frame written once to shared storage, with the folder this run made for it."""

    frame: DataFrame
    path: str

    def discard(self) -> None:
        """Remove the files. Only for tables no later plan reads."""
        jvm_path = self.frame.sparkSession._jvm.org.apache.hadoop.fs.Path(self.path)
        conf = self.frame.sparkSession.sparkContext._jsc.hadoopConfiguration()
        jvm_path.getFileSystem(conf).delete(jvm_path, True)


def store(df: DataFrame, label: str = "step") -> StoredTable:
    """Write ``df`` to a new folder in shared storage and read it back.

    This cuts the lineage: later plans start from files that outlive any
    executor, and the optimiser sees the real size of the data.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/haulcheck/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return StoredTable(spark.read.schema(df.schema).parquet(path), path)


def warehouse_dir(spark: SparkSession) -> str:
    """The shared folder the session keeps tables in (``spark.sql.warehouse.dir``)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder of the warehouse that no earlier run used, for the outputs of one job run."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{warehouse_dir(spark)}/haulcheck/{job}/run-{stamp}-{uuid.uuid4().hex[:12]}"
