"""Reading the input tables.

Each table lives as Parquet under a base folder (``{base}/{name}.parquet``, a
file or a folder of part files). Reads are lazy: filters and column selections
of the jobs reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the input tables of one data folder.

    ``Tables(spark, path).order_audit`` reads ``order_audit`` on first use.
    Frames can also be given directly, which is how jobs run on data that is
    not in a folder (``Tables(spark, None, order_audit=df)``).
    """

    def __init__(self, spark: SparkSession, base_dir: str | None, **frames: DataFrame):
        self.spark = spark
        self.base_dir = base_dir
        self._frames: dict[str, DataFrame] = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            if self.base_dir is None:
                raise KeyError(f"table {name} was not given")
            self._frames[name] = read_table(self.spark, self.base_dir, name)
        return self._frames[name]

    def with_frames(self, **frames: DataFrame) -> Tables:
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.base_dir, **merged)
