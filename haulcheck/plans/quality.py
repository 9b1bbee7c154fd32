"""Data-quality profile of the input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.schemas import TABLES
from ..sources.tables import Tables


def _value_counts(name: str, df: DataFrame, column: str) -> DataFrame:
    """Rows, nulls and distinct values of one column. It is read alone, so few values stay few rows."""
    value = F.col(column)
    return df.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
    ).select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "rows", "nulls", "distinct_values")


def profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Null and distinct counts of every column of each table, plus the table's repeated rows."""
    columns = [_value_counts(name, df, c) for name, df in tables.items() for c in df.columns]
    whole = [df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows")).select(F.lit(name).alias("table_name"), "*")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, columns).join(reduce(DataFrame.unionByName, whole), "table_name").select(
        "table_name", "column_name", "rows", "nulls", "distinct_values",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"))


def null_profile(t: Tables) -> DataFrame:
    """Profile of all twelve input tables."""
    return profile({name: getattr(t, name) for name in TABLES})
