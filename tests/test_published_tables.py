"""Published tables change from one complete version to the next."""

import tempfile

import pytest
from pyspark.sql import functions as F

from haulcheck.plans.scope import publish_table, read_published


def test_readers_see_the_last_complete_version(spark):
    path = tempfile.mkdtemp(prefix="haulcheck-control-")
    with pytest.raises(FileNotFoundError):
        read_published(spark, path)
    first = publish_table(spark.range(5), path)
    assert read_published(spark, path).count() == 5

    # One task writes its file, the other fails: the write stops midway.
    broken = spark.range(0, 20, 1, 2).select(F.when(F.col("id") < 15, F.col("id")).otherwise(
        F.raise_error(F.lit("stopped")).cast("long")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        publish_table(broken, path)
    assert read_published(spark, path).count() == 5

    publish_table(spark.range(7), path)
    assert read_published(spark, path).count() == 7
    assert first.count() == 5  # a job that began with the old version can finish


def test_an_empty_table_replaces_a_full_one(spark):
    path = tempfile.mkdtemp(prefix="haulcheck-control-")
    publish_table(spark.range(3), path)
    publish_table(spark.range(0), path)
    assert read_published(spark, path).columns == ["id"] and read_published(spark, path).count() == 0
