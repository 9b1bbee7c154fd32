"""A table of live credits, kept current from the feed of credit changes.

The source system sends every change of a credit as a numbered version, sometimes
late, twice or after a newer one. The stored table keeps the newest version of each
credit, withdrawn ones included: a withdrawal that is forgotten would let an older
version, arriving later, bring the credit back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.partitions import PARTS, merge_by_key
from ..sources.schemas import SCHEMAS

FEED_COLUMNS = SCHEMAS["credit_feed"].names
CREDIT_COLUMNS = [c for c in FEED_COLUMNS if c not in ("operation", "arrivedat")]
WITHDRAWN = "D"


def newest_deliveries(feed: DataFrame) -> DataFrame:
    """The delivery that counts for each credit: of its greatest version, the one that arrived last.

    A maximum of structs has a map-side step, so a credit with many deliveries is
    reduced before the shuffle. Folding again, or folding parts first, changes nothing.
    """
    order = ["version", "arrivedat"]
    rest = [c for c in FEED_COLUMNS if c not in ("creditid", *order)]
    newest = feed.groupBy("creditid").agg(F.max(F.struct(*order, *rest)).alias("_d"))
    return newest.select("creditid", "_d.*").select(*FEED_COLUMNS)


def live_credits(table: DataFrame) -> DataFrame:
    """The credits of the stored table that are not withdrawn."""
    return table.where(F.col("operation") != F.lit(WITHDRAWN)).select(*CREDIT_COLUMNS)


def merge_credit_feed(batch: DataFrame, path: str, parts: int = PARTS) -> DataFrame:
    """Merge a batch of deliveries into the table at ``path`` and return the live credits.

    Only the parts of the table that hold credits of the batch are rewritten. Any
    order or split of the deliveries, and any repetition, gives the same table.
    """
    merge_by_key(batch.select(*FEED_COLUMNS), path, "creditid", newest_deliveries, parts)
    return live_credits(batch.sparkSession.read.schema(SCHEMAS["credit_feed"]).parquet(path))


LIVE_CREDITS_SQL = """
SELECT * EXCLUDE (operation, arrivedat) FROM (
  SELECT DISTINCT * FROM credit_feed
  QUALIFY row_number() OVER (PARTITION BY creditid ORDER BY version DESC, arrivedat DESC) = 1)
WHERE operation <> 'D'
"""
