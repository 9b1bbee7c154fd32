"""Leaving out rows that a join cannot match, before they are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 64 marks each; the table of marks is small enough to broadcast, however many ids it stands for.
_SLOTS = 2**19


def with_marks(rows: DataFrame, ids: DataFrame, id_col: str, flag: str) -> DataFrame:
    """``rows`` with a boolean ``flag``, which is false only where ``id_col`` is surely not among ``ids``.

    Every id sets one of 33 million marks by its hash. Rows whose id shares a
    mark with another one are flagged as well, so a join must still decide
    about flagged rows. Wide rows without a flag need not take part in it.
    """
    place = F.pmod(F.xxhash64(id_col), F.lit(64 * _SLOTS))
    slot, bit = F.shiftright(place, 6).alias("_slot"), place.bitwiseAND(F.lit(63)).cast("int")
    marks = ids.select(slot, bit.alias("_bit")).groupBy("_slot").agg(
        F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_marks"))
    return rows.withColumn("_slot", slot).join(F.broadcast(marks), "_slot", "left").withColumn(
        flag, F.coalesce(F.getbit("_marks", bit) == 1, F.lit(False))).drop("_slot", "_marks")
