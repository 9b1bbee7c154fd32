"""Row filters shared by the jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import Period
from ..functions.time import in_period


def code_filter(**codes: object) -> Column:
    """Conjunction of ``column == value`` / ``column IN (...)`` tests.

    Lists and tuples become ``IN``; every other value is an equality. Values are
    typed literals, so no text is cast implicitly.
    """
    cond = F.lit(True)
    for name, value in codes.items():
        if isinstance(value, (list, tuple, set, frozenset)):
            cond = cond & F.col(name).isin(*value)
        else:
            cond = cond & (F.col(name) == F.lit(value))
    return cond


def manual_credits(activity: DataFrame, name: str, period: Period) -> DataFrame:
    """Credits of one activity inside the period that are not marked automated.

    A missing automation flag drops the row: only an explicit false counts as
    manual. Repeated rows are all kept.
    """
    return activity.where(
        (F.col("activity") == F.lit(name))
        & (F.col("isautomated") == F.lit(False))
        & in_period("activitydatetime", period.start, period.end)
    )


def restrict(df: DataFrame, **allowed: Iterable[object] | None) -> DataFrame:
    """Keep rows whose columns take one of the allowed values; empty or None means no limit."""
    for name, values in allowed.items():
        values = list(values or [])
        if values:
            df = df.where(F.col(name).isin(*values))
    return df
