"""Text normalisation of actor codes and reason codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm(c: Column | str) -> Column:
    """Upper-case with outer blanks removed; how actors and codes are compared."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))


def as_whole_number(c: Column | str) -> Column:
    """Text read as a base-ten 64-bit integer after trimming, else null.

    Row keys of the column change log may hold hex or other text; those give
    null instead of an error.
    """
    c = F.col(c) if isinstance(c, str) else c
    t = F.trim(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("long"))
