"""Classification rules of the correction jobs, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config as C
from .text import norm
from .time import add_hours, seconds_between


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def automated_source(source: Column | str, sources=C.AUTOMATED_SOURCES) -> Column:
    """1 for an audit row written by an automated source system, else null."""
    return F.when(_col(source).isin(*sources), F.lit(1))


def source_class(source: Column | str, sources=C.AUTOMATED_SOURCES) -> Column:
    """'automated' or 'manual' (a missing source counts as manual)."""
    return F.when(_col(source).isin(*sources), F.lit("automated")).otherwise(F.lit("manual"))


def missing_evidence(new_value: Column | str, evidence_actor: Column | str) -> Column:
    """Flag of a tracking-number change: 0 when cleared, 1 when no evidence matched."""
    return (
        F.when(_col(new_value).isNull(), F.lit(0))
        .when(_col(evidence_actor).isNull(), F.lit(1))
        .otherwise(F.lit(0))
    )


def resolve_booker(booker: Column | str, rep: Column | str,
                   placeholder: str = C.PLACEHOLDER_BOOKER) -> Column:
    """Normalised booker, with the placeholder replaced by the normalised representative."""
    b = norm(booker)
    return F.when(b == F.lit(placeholder), norm(rep)).otherwise(b)


def state_offset(state: Column | str) -> Column:
    """Fallback UTC offset of a branch from its state code as stored, else null."""
    expr = None
    for offset, states in C.STATE_OFFSETS.items():
        cond = _col(state).isin(*states)
        expr = F.when(cond, F.lit(float(offset))) if expr is None else expr.when(cond, F.lit(float(offset)))
    return expr


def shift_hours(offset: Column | str, target: int = C.TARGET_UTC_OFFSET,
                shifted=C.SHIFTED_OFFSETS) -> Column:
    """Whole hours that move a time at ``offset`` to the target zone; 0 for other offsets."""
    o = _col(offset)
    return (
        F.when(o.isin(*[float(x) for x in shifted]), (F.lit(target) - o).cast("int"))
        .otherwise(F.lit(0))
    )


def to_target_zone(ts: Column | str, offset: Column | str) -> Column:
    """Wall-clock time at ``offset`` expressed in the target zone (fixed shift)."""
    return add_hours(ts, shift_hours(offset))


def close_match(updater: Column | str, closer: Column | str, update_ts: Column | str,
                close_ts: Column | str, tolerance: int = C.CLOSE_TOLERANCE_SECONDS) -> Column:
    """True when the closer updated fewer than ``tolerance`` second boundaries after the close.

    The count runs from the close to the update, so there is no lower bound:
    any earlier update by the closer qualifies. Any null input gives false.
    """
    same = norm(updater) == norm(closer)
    near = seconds_between(close_ts, update_ts) < F.lit(tolerance)
    return F.coalesce(same & near, F.lit(False))
