"""Anchored interval joins: events that fall within a window that starts at a per-key anchor time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.times import plus_hours


def window_join(
    events: DataFrame,
    anchors: DataFrame,
    on: str | list[str],
    ts: str,
    anchor: str,
    hours: float,
    start_hours: float = 0.0,
) -> DataFrame:
    """Events joined to their key's anchor, kept when ``anchor + start <= ts <= anchor + hours``.

    Both ends are inclusive. This is an equi-join on ``on`` with a range condition, so Spark plans
    it as a hash or sort-merge join (never a nested loop), and AQE can split a hot key.
    ``anchors`` must hold one row per key (plus any columns to carry along).
    """
    keys = [on] if isinstance(on, str) else list(on)
    lo = F.col(anchor) if start_hours == 0 else plus_hours(F.col(anchor), start_hours)
    hi = plus_hours(F.col(anchor), hours)
    joined = events.join(anchors, keys, "inner")
    return joined.filter(F.col(anchor).isNotNull() & (F.col(ts) >= lo) & (F.col(ts) <= hi))
