"""Measurement expressions: item-to-measure mapping, unit conversion and body-mass index."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lookup(key: Column, mapping: dict) -> Column:
    """Value of ``key`` in a literal dictionary, null when absent."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def fahrenheit_to_celsius(v: Column) -> Column:
    """Degrees Fahrenheit to Celsius: ``(v - 32) * 5 / 9``."""
    return (v - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0)


def convert_selected(itemid: Column, value: Column, items: tuple[int, ...] | list[int], convert) -> Column:
    """Apply ``convert`` to readings of the listed items; other readings pass unchanged."""
    if not items:
        return value
    return F.when(itemid.isin(*items), convert(value)).otherwise(value)


def scale_by_item(itemid: Column, value: Column, factors: list[tuple[int, float]]) -> Column:
    """Multiply a reading by its item's unit factor (e.g. inches to centimetres)."""
    expr = None
    for item, factor in factors:
        scaled = value if factor == 1.0 else value * F.lit(factor)
        expr = F.when(itemid == item, scaled) if expr is None else expr.when(itemid == item, scaled)
    return expr


def item_priority(itemid: Column, items: list[int]) -> Column:
    """Position of an item in a dictionary's listed order (used to break ties)."""
    expr = None
    for pos, item in enumerate(items):
        expr = F.when(itemid == item, F.lit(pos)) if expr is None else expr.when(itemid == item, F.lit(pos))
    return expr


def body_mass_index(height_cm: Column, weight_kg: Column) -> Column:
    """``kg / (cm / 100)^2``; null if an input is null or not positive."""
    metres = height_cm / F.lit(100.0)
    valid = height_cm.isNotNull() & weight_kg.isNotNull() & (height_cm > 0) & (weight_kg > 0)
    return F.when(valid, weight_kg / (metres * metres))
