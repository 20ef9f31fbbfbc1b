"""Code expressions: gender coding and simplified ICD chapters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow import presets


def gender_numeric(gender: Column) -> Column:
    """1 for exactly ``M``, 0 for exactly ``F``, else null (case and spaces are not forgiven)."""
    return F.when(gender == "M", F.lit(1)).when(gender == "F", F.lit(0)).otherwise(F.lit(None).cast("int"))


def icd9_chapter(code: Column, digits: int | None = None) -> Column:
    """Simplified ICD-9 chapter of an upper-cased code.

    Any V or E gives ``other_icd9``. Otherwise the digits at the start of the code form an integer:
    all of them by default (so undotted ``4019`` reads as 4019), or only the first ``digits``.
    """
    up = F.upper(code)
    lead = F.regexp_extract(up, r"^(\d+)", 1)
    if digits is not None:
        lead = F.substring(lead, 1, digits)
    n = F.when(lead != "", lead.try_cast("decimal(38,0)"))
    expr = F.when(up.rlike("[VE]"), F.lit("other_icd9")).when(n.isNull(), F.lit("other_icd9"))
    for lo, hi, name in presets.ICD9_RANGES:
        expr = expr.when(n.between(lo, hi), F.lit(name))
    return expr.otherwise(F.lit("other_icd9"))


def icd10_chapter(code: Column, all_c_neoplasms: bool = False) -> Column:
    """Simplified ICD-10 chapter by first character of the upper-cased code.

    C or D followed by a digit 0-4 is a neoplasm; ``all_c_neoplasms`` also takes every C code.
    """
    up = F.upper(code)
    first = F.substring(up, 1, 1)
    second = F.substring(up, 2, 1)
    neo = first.isin("C", "D") & second.isin("0", "1", "2", "3", "4")
    if all_c_neoplasms:
        neo = neo | (first == "C")
    expr = F.when(neo, F.lit("neoplasms"))
    for letter, name in presets.ICD10_LETTERS:
        expr = expr.when(first == letter, F.lit(name))
    return expr.otherwise(F.lit("other_icd10"))


def icd_chapter(code: Column, version: Column, digits: int | None = None, all_c_neoplasms: bool = False) -> Column:
    """Chapter by coding version: 9 and 10 use their schemes, any other version ``unknown_version``.

    A null code is ``unknown`` (for versions 9 and 10).
    """
    return (
        F.when(version.isNull() | ~version.isin(9, 10), F.lit("unknown_version"))
        .when(code.isNull(), F.lit("unknown"))
        .when(version == 9, icd9_chapter(code, digits))
        .otherwise(icd10_chapter(code, all_c_neoplasms))
    )
