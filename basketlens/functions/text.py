"""Normalisation of coded text columns and folding of free-text names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical spellings of the export's coded columns.
CATEGORY_VALUES = ("Books", "Garden", "Music", "Toys")
PAYMENT_VALUES = ("Card", "Cash", "Wallet")
GENDER_VALUES = ("Male", "Female")


# Characters that surround a value without belonging to it.
WHITE_SPACE = " \t\n\x0b\f\r"


def stripped(raw: Column) -> Column:
    """The text without surrounding white space of any kind (``trim`` removes spaces only)."""
    return F.btrim(raw, F.lit(WHITE_SPACE))


def canonical_code(raw: Column, values: Sequence[str]) -> Column:
    """Trim, match case-insensitively against ``values`` and return the canonical spelling.

    Null and unmatched text become null.  Written as a CASE chain so it stays inside
    whole-stage code generation.
    """
    key = F.lower(stripped(raw))
    out = None
    for value in values:
        cond = key == F.lit(value.lower())
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return out


def fold_name(raw: Column) -> Column:
    """Name folded for comparison: white space runs collapsed, trimmed, lower case.

    Unicode-aware (``(?U)``), so non-breaking spaces count as white space; accents are kept.
    """
    collapsed = F.regexp_replace(raw, r"(?U)\s+", " ")
    return F.lower(F.trim(collapsed))


def column_suffix(value: str) -> str:
    """Lower-case, identifier-safe suffix for a per-value column name."""
    out = "".join(ch if ch.isalnum() else "_" for ch in value.strip().lower())
    return out.strip("_") or "blank"
