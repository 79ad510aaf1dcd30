"""Strict validation of the export's purchase-time text.

The export writes purchase times as ``yyyy-MM-dd HH:mm:ss``.  Anything else -- other
separators, a missing seconds field, a padded value, the text ``NaT`` or an impossible
calendar time -- is rejected rather than guessed at.  The checks are plain column
expressions built from ``try_*`` functions, so they never raise under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketlens.functions.text import stripped

# Exact shape of a valid purchase time: 4-2-2 digits, a space, 2:2:2 digits.
STRICT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Looser shape used only to tell a bad value (right layout, impossible time) from a bad format.
LAYOUT_PATTERN = r"^[0-9]+-[0-9]+-[0-9]+ [0-9]+:[0-9]+:[0-9]+\z"

REASON_MISSING = "missing"
REASON_BAD_FORMAT = "bad_format"
REASON_BAD_VALUE = "bad_value"


def _part(raw: Column, pos: int, length: int) -> Column:
    return F.substring(raw, pos, length).cast("int")


def parse_strict_ntz(raw: Column) -> Column:
    """Zone-less timestamp of a strictly formatted time, or null when the text is not one."""
    seconds = _part(raw, 18, 2)
    made = F.try_make_timestamp_ntz(
        _part(raw, 1, 4),
        _part(raw, 6, 2),
        _part(raw, 9, 2),
        _part(raw, 12, 2),
        _part(raw, 15, 2),
        seconds,
    )
    return F.when((F.length(raw) == 19) & raw.rlike(STRICT_TIME_PATTERN) & (seconds <= 59), made)


def rejection_reason(raw: Column) -> Column:
    """Why a purchase time fails the strict check: missing, bad_format or bad_value (null if valid)."""
    parsed = parse_strict_ntz(raw)
    return (
        F.when(raw.isNull() | (stripped(raw) == "NaT"), F.lit(REASON_MISSING))
        .when((F.length(raw) != 19) | ~raw.rlike(LAYOUT_PATTERN), F.lit(REASON_BAD_FORMAT))
        .when(parsed.isNull(), F.lit(REASON_BAD_VALUE))
    )
