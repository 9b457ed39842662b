"""Typed reading of the vendor's text leaves.

Prices, volumes and dates arrive as JSON strings. Bad text must become NULL rather than
fail the job, and the rules must not depend on the session's ANSI setting, so every
cast is guarded by a pattern and done with ``try_cast``/``try_to_date``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal numeral: optional sign, digits, optionally a point followed by digits.
DECIMAL_NUMERAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A whole number with an optional fraction that is dropped, after trimming blanks.
WHOLE_NUMERAL = r"^([+-]?[0-9]+)(\.[0-9]*)?\z"
# An ISO calendar date written yyyy-mm-dd.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_decimal(text: Column) -> Column:
    """Plain decimal numeral to double; anything else ('None', '', '-', '1,234.50') is NULL."""
    return F.when(text.rlike(DECIMAL_NUMERAL), text.try_cast("double"))


def parse_whole_number(text: Column) -> Column:
    """Volume text to bigint: blanks trimmed, a decimal fraction dropped ('12.7' is 12).

    Exponents, empty text and words give NULL, as do values beyond the bigint range.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(WHOLE_NUMERAL),
                  F.regexp_extract(trimmed, WHOLE_NUMERAL, 1).try_cast("bigint"))


def parse_iso_date(text: Column) -> Column:
    """yyyy-mm-dd text naming a real day (year 1 or later) to date, else NULL ('2024-02-30')."""
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    return F.when(text.rlike(ISO_DATE) & (F.year(parsed) >= 1), parsed)
