"""Watershed and area id handling.

Watershed (HUC12) codes are 12-digit strings whose leading zeros matter. Files
deliver them quoted, with stray white space, without the leading zero, or as a
float rendering such as ``10203040506.0``. These helpers turn every such form
into one canonical text without ever truncating a longer id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HUC12_WIDTH = 12


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_quotes(c: Column | str, chars: str = "\"'") -> Column:
    """Remove every occurrence of the given quote characters from a value."""
    return F.translate(_col(c), chars, "")


def unquote_id(c: Column | str) -> Column:
    """Drop double quotes and surrounding white space; keep everything else."""
    return F.trim(F.translate(_col(c), '"', ""))


def pad_code(c: Column | str, width: int = HUC12_WIDTH) -> Column:
    """Left-pad with zeros to ``width``; longer values are kept whole.

    Plain ``lpad`` truncates values longer than the target width, so the pad
    width is the larger of the value's own length and ``width``.
    """
    c = _col(c)
    return F.lpad(c, F.greatest(F.length(c), F.lit(width)), "0")


def normalize_unit_id(c: Column | str, width: int = HUC12_WIDTH) -> Column:
    """Text id as written in a file header: unquote, trim, zero-pad."""
    return pad_code(unquote_id(c), width)


def numeric_unit_id(c: Column | str, width: int = HUC12_WIDTH) -> Column:
    """Id read as a number: its integer part in decimal, zero-padded.

    ``10203040506.0`` and ``010203040506`` both give ``010203040506``. Values
    that are not numbers give NULL.
    """
    as_number = F.trim(_col(c)).try_cast("double")
    integer_part = F.when(~F.isnan(as_number), F.floor(as_number).try_cast("decimal(38,0)"))
    return pad_code(integer_part.cast("string"), width)


def canonical_huc12(c: Column | str, width: int = HUC12_WIDTH) -> Column:
    """Strict canonical form used by id audits.

    Quotes and surrounding white space are removed; ``digits.digits`` keeps the
    digits before the point; 1 to ``width`` decimal digits are zero-padded.
    Anything else gives NULL.
    """
    bare = unquote_id(c)
    digits = F.regexp_extract(bare, r"^([0-9]+)(\.[0-9]+)?$", 1)
    ok = (F.length(digits) >= 1) & (F.length(digits) <= width)
    return F.when(ok, F.lpad(digits, width, "0"))
