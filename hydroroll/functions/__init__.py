"""Column-level expressions, all built from Spark's own functions."""

from hydroroll.functions.ids import normalize_unit_id, numeric_unit_id, pad_code, strip_quotes, unquote_id
from hydroroll.functions.masks import NO_DATA_CODES, is_missing_measure, mask_sentinels, zero_sentinels
from hydroroll.functions.units import (
    GALLONS_PER_M3_MILLION,
    days_in_month,
    month_period,
    per_capita_demand,
    rate_to_volume,
    round_half_even,
    to_millions,
    volume_to_daily_rate,
)

__all__ = [
    "GALLONS_PER_M3_MILLION",
    "NO_DATA_CODES",
    "days_in_month",
    "is_missing_measure",
    "mask_sentinels",
    "month_period",
    "normalize_unit_id",
    "numeric_unit_id",
    "pad_code",
    "per_capita_demand",
    "rate_to_volume",
    "round_half_even",
    "strip_quotes",
    "to_millions",
    "unquote_id",
    "volume_to_daily_rate",
    "zero_sentinels",
]
