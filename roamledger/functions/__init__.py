"""Column expression helpers: text cleaning, parsing, rounding and the price ending rule."""

from roamledger.functions.columns import (
    digits_only,
    elapsed_days,
    elapsed_micros,
    month_label,
    month_start_of_label,
    parse_date,
    parse_timestamp,
    price_ending,
    round_half_even,
    round_half_up_decimal,
    strip_quote,
    strip_text,
    title_case,
    to_number,
)

__all__ = [
    "digits_only",
    "elapsed_days",
    "elapsed_micros",
    "month_label",
    "month_start_of_label",
    "parse_date",
    "parse_timestamp",
    "price_ending",
    "round_half_even",
    "round_half_up_decimal",
    "strip_quote",
    "strip_text",
    "title_case",
    "to_number",
]
