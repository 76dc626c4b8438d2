"""Reusable column expressions. All are JVM-side built-ins, so they stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roamledger import config

TS_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
MICROS_PER_DAY = 86400000000.0


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def digits_only(col) -> Column:
    """Keep only the digits of an identifier; null stays null, text without digits becomes ''."""
    c = _c(col)
    return F.when(c.rlike(r"[^0-9]"), F.regexp_replace(c, r"[^0-9]", "")).otherwise(c)  # most ids are clean already


def strip_text(col) -> Column:
    """Trim every kind of leading and trailing whitespace (Spark's trim removes spaces only, unless told otherwise)."""
    return F.btrim(_c(col), F.lit(" \t\n\x0b\f\r"))


def strip_quote(col) -> Column:
    """Trim whitespace, then drop leading apostrophes that spreadsheet exports put before long numbers."""
    return F.ltrim(strip_text(col), F.lit("'"))


def parse_timestamp(col) -> Column:
    """Parse text in the exact form yyyy-MM-dd HH:mm:ss as timestamp_ntz; any other form gives null."""
    c = _c(col)
    return F.when(c.rlike(TS_PATTERN), c.try_cast("timestamp_ntz"))


def parse_date(col) -> Column:
    """Parse text in the exact form yyyy-MM-dd as a date; any other form gives null."""
    c = _c(col)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def month_label(col) -> Column:
    """Month as text such as 2026-Feb."""
    return F.date_format(_c(col), "yyyy-MMM")


def month_start_of_label(col) -> Column:
    """First day of a yyyy-MMM month label, for chronological ordering."""
    return F.to_date(F.try_to_timestamp(F.concat(_c(col), F.lit("-01")), F.lit("yyyy-MMM-dd")))


def round_half_even(col, places: int = 2) -> Column:
    """Round half to even on the scaled binary value, the same rule as NumPy and pandas."""
    scale = 10.0 ** places
    return F.rint(_c(col) * F.lit(scale)) / F.lit(scale)


def round_half_up_decimal(col, places: int = 2) -> Column:
    """Round half up in decimal arithmetic, as SQL NUMERIC rounding does."""
    return F.round(_c(col).cast("decimal(38,10)"), places).cast("double")


def price_ending(col, step: float = config.PRICE_STEP, ending: float = config.PRICE_ENDING) -> Column:
    """R(x) = x - (x mod step) + ending: every price ends in 9000 within its 10000 band."""
    c = _c(col)
    return c - F.pmod(c, F.lit(step)) + F.lit(ending)


def elapsed_micros(start, end) -> Column:
    """Microseconds from start to end (both timestamp_ntz)."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def elapsed_days(start, end) -> Column:
    """Whole elapsed days from start to end, floored like pandas Timedelta.days."""
    return F.floor(elapsed_micros(start, end) / F.lit(MICROS_PER_DAY))


def to_number(col) -> Column:
    """Read text as a double; unreadable text gives null."""
    return _c(col).try_cast("double")


def title_case(col) -> Column:
    """Python str.title(): upper-case a letter that follows a non-letter, lower-case the rest."""
    chars = F.split(F.lower(_c(col)), "")
    return F.array_join(
        F.transform(
            chars,
            lambda ch, i: F.when((i == 0) | ~F.element_at(chars, i).rlike(r"\p{L}"), F.upper(ch)).otherwise(ch),
        ),
        "",
    )
