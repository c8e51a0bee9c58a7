"""Number parsing and safe arithmetic.

Every function returns NULL for a value that cannot be computed (a zero
divisor, text that is not a number) instead of failing the whole job, and
works the same with ANSI mode on or off."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign followed by ASCII digits only.
INTEGER_TEXT_PATTERN = r"^-?[0-9]+\z"
# A plain decimal number: optional sign, digits with at most one point.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(text: Column | str) -> Column:
    """Remove leading and trailing plain spaces (U+0020).  Tabs and no-break
    spaces are not spaces, so a count carrying one is not a number."""
    return F.trim(_col(text))


def parse_integer_text(text: Column | str) -> Column:
    """Text holding a count -> bigint.

    Leading and trailing plain spaces are removed; what remains must be an optional
    minus sign and digits that fit 64 bits.  Anything else ('', 'n/a',
    '1,279', '12.0') and NULL give NULL."""
    t = strip_spaces(text)
    return F.when(t.rlike(INTEGER_TEXT_PATTERN), t.try_cast("bigint"))


def parse_decimal_text(text: Column | str, precision: int = 18, scale: int = 0) -> Column:
    """Text holding a number -> decimal(precision, scale), rounded half away
    from zero ('12.5' -> 13 at scale 0).  Surrounding spaces are allowed; text
    that is not a plain decimal number, or does not fit, gives NULL."""
    t = strip_spaces(text)
    return F.when(t.rlike(DECIMAL_TEXT_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double; NULL on a NULL operand or a zero divisor."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """ratio * 100 (divides first, then scales)."""
    return ratio(numerator, denominator) * F.lit(100.0)


def to_plain_date(ts: Column | str) -> Column:
    """The calendar date of a timestamp without time zone (time of day dropped)."""
    return _col(ts).try_cast("date")
