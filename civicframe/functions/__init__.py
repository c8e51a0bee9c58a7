"""``Column -> Column`` building blocks.  All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from civicframe.functions.numbers import (
    parse_decimal_text,
    parse_integer_text,
    percent,
    ratio,
    to_plain_date,
)
from civicframe.functions.text import (
    format_digit_mask,
    recode,
    sentence_case,
    split_at_first,
    split_from_right,
    squeeze_spaces,
    title_case,
)

__all__ = [
    "format_digit_mask",
    "parse_decimal_text",
    "parse_integer_text",
    "percent",
    "ratio",
    "recode",
    "sentence_case",
    "split_at_first",
    "split_from_right",
    "squeeze_spaces",
    "title_case",
    "to_plain_date",
]
