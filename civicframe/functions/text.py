"""Text rules used by the cleaning jobs: address splitting, space squeezing,
case rules, code recoding and the parcel-identifier digit mask."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_at_first(text: Column | str, sep: str = ",") -> tuple[Column, Column]:
    """Split at the first ``sep``: (before, after), both untrimmed.

    Without ``sep`` the first part is NULL and the second the whole text, so
    a value without a comma keeps its text as the city.  NULL gives NULLs."""
    t = _col(text)
    pos = F.instr(t, sep)
    before = F.when(pos > 0, F.substring_index(t, sep, 1))
    after = F.when(pos > 0, t.substr(pos + F.lit(len(sep)), F.length(t) + F.lit(1))).otherwise(t)
    return before, after


def split_from_right(text: Column | str, part: int, separators: str = ",.", max_parts: int = 4) -> Column:
    """The ``part``-th piece counted from the right (1 = last).

    Every character of ``separators`` cuts the text; pieces are not trimmed.
    NULL when there are more than ``max_parts`` pieces, when the piece does not
    exist, or when it is empty.  With the default separators a period inside a
    street name ('ST. JAMES') cuts too, so dotted names shift the pieces."""
    return piece_from_right(split_pieces(text, separators), part, max_parts)


def split_pieces(text: Column | str, separators: str = ",.") -> Column:
    """The pieces of ``text`` cut at every character of ``separators``."""
    unified = F.translate(_col(text), separators, separators[0] * len(separators))
    return F.split(unified, _regex_quote(separators[0]), -1)


def piece_from_right(pieces: Column, part: int, max_parts: int = 4) -> Column:
    """Piece ``part`` from the right of an array made by ``split_pieces``."""
    n = F.size(pieces)
    piece = F.try_element_at(pieces, F.lit(-part))
    return F.when((n <= max_parts) & (n >= part), F.nullif(piece, F.lit("")))


def _regex_quote(ch: str) -> str:
    return "\\" + ch if not ch.isalnum() else ch


def squeeze_spaces(text: Column | str, passes: int | None = 2) -> Column:
    """Shrink runs of plain spaces (U+0020) and trim.

    Each pass replaces every two consecutive spaces by one, left to right
    without overlap, then trims; two passes turn an interior run of n spaces
    into ceil(n/4).  ``passes=None`` collapses every run to a single space.
    Tabs and no-break spaces are left alone."""
    t = _col(text)
    if passes is None:
        return F.trim(F.regexp_replace(t, " {2,}", " "))
    for _ in range(passes):
        t = F.trim(F.replace(t, F.lit("  "), F.lit(" ")))
    return t


def title_case(text: Column | str) -> Column:
    """Upper-case the first letter of each space-separated word, lower-case the
    rest.  Only spaces start words: 'DOE, ALEX-JO' -> 'Doe, Alex-jo'."""
    return F.initcap(_col(text))


def sentence_case(text: Column | str, keep_null: bool = False) -> Column:
    """Drop trailing spaces, upper-case the first character and lower-case the
    rest.  Leading spaces stay.  NULL becomes '' unless ``keep_null``."""
    t = F.rtrim(_col(text))
    if not keep_null:
        t = F.coalesce(t, F.lit(""))
    return F.concat(F.upper(F.left(t, F.lit(1))), F.lower(t.substr(F.lit(2), F.length(t))))


def recode(text: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace codes by words.  A value matches a code when equal to it with
    case and trailing spaces ignored; other values (and NULL) pass through."""
    t = _col(text)
    key = F.lower(F.rtrim(t))
    out = None
    for code, word in mapping.items():
        cond = key == F.lit(code.lower().rstrip(" "))
        out = F.when(cond, F.lit(word)) if out is None else out.when(cond, F.lit(word))
    return t if out is None else out.otherwise(t)


# Parcel identifier layout: all but the last six integer digits, then groups of
# 2, 1 and 3 digits, joined by dashes, then a point and two decimals.
PARCEL_MASK_GROUPS = (2, 1, 3)
PARCEL_MASK_MIN_DIGITS = 9
_PLAIN_DECIMAL = r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def format_digit_mask(
    text: Column | str,
    groups: tuple[int, ...] = PARCEL_MASK_GROUPS,
    min_digits: int = PARCEL_MASK_MIN_DIGITS,
    decimals: int = 2,
) -> Column:
    """Rewrite a numeric identifier into a dashed digit mask.

    Spaces and dashes are removed first.  If the rest is a plain non-negative
    decimal number it is rounded half up to ``decimals`` places, its integer
    digits are left-padded with zeros to ``min_digits`` and cut into a leading
    group (all remaining digits) followed by ``groups``; otherwise the original
    text is returned unchanged.  Applying the mask twice equals applying it once.
    """
    original = _col(text)
    s = F.replace(F.replace(original, F.lit(" "), F.lit("")), F.lit("-"), F.lit(""))
    # Rounded as text, so identifiers of any length fit: the digits up to the
    # last decimal, plus one at their end when the next digit is 5 or more.
    fraction = F.rpad(F.regexp_extract(s, r"\.([0-9]*)\z", 1), decimals, "0")
    digits = F.concat(F.substring_index(s, ".", 1), fraction)
    before, last = F.regexp_extract(digits, r"^(.*?)[0-8]?9*\z", 1), F.regexp_extract(digits, r"([0-8]?)9*\z", 1)
    nines = F.length(digits) - F.length(before) - F.length(last)
    plus_one = F.concat(before, (F.coalesce(last.try_cast("int"), F.lit(0)) + 1).cast("string"), F.repeat(F.lit("0"), nines))

    # One pattern drops leading zeros, pads and cuts.  Spark works out an expression
    # again wherever a branch repeats it, so each digit text is named once here.
    cuts = "".join(f"([0-9]{{{g}}})" for g in (*groups, decimals))
    pattern = rf"^0*([0-9]{{{max(0, min_digits - sum(groups))},}}){cuts}$"
    replacement = "$1-" + "-".join(f"${i + 2}" for i in range(len(groups))) + f".${len(groups) + 2}"

    def masked(number: Column) -> Column:
        return F.regexp_replace(F.concat(F.lit("0" * (min_digits + decimals)), number), pattern, replacement)

    plain, up = s.rlike(_PLAIN_DECIMAL), s.rlike(rf"\.[0-9]{{{decimals}}}[5-9]")
    return F.when(plain & up, masked(plus_one)).when(plain, masked(digits)).otherwise(original)
