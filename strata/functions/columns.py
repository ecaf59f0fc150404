"""Scalar column helpers.

Every helper returns a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation; none is a Python UDF. Helpers that
parse dirty text use the ``try_`` family, so bad values become NULL instead of
failing the job under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp layouts accepted in text date fields, most specific first.
TIMESTAMP_TEXT_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_trim(c: Column | str) -> Column:
    """Strip outer space characters (not tabs) and upper-case."""
    return F.upper(F.trim(_col(c)))


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def null_or_empty_default(c: Column | str, default: str) -> Column:
    """Replace NULL and the empty text with ``default``; other values stay."""
    return F.coalesce(F.nullif(_col(c), F.lit("")), F.lit(default))


def parse_id_text(c: Column | str) -> Column:
    """Text id with outer white space removed, read as a 64-bit integer or NULL."""
    return strip_whitespace(c).try_cast("bigint")


def parse_timestamp_text(c: Column | str, formats: Iterable[str] = TIMESTAMP_TEXT_FORMATS) -> Column:
    """Text in one of ``formats`` read as a timestamp; NULL when none fits."""
    return F.coalesce(*[F.try_to_timestamp(_col(c), F.lit(f)) for f in formats])


def positive_decimal_text(c: Column | str) -> Column:
    """True when the text, outer white space removed, is a decimal number above 0.

    The digits themselves are tested, so no number is too large or too small.
    """
    number = _col(c).rlike(r"^\s*\+?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
    return number & _col(c).rlike(r"^\s*\+?[0.]*[1-9]")


def utc_date(c: Column | str) -> Column:
    """The calendar date of an instant in UTC, whatever the session's time zone."""
    micros, day = F.unix_micros(_col(c)), F.lit(86_400_000_000)
    return F.date_from_unix_date(((micros - F.pmod(micros, day)) / day).cast("int"))


def date_to_text(c: Column | str, fmt: str = "MM-dd-yyyy") -> Column:
    """Format a date or timestamp as text (``MM-dd-yyyy`` by default)."""
    return F.date_format(_col(c), fmt)


def month_text(c: Column | str) -> Column:
    """Year and month of a date as ``yyyy-MM``; take ``utc_date`` of a timestamp first."""
    return F.date_format(_col(c), "yyyy-MM")


def flip_flag(c: Column | str) -> Column:
    """Turn the pending marker ``'False'`` into ``'True'``; other values pass."""
    c = _col(c)
    return F.when(c == F.lit("False"), F.lit("True")).otherwise(c)


def normalise_email(c: Column | str) -> Column:
    """Lower-cased email with outer white space removed; NULL when empty."""
    return F.nullif(F.lower(strip_whitespace(c)), F.lit(""))


def digits_only(c: Column | str) -> Column:
    """Keep only the digits of a phone number."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def changed(left: dict[str, Column], right: dict[str, Column], null_safe: bool = False) -> Column:
    """True when any paired column differs.

    With ``null_safe`` False a comparison involving NULL never counts as a
    difference (plain ``<>``); with True, NULL versus a value does and NULL
    versus NULL does not.
    """
    terms = []
    for name, lc in left.items():
        rc = right[name]
        if null_safe:
            terms.append(~lc.eqNullSafe(rc))
        else:
            terms.append(F.coalesce(lc != rc, F.lit(False)))
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out
