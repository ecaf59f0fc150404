"""Column expressions used by the cleansing rules and reports."""

from strata.functions.columns import (
    changed,
    date_to_text,
    digits_only,
    flip_flag,
    month_text,
    normalise_email,
    null_or_empty_default,
    parse_id_text,
    parse_timestamp_text,
    positive_decimal_text,
    strip_whitespace,
    upper_trim,
)
