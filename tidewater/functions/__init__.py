"""Column expressions shared by the jobs."""

from tidewater.functions.scalars import (
    NULL_MARKER,
    ascii_words,
    is_decimal_int,
    marker_to_null,
    space_tokens,
    utc_time,
)
