"""Column expressions: codes and labels, text, and time."""

from lakeworks.functions.codes import PAYMENT_LABELS, RATECODE_LABELS, VENDOR_LABELS, base_code, label_of
from lakeworks.functions.text import (
    discount_label,
    parse_unit_number,
    path_segment,
    replace_text,
    title_case,
    url_decode,
    url_id,
    utf8_text,
)
from lakeworks.functions.time import (
    duration_hours,
    duration_minutes,
    format_epoch,
    format_utc,
    in_day,
    micros_to_wallclock,
    millis_to_instant,
    seconds_between,
    utc_wallclock,
)

__all__ = [
    "PAYMENT_LABELS", "RATECODE_LABELS", "VENDOR_LABELS", "base_code", "label_of",
    "discount_label", "parse_unit_number", "path_segment", "replace_text", "title_case",
    "url_decode", "url_id", "utf8_text", "duration_hours", "duration_minutes", "format_epoch",
    "format_utc", "in_day", "micros_to_wallclock", "millis_to_instant", "seconds_between",
    "utc_wallclock",
]
