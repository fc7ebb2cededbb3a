"""Column expressions shared by the jobs: strict text parsing, time, hashing, title keys."""

from clickwise.functions.parsing import (
    decimal_text,
    iso_seconds_to_epoch_ms,
    one_decimal_text,
    strict_int,
    strict_long,
    trim_unicode,
)
from clickwise.functions.sampling import unit_hash
from clickwise.functions.titles import title_key, title_key_py

__all__ = [
    "decimal_text",
    "iso_seconds_to_epoch_ms",
    "one_decimal_text",
    "strict_int",
    "strict_long",
    "title_key",
    "title_key_py",
    "trim_unicode",
    "unit_hash",
]
