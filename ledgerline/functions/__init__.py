"""Column-level building blocks: text cleanup, masks and parsing helpers."""

from ledgerline.functions.masks import mask_address, mask_email, mask_phone
from ledgerline.functions.text import (
    blank_to_null,
    canonicalize,
    digits_only,
    format_national_phone,
    full_name,
    lower_trim,
    title_words,
    trim_spaces,
    upper_code,
    yes_no,
)

__all__ = [
    "blank_to_null", "canonicalize", "digits_only", "format_national_phone", "full_name",
    "lower_trim", "mask_address", "mask_email", "mask_phone", "title_words", "trim_spaces",
    "upper_code", "yes_no",
]
