"""Column expressions for cleaning text values.

All are built-in Spark expressions, so they run inside whole-stage codegen and
work unchanged on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnLike) -> Column:
    """Remove leading and trailing space characters; NULL stays NULL."""
    return F.trim(_col(c))


def upper_code(c: ColumnLike) -> Column:
    """Code normalisation: trimmed and upper-cased (status, country, currency codes)."""
    return F.upper(F.trim(_col(c)))


def lower_trim(c: ColumnLike) -> Column:
    """Trimmed and lower-cased, e.g. for e-mail addresses."""
    return F.lower(F.trim(_col(c)))


def title_words(c: ColumnLike) -> Column:
    """Trimmed, each space-separated word with an upper-case first letter and
    lower-case rest (city names)."""
    return F.initcap(F.trim(_col(c)))


def digits_only(c: ColumnLike) -> Column:
    """Keep only the digits 0-9; NULL stays NULL."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def blank_to_null(c: ColumnLike) -> Column:
    """An empty string becomes NULL."""
    return F.nullif(_col(c), F.lit(""))


def full_name(first: ColumnLike, last: ColumnLike) -> Column:
    """Trimmed first and last name joined by one space, skipping NULL parts."""
    return F.concat_ws(" ", F.trim(_col(first)), F.trim(_col(last)))


def split_name(c: ColumnLike) -> tuple[Column, Column]:
    """First word of a name, and all that follows it; of a single word the rest is empty. NULL stays NULL."""
    name = F.trim(_col(c))
    return F.regexp_extract(name, r"^(\S*)", 1), F.regexp_extract(name, r"^\S+\s+(.*)$", 1)


def format_national_phone(c: ColumnLike, prefix: str = "+91-") -> Column:
    """Phone number in one national layout where the digits allow it.

    Only the digits are kept; 10 digits become ``prefix`` plus the digits, 11
    digits starting with 0 become ``prefix`` plus the last 10, any other digit
    string stays as the digits. NULL stays NULL.
    """
    digits = digits_only(c)
    return (
        F.when(F.length(digits) == 10, F.concat(F.lit(prefix), digits))
        .when((F.length(digits) == 11) & digits.startswith("0"),
              F.concat(F.lit(prefix), F.substring(digits, 2, 10)))
        .otherwise(digits)
    )


def canonicalize(c: ColumnLike, synonyms: dict[str, str]) -> Column:
    """Map a value through a synonym table, else trim and upper-case it.

    The lookup key is the value trimmed and lower-cased, so case and
    surrounding spaces do not matter. NULL stays NULL. The synonym table is a
    literal map inside the expression, so no join is needed.
    """
    if not synonyms:
        return upper_code(c)
    pairs = []
    for key, value in synonyms.items():
        pairs += [F.lit(key.strip().lower()), F.lit(value)]
    lookup = F.try_element_at(F.create_map(*pairs), lower_trim(c))
    return F.coalesce(lookup, upper_code(c))


def yes_no(cond: Column) -> Column:
    """'Y' when the condition is true, 'N' when false or NULL."""
    return F.when(cond, F.lit("Y")).otherwise(F.lit("N"))
