"""Masking expressions for personal data in protected views and extracts.

The reader's groups are an argument; a privileged group sees clear values.
These masks protect views and extracts, not the underlying files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Groups that see personal data in clear.
CLEAR_TEXT_GROUPS = ("governance_auditors", "customer_support")

MASKED_ADDRESS = "MASKED_ADDRESS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sees_clear_text(groups: Iterable[str], privileged: Iterable[str] = CLEAR_TEXT_GROUPS) -> bool:
    """Whether any of the reader's groups may see personal data in clear."""
    return bool(set(groups) & set(privileged))


def mask_email(c: Column | str) -> Column:
    """First character, '***', then the text from the last '@' on.

    An address without '@' becomes '***'. NULL stays NULL.
    """
    value = _col(c)
    at = F.substring_index(value, "@", -1)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(F.instr(value, "@") > 0,
              F.concat(F.substring(value, 1, 1), F.lit("***@"), at))
        .otherwise(F.lit("***"))
    )


def mask_phone(c: Column | str) -> Column:
    """'XXXXXX' followed by the last four characters (all of a shorter value)."""
    value = _col(c)
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("XXXXXX"), F.right(value, F.lit(4))))


def mask_address(c: Column | str) -> Column:
    """The constant 'MASKED_ADDRESS', also for NULL."""
    return F.lit(MASKED_ADDRESS)
