"""Column profiles: their values, and that distinct counts don't repeat every row for each column."""

import datetime as dt
from decimal import Decimal

from ledgerline.operators.profile import column_profile


def test_columns_are_profiled_one_by_one(spark):
    rows = [(1, "a", Decimal("1.50"), None, dt.date(2024, 1, 1)), (1, "A", None, None, dt.date(2024, 1, 1)), (4, None, Decimal("2.50"), None, None), (None, "a", Decimal("1.50"), None, None)]
    profile = column_profile(spark.createDataFrame(rows, "n bigint, s string, d decimal(12,2), e int, t date"))
    assert {r[0]: tuple(r)[1:] for r in profile.collect()} == {
        "n": ("bigint", 4, 1, 2, 1.0, 4.0, 2.0), "s": ("string", 4, 1, 2, None, None, None), "d": ("decimal(12,2)", 4, 1, 2, 1.5, 2.5, 1.833333),
        "e": ("int", 4, 4, 0, None, None, None), "t": ("date", 4, 2, 1, None, None, None)}
    assert "Expand" not in profile._jdf.queryExecution().optimizedPlan().toString()
