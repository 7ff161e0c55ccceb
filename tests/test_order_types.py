"""Type checks of landed order lines; the values are made up for the test."""

import datetime as dt

from ledgerline.plans.landed import check_order_types

CASES = [
    ("2024-03-01 10:00:00", "5", "9.50", (dt.date(2024, 3, 1), True, True, True, 0)),
    (" 03/31/2024 ", " +5 ", ".5", (dt.date(2024, 3, 31), True, True, True, 0)),
    ("2024/02/30", "2147483648", "1e3", (None, False, False, False, 1)),
    ("2024-3-1", "five", "1,000", (None, False, False, False, 1)),
    ("2024-03-01", "", "5.", (dt.date(2024, 3, 1), True, False, True, 1)),
]


def test_text_values_are_checked_against_their_types(spark):
    rows = [("f", 1, "order_id\tquantity\torder_ts\tunit_price")]
    rows += [("f", n, f"OD\t{quantity}\t{time}\t{price}") for n, (time, quantity, price, _) in enumerate(CASES, 2)]
    lines = spark.createDataFrame(rows, "source_file string, line_no int, line string")
    found = check_order_types(lines.selectExpr("*", "timestamp'2024-01-01' as arrived_at")).orderBy("line_no").collect()
    assert [(r["order_date"], r["order_ts_cast_ok"], r["quantity_cast_ok"], r["unit_price_cast_ok"],
             r["dq_datatype_violation_flag"]) for r in found] == [case[3] for case in CASES]
    assert (found[0]["order_year"], found[0]["order_month"], found[2]["order_year"]) == (2024, 3, None)
