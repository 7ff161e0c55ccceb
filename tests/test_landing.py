"""Order files bound by header name, widened and rescued."""

import json

from ledgerline.plans.landed import header_drift, parse_order_files
from ledgerline.sources.landing import ORDER_FILE_COLUMNS, bind_by_position

HEADER = "\t".join(ORDER_FILE_COLUMNS)
MOVED = "order_id\tproduct_id\torder_ts\torder_status\tquantity\tunit_price\tpayment_method\tcity\tcustomer_id"
WIDE = HEADER + "\tdiscount"
# Made-up landed order files for the test.
FILES = {
    "landing/orders/a.tsv": [HEADER, "O1\tC1\tP1\t2024-01-01 10:00:00\tPLACED\t2\t10.50\tCOD\tPune", ""],
    "landing/orders/b.tsv": [MOVED, "O2\tP2\t2024-01-01 11:00:00\tPLACED\ttwo\t5.00\tCARD\t\tC2"],
    "landing/orders/c.tsv": [WIDE, "O3\tC3\tP3\tbad-date\tSHIPPED\t1\tabc\tUPI\tGoa\t0.1"],
}


def lines(spark):
    rows = [(f, i + 1, text, None) for f, ls in FILES.items() for i, text in enumerate(ls)]
    return spark.createDataFrame(rows, "source_file string, line_no int, line string, arrived_at timestamp")


def test_bind_by_name_type_and_rescue(spark):
    got = {r["order_id"]: r for r in parse_order_files(lines(spark)).collect()}
    assert set(got) == {"O1", "O2", "O3"}
    assert got["O1"]["quantity"] == 2 and float(got["O1"]["unit_price"]) == 10.5 and got["O1"]["discount"] is None
    assert got["O2"]["customer_id"] == "C2" and got["O2"]["city"] is None and got["O2"]["quantity"] is None
    assert json.loads(got["O2"]["_rescued_data"]) == {"quantity": "two"}
    rescued = got["O3"]["_rescued_data"]
    assert list(json.loads(rescued)) == ["order_ts", "unit_price"]
    assert got["O3"]["discount"] == 0.1


def test_positional_snapshot_rejects_moved_header(spark):
    rows, rejected = bind_by_position(lines(spark), ORDER_FILE_COLUMNS, HEADER)
    assert sorted(r["source_file"] for r in rejected.collect()) == ["landing/orders/b.tsv", "landing/orders/c.tsv"]
    assert [r["order_id"] for r in rows.collect()] == ["O1"]


def test_header_drift_status(spark):
    got = {r["source_file"]: r["status"] for r in header_drift(lines(spark)).collect()}
    assert got == {"landing/orders/a.tsv": "SAME", "landing/orders/b.tsv": "REORDERED",
                   "landing/orders/c.tsv": "ADDED"}
