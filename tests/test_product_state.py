"""Product prices and stock merged load by load, against all events at once. Events are made up for the tests."""

import datetime as dt
import json
import random

from ledgerline.operators.stored_tables import StoredTable
from ledgerline.streaming.product_state import apply_events, product_price_stock_state

SCHEMA = "event_id string, product_id string, event_type string, event_ts timestamp, new_price double, stock_delta int"


def plain_state(rows):
    low = dt.datetime(1, 1, 1)
    events = {}
    for row in rows:
        if row[0] is not None and row[1] is not None and (row[0] not in events or (row[3] or low) > (events[row[0]][3] or low)):
            events[row[0]] = row
    out = {}
    for key, product, kind, at, price, delta in events.values():
        kind = (kind or "").strip().upper()
        if kind in ("PRICE_CHANGE", "STOCK_ADJUST"):
            state = out.setdefault(product, {"prices": [], "deltas": []})
            if kind == "PRICE_CHANGE" and price is not None:
                state["prices"].append((at or low, key, price, at))
            if kind == "STOCK_ADJUST" and delta is not None:
                state["deltas"].append((at, delta))
    result = {}
    for product, state in out.items():
        best = max(state["prices"], default=(None, None, None, None))
        times = [at for at, _ in state["deltas"] if at]
        result[product] = (best[2], best[3], sum(d for _, d in state["deltas"]), max(times, default=None))
    return result


def test_any_split_and_order_of_loads_gives_the_same_table(spark, tmp_path):
    pick = random.Random(2)
    rows = [(pick.choice([None, *(f"e{i}" for i in range(60))]), pick.choice([None, "A", "B", "C", "a"]),
             pick.choice(["PRICE_CHANGE", " stock_adjust ", "OTHER", "STOCK_ADJUST", None]), dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i),
             pick.choice([None, 1.5, 2.5]), pick.choice([None, 3, -2])) for i in range(150)]
    rows += [("n1", "A", "PRICE_CHANGE", None, 9.0, None), ("n2", "N", "STOCK_ADJUST", None, None, 4)]
    want = plain_state(rows)
    for seed in (1, 2):
        mixed, folder = random.Random(seed).sample(rows, len(rows)), f"{tmp_path}/{seed}"
        loads = [mixed[:50], mixed[50:90], mixed[40:]]  # some events are delivered twice
        for number, load in enumerate(loads):
            table = apply_events(spark.createDataFrame(load, SCHEMA), number, folder)
        table = apply_events(spark.createDataFrame(loads[-1], SCHEMA), len(loads) - 1, folder)  # the last load runs again
        assert {r[0]: tuple(r)[1:] for r in table.collect()} == want
        assert spark.read.parquet(f"{folder}/quarantine/batch_id=0").count() == sum(r[0] is None or r[1] is None for r in loads[0])


def test_new_files_change_only_their_columns(spark, tmp_path):
    def land(name, *events):
        lines = [(f"landing/product_events/{name}", n, json.dumps(e), dt.datetime(2024, 1, 1)) for n, e in enumerate(events, 1)]
        spark.createDataFrame(lines, "source_file string, line_no int, line string, arrived_at timestamp").write.mode("append").parquet(f"{tmp_path}/landing_line.parquet")
        return {r[0]: (r["current_price"], r["stock_change"]) for r in product_price_stock_state(spark, str(tmp_path), f"{tmp_path}/out").collect()}

    price = {"event_id": "1", "product_id": "A", "event_type": "PRICE_CHANGE", "event_ts": "2024-01-01 00:00:00", "new_price": 5}
    stock = {"event_id": "2", "product_id": "A", "event_type": "STOCK_ADJUST", "event_ts": "2024-01-02 00:00:00", "stock_delta": 7}
    assert land("a.json", price) == {"A": (5.0, 0)}
    assert land("b.json", stock, {**stock, "event_id": "3", "product_id": "B"}) == {"A": (5.0, 7), "B": (None, 7)}
    assert StoredTable(spark, f"{tmp_path}/out/products").version()[0] == 2
