"""Frozen-schema JSON parsing with rescued data."""

import json

from ledgerline.sources.feeds import PRODUCT_EVENT_FEED, REVIEW_FEED, parse_json_lines

# Made-up feed lines for the test.
LINES = [
    '{"event_id": "E1", "product_id": "P1", "event_type": "PRICE", "event_ts": "2024-01-02 03:04:05", '
    '"new_price": 10, "stock_delta": 2, "warehouse_id": "W1", "source_system": "s"}',
    '{"event_id": "E2", "stock_delta": "+5", "new_price": "NA", "Event_Type": "X", "extra": {"a": 1}}',
    '{"event_id": "E3", "stock_delta": 2.5, "event_ts": "2024/01/02", "warehouse_id": null}',
    '{event_id: broken',
    '',
]


def test_rescue_cases(spark):
    df = spark.createDataFrame([("f", l) for l in LINES], "source_file string, line string")
    rows = {r["event_id"]: r for r in parse_json_lines(df, PRODUCT_EVENT_FEED).collect() if r["event_id"]}
    assert len(parse_json_lines(df, PRODUCT_EVENT_FEED).collect()) == 4
    clean = rows["E1"]
    assert clean["_rescued_data"] is None and clean["new_price"] == 10.0 and clean["stock_delta"] == 2
    mixed = rows["E2"]
    assert mixed["stock_delta"] is None and mixed["new_price"] is None and mixed["event_type"] is None
    assert json.loads(mixed["_rescued_data"]) == {"stock_delta": "+5", "new_price": "NA", "Event_Type": "X",
                                                   "extra": {"a": 1}}
    frac = rows["E3"]
    assert frac["stock_delta"] is None and frac["event_ts"] is None and frac["warehouse_id"] is None
    assert json.loads(frac["_rescued_data"]) == {"stock_delta": 2.5, "event_ts": "2024/01/02"}
    corrupt = [r for r in parse_json_lines(df, PRODUCT_EVENT_FEED).collect() if r["event_id"] is None][0]
    assert json.loads(corrupt["_rescued_data"]) == {"_corrupt_record": "{event_id: broken"}


def test_lists_and_booleans(spark):
    line = '{"review_id": "R1", "media_urls": ["a", "b"], "is_verified_purchase": "yes", "rating": 4}'
    df = spark.createDataFrame([("f", line)], "source_file string, line string")
    r = parse_json_lines(df, REVIEW_FEED).collect()[0]
    assert r["media_urls"] == ["a", "b"] and r["rating"] == 4 and r["is_verified_purchase"] is None
    assert json.loads(r["_rescued_data"]) == {"is_verified_purchase": "yes"}
