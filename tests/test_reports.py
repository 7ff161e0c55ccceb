"""Reports and checks against DuckDB reference queries over the sf0.01 tables."""

import pytest

from ledgerline.plans import reports as r
from tests.oracle import assert_same
from tests.small_tables import write_logs

CASES = [
    (r.sales_by_product, r.SALES_BY_PRODUCT_SQL),
    (r.sales_by_category, r.SALES_BY_CATEGORY_SQL),
    (r.sales_by_city_state, r.SALES_BY_CITY_STATE_SQL),
    (r.sales_by_place_and_category, r.SALES_BY_PLACE_AND_CATEGORY_SQL),
    (r.external_signal_coverage, r.EXTERNAL_SIGNAL_COVERAGE_SQL),
    (r.sales_by_month, r.SALES_BY_MONTH_SQL),
    (r.customer_spend_summary, r.CUSTOMER_SPEND_SUMMARY_SQL),
    (r.sales_by_channel, r.SALES_BY_CHANNEL_SQL),
    (r.order_value_bands, r.ORDER_VALUE_BANDS_SQL),
    (r.order_quality_kpis, r.ORDER_QUALITY_KPIS_SQL),
    (r.quality_monitor, r.QUALITY_MONITOR_SQL),
    (r.line_amount_match, r.LINE_AMOUNT_MATCH_SQL),
    (r.enriched_order_lines, r.ENRICHED_ORDER_LINES_SQL),
    (r.customer_field_checks, r.CUSTOMER_FIELD_CHECKS_SQL),
    (r.order_domain_checks, r.ORDER_DOMAIN_CHECKS_SQL),
    (r.canonical_countries, r.CANONICAL_COUNTRIES_SQL),
    (r.format_phones, r.FORMAT_PHONES_SQL),
    (r.flag_and_cap_quantities, r.FLAG_AND_CAP_QUANTITIES_SQL),
    (r.status_value_distribution, r.STATUS_VALUE_DISTRIBUTION_SQL),
    (r.order_value_iqr_outliers, r.ORDER_VALUE_IQR_OUTLIERS_SQL),
    (r.event_key_violations, r.EVENT_KEY_VIOLATIONS_SQL),
    (r.drop_exact_duplicate_events, r.DROP_EXACT_DUPLICATE_EVENTS_SQL),
    (r.orphan_report, r.ORPHAN_REPORT_SQL),
    (r.sales_rule_violations, r.SALES_RULE_VIOLATIONS_SQL),
    (r.customer_name_parts, r.CUSTOMER_NAME_PARTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf001, duck001, job, sql):
    assert_same(job(spark, sf001), duck001, sql)


def test_a_line_is_listed_once_for_each_rule_it_breaks(spark, sf001, tmp_path):
    line = dict(order_id=1, quantity=1, base_unit_price=10, discount_amount=0, line_total_amount=10)
    write_logs(spark, sf001, str(tmp_path), order_item=[
        {**line, "order_item_id": 1}, {**line, "order_item_id": 2, "quantity": 0, "line_total_amount": 0}, {**line, "order_item_id": 3, "line_total_amount": 100},
        {**line, "order_item_id": 4, "line_total_amount": "100.01", "discount_amount": 11}, {**line, "order_item_id": 5, "quantity": 2, "line_total_amount": 200, "discount_amount": 20},
        {"order_item_id": 6}, {**line, "order_item_id": 7, "quantity": -1, "cdc_op": "SD"}])
    found = r.sales_rule_violations(spark, str(tmp_path), single_unit_limit=100).collect()
    assert sorted((v["order_item_id"], v["rule_category"], v["rule_name"]) for v in found) == [
        (2, "RANGE", "AMOUNT_NOT_POSITIVE"), (2, "RANGE", "QUANTITY_NOT_POSITIVE"), (4, "BUSINESS", "DISCOUNT_ABOVE_PRICE"), (4, "BUSINESS", "SINGLE_UNIT_ABOVE_LIMIT")]


def test_names_are_split_after_their_first_word(spark, sf001, tmp_path):
    names = [(" Ada ", "King  Lovelace"), ("Bo", None), (None, " "), (None, None), ("Mary Ann", "Lee")]
    write_logs(spark, sf001, str(tmp_path), customer=[dict(customer_id=i, first_name=a, last_name=b) for i, (a, b) in enumerate(names)])
    parts = {n["customer_id"]: (n["given_name"], n["family_name"]) for n in r.customer_name_parts(spark, str(tmp_path)).collect()}
    assert parts == {0: ("Ada", "King  Lovelace"), 1: ("Bo", ""), 2: ("", ""), 3: ("", ""), 4: ("Mary", "Ann Lee")}
