"""Test the feature base on hand-written rows, and legacy metrics against the full fan-out join."""

from datetime import date

import pytest

from holdfast.queries import warehouse
from tests.awkward_tables import SKEWED_CUSTOMER_ID
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    collect_by_key,
    connect_duckdb,
    write_tables,
)

COUNT_COLUMNS = (
    "num_support_calls",
    "support_escalations",
    "num_logins_30d",
    "num_transactions_90d",
    "total_spend_90d",
)


@pytest.fixture(scope="module")
def small_warehouse(tmp_path_factory):
    recent_ts = parse_timestamp("2024-02-10")
    login_times = {
        "full": ["2024-02-10"] * 3,
        "lapsed": ["2024-01-01"],
        "edges": ["2024-01-15 23:59:59", "2024-01-16", "2024-02-16"],
    }
    sessions = [
        (customer_id, parse_timestamp(time))
        for customer_id, times in login_times.items()
        for time in times
    ]
    return write_tables(
        tmp_path_factory.mktemp("warehouse"),
        customers=[
            {
                "customer_id": "full",
                "created_at": parse_timestamp("2024-01-31"),
                "churned_at": parse_timestamp("2024-02-15"),
            },
            {
                "customer_id": "idle",
                "churned_at": parse_timestamp("2024-02-15 00:00:01"),
            },
            {"customer_id": "lapsed"},
            {"customer_id": "edges"},
        ],
        billing=[("full", 10.0, 10.0, 0)],
        support_tickets=[(1, "full", True, None), (2, "full", None, None)],
        login_sessions=[
            (i, customer_id, 5.0, start, start)
            for i, (customer_id, start) in enumerate(sessions)
        ],
        customer_transactions=[
            (i, "full", 10.0 * i, recent_ts, recent_ts) for i in (1, 2)
        ],
        nps_responses=[("full", 3.0, None), ("full", None, None)],
    )


def test_feature_base_aggregates_without_join_fan_out(spark, small_warehouse):
    rows = collect_by_key(warehouse.churn_feature_base(spark, small_warehouse))
    assert [rows["full"][name] for name in COUNT_COLUMNS] == [2, 1, 3, 2, 30.0]
    assert [rows["idle"][name] for name in COUNT_COLUMNS] == [0, 0, 0, 0, None]
    assert (rows["full"].tenure_months, rows["full"].churned, rows["idle"].churned) == (
        1,
        1,
        0,
    )
    assert (rows["lapsed"].num_logins_30d, rows["lapsed"].days_since_last_activity) == (
        0,
        45,
    )
    assert (rows["edges"].num_logins_30d, rows["edges"].days_since_last_activity) == (
        1,
        30,
    )


def test_legacy_view_inflates_aggregates_and_ignores_old_sessions(
    spark, small_warehouse
):
    rows = collect_by_key(warehouse.legacy_feature_base(spark, small_warehouse))
    assert [rows["full"][name] for name in COUNT_COLUMNS] == [24, 12, 3, 24, 360.0]
    assert rows["lapsed"].days_since_last_activity is None
    assert (rows["edges"].num_logins_30d, rows["edges"].days_since_last_activity) == (
        2,
        -1,
    )


def test_view_is_replaced_when_as_of_date_changes(spark, small_warehouse):
    for as_of, expected_churners in [(date(2024, 2, 14), 0), (date(2024, 2, 16), 2)]:
        warehouse.churn_feature_base(spark, small_warehouse, as_of)
        assert (
            spark.sql("SELECT sum(churned) FROM churn_feature_base").first()[0]
            == expected_churners
        )


def test_legacy_aggregates_match_fan_out_join(spark, awkward_source):
    fan_out_sql = f"""
        SELECT customer_id, count(ticket_id) AS num_support_calls,
               count(*) FILTER (escalated) AS support_escalations,
               count(DISTINCT session_id) AS num_logins_30d,
               count(transaction_id) AS num_transactions_90d,
               round(sum(amount) FILTER (NOT isnan(amount)), 2) AS total_spend_90d
        FROM (FROM customers WHERE customer_id <> '{SKEWED_CUSTOMER_ID}')
        LEFT JOIN (FROM customer_transactions WHERE created_at >= '2023-11-17') USING (customer_id)
        LEFT JOIN (FROM login_sessions WHERE created_at >= '2024-01-16') USING (customer_id)
        LEFT JOIN nps_responses USING (customer_id) LEFT JOIN support_tickets USING (customer_id)
        LEFT JOIN billing USING (customer_id) GROUP BY customer_id"""
    legacy_df = warehouse.legacy_feature_base(spark, awkward_source)
    assert_same_rows(
        legacy_df.filter(f"customer_id <> '{SKEWED_CUSTOMER_ID}'").select(
            "customer_id", *COUNT_COLUMNS
        ),
        connect_duckdb(awkward_source).sql(fan_out_sql),
    )
