"""Tests for report ordering, rounding and formatting, which unordered row comparisons miss."""

import numpy as np
import pandas as pd
import pytest

from holdfast.functions.numbers import half_away, half_even, money_sum, rounded_mean
from holdfast.functions.risk import DASHBOARD_COHORTS, risk_signal, risk_tier
from holdfast.operators import audit, profiling
from holdfast.operators import dashboards as dashboard_tables
from holdfast.queries import dashboards, exploration, scores, warehouse
from tests.support import collect_by_key, column, create_dataframe


@pytest.mark.parametrize(
    "query, key, falling",
    [
        (warehouse.churn_by_segment_contract, "churn_rate_pct", True),
        (warehouse.churn_by_risk_signal, "churn_rate_pct", True),
        (warehouse.segment_summary, "churn_rate_pct", True),
        (warehouse.monthly_churn_trend, "churn_month", True),
        (warehouse.decile_lift, "decile", False),
        (warehouse.active_customer_campaign, "contact_rank", False),
        (scores.decile_lift_table, "decile", False),
        (dashboards.segment_churn_analysis, "customer_segment", False),
        (dashboards.kmeans_segment_report, "segment_label", False),
        (dashboards.retention_campaign_list, "churn_probability", True),
        (exploration.signal_analysis, "churn_rate", True),
    ],
)
def test_reports_are_sorted(spark, awkward_source, query, key, falling):
    values = column(query(spark, awkward_source), key)
    assert len(values) > 1 and values == sorted(values, reverse=falling)


@pytest.mark.parametrize(
    "amounts, away, even",
    [
        ([0.12, 0.13], 0.13, 0.12),
        ([1.0, 1.01], 1.01, 1.0),
        ([-1.01, -1.02], -1.02, -1.02),
        ([0.1250000004], 0.13, 0.13),
        ([0.1349999996], 0.13, 0.13),
    ],
)
def test_rounding_mode_applies_only_to_exact_ties(spark, amounts, away, even):
    df = create_dataframe(
        spark, [(amount,) for amount in [*amounts, None]], {"x": "double"}
    )
    means_df = df.agg(rounded_mean("x", 2, half_away), rounded_mean("x", 2, half_even))
    assert means_df.first() == (away, even)


def test_money_sum_is_exact_to_the_cent(spark):
    amounts_df = spark.range(1_000_003).selectExpr("0.1D AS x")
    assert amounts_df.agg(money_sum("x")).first()[0] == 100_000.3


def test_risk_tier_upper_bounds_are_inclusive(spark):
    expected = {
        -1: None,
        0: None,
        0.3: "Low",
        0.31: "Medium",
        0.6: "Medium",
        1: "High",
        2: None,
    }
    df = create_dataframe(
        spark, [("c", score) for score in expected], "churn_predictions"
    )
    assert column(df.select(risk_tier()), "churn_risk_tier") == list(expected.values())


def test_risk_signal_returns_first_matching_rule(spark):
    matching_values = {
        "days_since_last_activity": 31,
        "num_support_calls": 6,
        "nps_score": 4.9,
        "contract_type": "monthly",
        "tenure_months": 5,
    }
    non_matching_values = list(zip(matching_values, [30, 5, 5.0, "Monthly", 6]))
    rows = [
        matching_values | dict(non_matching_values[:n_overrides])
        for n_overrides in range(6)
    ] + [{}]
    assert column(
        create_dataframe(spark, rows, "customer_records").select(risk_signal()),
        "risk_signal",
    ) == [
        "Inactive 30+ days",
        "High support calls",
        "Low NPS (<5)",
        "Monthly contract",
        "New customer (<6mo)",
        "Other",
        "Other",
    ]


def test_cohorts_can_overlap_and_empty_cohorts_are_reported(spark):
    rows = [
        {"days_since_last_activity": 31, "contract_type": "monthly", "churned": 1},
        {"support_escalations": 0, "nps_score": 8.0, "num_logins_30d": 2, "churned": 0},
        {"support_escalations": 0, "nps_score": 7.9, "num_logins_30d": 3, "churned": 1},
    ]
    customers_df = create_dataframe(spark, rows, "customer_records")
    report_df = dashboard_tables.compute_churn_drivers(customers_df)
    assert column(report_df, "risk_signal") == list(DASHBOARD_COHORTS)
    assert column(report_df, "vs_average") == [1.5, 1.5, None, None, None, 0.0]
    signals = collect_by_key(profiling.signal_analysis(customers_df), "signal")
    assert signals["Low engagement (<3 logins)"].n_customers == 1


def test_executive_overview_formats_metrics_for_display(spark):
    scored_df = spark.range(1_600).selectExpr(
        "int(id < 2) AS churned",
        "1234.5D AS monthly_charges",
        "0L AS tenure_months",
        "if(id < 1200, 0.61D, 0.6D) AS churn_probability",
    )
    assert dashboard_tables.executive_overview(scored_df).collect() == [
        ("Total Customers", "1,600"),
        ("Overall Churn Rate", "0.12%"),
        ("High Risk Customers", "1,200"),
        ("Avg Monthly Charges", "$1234.50"),
        ("Avg Tenure (months)", "1.0"),
    ]


def test_campaign_size_respects_budget(spark, awkward_source):
    assert (
        dashboards.retention_campaign_list(spark, awkward_source, budget=0.5).count()
        == 33
    )


def test_correlations_and_histograms_match_pandas(spark, source, extract):
    records = pd.read_parquet(extract)
    for a, b, correlation in exploration.correlation_matrix(spark, source).collect():
        assert correlation == pytest.approx(records[a].corr(records[b]))

    charges = records[records.churned == 1].monthly_charges.dropna()
    densities, edges = np.histogram(charges, bins=40, density=True)
    bins = exploration.class_histograms(spark, source)
    bins = (
        bins.where("feature = 'monthly_charges' AND churned = 1")
        .orderBy("bin")
        .collect()
    )
    assert [row.density for row in bins] == pytest.approx(densities)
    assert [row.lo for row in bins] == pytest.approx(edges[:-1])


def test_distinct_id_count_is_exact_across_bitmap_word_boundaries(spark):
    ids = [*range(-130, 130), 0, 63, 63, -1, 2**63 - 1, -(2**63), 2**40, None]
    df = create_dataframe(spark, [(value,) for value in ids], {"id": "bigint"})
    assert audit.count_distinct_ids(df, "id").collect() == [(len(set(ids)) - 1,)]
