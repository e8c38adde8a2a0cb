"""Tests for model holdout accuracy, data leakage and behaviour on sparse data."""

from __future__ import annotations

import math
import random
from bisect import bisect_left
from datetime import timedelta
from statistics import mean

import pytest

from lakemill.models import sql
from lakemill.models.demand import forecast_monthly_demand
from lakemill.models.evaluation import METRICS_TABLE
from lakemill.models.late_delivery import predict_late_delivery
from lakemill.models.operation_hours import predict_operation_hours
from lakemill.models.unusual_bookings import flag_unusual_bookings
from tests.support.compare import assert_rows, to_multiset
from tests.support.lakes import parse_timestamp, make_records

PREDICTIONS = [
    (predict_operation_hours, "predicted_hours"),
    (predict_late_delivery, "risk"),
    (forecast_monthly_demand, "forecast_qty"),
]


def read_metrics(warehouse):
    return dict(
        warehouse.table(METRICS_TABLE).read().select("metric", "value").collect()
    )


def test_predicted_hours_mae_is_at_least_thirty_percent_below_plan(
    spark, large_lake_dir, warehouse
):
    completed_operations = (
        predict_operation_hours(spark, large_lake_dir, warehouse.path)
        .dropna()
        .collect()
    )
    model_mae = mean(
        abs(row.predicted_hours - float(row.actual_hours))
        for row in completed_operations
    )
    plan_mae = mean(
        float(abs(row.planned_hours - row.actual_hours)) for row in completed_operations
    )

    metrics = read_metrics(warehouse)
    assert model_mae <= 0.7 * plan_mae
    assert (metrics["model_error"], metrics["plan_error"]) == pytest.approx(
        (model_mae, plan_mae)
    )


def test_late_delivery_model_meets_auc_threshold(spark, large_lake_dir, warehouse):
    delivered_lines = (
        predict_late_delivery(spark, large_lake_dir, warehouse.path).dropna().collect()
    )
    on_time_scores = sorted(row.risk for row in delivered_lines if not row.late)
    auc = mean(
        bisect_left(on_time_scores, row.risk) / len(on_time_scores)
        for row in delivered_lines
        if row.late
    )

    assert auc >= 0.8
    assert read_metrics(warehouse)["area_under_roc"] == pytest.approx(auc, abs=0.005)


def test_demand_forecast_outperforms_flat_baseline(spark, large_lake_dir, warehouse):
    forecasts = forecast_monthly_demand(spark, large_lake_dir, warehouse.path).collect()
    total_abs_error = sum(
        abs(row.forecast_qty - float(row.actual_qty)) for row in forecasts
    )

    metrics = read_metrics(warehouse)
    assert len(forecasts) == 6 * len({row.citg for row in forecasts})
    assert metrics["forecast_error"] == pytest.approx(total_abs_error)
    assert total_abs_error < metrics["flat_error"]


def run_first_month_forecast(spark, make_lake, quantities_by_lag):
    """Return one item group's January 2025 forecast, given order quantities keyed by lag in months."""
    order_lines = [
        {
            "orno": str(lag),
            "pono": 1,
            "item": "A",
            "qoor": quantity,
            "odat": parse_timestamp("2025-01-15") - lag * timedelta(30.44),
        }
        for lag, quantity in quantities_by_lag.items()
    ]
    lake = make_lake(
        tdsls401=order_lines, tcibd001=make_records("item citg", ("A", "301"))
    )
    return forecast_monthly_demand(spark, lake.path, horizon=1).first().forecast_qty


def test_seven_year_old_order_affects_forecast(spark, make_lake):
    constant_demand = dict.fromkeys(range(1, 85), 100)
    assert run_first_month_forecast(spark, make_lake, constant_demand) == pytest.approx(
        100
    )
    assert run_first_month_forecast(
        spark, make_lake, constant_demand | {84: 1000}
    ) != pytest.approx(100, rel=0.001)


def test_forecast_is_stable_with_extra_month_of_history(spark, make_lake):
    histories = (
        {lag: round(4000 * 0.9**lag) for lag in range(1, months + 1)}
        for months in (17, 18)
    )
    short_history_forecast, long_history_forecast = (
        run_first_month_forecast(spark, make_lake, history) for history in histories
    )
    assert short_history_forecast == pytest.approx(long_history_forecast, rel=0.03)
    assert run_first_month_forecast(spark, make_lake, {2: 10, 1: 100}) < 100


def test_detects_outlier_with_few_bookings(spark, make_lake):
    hours = [2, 2.1, 1.9, 2, 200]
    flagged_df = flag_unusual_bookings(
        spark,
        make_lake(bptmm120=make_records("sequencenumber hrea", *enumerate(hours))).path,
    )
    assert_rows(flagged_df.select("sequencenumber"), (4,))


@pytest.mark.parametrize(("model", "column"), PREDICTIONS)
def test_holdout_labels_do_not_leak_into_predictions(spark, make_lake, model, column):
    def build_lake_dir(holdout_outcome):
        rng = random.Random(1)
        order_lines = []
        operations = []
        bookings = []
        for i in range(200):
            day = parse_timestamp("2022-01-01") + timedelta(days=6 * i)
            outcome = rng.randrange(1, 20)
            outcome = holdout_outcome if day.year == 2025 else outcome
            order = {
                "orno": str(i),
                "pono": 1,
                "item": "A",
                "ofbp": rng.choice("PQ"),
                "qoor": 5,
                "qidl": 5,
            }
            order_lines.append(
                {
                    **order,
                    "odat": day,
                    "ddta": day + timedelta(10),
                    "timestamp": day + timedelta(outcome),
                }
            )
            operations.append(
                {
                    "pdno": str(i),
                    "opno": 1,
                    "opst": 7,
                    "rutm": 9,
                    "cwoc": "saw",
                    "prdt": day,
                }
            )
            bookings.append(
                {"sequencenumber": i, "orno": str(i), "opno": 1, "hrea": outcome}
            )
        if model is forecast_monthly_demand:
            order_lines[-1]["qoor"] = holdout_outcome
        items = make_records("item citg", ("A", "301"))
        return make_lake(
            tdsls401=order_lines, tisfc010=operations, bptmm120=bookings, tcibd001=items
        ).path

    baseline_df, perturbed_df = (
        model(spark, build_lake_dir(outcome)) for outcome in (1, 50)
    )
    assert to_multiset(baseline_df) != to_multiset(perturbed_df)
    assert to_multiset(baseline_df.select(column)) == to_multiset(
        perturbed_df.select(column)
    )


@pytest.mark.parametrize(
    ("model", "column", "outcomes"),
    [
        pytest.param(
            predict_operation_hours,
            "predicted_hours",
            sql.ACTUAL_HOURS_SQL,
            id="operation_hours",
        ),
        pytest.param(
            predict_late_delivery, "risk", sql.LATE_LINES_SQL, id="late_delivery"
        ),
        pytest.param(
            forecast_monthly_demand,
            "forecast_qty",
            sql.ACTUAL_DEMAND_SQL,
            id="monthly_demand",
        ),
    ],
)
def test_every_holdout_row_has_expected_label_and_finite_prediction(
    check_against_sql, model, column, outcomes
):
    def get_rows_with_valid_predictions(spark, lake_dir):
        df = model(spark, lake_dir)
        return df.where((df[column] >= 0) & (df[column] < math.inf)).drop(column)

    check_against_sql(get_rows_with_valid_predictions, outcomes)


def test_models_fall_back_to_defaults_without_training_data(spark, make_lake):
    lake = make_lake(
        tisfc010=make_records("pdno opno rutm prdt", ("SFC1", 10, 4, "2025-01-01")),
        tdsls401=make_records("orno pono odat", ("S1", 10, "2025-01-01")),
    )
    assert_rows(predict_operation_hours(spark, lake.path), ("SFC1", 10, 4, None, 4.0))
    assert_rows(predict_late_delivery(spark, lake.path), ("S1", 10, None, 0.5))
    assert_rows(forecast_monthly_demand(spark, lake.path))
    assert_rows(flag_unusual_bookings(spark, lake.path))


def test_injected_booking_anomalies_are_flagged_and_ranked_by_impact(spark, make_lake):
    def make_booking(sequence_number, task, hours, elapsed_hours):
        start = parse_timestamp("2024-01-01")
        timestamps = {"stdt": start, "endt": start + timedelta(hours=elapsed_hours)}
        return {
            "sequencenumber": sequence_number,
            "cwoc": "shop",
            "tano": task,
            "hrea": hours,
            **timestamps,
        }

    rng = random.Random(4)
    typical_task_hours = [
        (task, round(hours * rng.uniform(0.8, 1.2), 2))
        for task, hours in [("drill", 1), ("weld", 8)] * 50
    ]
    bookings = [
        make_booking(100 + i, task, hours, hours)
        for i, (task, hours) in enumerate(typical_task_hours)
    ]
    anomalies = [
        make_booking(1, "weld", 80, 7),
        make_booking(2, "drill", 8, 8),
        make_booking(3, "drill", 1.1, 72),
    ]
    anomalies.append({**make_booking(7, "drill", 1, 1), "hrma": 20})
    corrected = [
        make_booking(4, "drill", 90, 1),
        {**make_booking(4, "drill", 1, 1), "timestamp": "2024-01-02"},
    ]
    incomplete = [
        {"sequencenumber": 5},
        {**make_booking(6, "drill", 1, 1), "endt": "1970-01-01"},
    ]

    flagged_df = flag_unusual_bookings(
        spark,
        make_lake(bptmm120=bookings + anomalies * 2 + corrected + incomplete).path,
    )
    assert_rows(
        flagged_df.select("sequencenumber", "reason", "review_rank"),
        (1, "hours_against_clock", 1),
        (7, "excess_machine_hours", 2),
        (2, "labour_hours", 3),
        (3, "hours_against_clock", 4),
    )
