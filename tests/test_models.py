"""Tests for model accuracy on held-out sample orders and behaviour on small and edge-case inputs."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spendlens.config import COMPUTER_CATEGORIES
from spendlens.models.categories import predict_categories
from spendlens.models.forecast import forecast_spend, forecast_national_spend
from spendlens.models.prices import expected_prices
from spendlens.models.segments import segment_buyers
from spendlens.plans.data_folder import read_orders
from tests import brute_force, odd_data
from tests.support import (
    make_df,
    order,
    make_orders_df,
    read_table_rows,
    collect_tuples,
)

CUTOFF = date(2024, 1, 1)
LAST_YEAR = datetime(2023, 5, 1)


@pytest.fixture(scope="module")
def sample(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def stored(sample):
    return read_table_rows(sample, "stored_orders")


@pytest.fixture(scope="module")
def odd_orders(spark, tmp_path_factory):
    return read_orders(
        spark,
        odd_data.write_edge_case_folder(tmp_path_factory.mktemp("odd")),
        specs=True,
    )


@pytest.mark.parametrize("model, outcome", [(expected_prices, "unit_price_pen")])
def test_no_target_leakage_from_scored_orders(odd_orders, model, outcome):
    perturbed_target = (
        ~F.col(outcome) if outcome == "is_cancelled" else F.col(outcome) * 3
    )
    perturbed_df = odd_orders.withColumn(
        outcome,
        F.when(F.col("order_year") >= 2024, perturbed_target).otherwise(F.col(outcome)),
    )
    baseline_scores, perturbed_scores = (
        {row[0]: row[2] for row in collect_tuples(model(df, CUTOFF))}
        for df in (odd_orders, perturbed_df.repartition(5))
    )
    assert baseline_scores == perturbed_scores
    assert baseline_scores and all(
        0 < score < np.inf for score in baseline_scores.values()
    )


def test_price_model_learns_per_brand_prices_at_high_cardinality(spark):
    brands = [
        {"product_brand": f"M{i}", "unit_price_pen": 1_000 + i % 2 * 7_000}
        for i in range(1_500)
    ]
    records = [
        order(f"old{i}", published_date=LAST_YEAR, **brand)
        for i, brand in enumerate(brands)
    ]
    records += [order(f"new{i}", **brand) for i, brand in enumerate(brands)]
    predictions = collect_tuples(
        expected_prices(make_orders_df(spark, records), CUTOFF),
        "unit_price_pen",
        "predicted_price",
    )
    assert len(predictions) == 1_500 and all(
        abs(predicted / float(actual) - 1) < 0.02 for actual, predicted in predictions
    )


def test_predicts_most_frequent_category_for_known_descriptions(spark):
    lines = [
        ("Estación de Trabajo", "pc a"),
        ("estacion de trabajo ", "PC A"),
        ("Monitor", "PC A"),
        ("Monitor", "MONITOR : X"),
    ]
    lines += [
        (None, " pc a"),
        ("nan", "PC A"),
        (" ", "MONITOR : Y"),
        (None, "none"),
        (None, None),
    ]
    schema = "line_id int, category string, product_description string"
    lines_df = make_df(
        spark, schema, [(line_id, *line) for line_id, line in enumerate(lines)]
    )
    assert sorted(
        collect_tuples(
            predict_categories(lines_df), "line_id", "predicted_category", "confidence"
        )
    ) == [
        (4, "ESTACION DE TRABAJO", 2 / 3),
        (5, "ESTACION DE TRABAJO", 2 / 3),
        (6, "OTHER", pytest.approx(1)),
    ]
    assert collect_tuples(
        predict_categories(lines_df.where("line_id = 4")),
        "predicted_category",
        "confidence",
    ) == [(None, None)]


def test_category_accuracy_on_held_out_descriptions(spark, data_root):
    lines = read_table_rows(f"{data_root}/sf0.01", "export_lines")
    descriptions = sorted(
        {brute_force.free_text(line["product_description"]) or "" for line in lines}
    )
    held_out = set(descriptions[1::5])
    true_labels = {}
    for line in lines:
        if brute_force.free_text(line["product_description"]) in held_out and (
            category := brute_force.free_text(line.pop("category"))
        ):
            category = category.translate(str.maketrans("ÁÓ", "AO"))
            true_labels[line["line_id"]] = (
                category if category in COMPUTER_CATEGORIES else "OTHER"
            )
    lines_df = make_df(
        spark, "line_id bigint, category string, product_description string", lines
    )
    predictions = dict(
        collect_tuples(predict_categories(lines_df), "line_id", "predicted_category")
    )
    assert (
        np.mean(
            [predictions[line_id] == label for line_id, label in true_labels.items()]
        )
        > 0.95
    )


def test_forecast_extrapolates_trend_and_seasonality_and_is_non_negative(spark):
    assert forecast_national_spend(
        [year * month for year in (1, 2, 3) for month in range(12)], 3
    ) == pytest.approx([0, 4, 8])
    assert forecast_national_spend([9] * 12 + [0] * 24, 1) == [0]
    records = [
        order("A", subtotal_pen=-5, published_date=LAST_YEAR),
        order("B"),
        order("C", delivery_department="NUEVO"),
    ]
    assert collect_tuples(
        forecast_spend(make_orders_df(spark, records), CUTOFF, months=2)
    ) == [
        ("LIMA", "2024-01", 100, 0),
        ("LIMA", "2024-02", 0, 0),
    ]


def test_buyers_with_equal_shares_are_assigned_same_segment(spark):
    records = [
        order("A"),
        order("B", entity_ruc=11),
        order("C", entity_ruc=11),
        order("D", entity_ruc=None),
        order("E", category="IMPRESORA"),
    ]
    assert sorted(collect_tuples(segment_buyers(make_orders_df(spark, records)))) == [
        (10, 1, 1, 0, 0, 0, 0, 0),
        (11, 2, 1, 0, 0, 0, 0, 0),
    ]


def test_segmentation_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("spendlens.models.segments.MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        segment_buyers(make_orders_df(spark, [order("A")]))
