"""Tests for operators on user-supplied DataFrames with missing columns or different column types."""

import pytest

from rooftree.operators import cleaning, exploration, features
from rooftree.operators.answers import select_serving_features
from rooftree.plans.ingest import extract_listings
from rooftree.plans.inputs import load_latest_forest
from rooftree.plans.serving import score_examples


def test_single_row_prediction_matches_scored_example(spark, small):
    columns = ["beds", "baths", "sqft", "days_on_market", "status"]
    home_df = spark.createDataFrame([(4, 2.5, 2400, 0, "ACTIVE")], columns)
    prediction = (
        load_latest_forest(spark, small).price(select_serving_features(home_df)).first()
    )
    assert (
        prediction
        == max(score_examples(spark, small).where("example_no = 2").collect())[2:]
    )


def test_parse_numeric_columns_reports_missing_columns(spark):
    listings_df = spark.createDataFrame(
        [], "price string, beds string, baths string, status string"
    )
    with pytest.raises(ValueError, match="sqft, days_on_market"):
        cleaning.parse_numeric_columns(listings_df)


def test_parse_numeric_columns_accepts_mixed_types(spark):
    listings_df = spark.sql(
        "SELECT 412300.50 AS price, '3' AS beds, float('NaN') AS baths, 1800 AS sqft, "
        "'Listed' AS days_on_market, 'SOLD' AS status"
    )
    assert cleaning.parse_numeric_columns(listings_df).first() == (
        412300.5,
        3,
        None,
        1800,
        0,
        "SOLD",
    )


def test_model_matrix_skips_missing_columns_and_imputes_nulls(spark):
    rows = [(i, 9e5, sqft, 3, None) for i, sqft in enumerate([1, 2, 3, 10, None])]
    schema = "listing_id long, price double, sqft int, beds int, is_luxury int"
    matrix_df = features.model_matrix(spark.createDataFrame(rows, schema))
    assert matrix_df.columns == ["listing_id", "beds", "sqft", "is_luxury", "price"]
    assert matrix_df.where("listing_id = 4").first() == (4, 3, 2.5, None, 9e5)


def test_exploration_report_skips_missing_columns(spark):
    rows = [(1.0, 30.0), (2.0, 20.0), (3.0, 10.0), (9.0, float("inf"))]
    report = exploration.build_exploration_tables(
        spark.createDataFrame(rows, "price double, sqft double")
    )
    assert "status_counts" not in report and report["correlations"].count() == 4
    assert report["price_correlations"].collect() == [("sqft", pytest.approx(1), 1)]
    with pytest.raises(ValueError, match="none of the columns"):
        exploration.build_exploration_tables(spark.range(1))
