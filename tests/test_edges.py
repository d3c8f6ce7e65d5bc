"""Tests for boundary values, tie-breaking and overflow, with hand-computed expected results."""

from datetime import timedelta

import pytest

from rooftree.plans import evaluation, exploration, serving, valuation
from tests.tables import START, make_leaf, write_tables

HOME = {"beds": "3", "baths": "2", "sqft": "1000", "status": "ACTIVE", "market_id": 1}


def write_logged_predictions(directory, rows: list[dict]) -> str:
    predictions = [
        {"prediction_id": i, "run_id": 1} | row for i, row in enumerate(rows)
    ]
    return write_tables(directory, logged_predictions=predictions)


def test_boundary_price_falls_in_lower_band(spark, tmp_path):
    prices = [100, 200, 201, 300, 500, 600]
    rows = [
        {"phase": "test", "price": price, "prediction": 1.1 * price} for price in prices
    ]
    bands = evaluation.error_by_price_band(
        spark, write_logged_predictions(tmp_path, rows)
    ).collect()
    assert {row.price_band: row.n_rows for row in bands} == {
        "Low": 2,
        "Med-Low": 2,
        "Med-High": 1,
        "High": 1,
    }
    assert [row.mape for row in bands] == pytest.approx([10] * 4)


def test_cv_summary_selects_first_candidate_on_tie(spark, tmp_path):
    errors_by_candidate = {0: (6, 6), 1: (1, 7), 2: (5, 5)}
    rows = [
        {
            "phase": "cv",
            "candidate_no": i,
            "fold": fold,
            "price": 100,
            "prediction": 100 + error,
        }
        for i, fold_errors in errors_by_candidate.items()
        for fold, error in enumerate(fold_errors)
    ]
    summary_df = evaluation.cv_summary(spark, write_logged_predictions(tmp_path, rows))
    metrics = summary_df.select("candidate_no", "cv_mse", "cv_std", "is_best").collect()
    assert sorted(metrics) == [(0, 36, 0, False), (1, 25, 24, True), (2, 25, 0, False)]


def test_replay_uses_model_live_at_request_time(spark, tmp_path):
    noon = START + timedelta(hours=12)
    epsilon = timedelta(microseconds=1)
    requests = enumerate([START - epsilon, START, noon - epsilon, noon])
    deployments = enumerate([START, noon, noon])
    source = write_tables(
        tmp_path,
        price_requests=[
            HOME | {"request_id": i, "received_at": ts} for i, ts in requests
        ],
        forest_models=[{"model_id": i, "live_from": ts} for i, ts in deployments],
        forest_trees=[
            {"tree_id": i, "model_id": i, "nodes": [make_leaf(10 + i)]}
            for i in range(3)
        ],
    )
    replayed = sorted(serving.replay_requests(spark, source).collect())
    assert [row.predicted_price for row in replayed] == [None, 10, 10, 12]


def test_underpriced_listings_break_whole_dollar_ties_by_id(spark, tmp_path):
    prices = {1: "1000", 2: "899.9", 3: "899.1", 4: "899", 5: "900"}
    source = write_tables(
        tmp_path,
        listings=[
            HOME | {"listing_id": i, "price": price} for i, price in prices.items()
        ],
        forest_trees=[{"tree_id": 1, "model_id": 1, "nodes": [make_leaf(1000)]}],
    )
    underpriced_df = valuation.underpriced_listings(spark, source).orderBy(
        "bargain_rank"
    )
    assert underpriced_df.select("listing_id", "shortfall").collect() == [
        (4, 101),
        (2, 100),
        (3, 100),
        (5, 100),
    ]


def test_statistics_stay_finite_when_squared_price_overflows(spark, tmp_path):
    homes = [("1", "1000"), ("2", "1000"), ("3", "1000"), ("1e160", "2000")]
    listings = [
        HOME | {"listing_id": i, "price": price, "sqft": sqft}
        for i, (price, sqft) in enumerate(homes)
    ]
    source = write_tables(tmp_path, listings=listings)
    for job in (exploration.price_summary, exploration.market_price_summary):
        summary = job(spark, source).first()
        assert (summary.mean_price, summary.std_price) == pytest.approx(
            (2.5e159, 5e159)
        )
    correlations = dict(
        exploration.price_correlations(spark, source).drop("feature_rank").collect()
    )
    assert (correlations["sqft"], correlations["price_per_sqft"]) == pytest.approx(
        (1, 1)
    )
    assert correlations["beds"] is None
