"""DuckDB SQL queries for scoring price requests."""

from rooftree.plans.inputs_sql import (
    ACCEPTED,
    PREDICTION_COLUMNS,
    PARSED,
    REQUEST_SERVING_FEATURES,
    predict_prices,
    with_serving_features,
)
from rooftree.plans.preparation_sql import features

SCORE_REQUESTS = f"SELECT request_id, {PREDICTION_COLUMNS} FROM {predict_prices(REQUEST_SERVING_FEATURES, 'request_id')}"

_EXAMPLES = """(
    SELECT * REPLACE (baths::DOUBLE AS baths), 'ACTIVE' AS status
    FROM (VALUES (1, 3, 2, 1800, 5), (2, 4, 2.5, 2400, 0), (3, 4, 3, 2800, 15),
                 (4, 5, 4, 3500, 2), (5, 4, 3, 2500, 7))
        AS example(example_no, beds, baths, sqft, days_on_market))"""

SCORE_EXAMPLES = f"""
    SELECT model_id, example_no, {PREDICTION_COLUMNS}
    FROM {predict_prices(with_serving_features(_EXAMPLES), "example_no", "forest_trees")}"""

_ALL_FOREST_PREDICTIONS = predict_prices(
    REQUEST_SERVING_FEATURES, "request_id", "forest_trees"
)

REPLAY_REQUESTS = f"""
    SELECT request_id, model_id, {PREDICTION_COLUMNS}
    FROM (
        SELECT request_id, last(model_id ORDER BY live_from, model_id) AS model_id
        FROM {ACCEPTED} LEFT JOIN forest_models ON live_from <= received_at
        GROUP BY request_id)
    LEFT JOIN {_ALL_FOREST_PREDICTIONS} USING (request_id, model_id)"""

_REQUEST_TRAINING_FEATURES = features(
    f"(SELECT *, NULL::DOUBLE AS price FROM {ACCEPTED})", "request_id", PARSED
)

SCORE_REQUESTS_CONSISTENT = f"""
    WITH as_trained AS MATERIALIZED ({_REQUEST_TRAINING_FEATURES})
    SELECT request_id, status_encoded, usual.predicted_price AS served_price,
           consistent.predicted_price AS consistent_price
    FROM as_trained
    JOIN ({SCORE_REQUESTS}) AS usual USING (request_id)
    JOIN {predict_prices("as_trained", "request_id")} AS consistent USING (request_id)"""

RESCORE_LUXURY_REQUESTS = f"""
    WITH flagged AS MATERIALIZED (
        SELECT predicted_price AS first_price, request.* REPLACE (
            if(predicted_price >= (SELECT quantile_cont(price, 0.75) FROM {PARSED}), 1, 0)
                AS is_luxury)
        FROM {REQUEST_SERVING_FEATURES} AS request JOIN ({SCORE_REQUESTS}) USING (request_id))
    SELECT request_id, first_price, is_luxury, {PREDICTION_COLUMNS}
    FROM flagged JOIN {predict_prices("flagged", "request_id")} USING (request_id)"""

COMPARE_FORESTS = f"""
    WITH answer AS MATERIALIZED {_ALL_FOREST_PREDICTIONS}
    SELECT older.model_id, size_category_encoded::INT AS size_category_encoded,
        count(*) AS n_requests,
        avg(newest.predicted_price - older.predicted_price) AS mean_shift,
        avg(abs(newest.predicted_price - older.predicted_price)) AS mean_abs_shift,
        max(abs(newest.predicted_price - older.predicted_price)) AS max_abs_shift,
        count(*) FILTER (newest.predicted_price NOT BETWEEN older.ci_low AND older.ci_high)
            AS n_outside_interval
    FROM answer AS newest
    JOIN answer AS older USING (request_id)
    JOIN {REQUEST_SERVING_FEATURES} USING (request_id)
    WHERE newest.model_id = (SELECT max(model_id) FROM forest_trees)
      AND older.model_id < newest.model_id
    GROUP BY 1, 2"""
