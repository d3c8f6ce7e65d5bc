"""DuckDB SQL reference queries for the stored forest diagnostics."""

from rooftree.plans.evaluation_sql import METRICS
from rooftree.plans.inputs_sql import (
    LISTING_SERVING_FEATURES,
    MODEL_INPUTS,
    predict_prices,
    predict_per_tree,
)
from rooftree.plans.preparation_sql import PREPARE_MODEL_MATRIX

STORED_FOREST_IMPORTANCE = """
    WITH node AS (
        SELECT *, samples * impurity AS squared_error
        FROM (SELECT model_id, tree_id, unnest(range(len(nodes))) AS place,
                     unnest(nodes, recursive := true)
              FROM forest_trees)),
    link AS (
        SELECT *, unnest([left_child, right_child]) AS child_place
        FROM node WHERE feature IS NOT NULL),
    share AS (
        SELECT link.model_id, link.tree_id, link.feature,
               link.squared_error - sum(child.squared_error) AS gain,
               sum(gain) OVER (PARTITION BY link.tree_id) AS tree_gain
        FROM link JOIN node AS child ON child.tree_id = link.tree_id AND child.place = child_place
        GROUP BY link.model_id, link.tree_id, link.place, link.feature, link.squared_error
        QUALIFY tree_gain > 0)
    SELECT model_id, feature, coalesce(shares / n_trees, 0) AS importance,
           row_number() OVER (PARTITION BY model_id ORDER BY importance DESC, feature)::INT
               AS feature_rank,
           feature_rank <= 10 AS in_top_10
    FROM (SELECT model_id, unnest(feature_names) AS feature FROM forest_models)
    LEFT JOIN (SELECT model_id, feature, sum(gain / tree_gain) AS shares FROM share GROUP BY ALL)
        USING (model_id, feature)
    LEFT JOIN (SELECT model_id, count(DISTINCT tree_id) AS n_trees FROM share GROUP BY ALL)
        USING (model_id)"""

BACKTEST_STORED_FORESTS = f"""
    WITH matrix AS MATERIALIZED ({PREPARE_MODEL_MATRIX})
    SELECT model_id, n_estimators, count(*) AS n_listings, {METRICS},
           avg(prediction - price) AS mean_error
    FROM (SELECT *, predicted_price AS prediction
          FROM {predict_prices("matrix", "listing_id", "forest_trees")})
    JOIN matrix USING (listing_id)
    JOIN (SELECT model_id, count(*)::INT AS n_estimators FROM forest_trees GROUP BY ALL)
        USING (model_id)
    GROUP BY model_id, n_estimators"""

TREE_COUNT_CURVE = f"""
    SELECT n_trees::INT AS n_trees, avg(miss ** 2) AS mse, avg(abs(miss)) AS mae
    FROM (
        SELECT row_number() OVER so_far AS n_trees, avg(mean_price) OVER so_far - price AS miss
        FROM {predict_per_tree(LISTING_SERVING_FEATURES, "listing_id")}
        JOIN {LISTING_SERVING_FEATURES} USING (listing_id)
        WINDOW so_far AS (PARTITION BY listing_id ORDER BY tree_id))
    GROUP BY n_trees"""


def _unpivot_model_inputs(relation: str) -> str:
    return f"""(
        FROM (SELECT listing_id, {MODEL_INPUTS} FROM {relation})
        UNPIVOT (value FOR feature IN ({MODEL_INPUTS})))"""


TRAIN_SERVE_SKEW = f"""
    SELECT feature, count(gap) AS n_listings, count(*) FILTER (gap > 1e-9) AS n_different,
           coalesce(max(gap) FILTER (gap > 1e-9), 0) AS max_difference
    FROM (SELECT unnest(regexp_extract_all('{MODEL_INPUTS}', '\\w+')) AS feature)
    LEFT JOIN (
        SELECT feature, abs(trained.value - served.value) AS gap
        FROM {_unpivot_model_inputs(f"({PREPARE_MODEL_MATRIX})")} AS trained
        JOIN {_unpivot_model_inputs(LISTING_SERVING_FEATURES)} AS served USING (listing_id, feature))
        USING (feature)
    GROUP BY feature"""
