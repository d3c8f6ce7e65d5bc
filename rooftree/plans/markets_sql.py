"""DuckDB SQL equivalents of the per-market jobs that do not train a model."""

from rooftree.plans.inputs_sql import CLEAN, IS_CLEAN, PARSED
from rooftree.plans.splitting_sql import price_bins

MARKET_LISTING_FEATURES = f"""
    SELECT listing_id, market_id, luxury_threshold, (price >= luxury_threshold)::INT AS is_luxury,
           status_encoded,
           coalesce(days_log, median(days_log) OVER (PARTITION BY market_id)) AS days_on_market_log
    FROM (
        SELECT *, quantile_cont(price, 0.75) OVER (PARTITION BY market_id) AS luxury_threshold,
            (dense_rank() OVER (PARTITION BY market_id ORDER BY status NULLS LAST) - 1)::INT
                AS status_encoded,
            CASE WHEN days_on_market > -1 THEN ln(1 + days_on_market) END AS days_log
        FROM {PARSED})
    WHERE market_id IS NOT NULL AND {IS_CLEAN}"""

_MARKET_PRICES = (
    f"(SELECT market_id AS town, price FROM {CLEAN} WHERE market_id IS NOT NULL)"
)

MARKET_TRAINING_PLAN = f"""
    SELECT *, n_bins > 1 AS stratified,
        n_clean - ceil(n_clean / 5)::BIGINT AS n_train, n_clean - n_train AS n_test,
        least(5, n_train // 10 + 2)::INT AS cv_folds,
        CASE WHEN n_train >= 50 THEN least(5, n_train // 20 + 2)::INT END AS tuning_folds,
        CASE WHEN n_train < 50 THEN 0 WHEN n_train < 100 THEN 8 ELSE 324 END AS grid_points
    FROM (
        SELECT town AS market_id, sum(n_listings)::BIGINT AS n_clean,
               count(*) FILTER (n_listings > 0)::INT AS n_bins
        FROM {price_bins(_MARKET_PRICES)} GROUP BY town)"""
