"""DuckDB SQL queries for listing valuations and valuation reports."""

from rooftree.plans.evaluation_sql import STATISTICS
from rooftree.plans.ingest_sql import MERGE_LISTING_CHANGES
from rooftree.plans.inputs_sql import (
    PREDICTION_COLUMNS,
    IS_CLEAN,
    predict_prices,
    parsed,
    with_serving_features,
)


def _with_predictions(listings: str) -> str:
    features_sql = with_serving_features(
        f"(FROM {parsed(listings)} WHERE {IS_CLEAN} AND days_on_market > -1)"
    )
    return f"(FROM {features_sql} JOIN {predict_prices(features_sql, 'listing_id')} USING (listing_id))"


_SCORED_LISTINGS = _with_predictions("listings")

SCORE_LISTINGS = (
    f"SELECT listing_id, market_id, price, {PREDICTION_COLUMNS} FROM {_SCORED_LISTINGS}"
)

RESCORE_CHANGED_LISTINGS = f"""
    SELECT listing_id, earlier.predicted_price AS old_estimate,
        later.predicted_price AS new_estimate,
        CASE WHEN old_estimate IS NULL THEN if(new_estimate IS NULL, 'none', 'added')
             ELSE if(new_estimate IS NULL, 'removed', 'rescored') END AS effect
    FROM (SELECT DISTINCT listing_id FROM listing_changes)
    LEFT JOIN {_SCORED_LISTINGS} AS earlier USING (listing_id)
    LEFT JOIN {_with_predictions(f"({MERGE_LISTING_CHANGES})")} AS later USING (listing_id)"""

UNDERPRICED_LISTINGS = f"""
    SELECT market_id,
        row_number() OVER (PARTITION BY market_id ORDER BY trunc(ci_low - price) DESC, listing_id)
            ::INT AS bargain_rank,
        listing_id, price, predicted_price, trunc(ci_low - price)::BIGINT AS shortfall
    FROM {_SCORED_LISTINGS}
    WHERE market_id IS NOT NULL AND status = 'ACTIVE' AND price > 0 AND price < ci_low
    QUALIFY bargain_rank <= 10"""

ERROR_BY_MARKET = f"""
    SELECT market_id, count(*) AS n_listings, {STATISTICS}
    FROM (SELECT market_id, price, predicted_price AS prediction FROM {_SCORED_LISTINGS})
    WHERE market_id IS NOT NULL GROUP BY market_id"""

INTERVAL_COVERAGE = f"""
    SELECT size_category_encoded::INT AS size_category_encoded, count(*) AS n_listings,
           count(*) FILTER (price < ci_low) AS n_below,
           count(*) FILTER (price > ci_high) AS n_above,
           1 - (n_below + n_above) / n_listings AS coverage, avg(ci_high - ci_low) AS mean_width
    FROM {_SCORED_LISTINGS} GROUP BY 1"""
