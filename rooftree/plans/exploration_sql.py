"""DuckDB SQL equivalents of the exploration jobs."""

from rooftree.plans.inputs_sql import CLEAN, PARSED
from rooftree.plans.preparation_sql import PREPROCESS_LISTINGS, features

_NUMERIC_COLUMNS = """price, beds, baths, sqft, days_on_market, price_per_sqft, bed_bath_ratio, total_rooms,
    sqft_per_room, days_on_market_log, bed_sqft_interaction"""

_UNPIVOTED_VALUES = f"""
    SELECT listing_id, market_id, name, if(isfinite(value), value, NULL) AS value
    FROM ({features(CLEAN, "listing_id, market_id", PARSED)})
    UNPIVOT INCLUDE NULLS (value FOR name IN ({_NUMERIC_COLUMNS}))"""

_CORRELATION_AGGREGATES = """
    regr_count(a.value, b.value)::BIGINT AS n_pairs,
    CASE WHEN count(DISTINCT a.value) FILTER (b.value IS NOT NULL) > 1
          AND count(DISTINCT b.value) FILTER (a.value IS NOT NULL) > 1
         THEN corr(a.value, b.value) END AS correlation"""

EXPLORE_LISTINGS = f"""
    WITH cell AS (
        {_UNPIVOTED_VALUES}
        UNION ALL SELECT NULL, NULL, unnest(regexp_extract_all('{_NUMERIC_COLUMNS}', '\\w+')), NULL)
    SELECT a.name AS column_a, b.name AS column_b, {_CORRELATION_AGGREGATES}
    FROM cell AS a JOIN cell AS b ON a.listing_id IS NOT DISTINCT FROM b.listing_id
    GROUP BY ALL"""

PRICE_CORRELATIONS = f"""
    SELECT column_b AS feature, abs(correlation) AS abs_correlation,
           row_number() OVER (ORDER BY round(abs_correlation, 9) DESC NULLS LAST, feature)::INT
               AS feature_rank
    FROM ({EXPLORE_LISTINGS})
    WHERE column_a = 'price' AND column_b <> 'price'"""

MARKET_PRICE_CORRELATIONS = f"""
    WITH cell AS ({_UNPIVOTED_VALUES})
    SELECT a.market_id, b.name AS feature, {_CORRELATION_AGGREGATES}
    FROM cell AS a JOIN cell AS b USING (listing_id)
    WHERE a.name = 'price' AND b.name <> 'price' AND a.market_id IS NOT NULL
    GROUP BY ALL"""

_PRICE_AGGREGATES = """
    avg(price) AS mean_price, stddev_samp(price) AS std_price, min(price) AS min_price,
    quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS p50,
    quantile_cont(price, 0.75) AS p75, max(price) AS max_price"""

PRICE_SUMMARY = f"SELECT count(*) AS n_listings, {_PRICE_AGGREGATES} FROM {CLEAN}"

MARKET_PRICE_SUMMARY = f"""
    SELECT market_id, count(*) AS n_input, count(price) AS n_clean, {_PRICE_AGGREGATES}
    FROM (SELECT listing_id, market_id FROM listings WHERE market_id IS NOT NULL)
    LEFT JOIN (SELECT listing_id, price FROM {CLEAN}) USING (listing_id)
    GROUP BY market_id"""

CHARACTERISTIC_RANGES = " UNION ALL ".join(
    f"""SELECT '{name}' AS characteristic, min({name}) AS min_value, max({name}) AS max_value
        FROM {CLEAN}"""
    for name in ("beds", "baths", "sqft", "days_on_market")
)

STATUS_COUNTS = f"""
    SELECT status, count(*) AS n_listings,
           row_number() OVER (ORDER BY count(*) DESC, status)::INT AS status_rank
    FROM {CLEAN} WHERE status IS NOT NULL GROUP BY status"""

SIZE_CATEGORY_SUMMARY = f"""
    SELECT size_category, count(price) AS n_listings, avg(price) AS mean_price,
           median(price) AS median_price
    FROM (SELECT unnest(['Small', 'Medium', 'Large', 'XLarge']) AS size_category)
    LEFT JOIN ({PREPROCESS_LISTINGS}) USING (size_category)
    GROUP BY size_category"""
