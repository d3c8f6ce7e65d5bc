"""DuckDB SQL equivalents of the preparation jobs."""

from rooftree.plans.inputs_sql import (
    CLEAN,
    IS_CLEAN,
    MODEL_INPUTS,
    PARSED,
    number,
    price,
)


def _status_codes(listings: str) -> str:
    return f"""
        SELECT (row_number() OVER (ORDER BY status NULLS LAST) - 1)::INT AS status_encoded,
               status, count(*) AS n_listings
        FROM {listings} GROUP BY status"""


def features(relation: str, key: str, fit_relation: str) -> str:
    """Build feature SQL for ``relation``, fitting threshold and codes on parsed ``fit_relation``."""
    return f"""
        WITH code AS ({_status_codes(fit_relation)})
        SELECT {key}, price, beds, baths, sqft, days_on_market, home.status,
            price / nullif(sqft, 0) AS price_per_sqft,
            beds / if(baths = 0, 0.5, baths) AS bed_bath_ratio,
            beds + baths AS total_rooms,
            sqft / if(total_rooms = 0, 1, total_rooms) AS sqft_per_room,
            (days_on_market <= 1)::INT AS is_new_listing,
            CASE WHEN days_on_market > -1 THEN ln(1e0 + days_on_market) END AS days_on_market_log,
            CASE WHEN sqft > 3500 THEN 'XLarge' WHEN sqft > 2500 THEN 'Large'
                 WHEN sqft > 1500 THEN 'Medium' WHEN sqft > 0 THEN 'Small' END AS size_category,
            if(price >= (SELECT quantile_cont(price, 0.75) FROM {fit_relation}), 1, 0) AS is_luxury,
            beds::DOUBLE * sqft AS bed_sqft_interaction,
            baths * sqft AS bath_sqft_interaction,
            coalesce(code.status_encoded, (SELECT count(*) FROM code))::INT AS status_encoded,
            coalesce(list_position(['Small', 'Medium', 'Large', 'XLarge'], size_category), 0) - 1
                AS size_category_encoded
        FROM {relation} AS home LEFT JOIN code ON home.status IS NOT DISTINCT FROM code.status"""


PARSE_LISTINGS = f"""
    SELECT listing_id, price, beds, baths, sqft, days_on_market, status FROM {PARSED}"""

PREPROCESS_LISTINGS = features(CLEAN, "listing_id", PARSED)

_ARCHIVE = """(
    SELECT archive_id, if(isfinite(price), price, NULL) AS price, beds::DOUBLE AS beds,
           if(isfinite(baths), baths, NULL) AS baths, sqft::DOUBLE AS sqft,
           coalesce(days_on_market, 0)::DOUBLE AS days_on_market, status
    FROM archived_listings)"""

PREPROCESS_ARCHIVED_LISTINGS = features(
    f"(FROM {_ARCHIVE} WHERE {IS_CLEAN})", "archive_id", _ARCHIVE
)

DROPPED_LISTINGS = f"""
    SELECT listing_id, raw.price, raw.beds, raw.baths, raw.sqft,
        concat_ws(',', if(typed.price IS NULL, 'price', NULL), if(typed.beds IS NULL, 'beds', NULL),
                  if(typed.baths IS NULL, 'baths', NULL), if(typed.sqft IS NULL, 'sqft', NULL))
            AS failed_columns
    FROM listings AS raw JOIN {PARSED} AS typed USING (listing_id)
    WHERE failed_columns <> ''"""

UNREADABLE_VALUES = f"""
    SELECT column_name, raw_text, count(*) AS n_listings
    FROM listings UNPIVOT (raw_text FOR column_name IN (price, beds, baths, sqft, days_on_market))
    WHERE if(column_name = 'price', {price("raw_text")}, {number("raw_text")}) IS NULL
      AND NOT (column_name = 'days_on_market' AND raw_text = 'Listed')
    GROUP BY ALL"""

CLEANING_REPORT = f"""
    SELECT (SELECT count(*) FROM listings) AS n_input,
           (SELECT count(*) FROM listings) - count(*) AS n_removed,
           count(*) AS n_clean, min(price) AS min_price, max(price) AS max_price,
           avg(price) AS mean_price, median(price) AS median_price
    FROM {CLEAN}"""

STATUS_CODES = _status_codes("listings")

_INPUT_NAMES = [name.strip() for name in MODEL_INPUTS.split(",")]
_IMPUTED_INPUTS = ", ".join(
    f"coalesce({c}, median({c}) OVER ())::DOUBLE AS {c}" for c in _INPUT_NAMES
)

PREPARE_MODEL_MATRIX = (
    f"SELECT listing_id, {_IMPUTED_INPUTS}, price FROM ({PREPROCESS_LISTINGS})"
)

_MEDIANS = " UNION ALL ".join(
    f"SELECT '{name}', median({name}), count({name}) FROM feature"
    for name in _INPUT_NAMES
)

FEATURE_STATE = f"""
    WITH feature AS ({PREPROCESS_LISTINGS})
    SELECT 'luxury_threshold' AS name, quantile_cont(price, 0.75) AS fitted_value,
           count(price) AS n_values
    FROM {PARSED}
    UNION ALL {_MEDIANS}"""
