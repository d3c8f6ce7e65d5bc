"""DuckDB SQL equivalents of the intake jobs."""

from rooftree.plans.inputs_sql import (
    ACCEPTED,
    CLEAN,
    VALIDATED,
    MODEL_INPUTS,
    REQUEST_SERVING_FEATURES,
)

REQUEST_INTAKE = f"""
    SELECT request_id, outcome, failed_field, accepted.* EXCLUDE (request_id, received_at)
    FROM {VALIDATED} LEFT JOIN {ACCEPTED} AS accepted USING (request_id)"""

REFUSED_REQUESTS = f"""
    SELECT request_id, outcome, failed_field,
        failed_field || CASE
            WHEN outcome = 'missing' THEN ' is required'
            WHEN failed_field = 'baths' THEN ' must be a number'
            WHEN failed_field = 'days_on_market' THEN ' must be a whole number from 0 up'
            ELSE ' must be a whole number' END AS reason,
        beds, baths, sqft, days_on_market, status
    FROM {VALIDATED} WHERE outcome <> 'ok'"""

REQUEST_RANGE_CHECK = f"""
    SELECT request_id,
        beds BETWEEN 1 AND 10 AS beds_ok,
        baths BETWEEN 1 AND 10 AND baths * 2 = floor(baths * 2) AS baths_ok,
        sqft BETWEEN 500 AND 10000 AS sqft_ok,
        days_on_market BETWEEN 0 AND 365 AS days_ok,
        beds_ok AND baths_ok AND sqft_ok AND days_ok AS within_limits
    FROM {ACCEPTED}"""

SERVING_FEATURES = f"SELECT request_id, {MODEL_INPUTS} FROM {REQUEST_SERVING_FEATURES}"

REQUEST_DRIFT = " UNION ALL ".join(f"""SELECT '{name}' AS characteristic, *,
            (SELECT median({name}::DOUBLE) FROM {ACCEPTED}) AS request_median,
            (SELECT count(*) FROM {ACCEPTED}) AS n_requests,
            (SELECT count(*) FROM {ACCEPTED} WHERE {name} NOT BETWEEN listing_min AND listing_max)
                AS n_outside
        FROM (SELECT min({name}) AS listing_min, median({name}) AS listing_median,
                     max({name}) AS listing_max
              FROM {CLEAN})""" for name in ("beds", "baths", "sqft", "days_on_market"))
