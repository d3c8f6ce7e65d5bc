"""DuckDB SQL reference queries for the error reports on logged predictions."""

METRICS = """
    avg((prediction - price) ** 2) AS mse,
    CASE WHEN count(*) = 1 THEN NULL
         WHEN count(DISTINCT price) = 1 THEN bool_and(prediction = price)::DOUBLE
         ELSE 1 - mse / var_pop(price) END AS r2,
    avg(abs(prediction - price)) AS mae,
    100 * avg(abs((prediction - price) / nullif(price, 0))) AS mape"""

STATISTICS = """
    avg(prediction - price) AS mean_error,
    median(abs(prediction - price)) AS median_abs_error,
    quantile_cont(abs(prediction - price), 0.95) AS p95_abs_error,
    max(abs(prediction - price)) AS max_error,
    100 * avg(abs(prediction - price) / nullif(price, 0)) AS mape"""

_FINITE_PREDICTIONS = (
    "(FROM logged_predictions WHERE isfinite(price) AND isfinite(prediction))"
)
TEST_PREDICTIONS = f"(FROM {_FINITE_PREDICTIONS} WHERE phase = 'test')"

PREDICTION_ERRORS = f"""
    SELECT prediction_id, run_id, prediction - price AS error, abs(error) AS abs_error,
           100 * abs_error / nullif(price, 0) AS percent_error,
           row_number() OVER (PARTITION BY run_id ORDER BY abs_error DESC, prediction_id)
               AS error_rank
    FROM {TEST_PREDICTIONS}"""

REGRESSION_METRICS = f"""
    SELECT run_id, phase, count(*) AS n_rows, {METRICS}
    FROM {_FINITE_PREDICTIONS} WHERE phase IN ('train', 'test') GROUP BY run_id, phase"""

ERROR_STATISTICS = f"SELECT run_id, count(*) AS n_rows, {STATISTICS} FROM {TEST_PREDICTIONS} GROUP BY run_id"

ERROR_BY_PRICE_BAND = f"""
    SELECT run_id, ['Low', 'Med-Low', 'Medium', 'Med-High', 'High'][band_no + 1] AS price_band,
           band_no, count(*) AS n_rows,
           100 * avg(abs(prediction - price) / nullif(price, 0)) AS mape
    FROM (
        SELECT *, min(price) OVER run AS lowest, max(price) OVER run - lowest AS span,
               if(span = 0, 2, greatest(0, least(4, ceil(5 * (price - lowest) / span) - 1)))::INT
                   AS band_no
        FROM {TEST_PREDICTIONS} WINDOW run AS (PARTITION BY run_id))
    GROUP BY run_id, band_no"""

CV_SUMMARY = f"""
    WITH fold AS (
        SELECT run_id, candidate_no, avg((prediction - price) ** 2) AS score
        FROM {_FINITE_PREDICTIONS}
        WHERE phase = 'cv' AND candidate_no IS NOT NULL AND fold IS NOT NULL
        GROUP BY run_id, candidate_no, fold),
    candidate AS (
        SELECT run_id, candidate_no, count(*)::INT AS n_folds, avg(score) AS cv_mse,
               stddev_pop(score) AS cv_std, min(avg(score)) OVER (PARTITION BY run_id) AS lowest
        FROM fold GROUP BY run_id, candidate_no)
    SELECT * EXCLUDE (lowest),
           candidate_no = min(candidate_no) FILTER (cv_mse - lowest <= 1e-9 * lowest)
               OVER (PARTITION BY run_id) AS is_best
    FROM candidate"""
