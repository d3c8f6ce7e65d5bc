"""DuckDB SQL queries for the monitoring metrics after their streams are fully processed."""

from rooftree.plans.evaluation_sql import TEST_PREDICTIONS
from rooftree.plans.inputs_sql import VALIDATED

STREAM_REQUEST_OUTCOMES = f"""
    SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
           count(*) AS n_requests,
           count(*) FILTER (outcome = 'ok') AS n_ok,
           count(*) FILTER (outcome = 'missing') AS n_missing,
           count(*) FILTER (outcome = 'invalid') AS n_invalid
    FROM {VALIDATED} GROUP BY hour_start"""

STREAM_ERROR_MONITOR = f"""
    SELECT (logged_at AT TIME ZONE 'UTC')::DATE AS log_date, count(*) AS n_rows,
           avg(miss) AS mean_error, avg(miss ** 2) AS mse, avg(abs(miss)) AS mae,
           max(abs(miss)) AS max_error, 100 * avg(abs(miss / nullif(price, 0))) AS mape
    FROM (SELECT *, prediction - price AS miss FROM {TEST_PREDICTIONS}) GROUP BY log_date"""
