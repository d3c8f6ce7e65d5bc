"""DuckDB SQL for the expected output table after the request stream is fully processed."""

from rooftree.plans.inputs_sql import PREDICTION_COLUMNS, validate_requests
from rooftree.plans.serving_sql import SCORE_REQUESTS

SCORE_REQUESTS_STREAM = f"""
    SELECT request_id, received_at, outcome, {PREDICTION_COLUMNS}
    FROM {validate_requests("price_requests")} LEFT JOIN ({SCORE_REQUESTS}) USING (request_id)"""
