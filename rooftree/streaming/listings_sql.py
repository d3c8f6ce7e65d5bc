"""DuckDB SQL query for the feature table after the change stream is fully processed."""

from rooftree.plans.ingest_sql import MERGE_LISTING_CHANGES
from rooftree.plans.inputs_sql import IS_CLEAN, PARSED, parsed
from rooftree.plans.preparation_sql import features

STREAM_LISTING_FEATURES = features(
    f"(FROM {parsed(f'({MERGE_LISTING_CHANGES})')} WHERE {IS_CLEAN})",
    "listing_id",
    PARSED,
)
