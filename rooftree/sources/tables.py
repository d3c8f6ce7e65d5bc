"""Batch and streaming readers for source tables, and the writer for job outputs."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rooftree.session import new_scratch_path, run_in_parallel
from rooftree.sources.stored import StoredTable, matching_paths

log = logging.getLogger(__name__)

_LOGGED_ROWS = 20
_RAW_HOME_SCHEMA = (
    "beds string, baths string, sqft string, days_on_market string, status string"
)

# Streaming file sources do not infer schemas, so streamed tables declare theirs explicitly.
STREAM_SCHEMAS = {
    "listing_changes": (
        "change_id bigint, listing_id bigint, changed_at timestamp, is_delete boolean, "
        f"price string, {_RAW_HOME_SCHEMA}, market_id bigint"
    ),
    "price_requests": f"request_id bigint, received_at timestamp, {_RAW_HOME_SCHEMA}",
    "form_posts": "post_id bigint, received_at timestamp, http_method string, body string",
    "logged_predictions": (
        "prediction_id bigint, run_id bigint, logged_at timestamp, phase string, "
        "candidate_no int, fold int, price double, prediction double"
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the stored table ``name`` from ``folder``, falling back to ``name.parquet``.

    This lets one job's target serve as the next job's source.
    """
    table = StoredTable(spark, folder, name)
    if table.exists():
        return table.read()
    if not matching_paths(spark, f"{table.path}.parquet"):
        raise FileNotFoundError(f"There is no table {name} in {folder}.")
    return spark.read.parquet(f"{table.path}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read ``name.parquet`` as a stream. It may be a single file or a landing directory."""
    reader = spark.readStream.schema(STREAM_SCHEMAS[name])
    # The braces make the path a glob; a plain path would have to be a directory.
    path = f"{folder.rstrip('/')}/{{{name}.parquet}}"
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


class Target:
    """A job's output directory. Defaults to a new scratch path in the shared directory."""

    def __init__(self, spark: SparkSession, folder: str | None):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark)
        log.info("Writing to %s", self.folder)

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, self.folder, name)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table and return it, read back from storage."""
        return self.table(name).replace(df)

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently and return them, read back from storage."""
        writes = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_in_parallel(self.spark, *writes)))

    def report(self, **reports: DataFrame) -> dict[str, DataFrame]:
        """Write small report tables with ``write_all`` and log their first rows."""
        stored_reports = self.write_all(**reports)
        if log.isEnabledFor(logging.INFO):
            for name, df in stored_reports.items():
                for row in df.take(_LOGGED_ROWS):
                    log.info("%s: %s", name, row.asDict())
        return stored_reports
