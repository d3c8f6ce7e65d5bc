"""Jobs that extract listings from the source and keep the snapshot up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.operators.changes import change_order, get_latest_changes
from rooftree.operators.cleaning import LISTING_COLUMNS
from rooftree.operators.exploration import profile
from rooftree.sources.database import Database
from rooftree.sources.tables import Target, read_table

PREVIEW_ROWS = 5
_MERGE_COLUMNS = (*LISTING_COLUMNS, "market_id")


def extract_listings(
    spark: SparkSession, source: str, target: str | None = None, key: str = "listing_id"
) -> DataFrame:
    """Write a snapshot of the raw listings to ``target`` for downstream jobs.

    Reads from the database configured in the environment, or from ``source`` if there is none. A
    missing ``listing_id`` column is taken from the unique integer column ``key``, or generated.
    """
    database = Database.from_environment()
    out = Target(spark, target)
    if database:
        listings = database.read(spark, "listings", key)
    else:
        listings = read_table(spark, source, "listings")
    if "listing_id" not in listings.columns:
        id_expr = (
            F.monotonically_increasing_id()
            if key == "listing_id"
            else F.col(key).cast("bigint")
        )
        listings = listings.select(id_expr.alias("listing_id"), "*")
    snapshot = out.write("listings", listings)

    shape = snapshot.agg(
        F.count("*").alias("n_rows"), F.lit(snapshot.columns).alias("columns")
    )
    out.report(listings_shape=shape, listings_preview=_get_preview_rows(snapshot))
    return snapshot


def listings_preview(spark: SparkSession, source: str) -> DataFrame:
    """Return the first five raw listings, ordered by ID."""
    return _get_preview_rows(read_table(spark, source, "listings"))


def listings_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return null and distinct counts for each column of the raw listings."""
    return profile(read_table(spark, source, "listings"))


def merge_listing_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the snapshot in ``target``, creating it if needed.

    Only changed listings are written. The job is idempotent and safe to rerun after a partial run.
    """
    snapshot = Target(spark, target).table("listings")
    if not snapshot.exists():
        snapshot.replace(read_table(spark, source, "listings"))
    changes = get_latest_changes(read_table(spark, source, "listing_changes"))
    columns = ["listing_id", *_MERGE_COLUMNS, "last_change_id"]
    snapshot.merge(
        changes.withColumn("last_change_id", F.col("change_id")),
        columns,
        version=change_order(),
        deleted=F.col("is_delete"),
    )
    return snapshot.read().select(columns)


def _get_preview_rows(listings: DataFrame) -> DataFrame:
    return listings.orderBy("listing_id").limit(PREVIEW_ROWS)
