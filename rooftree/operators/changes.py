"""Change data capture (CDC) for listings, handling late, out-of-order and duplicate events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.operators.joins import Lookup
from rooftree.session import checkpoint


def change_order() -> Column:
    """Return the sort key for changes: ``changed_at``, with ``change_id`` as the tiebreaker."""
    return F.struct("changed_at", "change_id")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per listing. Hot keys are partially aggregated before the shuffle."""
    values = F.struct(*changes.drop("listing_id").columns)
    latest = changes.groupBy("listing_id").agg(
        F.max_by(values, change_order()).alias("change")
    )
    return latest.select("listing_id", "change.*")


def merge_changes(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each listing's latest upsert or delete, keeping only columns common to both inputs."""
    changes = checkpoint(get_latest_changes(changes))
    common_columns = [name for name in listings.columns if name in changes.columns]
    changed_ids = Lookup(changes.select("listing_id"), ["listing_id"])
    unchanged = changed_ids.others(listings.select(common_columns))
    return unchanged.union(changes.where(~F.col("is_delete")).select(common_columns))
