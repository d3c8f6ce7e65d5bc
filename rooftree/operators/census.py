"""Frequency counts for preprocessing, computed in a single scan of the listings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.features import training_feature_exprs
from rooftree.operators.cleaning import is_clean, summarize_cleaning_from_counts
from rooftree.operators.quantiles import Tally
from rooftree.session import checkpoint_with_metrics

# Features that can be null in a clean listing: the log is undefined for days on market <= -1.
NULLABLE_INPUTS = ("days_on_market_log",)


class ListingFrequencies:
    """Value counts of price, status and nullable features, over all listings and clean listings."""

    def __init__(self, parsed: DataFrame, by: Sequence[str] = ()):
        self.parsed, self.by = parsed, list(by)

        def make_entry(
            name: str, value: Column | None = None, status: Column | None = None
        ) -> Column:
            fields = {"name": name, "value": value, "status": status}
            return F.struct(
                *(F.lit(expr).alias(field) for field, expr in fields.items())
            )

        entries = F.array(
            make_entry("price", F.col("price")),
            make_entry("status", status=F.col("status")),
            *(
                make_entry(name, training_feature_exprs()[name])
                for name in NULLABLE_INPUTS
            ),
        )
        self._counts, self._size = checkpoint_with_metrics(
            parsed.select(*by, is_clean().alias("is_clean"), F.inline(entries))
            .groupBy(*by, "name", "value", "status")
            .agg(F.count("*").alias("n_input"), F.count_if("is_clean").alias("n_clean"))
        )

    def prices(self) -> Tally:
        """Return value counts of all parsed prices, including listings that cleaning drops."""
        return self._tally(["price"], "n_input", self.by)

    def inputs_with_gaps(self) -> Tally:
        """Return value counts of the nullable features in clean listings, grouped by ``name``."""
        return self._tally(NULLABLE_INPUTS, "n_clean", [*self.by, "name"])

    def statuses(self) -> DataFrame:
        status_counts = self._counts.where(F.col("name") == "status")
        return status_counts.select(
            *self.by, "status", F.col("n_input").alias("n_listings")
        )

    def clean_counts(self) -> DataFrame:
        status_counts = self._counts.where(F.col("name") == "status")
        return status_counts.groupBy(*self.by).agg(F.sum("n_clean").alias("n_clean"))

    def cleaning_report(self) -> DataFrame:
        return summarize_cleaning_from_counts(
            self._tally(["price"], "n_clean", self.by)
        )

    def _tally(self, names: Sequence[str], count_column: str, by: list[str]) -> Tally:
        tally_exprs = {
            "value": F.when(F.col(count_column) > 0, F.col("value")),
            "n": F.when(F.col("value").isNotNull(), F.col(count_column)).otherwise(0),
        }
        counts = self._counts.where(F.col("name").isin(*names)).withColumns(tally_exprs)
        return Tally.of_counts(counts, by, self._size["n_rows"])
