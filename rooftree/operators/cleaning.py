"""Parse scraped text into numeric columns and report the values that fail to parse."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rooftree.functions.numbers import finite_or_null, parse_number, strip_currency
from rooftree.operators.joins import join_summaries
from rooftree.operators.quantiles import Tally
from rooftree.session import with_pushdown_barrier

# A listing is clean if all of these columns are non-null after parsing.
REQUIRED_COLUMNS = ("price", "beds", "baths", "sqft")
NUMERIC_COLUMNS = (*REQUIRED_COLUMNS, "days_on_market")
LISTING_COLUMNS = (*NUMERIC_COLUMNS, "status")

# The source's placeholder for days on market on a listing's first day.
JUST_LISTED = "Listed"


def parse_numeric_columns(listings: DataFrame) -> DataFrame:
    """Parse numeric columns into finite doubles or nulls; unparseable days on market default to 0.

    Each column may be a string or already numeric. All rows and other columns are preserved.
    """
    if missing := [name for name in LISTING_COLUMNS if name not in listings.columns]:
        raise ValueError(f"The listings lack the needed columns: {', '.join(missing)}.")
    parsed_columns = {
        name: _parse_numeric_column(listings, name) for name in NUMERIC_COLUMNS
    }
    parsed_columns["days_on_market"] = F.coalesce(
        parsed_columns["days_on_market"], F.lit(0.0)
    )
    return listings.withColumns(parsed_columns)


def is_clean() -> Column:
    return reduce(and_, (F.col(name).isNotNull() for name in REQUIRED_COLUMNS))


def filter_clean(parsed: DataFrame) -> DataFrame:
    return with_pushdown_barrier(parsed, *REQUIRED_COLUMNS).where(is_clean())


def get_rejected_listings(listings: DataFrame) -> DataFrame:
    """Return the raw listings that fail cleaning, naming invalid columns in ``failed_columns``."""
    failures = [
        F.when(_parse_numeric_column(listings, name).isNull(), name)
        for name in REQUIRED_COLUMNS
    ]
    validated = listings.withColumn("failed_columns", F.concat_ws(",", *failures))
    return with_pushdown_barrier(validated, "failed_columns").where(
        F.col("failed_columns") != ""
    )


def count_unparseable_values(listings: DataFrame) -> DataFrame:
    """Count the occurrences of each unparseable value in each numeric column."""
    column = F.col("column_name")
    text = F.col("raw_text")
    number = parse_number(
        F.when(column == "price", strip_currency(text)).otherwise(text)
    )
    is_just_listed = (column == "days_on_market") & (text == JUST_LISTED)
    counts = (
        listings.select(*(F.col(name).cast("string") for name in NUMERIC_COLUMNS))
        .unpivot([], list(NUMERIC_COLUMNS), "column_name", "raw_text")
        .where(text.isNotNull() & ~is_just_listed)
        .groupBy("column_name", "raw_text")
        .agg(F.count("*").alias("n_listings"))
    )
    # Raw values repeat heavily, so aggregate first and parse each distinct value once.
    parsed = with_pushdown_barrier(counts.withColumn("number", number), "number")
    return parsed.where(F.col("number").isNull()).drop("number")


def summarize_cleaning(parsed: DataFrame) -> DataFrame:
    """Return one row with input, removed and clean counts, and statistics of the clean prices."""
    clean_price = F.when(is_clean(), F.col("price"))
    return summarize_cleaning_from_counts(
        Tally(parsed, clean_price, also=[F.count("*").alias("n_input")])
    )


def summarize_cleaning_from_counts(prices: Tally) -> DataFrame:
    """Summarize cleaning from a ``Tally`` of clean prices whose ``n_input`` counts all listings."""
    n_input, n_clean = (F.coalesce(F.sum(name), F.lit(0)) for name in ("n_input", "n"))
    totals = prices.counts.agg(
        n_input.alias("n_input"),
        (n_input - n_clean).alias("n_removed"),
        n_clean.alias("n_clean"),
        F.min("value").alias("min_price"),
        F.max("value").alias("max_price"),
        F.try_divide(F.sum(F.col("value") * F.col("n")), n_clean).alias("mean_price"),
    )
    return join_summaries(
        [], totals, prices.quantiles({"median_price": 0.5}).drop("n_values")
    )


def _parse_numeric_column(listings: DataFrame, name: str) -> Column:
    value = F.col(name)
    if not isinstance(listings.schema[name].dataType, StringType):
        return finite_or_null(value.cast("double"))
    return parse_number(strip_currency(value) if name == "price" else value)
