"""Price bins, the 80/20 train/test split and cross-validation folds.

Listings are assigned by a hash of the seed and ``listing_id``, so results do not depend on row
order, partitioning or task retries. Distinct ids have distinct hashes, so subsets of exact sizes
need no full sort: it is enough to find the hash cutoffs between them. With ``by``, each group is
split independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.numbers import explode_range, flag, integer_divide
from rooftree.operators.joins import Lookup, join_summaries
from rooftree.operators.quantiles import Tally, hashes_at_positions
from rooftree.session import checkpoint_with_metrics, written

SEED = 42
TRAIN, TEST = "train", "test"

# One listing in five is held out. Bin and fold counts scale with the row count, up to five each.
TEST_SIZE_DIVISOR = 5
MAX_BINS, ROWS_PER_BIN = 5, 10
MIN_FOLDS, MAX_FOLDS = 2, 5
ROWS_PER_ADDITIONAL_FOLD = {"eval_fold": 10, "tuning_fold": 20}


def holdout_size(n_rows: Column) -> Column:
    """Return the test set size: a fifth of the rows, rounded up."""
    return integer_divide(n_rows + (TEST_SIZE_DIVISOR - 1), TEST_SIZE_DIVISOR)


def fold_count(n_train: Column, fold_col: str) -> Column:
    """Return the number of folds for ``fold_col``, either ``eval_fold`` or ``tuning_fold``."""
    n_additional = integer_divide(n_train, ROWS_PER_ADDITIONAL_FOLD[fold_col])
    return F.least(MIN_FOLDS + n_additional, F.lit(MAX_FOLDS)).cast("int")


def compute_price_bins(listings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the price quantile bins with their edges and sizes. Equal prices share a bin."""
    bins = _compute_strata(listings, by).withColumn(
        "price_bin", explode_range(F.size("edges") - 1)
    )
    return bins.select(
        *by,
        "price_bin",
        F.get("edges", "price_bin").alias("lower_edge"),
        F.get("edges", F.col("price_bin") + 1).alias("upper_edge"),
        _count_in_bin("rows_before").alias("n_listings"),
    )


def split(listings: DataFrame, by: Sequence[str] = (), seed: int = SEED) -> DataFrame:
    """Add ``price_bin`` and a stratified ``subset``. A bin's lowest hashes fill its test quota."""
    # Most passes need only the id and price, so writing a table lets them prune the other columns.
    listings, metrics = checkpoint_with_metrics(listings, written)
    listing_hash = _listing_hash(seed)
    price_bin = _price_bin()
    n_rows = F.col("n_values")
    # Round the cumulative count so each bin's quota is within one row of its proportional share
    # and the total is exact.
    n_test = holdout_size(n_rows).cast("decimal(19,0)")
    cumulative_quotas = F.transform(
        "rows_before", lambda n: integer_divide(n * n_test, n_rows)
    )
    strata = _compute_strata(listings, by).select(
        *by, "edges", cumulative_quotas.alias("tests_before")
    )
    strata = Lookup(strata, by)

    binned_df = strata.attach(listings).withColumn("price_bin", price_bin)
    max_test_hashes = hashes_at_positions(
        binned_df.withColumn("quota", _count_in_bin("tests_before")),
        listing_hash,
        [*by, "price_bin", "quota"],
        {"lot": F.col("quota") - 1},
        metrics["n_rows"],
    )
    cutoff_exprs = [
        F.max(F.when(F.col("price_bin") == i, F.col("lot"))) for i in range(MAX_BINS)
    ]
    max_test_hashes = max_test_hashes.groupBy(*by).agg(
        F.array(*cutoff_exprs).alias("last_lots")
    )

    cutoffs = Lookup(
        join_summaries(by, strata.table.drop("tests_before"), max_test_hashes), by
    )
    subset = F.when(listing_hash <= F.get("last_lots", "price_bin"), TEST).otherwise(
        TRAIN
    )
    return (
        cutoffs.attach(listings)
        .withColumn("price_bin", price_bin)
        .select(*listings.columns, "price_bin", subset.alias("subset"))
    )


def with_folds(
    train_df: DataFrame, by: Sequence[str] = (), seed: int = SEED
) -> DataFrame:
    """Add ``eval_fold`` and ``tuning_fold`` as evenly sized ranges of the same hash ordering."""
    # Rehash, because the test split removed the lowest hashes, up to a different cutoff per bin.
    fold_hash = F.xxhash64(_listing_hash(seed))
    n_rows = F.col("n_values")
    later_folds = range(1, MAX_FOLDS)
    start_positions = {}
    for fold_col in ROWS_PER_ADDITIONAL_FOLD:
        n_folds = fold_count(n_rows, fold_col)
        fold_size, remainder = integer_divide(n_rows, n_folds), n_rows % n_folds
        start_positions |= {
            f"{fold_col}_{i}": i * fold_size + F.least(F.lit(i), remainder)
            for i in later_folds
        }
    fold_exprs = [
        sum(flag(fold_hash >= F.col(f"{fold_col}_{i}")) for i in later_folds).alias(
            fold_col
        )
        for fold_col in ROWS_PER_ADDITIONAL_FOLD
    ]
    cutoffs = Lookup(hashes_at_positions(train_df, fold_hash, by, start_positions), by)
    return cutoffs.attach(train_df).select(*train_df.columns, *fold_exprs)


def assign_hash_split(seed: int = SEED) -> Column:
    """Assign ``train`` or ``test``, about 80/20, using only the seed and ``listing_id``."""
    return F.when(
        F.pmod(_listing_hash(seed), F.lit(TEST_SIZE_DIVISOR)) == 0, TEST
    ).otherwise(TRAIN)


def _listing_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "listing_id")


def _compute_strata(listings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's ``n_values``, bin ``edges`` and cumulative counts ``rows_before``."""
    n_values = F.col("n_values")
    n_bins = F.greatest(
        F.least(integer_divide(n_values, ROWS_PER_BIN), F.lit(MAX_BINS)), F.lit(1)
    )
    # Divide last to keep integer positions exact, so their edges equal an actual price.
    positions = {
        f"cut_{i}": F.least((n_values - 1) * i / n_bins, n_values - 1)
        for i in range(MAX_BINS + 1)
    }
    cuts = F.col("cuts")
    # A single distinct price produces one bin, with both edges at that price.
    upper_cuts = F.when(F.size(cuts) > 1, F.slice(cuts, 2, MAX_BINS)).otherwise(cuts)
    return (
        Tally(listings, "price", by)
        .cuts_at(positions)
        .withColumn("cuts", F.array_distinct(F.array(*positions)))
        .select(
            *by,
            "n_values",
            F.array_prepend(upper_cuts["value"], cuts[0]["value"]).alias("edges"),
            F.array_prepend(upper_cuts["n_up_to"], 0).alias("rows_before"),
        )
    )


def _count_in_bin(cumulative_col: str) -> Column:
    return F.get(cumulative_col, F.col("price_bin") + 1) - F.get(
        cumulative_col, "price_bin"
    )


def _price_bin() -> Column:
    return sum(flag(F.col("price") > F.get("edges", i)) for i in range(1, MAX_BINS))
