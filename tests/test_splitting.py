"""Tests that train/test splits and folds are exactly sized, unbiased and independent of partitioning."""

import math
import random
from collections import Counter

import pandas as pd
import pytest

from rooftree.operators.splitting import compute_price_bins, split, with_folds
from rooftree.plans.splitting_sql import PRICE_QUANTILE_BINS
from rooftree.session import BROADCAST_BYTES, WINDOW_ROWS
from rooftree.sources.tables import read_table


def assert_stratified(pdf: pd.DataFrame) -> None:
    is_test = pdf.subset == "test"
    n_test = math.ceil(len(pdf) / 5)
    assert is_test.sum() == n_test
    for _, bin_is_test in is_test.groupby(pdf.price_bin):
        assert abs(bin_is_test.sum() - len(bin_is_test) * n_test / len(pdf)) < 1


def assert_valid_folds(train_pdf: pd.DataFrame) -> None:
    for fold_col, step in (("eval_fold", 10), ("tuning_fold", 20)):
        n_folds = min(5, len(train_pdf) // step + 2)
        assert Counter(train_pdf[fold_col]) == Counter(
            i % n_folds for i in range(len(train_pdf))
        )
    assert train_pdf.sort_values(
        ["eval_fold", "tuning_fold"]
    ).tuning_fold.is_monotonic_increasing


@pytest.fixture(scope="module")
def towns(spark):
    """Return listings for markets of every size up to 80, a skewed market and a single-price market."""
    rng = random.Random(4)
    sizes = [*range(1, 81), 2000]
    homes = [(size, 1e5 * rng.randint(1, 9)) for size in sizes for _ in range(size)]
    homes += [(0, 3e5)] * 70
    rows = [(listing_id, *home) for listing_id, home in enumerate(homes)]
    return spark.createDataFrame(rows, "listing_id long, market_id long, price double")


def test_duplicate_bin_edges_are_merged(spark):
    prices = [1.0, 1.0, 1.0, 1.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0] * 5
    bins = sorted(
        compute_price_bins(
            spark.createDataFrame(pd.DataFrame({"price": prices}))
        ).collect()
    )
    assert [row.upper_edge for row in bins] == pytest.approx([2.4, 4.2, 6])
    assert [row.n_listings for row in bins] == [30, 10, 10]


@pytest.mark.parametrize("bounds", [{}, {WINDOW_ROWS: 60, BROADCAST_BYTES: 0}])
def test_split_and_fold_sizes_are_exact_for_every_market_size(towns, configure, bounds):
    configure(bounds)
    split_df = split(towns, ["market_id"])
    assert split_df.count() == towns.count()
    for _, market_pdf in split_df.toPandas().groupby("market_id"):
        assert_stratified(market_pdf)
    train_df = with_folds(split_df.where("subset = 'train'"), ["market_id"])
    for _, market_pdf in train_df.toPandas().groupby("market_id"):
        assert_valid_folds(market_pdf)


def test_different_seeds_produce_different_splits(towns):
    assert not split(towns, seed=1).exceptAll(split(towns)).isEmpty()
