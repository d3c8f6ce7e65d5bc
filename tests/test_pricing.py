"""Tests that each row gets its own prediction when rows are sorted and scored in batches."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rooftree.forest.pricing import Forests, TreeAggregator
from rooftree.sources.models import load_all_trees


@pytest.fixture
def homes(spark):
    """Return synthetic homes that cycle through seven distinct feature vectors."""
    sqft = (F.col("id") * 3 % 7) * 600.0
    return spark.range(0, 500, 1, 1).withColumns(
        {"beds": F.floor(sqft / 900) * 1.0, "sqft": sqft}
    )


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_duplicate_feature_vectors_are_scored_once(
    spark, awkward, homes, may_broadcast
):
    forests = Forests(load_all_trees(spark, awkward), ["beds", "sqft"], may_broadcast)
    row_counter = TreeAggregator(
        lambda _, traverser, values: np.full((len(values.T), 1), len(values.T), float)
    )
    assert [row.figures for row in forests.read(homes, row_counter).collect()] == [
        [7]
    ] * 500
