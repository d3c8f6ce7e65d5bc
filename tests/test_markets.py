"""Tests for per-market forest models."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rooftree.forest.pricing import Forests
from rooftree.session import BROADCAST_NODES
from rooftree.sources.tables import read_table
from tests.tables import make_clean_listings, write_tables

MARKET_SIZES = {1: 150, 2: 70, 3: 20, 4: 3, 5: 2, None: 30}


@pytest.fixture(scope="module")
def towns(tmp_path_factory) -> str:
    listings = [{"listing_id": -1, "market_id": 6, "price": "Call"}]
    for market_id, size in MARKET_SIZES.items():
        listings += make_clean_listings(size, market_id, first_id=1000 * size)
    return write_tables(tmp_path_factory.mktemp("towns"), listings=listings)


def test_forests_are_split_by_size_before_node_lookup(spark, awkward, configure):
    configure({BROADCAST_NODES: 8})
    trees_df = read_table(spark, awkward, "market_trees").withColumnRenamed(
        "market_id", "model_id"
    )
    features_df = trees_df.select("model_id", F.lit(900.0).alias("sqft"))
    scored_df = Forests(trees_df, ["sqft"], may_broadcast=False).price(features_df)
    _, *lookup_subplans = (
        scored_df._jdf.queryExecution().optimizedPlan().toString().split("transform(")
    )
    assert len(lookup_subplans) == 2
    assert all(
        "Join Inner" in plan.partition("Relation")[0] for plan in lookup_subplans
    )
