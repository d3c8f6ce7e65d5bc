"""Tests for lookup joins and row numbering on skewed keys."""

import re

import pytest
from pyspark.sql import functions as F

from rooftree.operators.joins import Lookup


@pytest.fixture
def rows(spark):
    return spark.range(3000).selectExpr(
        "id", "nullif(if(id < 2000, 1, id % 7), 0) AS key"
    )


@pytest.fixture
def names(spark):
    return spark.createDataFrame(
        [(1, "hot"), (2, "cold"), (None, "none")], "key long, name string"
    )


def test_lookup_without_join_key_attaches_to_every_row(rows, names):
    assert (
        Lookup(names.agg(F.max("name").alias("last"))).attach(rows).first()["last"]
        == "none"
    )
    assert Lookup(names.select("name").limit(0)).attach(rows).first()["name"] is None
