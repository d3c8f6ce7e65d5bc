"""Tests for the JDBC source. They use dummy credentials and need no running database."""

import pytest

from rooftree.plans.ingest import extract_listings
from rooftree.sources.database import Database

ENVIRONMENT = {
    "DB_HOSTNAME": "db.example",
    "DB_PORT": "6543",
    "DB_USERNAME": "reader",
    "DB_PASSWORD": "made-up",
    "DB_NAME": "homes & more",
}


def test_from_environment_returns_none_without_hostname():
    assert Database.from_environment(ENVIRONMENT | {"DB_HOSTNAME": ""}) is None


def test_from_environment_reports_missing_settings():
    with pytest.raises(ValueError, match="DB_NAME and DB_USERNAME"):
        Database.from_environment({"DB_HOSTNAME": "db.example"})


def test_repr_hides_password():
    assert "made-up" not in repr(Database.from_environment(ENVIRONMENT))


def test_read_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(ValueError, match="not a plain table"):
        Database.from_environment(ENVIRONMENT).read(
            spark, "listings; SELECT 1", "listing_id"
        )
