"""Read a PostgreSQL table over JDBC in parallel, partitioned by key range."""

import os
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

# The environment variables that hold the connection settings.
_ENV_VARS = {
    "host": "DB_HOSTNAME",
    "port": "DB_PORT",
    "user": "DB_USERNAME",
    "password": "DB_PASSWORD",
    "name": "DB_NAME",
}
_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?")


@dataclass(frozen=True)
class Database:
    """Connection settings. The PostgreSQL JDBC driver must be on Spark's classpath."""

    host: str
    name: str
    user: str
    password: str = field(default="", repr=False)
    port: str = "5432"

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> "Database | None":
        """Load connection settings from environment variables, or return None if no host is set."""
        settings = {
            key: value
            for key, name in _ENV_VARS.items()
            if (value := environment.get(name))
        }
        if "host" not in settings:
            return None
        if missing := [
            _ENV_VARS[key] for key in ("name", "user") if key not in settings
        ]:
            raise ValueError(
                f"{_ENV_VARS['host']} is set, but not {' and '.join(missing)}."
            )
        return cls(**settings)

    def read(
        self, spark: SparkSession, table: str, key: str, n_partitions: int = 32
    ) -> DataFrame:
        """Read all of ``table``, range-partitioned on the integer column ``key``.

        Falls back to a single connection if the table does not have that column.
        """
        for identifier in (table, key):
            if not _IDENTIFIER_PATTERN.fullmatch(identifier):
                raise ValueError(f"{identifier!r} is not a plain table or column name.")
        unpartitioned_df = self._load(spark, dbtable=table)
        if key not in unpartitioned_df.columns:
            return unpartitioned_df
        bounds_query = (
            f"SELECT min({key}) AS lowest, max({key}) AS highest FROM {table}"
        )
        lower_bound, upper_bound = self._load(spark, query=bounds_query).first()
        if lower_bound is None:
            return unpartitioned_df
        return self._load(
            spark,
            dbtable=table,
            partitionColumn=key,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=n_partitions,
        )

    def _load(self, spark: SparkSession, **options: str | int) -> DataFrame:
        return spark.read.load(
            format="jdbc",
            url=f"jdbc:postgresql://{self.host}:{self.port}/{quote(self.name, safe='')}",
            driver="org.postgresql.Driver",
            user=self.user,
            password=self.password,
            # Without a fetch size, PostgreSQL returns an entire partition at once.
            fetchsize=10_000,
            **options,
        )
