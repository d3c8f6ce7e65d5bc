"""DuckDB SQL queries for price quantile bins."""

from rooftree.plans.inputs_sql import CLEAN


def price_bins(prices_table: str) -> str:
    """Build a subquery that computes price bins per ``town`` from a table of towns and prices."""
    return f"""(
        WITH sorted AS (
            SELECT town, list(price ORDER BY price) AS prices, count(*) AS n,
                   greatest(1, least(5, n // 10)) AS q
            FROM {prices_table} GROUP BY town),
        edge AS (
            SELECT DISTINCT town,
                if(rest = 0, prices[place],
                   prices[place] + (prices[place + 1] - prices[place]) * (rest / q)) AS edge
            FROM (SELECT *, (n - 1) * i // q + 1 AS place, (n - 1) * i % q AS rest
                  FROM (SELECT *, unnest(range(q + 1)) AS i FROM sorted))),
        bin AS (
            SELECT town, (row_number() OVER upward - 1)::INT AS price_bin, edge AS lower_edge,
                   coalesce(lead(edge) OVER upward, edge) AS upper_edge
            FROM edge
            WINDOW upward AS (PARTITION BY town ORDER BY edge)
            QUALIFY price_bin = 0 OR lower_edge < upper_edge)
        SELECT town, price_bin, lower_edge, upper_edge,
               count(*) FILTER (price <= upper_edge AND (price > lower_edge OR price_bin = 0))
                   AS n_listings
        FROM bin JOIN {prices_table} USING (town)
        GROUP BY town, price_bin, lower_edge, upper_edge)"""


PRICE_QUANTILE_BINS = f"""
    SELECT * EXCLUDE (town) FROM {price_bins(f"(SELECT 0 AS town, price FROM {CLEAN})")}"""
