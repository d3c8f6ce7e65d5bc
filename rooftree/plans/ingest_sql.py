"""DuckDB SQL equivalents of the ingest jobs."""

EXTRACT_LISTINGS = "SELECT * FROM listings"

LISTINGS_PREVIEW = "SELECT * FROM listings ORDER BY listing_id LIMIT 5"

_COLUMNS = "listing_id price beds baths sqft days_on_market status market_id address remarks scraped_at"

LISTINGS_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS column_no, count(*) AS n_rows,
               count(*) - count({name}) AS n_null, count(DISTINCT {name}) AS n_distinct
        FROM listings""" for position, name in enumerate(_COLUMNS.split(), start=1)
)

MERGE_LISTING_CHANGES = """
    SELECT listing_id, price, beds, baths, sqft, days_on_market, status, market_id,
           change_id AS last_change_id
    FROM (FROM listing_changes UNION ALL BY NAME FROM listings)
    QUALIFY row_number() OVER (
            PARTITION BY listing_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
        AND is_delete IS NOT TRUE"""
