"""Shared DuckDB SQL fragments, defined over views named after the source tables."""

MODEL_INPUTS = """beds, baths, sqft, days_on_market, status_encoded, bed_bath_ratio, total_rooms,
    sqft_per_room, is_new_listing, days_on_market_log, size_category_encoded, is_luxury,
    bed_sqft_interaction, bath_sqft_interaction"""

IS_CLEAN = (
    "price IS NOT NULL AND beds IS NOT NULL AND baths IS NOT NULL AND sqft IS NOT NULL"
)

_WHITESPACE_PATTERN = r"[ \t\n\v\f\r]*"


def number(expr: str) -> str:
    pattern = rf"^{_WHITESPACE_PATTERN}([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?){_WHITESPACE_PATTERN}$"
    value = f"TRY_CAST(regexp_extract({expr}, '{pattern}', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def parse_integer(expr: str) -> str:
    return rf"TRY_CAST(regexp_extract({expr}, '^{_WHITESPACE_PATTERN}([+-]?\d+){_WHITESPACE_PATTERN}$', 1) AS BIGINT)"


def price(expr: str) -> str:
    return number(f"translate({expr}, '$,', '')")


def parsed(listings: str) -> str:
    return f"""(
        SELECT * REPLACE (
            {price("price")} AS price,
            {number("beds")} AS beds,
            {number("baths")} AS baths,
            {number("sqft")} AS sqft,
            coalesce({number("days_on_market")}, 0) AS days_on_market)
        FROM {listings})"""


def validate_requests(requests: str) -> str:
    """Build SQL that adds the validation outcome and a ``typed`` struct of parsed fields."""
    return f"""(
        SELECT *,
            CASE WHEN typed.beds IS NULL THEN 'beds'
                 WHEN typed.baths IS NULL THEN 'baths'
                 WHEN typed.sqft IS NULL THEN 'sqft'
                 WHEN coalesce(typed.days_on_market, -1) < 0 THEN 'days_on_market'
            END AS failed_field,
            CASE WHEN failed_field IS NULL THEN 'ok'
                 WHEN failed_field = 'beds' AND beds IS NULL
                   OR failed_field = 'baths' AND baths IS NULL
                   OR failed_field = 'sqft' AND sqft IS NULL THEN 'missing'
                 ELSE 'invalid'
            END AS outcome
        FROM (
            SELECT *, struct_pack(
                beds := {parse_integer("beds")},
                baths := {number("baths")},
                sqft := {parse_integer("sqft")},
                days_on_market := {parse_integer("coalesce(days_on_market, '0')")},
                status := coalesce(status, 'ACTIVE')) AS typed
            FROM {requests}))"""


def with_serving_features(relation: str) -> str:
    """Build SQL that adds the serving-time features to ``relation``."""
    return f"""(
        SELECT *,
            if(status = 'ACTIVE', 0, 1)::DOUBLE AS status_encoded,
            if(baths > 0, beds / baths, beds) AS bed_bath_ratio,
            beds + baths AS total_rooms,
            if(total_rooms > 0, sqft / total_rooms, sqft) AS sqft_per_room,
            (days_on_market <= 1)::DOUBLE AS is_new_listing,
            ln(1 + days_on_market) AS days_on_market_log,
            (CASE WHEN sqft <= 1500 THEN 0 WHEN sqft <= 2500 THEN 1 WHEN sqft <= 3500 THEN 2
                  ELSE 3 END)::DOUBLE AS size_category_encoded,
            0::DOUBLE AS is_luxury,
            beds * sqft AS bed_sqft_interaction,
            baths * sqft AS bath_sqft_interaction
        FROM (
            SELECT * REPLACE (beds::DOUBLE AS beds, sqft::DOUBLE AS sqft,
                              days_on_market::DOUBLE AS days_on_market)
            FROM {relation}))"""


LATEST_TREES = (
    "(FROM forest_trees WHERE model_id = (SELECT max(model_id) FROM forest_trees))"
)


def predict_per_tree(relation: str, key: str, trees: str = LATEST_TREES) -> str:
    """Build SQL that predicts a price per row and tree by traversing from root to leaf."""
    feature_names = [name.strip() for name in MODEL_INPUTS.split(",")]
    feature_cases = " ".join(
        f"WHEN '{name}' THEN home.{name}" for name in feature_names
    )
    return f"""(
        WITH RECURSIVE
        home AS MATERIALIZED (SELECT {key}, {MODEL_INPUTS} FROM {relation}),
        node AS MATERIALIZED (
            SELECT model_id, tree_id, unnest(range(len(nodes))) AS place,
                   unnest(nodes, recursive := true)
            FROM {trees}),
        walk AS (
            SELECT {key}, tree_id, place FROM home, node WHERE place = 0
            UNION ALL
            SELECT {key}, tree_id,
                   if(coalesce(CASE feature {feature_cases} END, 0) <= threshold,
                      left_child, right_child)
            FROM walk JOIN node USING (tree_id, place) JOIN home USING ({key})
            WHERE feature IS NOT NULL)
        SELECT {key}, model_id, tree_id, mean_price
        FROM walk JOIN node USING (tree_id, place)
        WHERE feature IS NULL)"""


PREDICTION_COLUMNS = "predicted_price, ci_low, ci_high, prediction_std"


def predict_prices(relation: str, key: str, trees: str = LATEST_TREES) -> str:
    return f"""(
        SELECT {key}, model_id,
            avg(mean_price) AS predicted_price,
            stddev_pop(mean_price) AS prediction_std,
            predicted_price - 1.96 * prediction_std AS ci_low,
            predicted_price + 1.96 * prediction_std AS ci_high
        FROM {predict_per_tree(relation, key, trees)}
        GROUP BY {key}, model_id)"""


PARSED = parsed("listings")
CLEAN = f"(FROM {PARSED} WHERE {IS_CLEAN})"
LISTING_SERVING_FEATURES = with_serving_features(
    f"(FROM {CLEAN} WHERE days_on_market > -1)"
)

VALIDATED = validate_requests("(SELECT DISTINCT * FROM price_requests)")
ACCEPTED = (
    f"(SELECT request_id, received_at, typed.* FROM {VALIDATED} WHERE outcome = 'ok')"
)
REQUEST_SERVING_FEATURES = with_serving_features(ACCEPTED)
