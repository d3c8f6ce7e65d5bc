"""Feature expressions derived from a home's beds, baths, area, days on market and status.

Training and serving use slightly different formulas for homes without baths, rooms or area, and
for the status code. Stored models were trained and are served that way, so both sets are kept;
``train_serve_skew`` and ``score_requests_consistent`` quantify the resulting skew.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rooftree.functions.numbers import flag

# Raw features shared by listings and requests.
BASE_FEATURES = ("beds", "baths", "sqft", "days_on_market")

# Input features of the price model, in their stored order.
MODEL_INPUTS = (
    "beds",
    "baths",
    "sqft",
    "days_on_market",
    "status_encoded",
    "bed_bath_ratio",
    "total_rooms",
    "sqft_per_room",
    "is_new_listing",
    "days_on_market_log",
    "size_category_encoded",
    "is_luxury",
    "bed_sqft_interaction",
    "bath_sqft_interaction",
)

# Size categories and their inclusive upper bounds in square feet. The last is unbounded.
SIZE_CATEGORIES = ("Small", "Medium", "Large", "XLarge")
SIZE_EDGES = (1500, 2500, 3500)

# The status of a home that is for sale.
ACTIVE = "ACTIVE"


def training_feature_exprs() -> dict[str, Column]:
    """Return the training features that depend only on the listing and need no fitted state."""
    beds = F.col("beds")
    baths = F.col("baths")
    sqft = F.col("sqft")
    return _common_feature_exprs() | {
        "bed_bath_ratio": beds / F.when(baths == 0, 0.5).otherwise(baths),
        "sqft_per_room": sqft / F.when(beds + baths == 0, 1.0).otherwise(beds + baths),
        "size_category_encoded": F.when(sqft > 0, size_code()).otherwise(-1),
    }


def descriptive_feature_exprs() -> dict[str, Column]:
    """Return the listing features that are used in reports but not by the model."""
    category = F.get(F.lit(list(SIZE_CATEGORIES)), size_code())
    return {
        "price_per_sqft": F.try_divide("price", "sqft"),
        "size_category": F.when(F.col("sqft") > 0, category),
    }


def serving_feature_exprs() -> dict[str, Column]:
    """Return all model inputs as computed at serving time, in order and cast to double.

    A request has no price, so its luxury flag is 0.
    """
    beds, baths, sqft = (
        F.col(name).cast("double") for name in ("beds", "baths", "sqft")
    )
    derived = _common_feature_exprs() | {
        "status_encoded": ~F.col("status").eqNullSafe(ACTIVE),
        "bed_bath_ratio": beds / _positive_or_one(baths),
        "sqft_per_room": sqft / _positive_or_one(beds + baths),
        "size_category_encoded": size_code(),
        "is_luxury": F.lit(0),
    }
    return {
        name: derived.get(name, F.col(name)).cast("double") for name in MODEL_INPUTS
    }


def size_code() -> Column:
    """Return the size category index: the number of ``SIZE_EDGES`` that ``sqft`` exceeds."""
    return sum((F.col("sqft") > edge).cast("int") for edge in SIZE_EDGES)


def _common_feature_exprs() -> dict[str, Column]:
    beds, baths, sqft, days = (F.col(name).cast("double") for name in BASE_FEATURES)
    return {
        "total_rooms": beds + baths,
        "is_new_listing": flag(days <= 1),
        "days_on_market_log": F.log1p(days),
        "bed_sqft_interaction": beds * sqft,
        "bath_sqft_interaction": baths * sqft,
    }


def _positive_or_one(divisor: Column) -> Column:
    return F.when(divisor > 0, divisor).otherwise(1.0)
