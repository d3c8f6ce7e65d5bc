"""Parse and validate price requests in batch or streaming jobs. No step raises on bad input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.features import ACTIVE, BASE_FEATURES
from rooftree.functions.forms import extract_form_field
from rooftree.functions.numbers import parse_number, parse_integer
from rooftree.session import with_pushdown_barrier

REQUEST_FIELDS = (*BASE_FEATURES, "status")
OK, MISSING, INVALID = OUTCOMES = ("ok", "missing", "invalid")

# The inclusive bounds of the price form's fields, and the step size of its bathroom field.
FORM_LIMITS = {
    "beds": (1, 10),
    "baths": (1, 10),
    "sqft": (500, 10000),
    "days_on_market": (0, 365),
}
BATHS_STEP = 0.5


def is_price_request() -> Column:
    """Match POST requests. Other HTTP methods only fetch the form."""
    return F.col("http_method") == "POST"


def decode(requests: DataFrame) -> DataFrame:
    """Replace the form ``body`` with one string column per request field; null if not sent."""
    fields = {name: extract_form_field(F.col("body"), name) for name in REQUEST_FIELDS}
    return requests.withColumns(fields).drop("body")


def validate_requests(requests: DataFrame, enforce_limits: bool = False) -> DataFrame:
    """Parse the fields, apply the defaults, and add the ``outcome`` and first ``failed_field``.

    The fields of a rejected request are null. The ``sent`` struct keeps the raw text. With
    ``enforce_limits``, a parseable request is still invalid if it violates the form's limits.
    """
    parsed_df = requests.withColumns(
        {
            "sent": F.struct(*REQUEST_FIELDS),
            "beds": parse_integer(F.col("beds")),
            "baths": parse_number(F.col("baths")),
            "sqft": parse_integer(F.col("sqft")),
            "days_on_market": parse_integer(F.coalesce("days_on_market", F.lit("0"))),
            "status": F.coalesce("status", F.lit(ACTIVE)),
        }
    )
    parse_failures = [F.when(F.col(name).isNull(), name) for name in BASE_FEATURES]
    # The model uses log(1 + days), which is undefined for negative day counts.
    negative_days = F.when(F.col("days_on_market") < 0, "days_on_market")
    limit_violations = [
        F.when(~is_valid, name)
        for name, is_valid in _form_limit_checks().items()
        if enforce_limits
    ]
    first_failure = F.coalesce(*parse_failures, negative_days, *limit_violations)

    failed_field = F.col("failed_field")
    raw_value = F.coalesce(
        *(F.when(failed_field == c, F.col("sent")[c]) for c in BASE_FEATURES)
    )
    outcome = (
        F.when(failed_field.isNull(), OK)
        .when(raw_value.isNull(), MISSING)
        .otherwise(INVALID)
    )
    fields = {
        name: F.when(failed_field.isNull(), F.col(name)) for name in REQUEST_FIELDS
    }
    return (
        with_pushdown_barrier(parsed_df, *BASE_FEATURES)
        .withColumn("failed_field", first_failure)
        .withColumns({"outcome": outcome, **fields})
    )


def is_accepted() -> Column:
    return F.col("failed_field").isNull()


def get_rejected_requests(
    validated_df: DataFrame, key: str, enforce_limits: bool = False
) -> DataFrame:
    """Return the rejected requests with their raw text and a user-facing ``reason``."""
    reason = F.when(
        F.col("outcome") == MISSING, F.format_string("%s is required", "failed_field")
    )
    expected = (
        F.when(F.col("failed_field") == "baths", "a number")
        .when(F.col("failed_field") == "days_on_market", "a whole number from 0 up")
        .otherwise("a whole number")
    )
    for name, (low, high) in FORM_LIMITS.items() if enforce_limits else ():
        expected_type = (
            f"a multiple of {BATHS_STEP}" if name == "baths" else "a whole number"
        )
        expected_range = F.when(
            F.col("failed_field") == name, f"{expected_type} from {low} to {high}"
        )
        expected = expected_range.otherwise(expected)
    reason = reason.otherwise(
        F.format_string("%s must be %s", "failed_field", expected)
    )
    return validated_df.where(~is_accepted()).select(
        key, "outcome", "failed_field", reason.alias("reason"), "sent.*"
    )


def check_form_limits(accepted_df: DataFrame, key: str) -> DataFrame:
    """Flag which of the form's limits each accepted request satisfies."""
    flags = dict(
        zip(
            ("beds_ok", "baths_ok", "sqft_ok", "days_ok"), _form_limit_checks().values()
        )
    )
    return accepted_df.withColumns(flags).select(
        key, *flags, F.least(*flags).alias("within_limits")
    )


def _form_limit_checks() -> dict[str, Column]:
    range_checks = {
        name: F.col(name).between(*limits) for name, limits in FORM_LIMITS.items()
    }
    return range_checks | {
        "baths": range_checks["baths"] & (F.col("baths") % BATHS_STEP == 0)
    }
