"""Regression error metrics that compare a ``prediction`` column with a ``price`` column."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def signed_error() -> Column:
    """Return the prediction error, which is positive for an overestimate."""
    return F.col("prediction") - F.col("price")


def absolute_percent_error() -> Column:
    """Return the absolute error as a percentage of the price, or null if the price is 0."""
    return 100 * F.try_divide(F.abs(signed_error()), F.col("price"))


def error_metrics(*names: str) -> list[Column]:
    """Return the named metrics. All support partial aggregation and streaming aggregation."""
    mse = F.avg(signed_error() * signed_error())
    max_error = F.max(F.abs(signed_error()))
    metrics = {
        "n_rows": F.count("*"),
        "mean_error": F.avg(signed_error()),
        "mse": mse,
        "mae": F.avg(F.abs(signed_error())),
        "max_error": max_error,
        "mape": F.avg(F.abs(absolute_percent_error())),
        # Constant prices have no variance to explain: score 1 for a perfect fit, otherwise 0.
        "r2": F.when(
            F.min("price") < F.max("price"), 1 - F.try_divide(mse, F.var_pop("price"))
        ).when(F.count("*") > 1, (max_error == 0).cast("double")),
    }
    return [metrics[name].alias(name) for name in names]
