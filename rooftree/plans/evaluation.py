"""Per-run error reports on the predictions logged by training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.functions.errors import signed_error, error_metrics
from rooftree.operators import evaluation
from rooftree.operators.quantiles import approx_quantiles
from rooftree.operators.splitting import TEST, TRAIN
from rooftree.sources.tables import read_table

_RUN_KEY = ["run_id"]

# Logged scores within this relative tolerance are treated as tied.
_TIE_TOLERANCE = 1e-9


def prediction_errors(spark: SparkSession, source: str) -> DataFrame:
    """Return each test prediction's error, ranked within its run by descending absolute error."""
    return evaluation.ranked_errors(
        _read_logged_predictions(spark, source, TEST), "prediction_id", _RUN_KEY
    )


def regression_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute MSE, MAE, MAPE and R-squared for each run's training and test rows."""
    return evaluation.regression_metrics(
        _read_logged_predictions(spark, source, TRAIN, TEST), [*_RUN_KEY, "phase"]
    )


def error_statistics(spark: SparkSession, source: str) -> DataFrame:
    """Compute the bias and the median, p95 and maximum absolute error of each run's test rows."""
    return evaluation.error_statistics(
        _read_logged_predictions(spark, source, TEST), _RUN_KEY
    )


def error_by_price_band(spark: SparkSession, source: str) -> DataFrame:
    """Compute each run's MAPE in five equal-width bands of the actual price."""
    return evaluation.error_by_price_band(
        _read_logged_predictions(spark, source, TEST), _RUN_KEY
    )


def cv_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return each hyperparameter candidate's cross-validation score and flag the best per run."""
    cv_predictions = _read_logged_predictions(spark, source, "cv").dropna(
        subset=["candidate_no", "fold"]
    )
    return evaluation.summarize_folds(
        evaluation.fold_scores(cv_predictions, _RUN_KEY), _RUN_KEY, _TIE_TOLERANCE
    )


def approx_error_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each run's median and p95 absolute error in one pass, within 0.001 rank error."""
    n_rows, max_error = error_metrics("n_rows", "max_error")
    estimates = approx_quantiles(F.abs(signed_error()), evaluation.ERROR_QUANTILES)
    return (
        _read_logged_predictions(spark, source, TEST)
        .groupBy(_RUN_KEY)
        .agg(n_rows, *estimates, max_error)
    )


def _read_logged_predictions(
    spark: SparkSession, source: str, *phases: str
) -> DataFrame:
    return evaluation.filter_valid_predictions(
        read_table(spark, source, "logged_predictions"), *phases
    )
