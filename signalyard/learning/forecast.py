"""Forecast a service's next error rate from its recent windows."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from signalyard.functions.columns import with_sql_columns, aliased_columns
from signalyard.learning.training import (
    MODEL_INPUT,
    FitResult,
    save,
    with_model_input,
    with_test_split,
)
from signalyard.operators.hot_events import WINDOW_KEY
from signalyard.storage.scratch import materialize_with_metrics

HISTORY_LENGTHS = (1, 3, 12)


def _history_features() -> dict[str, str]:
    """Return SQL for the model's rolling features. Each window frame ends one row before the row being forecast."""
    features = {}
    for lookback in HISTORY_LENGTHS:
        over_clause = f"""OVER (PARTITION BY service_name ORDER BY window_start_ms
                          ROWS BETWEEN {lookback} PRECEDING AND 1 PRECEDING)"""
        features |= {
            f"mean_rate_{lookback}": f"avg(error_rate) {over_clause}",
            # Rates over few events are noisy, so shrink this one towards 0 at low volume.
            f"pooled_rate_{lookback}": f"sum(error_count) {over_clause} / (sum(event_count) {over_clause} + 5)",
            f"volume_{lookback}": f"log1p(avg(event_count) {over_clause})",
            f"server_errors_{lookback}": f"avg(server_error_rate) {over_clause}",
        }
    return features


def fit_error_rate_forecast(features_df: DataFrame, path: str) -> FitResult:
    """Fit a ridge regression on the earlier windows and forecast the later ones.

    The report compares its RMSE with a naive baseline that repeats the previous rate.
    """
    feature_exprs = _history_features()
    history_df = with_test_split(features_df).select(
        *WINDOW_KEY, "is_test", "error_rate", *aliased_columns(**feature_exprs)
    )
    examples, counts = materialize_with_metrics(
        history_df.filter("mean_rate_1 IS NOT NULL"), training="count_if(NOT is_test)"
    )
    examples = with_model_input(examples, f"array({', '.join(feature_exprs)})")
    test_df = with_sql_columns(
        examples.filter("is_test"), previous_error_rate="mean_rate_1"
    )
    if counts["training"]:
        regression = LinearRegression(
            featuresCol=MODEL_INPUT,
            labelCol="error_rate",
            regParam=0.01,
            solver="normal",
        )
        model = regression.fit(examples.filter("NOT is_test"))
        predictions = model.transform(test_df)
    else:
        model = None
        predictions = with_sql_columns(
            test_df, prediction=f"mean_rate_{HISTORY_LENGTHS[-1]}"
        )
    forecasts, metrics = materialize_with_metrics(
        predictions.selectExpr(
            *WINDOW_KEY,
            "error_rate",
            "previous_error_rate",
            "greatest(0D, least(1D, prediction)) AS forecast",
        ),
        test_windows="count(*)",
        forecast_rmse="sqrt(avg(pow(forecast - error_rate, 2)))",
        previous_rate_rmse="sqrt(avg(pow(previous_error_rate - error_rate, 2)))",
    )
    return save(
        forecasts, path, {"inputs": list(feature_exprs), "quality": metrics}, model
    )
