"""Detect incidents and classify their kind from feature vectors, using manually filed tickets as labels.

Both models are regularised logistic regressions. Their scores vary smoothly with the features, so floating-point
differences between batch and streaming runs cannot change a score abruptly.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.columns import with_sql_columns
from signalyard.functions.times import FEATURE_WINDOW_MS
from signalyard.learning import training
from signalyard.learning.training import FitResult, with_model_input
from signalyard.operators.hot_events import WINDOW_KEY
from signalyard.operators.incidents import label_windows
from signalyard.operators.window_features import FEATURE_NAMES
from signalyard.storage.scratch import materialize_with_metrics


def fit_incident_model(
    features_df: DataFrame, tickets: DataFrame, path: str
) -> FitResult:
    """Train on the earlier windows of a ``feature_matrix``, score all windows, and report ROC AUC on the later ones."""
    labelled_df = with_sql_columns(
        _build_labelled_windows(features_df, tickets),
        label="CAST(is_incident AS DOUBLE)",
    )
    windows, metrics = materialize_with_metrics(
        labelled_df,
        training_windows="count_if(NOT is_test)",
        test_windows="count_if(is_test)",
        test_incidents="count_if(is_test AND is_incident)",
    )
    columns = (*WINDOW_KEY, "is_test", "is_incident", "score")
    if not metrics["training_windows"]:
        return FitResult(with_sql_columns(windows, score="0D").select(*columns), {})
    model = _fit_logistic_regression(windows.filter("NOT is_test"), "binomial")
    scored_df = with_incident_score(windows, model)
    if 0 < metrics["test_incidents"] < metrics["test_windows"]:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
        metrics["area_under_roc"] = evaluator.evaluate(scored_df.filter("is_test"))
    return training.save(
        scored_df.select(*columns),
        path,
        {"features": FEATURE_NAMES, "quality": metrics},
        model,
    )


def load_incident_model(spark: SparkSession, path: str) -> LogisticRegressionModel:
    """Load a model saved by ``fit_incident_model``, checking that its features match ``FEATURE_NAMES`` in order."""
    if tuple(training.load_report(spark, path)["features"]) != FEATURE_NAMES:
        raise ValueError(f"the model at {path} was fitted on other features")
    return LogisticRegressionModel.load(training.weights_path(path))


def with_incident_score(
    windows: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Add ``score``, the incident probability predicted from each window's ``features``."""
    scored_df = model.transform(with_model_input(windows))
    return scored_df.select(
        *windows.columns, vector_to_array(F.col("probability"))[1].alias("score")
    )


def fit_kind_model(features_df: DataFrame, tickets: DataFrame, path: str) -> FitResult:
    """Classify all windows whose ticket has a kind, training on the earlier ones and evaluating on the later ones."""
    windows, counts = materialize_with_metrics(
        _build_labelled_windows(features_df, tickets).filter("kind IS NOT NULL"),
        training_windows="count_if(NOT is_test)",
    )
    columns = (*WINDOW_KEY, "is_test", "kind", "predicted_kind")
    if not counts["training_windows"]:
        return FitResult(
            with_sql_columns(windows, predicted_kind="CAST(NULL AS STRING)").select(
                *columns
            ),
            {},
        )
    train_df = windows.filter("NOT is_test")
    label_indexer = StringIndexer(
        inputCol="kind", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    model = _fit_logistic_regression(label_indexer.transform(train_df), "multinomial")
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_kind", labels=label_indexer.labels
    )
    predictions, metrics = materialize_with_metrics(
        label_decoder.transform(model.transform(with_model_input(windows))).select(
            *columns
        ),
        test_windows="count_if(is_test)",
        accuracy="try_divide(count_if(is_test AND predicted_kind = kind), count_if(is_test))",
    )
    return training.save(
        predictions,
        path,
        {"features": FEATURE_NAMES, "kinds": label_indexer.labels, "quality": metrics},
        model,
    )


def _build_labelled_windows(features_df: DataFrame, tickets: DataFrame) -> DataFrame:
    return label_windows(
        training.with_test_split(features_df.select(*WINDOW_KEY, "features")),
        tickets,
        FEATURE_WINDOW_MS,
    )


def _fit_logistic_regression(
    train_df: DataFrame, family: str
) -> LogisticRegressionModel:
    regression = LogisticRegression(
        featuresCol=training.MODEL_INPUT, family=family, regParam=0.05, tol=1e-5
    )
    return regression.fit(with_model_input(train_df))
