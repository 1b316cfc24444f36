"""Models that predict complaint resolution time using only features available at filing time."""

from __future__ import annotations

from typing import Any

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, floor, log1p

from civicmill.learning.training import Learner, build_feature_tokens
from civicmill.models.enriched import is_late_expr

_FILING_COLUMNS = (
    "complaint_type",
    "complaint_descriptor",
    "agency_code",
    "submission_channel",
    "borough",
)
_FILING_FEATURES = build_feature_tokens(
    type="complaint_type",
    descriptor="complaint_descriptor",
    agency="agency_code",
    channel="submission_channel",
    borough="borough",
    weekday="created_day_of_week",
    quarter_of_day="created_hour div 6",
)
_PRIOR_COMPLAINTS = 3
_RANKING_STEPS = 10_000


def _build_feature_hasher() -> HashingTF:
    """Build the feature hasher. It needs no vocabulary, so it handles unseen values and has a fixed size."""
    return HashingTF(
        inputCol="clues", outputCol="features", numFeatures=2**14, binary=True
    )


def _get_regularization_params(train_df: DataFrame) -> dict[str, Any]:
    """Return estimator params with an L2 penalty equivalent to a few complaints, so it mainly shrinks rare features."""
    total_weight = train_df.agg(F.sum("weight")).first()[0]
    penalty_params = {
        "regParam": _PRIOR_COMPLAINTS / total_weight,
        "standardization": False,
    }
    return {"weightCol": "weight", "maxIter": 30, "tol": 1e-4, **penalty_params}


class ResponseHours(Learner):
    """Predict hours until resolution. Durations are heavily skewed, so the linear model is fitted on a log scale."""

    name = "response_hours"
    inputs = (*_FILING_COLUMNS, "status", "closed_at")
    first_guess = "72"

    def examples(self, complaints_df: DataFrame) -> DataFrame:
        label = "if(is_resolved, response_time_hours, NULL)"
        return complaints_df.selectExpr(
            "complaint_id", f"{label} AS label", f"{_FILING_FEATURES} AS clues"
        )

    def condense(self, train_df: DataFrame) -> DataFrame:
        """Aggregate examples with identical features, as least squares needs only their mean log label and count."""
        return train_df.groupBy("clues").agg(
            avg(log1p("label")).alias("label"), count("*").alias("weight")
        )

    def fit(self, train_df: DataFrame) -> PipelineModel:
        regression = LinearRegression(
            solver="l-bfgs", **_get_regularization_params(train_df)
        )
        return Pipeline(stages=[_build_feature_hasher(), regression]).fit(train_df)

    def results(self, scored_df: DataFrame) -> DataFrame:
        return scored_df.selectExpr(
            "complaint_id",
            "known AS actual_hours",
            "expm1(greatest(prediction, 0)) AS predicted_hours",
        )

    def quality(self, results_df: DataFrame) -> DataFrame:
        return results_df.selectExpr(
            "count(actual_hours) AS held_out",
            "avg(abs(log1p(actual_hours) - log1p(predicted_hours))) AS mean_absolute_log_error",
        )


class LateResolution(Learner):
    """Predict the probability that a complaint isn't resolved within three days. Recent complaints are unlabeled."""

    name = "late_resolution"
    inputs = ResponseHours.inputs
    first_guess = "0, 1"

    def examples(self, complaints_df: DataFrame) -> DataFrame:
        return complaints_df.selectExpr(
            "complaint_id",
            f"cast({is_late_expr()} AS int) AS label",
            f"{_FILING_FEATURES} AS clues",
        )

    def fit(self, train_df: DataFrame) -> PipelineModel:
        regression = LogisticRegression(**_get_regularization_params(train_df))
        return Pipeline(stages=[_build_feature_hasher(), regression]).fit(train_df)

    def results(self, scored_df: DataFrame) -> DataFrame:
        return scored_df.select(
            "complaint_id",
            col("known").cast("boolean").alias("is_late"),
            vector_to_array(col("probability"))[1].alias("late_probability"),
        )

    def quality(self, results_df: DataFrame) -> DataFrame:
        """Compute evaluation metrics, approximating ROC AUC from a histogram to avoid sorting individual scores."""
        histogram_df = (
            results_df.filter("is_late IS NOT NULL")
            .groupBy(floor(col("late_probability") * _RANKING_STEPS).alias("step"))
            .agg(
                count_if("is_late").alias("late"),
                count_if(~col("is_late")).alias("on_time"),
                F.sum("late_probability").alias("expected"),
            )
        )
        return histogram_df.withColumn(
            "on_time_so_far", F.sum("on_time").over(Window.orderBy("step"))
        ).selectExpr(
            "coalesce(sum(late + on_time), 0) AS held_out",
            "try_divide(sum(late * (on_time_so_far - on_time / 2)), 1D * sum(late) * sum(on_time)) AS area_under_roc",
            "sum(late) / sum(late + on_time) AS late_share",
            "sum(expected) / sum(late + on_time) AS mean_probability",
        )
