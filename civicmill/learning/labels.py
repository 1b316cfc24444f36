"""Classifiers that impute a complaint's missing category or borough."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col

from civicmill.functions.text import distinct_words
from civicmill.learning.training import Learner, build_feature_tokens
from civicmill.operators.joins import join_lookup

# Grid resolutions from about 5 km to about 170 m. Coarse cells cover sparse areas; fine cells resolve boundaries.
_CELLS_PER_DEGREE = (20, 40, 80, 160, 320, 640)


def _compute_accuracy(
    results_df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    return results_df.selectExpr(
        f"count({label_col}) AS held_out",
        f"avg(cast({label_col} = {prediction_col} AS int)) AS accuracy",
    )


def _fit_naive_bayes(train_df: DataFrame, slots: int) -> PipelineModel:
    """Fit a Naive Bayes classifier that predicts into ``guess``. It only counts features per label, in one pass."""
    stages = [
        StringIndexer(
            inputCol="label", outputCol="label_number", stringOrderType="alphabetAsc"
        ),
        HashingTF(inputCol="clues", outputCol="features", numFeatures=slots),
        NaiveBayes(labelCol="label_number", weightCol="weight", smoothing=0.01),
    ]
    indexer, *scoring_stages = Pipeline(stages=stages).fit(train_df).stages
    return PipelineModel(
        [
            *scoring_stages,
            IndexToString(
                inputCol="prediction", outputCol="guess", labels=indexer.labels
            ),
        ]
    )


@dataclass(frozen=True)
class CategorySuggester(Learner):
    """Predict the category for types missing from the lookup. Type is not a feature, as its value would be unseen."""

    type_lookup: DataFrame
    name = "category"
    inputs = (
        "complaint_type",
        "complaint_descriptor",
        "agency_code",
        "agency_name",
        "resolution_description",
    )
    first_guess = "'Other'"

    def examples(self, complaints_df: DataFrame) -> DataFrame:
        labels_df = self.type_lookup.selectExpr("complaint_type", "category AS label")
        field_tokens = build_feature_tokens(
            descriptor="complaint_descriptor", agency="upper(agency_code)"
        )
        # Resolution text names the agency and would overweight that feature, so use it only if agency_code is null.
        word_tokens = distinct_words(
            "if(agency_code IS NULL, concat_ws(' ', agency_name, resolution_description), '')"
        )
        return join_lookup(complaints_df, labels_df, "complaint_type").selectExpr(
            "complaint_id",
            "complaint_type",
            "label",
            f"concat({field_tokens}, {word_tokens}) AS clues",
        )

    def fit(self, train_df: DataFrame) -> PipelineModel:
        return _fit_naive_bayes(train_df, slots=2**14)

    def results(self, scored_df: DataFrame) -> DataFrame:
        return scored_df.select(
            "complaint_id",
            "complaint_type",
            col("known").alias("known_category"),
            col("guess").alias("suggested_category"),
            array_max(vector_to_array(col("probability"))).alias("confidence"),
        )

    def quality(self, results_df: DataFrame) -> DataFrame:
        return _compute_accuracy(results_df, "known_category", "suggested_category")


@dataclass(frozen=True)
class BoroughLocator(Learner):
    """Predict the borough of complaints that have coordinates, using grid cells and ZIP code as features."""

    borough_lookup: DataFrame
    name = "borough"
    inputs = ("borough", "incident_zip", "latitude", "longitude")
    first_guess = "'Unknown'"

    def examples(self, complaints_df: DataFrame) -> DataFrame:
        labels_df = self.borough_lookup.selectExpr(
            "borough_name AS borough", "borough_name AS label"
        )
        grid_cells = {
            f"cell{n}": f"floor(latitude * {n}), floor(longitude * {n})"
            for n in _CELLS_PER_DEGREE
        }
        return join_lookup(
            complaints_df.dropna(subset=["latitude", "longitude"]), labels_df, "borough"
        ).selectExpr(
            "complaint_id",
            "label",
            f"{build_feature_tokens(zip='incident_zip', **grid_cells)} AS clues",
        )

    def fit(self, train_df: DataFrame) -> PipelineModel:
        return _fit_naive_bayes(train_df, slots=2**17)

    def results(self, scored_df: DataFrame) -> DataFrame:
        return scored_df.selectExpr(
            "complaint_id", "known AS known_borough", "guess AS inferred_borough"
        )

    def quality(self, results_df: DataFrame) -> DataFrame:
        return _compute_accuracy(results_df, "known_borough", "inferred_borough")
