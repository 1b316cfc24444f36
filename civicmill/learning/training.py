"""Shared logic for supervised models: a fixed holdout split, weighted training, persistence and evaluation."""

from __future__ import annotations

import logging
import uuid
from abc import ABC, abstractmethod

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from civicmill.runtime.scratch import materialize, materialized
from civicmill.runtime.session import run_in_parallel
from civicmill.runtime.sizes import input_bytes
from civicmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Hold out 25% of complaints from training. Hashing the id keeps the split stable across runs.
HOLDOUT_CONDITION = "md5(complaint_id) < '4'"

_MIN_PARTITIONS = 4
_BYTES_PER_PARTITION = 4 * 1024**2


class Learner(ABC):
    """Base class for supervised models. Subclasses define feature extraction, fitting and evaluation.

    Attributes:
        name: the name the model is saved under.
        inputs: the staged columns the model depends on, besides the id and the filing time.
        first_guess: SQL for the default labels, used as a uniform prior until labelled complaints exist.
    """

    name: str
    inputs: tuple[str, ...]
    first_guess: str

    @abstractmethod
    def examples(self, complaints: DataFrame) -> DataFrame:
        """Return ``complaint_id``, ``label`` (null if unknown) and ``clues``, the only features the model may use."""

    @abstractmethod
    def fit(self, train_df: DataFrame) -> PipelineModel:
        """Fit a model on the ``clues``, ``label`` and ``weight`` columns."""

    @abstractmethod
    def results(self, scored_df: DataFrame) -> DataFrame:
        """Convert raw model output into user-facing predictions."""

    @abstractmethod
    def quality(self, predictions: DataFrame) -> DataFrame:
        """Return one row of evaluation metrics over the predictions that have a label."""

    def condense(self, train_df: DataFrame) -> DataFrame:
        """Aggregate duplicate examples into weighted rows, so each training iteration reads far fewer rows."""
        return train_df.groupBy("clues", "label").agg(count("*").alias("weight"))

    def train(self, warehouse: Warehouse, complaints: DataFrame) -> DataFrame:
        """Fit and save the model with its holdout metrics. Return predictions for all rows not used in training."""
        spark = warehouse.spark
        metrics_table = warehouse.table(f"models/{self.name}")
        model_path = f"fitted/{uuid.uuid4().hex}"
        is_training = expr(f"label IS NOT NULL AND NOT ({HOLDOUT_CONDITION})")
        with materialized(spark, self.examples(complaints)) as examples:
            model = self._fitted_to(examples.filter(is_training))
            predictions, _ = run_in_parallel(
                spark,
                lambda: materialize(self._apply(model, examples.filter(~is_training))),
                lambda: model.save(metrics_table.folder.uri_of(model_path)),
            )
        metrics_table.replace(self.quality(predictions), notes={"model": model_path})
        log.info("Held-out quality of %s: %s", self.name, metrics_table.read().first())
        return predictions

    def score(self, warehouse: Warehouse, complaints: DataFrame) -> DataFrame:
        """Score complaints with the most recently saved model."""
        metrics_table = warehouse.table(f"models/{self.name}")
        return self._apply(
            PipelineModel.load(
                metrics_table.folder.uri_of(metrics_table.notes["model"])
            ),
            self.examples(complaints),
        )

    def stored_quality(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read(f"models/{self.name}")

    def _fitted_to(self, labelled_df: DataFrame) -> PipelineModel:
        spark = labelled_df.sparkSession
        with materialized(spark, self.condense(labelled_df)) as train_df:
            if train_df.isEmpty():
                log.warning(
                    "Nothing is labelled yet, so %s gives every complaint the same answer.",
                    self.name,
                )
                prior_sql = f"SELECT explode(array({self.first_guess})) AS label, array()::array<string> AS clues"
                return self.fit(self.condense(spark.sql(prior_sql)))
            # Fitting runs dozens of iterations with one task per partition, so coalesce to limit task overhead.
            return self.fit(
                train_df.coalesce(
                    max(_MIN_PARTITIONS, input_bytes(train_df) // _BYTES_PER_PARTITION)
                )
            )

    def _apply(self, model: PipelineModel, examples: DataFrame) -> DataFrame:
        """Score examples, first renaming ``label`` to ``known`` to prevent label leakage into any model stage."""
        return self.results(
            model.transform(examples.withColumnRenamed("label", "known"))
        )


def build_feature_tokens(**values: str) -> str:
    """Return SQL for an array of ``name=value`` tokens from the given expressions. A null gets its own token."""
    tokens_sql = ", ".join(
        f"concat_ws('=', '{name}', {value})" for name, value in values.items()
    )
    return f"array({tokens_sql})"
