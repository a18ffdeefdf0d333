"""A robust additive model, and evaluation of a model against its baseline.

Delays are heavy-tailed and depend on high-cardinality ids, such as the segment between two stops.
A prediction is therefore a sum of per-group medians, each fitted to the residuals of the preceding
effects. The model is stored as a set of tables: fitting is an aggregation, scoring is a join, and
neither requires the data to fit on one machine.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, lit, percentile_approx, zeroifnull

from timepoint.workspace import materialize

logger = logging.getLogger(__name__)

_MEDIAN_ACCURACY = 500


@dataclass(frozen=True)
class EffectSpec:
    """An effect's grouping keys. Medians are shrunk towards zero with a pseudo-count of ``prior_rows``."""

    name: str
    keys: Sequence[str]
    prior_rows: float


@dataclass(frozen=True)
class MedianEffects:
    """An additive model of group medians, stored at ``path`` as one table per effect."""

    path: str
    effects: Sequence[EffectSpec]

    def fit(self, examples: DataFrame, target_col: str) -> None:
        """Fit and save the effects sequentially. Scans ``examples`` once per effect."""
        for index, effect in enumerate(self.effects):
            partial_predictions = MedianEffects(
                self.path, self.effects[:index]
            ).predict(examples, "_so_far")
            median_residual = percentile_approx(
                col(target_col) - col("_so_far"), 0.5, _MEDIAN_ACCURACY
            )
            shrinkage_factor = count("*") / (count("*") + effect.prior_rows)
            effect_table = partial_predictions.groupBy(*effect.keys).agg(
                (median_residual * shrinkage_factor).alias("_effect")
            )
            effect_table.write.parquet(f"{self.path}/{effect.name}", "overwrite")

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the sum of the saved effects as ``output_col``. Groups unseen in training contribute zero."""
        predictions = df.withColumn(output_col, lit(0.0))
        for effect in self.effects:
            schema = df.select(*effect.keys, lit(0.0).alias("_effect")).schema
            effect_table = df.sparkSession.read.schema(schema).parquet(
                f"{self.path}/{effect.name}"
            )
            predictions = (
                predictions.join(effect_table, list(effect.keys), "left")
                .withColumn(output_col, col(output_col) + zeroifnull("_effect"))
                .drop("_effect")
            )
        return predictions


@dataclass(frozen=True)
class Evaluation:
    """Held-out predictions with the mean loss of the model and of its baseline."""

    predictions: DataFrame
    rows: int
    model_loss: float | None
    baseline_loss: float | None


def evaluate_predictions(
    title: str,
    predictions: DataFrame,
    columns: Sequence[str],
    model_loss: Column,
    baseline_loss: Column,
) -> Evaluation:
    """Compute and log the mean model and baseline losses over the labelled rows."""
    predictions = materialize(
        predictions.select(
            *columns, model_loss.alias("_model"), baseline_loss.alias("_base")
        )
    )
    row_count, mean_model_loss, mean_baseline_loss = predictions.agg(
        count("_model"), avg("_model"), avg("_base")
    ).first()
    logger.info(
        "%s on %d held-out rows: model %s, baseline %s",
        title,
        row_count,
        mean_model_loss,
        mean_baseline_loss,
    )
    return Evaluation(
        predictions.select(*columns), row_count, mean_model_loss, mean_baseline_loss
    )
