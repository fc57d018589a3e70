"""Shared helpers for the predictive models: ridge regression and evaluation against a naive baseline."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.runtime.scratch import materialise_with_metrics

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationResult:
    """Materialised predictions, with the model and baseline scores on the ``n_scored`` labelled rows."""

    predictions: DataFrame
    n_scored: int
    model: float | None
    baseline: float | None


def evaluate_errors(
    predictions: DataFrame, target_name: str, model: Column, baseline: Column
) -> EvaluationResult:
    """Compute the model and baseline RMSE from per-row errors, which are null for unlabelled rows."""
    scores = [F.sqrt(F.avg(error * error)) for error in (model, baseline)]
    return _evaluate(
        predictions,
        f"root mean squared error of {target_name}",
        F.count(model),
        *scores,
    )


def evaluate_hits(
    predictions: DataFrame, model: Column, baseline: Column
) -> EvaluationResult:
    """Compute the model and baseline hit rates from per-row booleans, which are null for unlabelled rows."""
    return _evaluate(
        predictions,
        "hit rate",
        F.count(model),
        *(F.avg(hit.cast("int")) for hit in (model, baseline)),
    )


def _evaluate(
    predictions: DataFrame,
    metric: str,
    n_scored: Column,
    model: Column,
    baseline: Column,
) -> EvaluationResult:
    materialised, scores = materialise_with_metrics(
        predictions, n_scored=n_scored, model=model, baseline=baseline
    )
    result = EvaluationResult(materialised, **scores)
    log.info(
        "%s on %d held-out rows: model %s, baseline %s",
        metric,
        result.n_scored,
        result.model,
        result.baseline,
    )
    return result


def ridge_predictions(
    train_df: DataFrame, n_train: int, test_df: DataFrame, prior_rows: float
) -> DataFrame:
    """Fit a ridge regression of ``label`` on ``features`` and add its ``prediction`` column to ``test_df``.

    Predictions are null if there are no training rows. The L2 penalty shrinks each coefficient towards 0 with the
    weight of ``prior_rows`` pseudo-observations. The normal equation solver makes a single pass over the training
    rows and collects only a small matrix to the driver.
    """
    if not n_train:
        return test_df.withColumn("prediction", F.lit(None).cast("double"))
    regression = LinearRegression(
        solver="normal", standardization=False, regParam=prior_rows / n_train
    )
    return regression.fit(train_df).transform(test_df)
