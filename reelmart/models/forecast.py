"""Forecast a movie's popularity at its next snapshot.

A snapshot is a noisy observation of a slowly changing level, with occasional spikes. A regression estimates how far
the next value reverts towards the movie's recent and long-run means, and how that depends on the gap between snapshots.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.models.evaluation import (
    EvaluationResult,
    evaluate_errors,
    ridge_predictions,
)
from reelmart.runtime.scratch import materialise_with_metrics

TEST_DAYS = 14
_PRIOR_ROWS = 5
# Features use lags and means of ln(1 + popularity), relative to the previous value. ``staleness`` is ln(gap in days).
_FEATURES = {
    "to_second_last": "coalesce(second_last - last, 0)",
    "to_recent": "recent - last",
    "to_long_run": "long_run - last",
    "burst": "least(recent - last + 0.5, 0)",
    "stale": "staleness",
    "stale_to_recent": "staleness * (recent - last)",
    "stale_to_long_run": "staleness * (long_run - last)",
    "stale_level": "staleness * last",
}


def forecast_popularity(
    facts: DataFrame, test_days: int = TEST_DAYS
) -> EvaluationResult:
    """Train on all but the last ``test_days`` days and make a one-step-ahead forecast for each held-out snapshot.

    The score is the root mean squared error of ln(1 + popularity). The baseline repeats the previous popularity.
    """
    valid_facts = facts.where("popularity >= 0").withColumn(
        "level", F.log1p("popularity")
    )
    movie_window = Window.partitionBy("movie_id").orderBy("date_id")
    histories = valid_facts.select(
        "date_id",
        "movie_id",
        "popularity",
        "level",
        (
            F.datediff(facts.agg(F.max("date_id")).scalar(), "date_id") >= test_days
        ).alias("trains"),
        F.lag("popularity").over(movie_window).alias("previous_popularity"),
        F.lag("level").over(movie_window).alias("last"),
        F.lag("level", 2).over(movie_window).alias("second_last"),
        F.avg("level").over(movie_window.rowsBetween(-6, -1)).alias("recent"),
        F.avg("level")
        .over(movie_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("long_run"),
        F.log(F.datediff("date_id", F.lag("date_id").over(movie_window))).alias(
            "staleness"
        ),
    )
    output_columns = ("date_id", "movie_id", "popularity", "previous_popularity")
    examples, train_stats = materialise_with_metrics(
        histories.where("last IS NOT NULL"), rows=F.count_if("trains")
    )
    examples = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(
        examples.selectExpr(
            "*",
            "level - last AS label",
            *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
        )
    )
    predictions = ridge_predictions(
        examples.where("trains"),
        train_stats["rows"],
        examples.where("NOT trains"),
        _PRIOR_ROWS,
    )
    return evaluate_errors(
        predictions.selectExpr(
            *output_columns,
            "greatest(expm1(last + coalesce(prediction, 0)), 0) AS predicted_popularity",
        ),
        "ln(1 + popularity)",
        model=F.log1p("predicted_popularity") - F.log1p("popularity"),
        baseline=F.log1p("previous_popularity") - F.log1p("popularity"),
    )
