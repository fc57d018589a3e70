"""Predict the revenue of newer movies with a model trained on older ones.

Revenue is roughly proportional to budget. A regression models how the revenue-to-budget ratio varies with budget,
runtime, release month, language, genres, countries and the number of companies.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.models.evaluation import (
    EvaluationResult,
    evaluate_errors,
    ridge_predictions,
)
from reelmart.runtime.frames import union_all
from reelmart.runtime.scratch import materialise_with_metrics

CUTOFF = date(2020, 1, 1)
# Smaller budgets are data entry errors, such as millions entered as dollars, and are imputed with the mean log budget.
MIN_PLAUSIBLE_BUDGET = 1000
_TAG_HASH_BUCKETS = 256
_PRIOR_ROWS = 50


def predict_revenue(
    movies: DataFrame,
    genre_links: DataFrame,
    company_links: DataFrame,
    country_links: DataFrame,
    cutoff: date = CUTOFF,
) -> EvaluationResult:
    """Predict revenue for movies with a budget released on or after ``cutoff``; null if there is no training data.

    The score is the root mean squared error of ln(revenue). The baseline always predicts the training mean.
    """
    examples, train_stats = materialise_with_metrics(
        _build_examples(
            movies,
            _aggregate_link_features(genre_links, company_links, country_links),
            cutoff,
        ),
        rows=F.count_if("trains"),
        log_budget=F.expr("coalesce(avg(IF(trains, log_budget, NULL)), 0)"),
        log_revenue=F.expr("avg(IF(trains, ln(revenue_usd), NULL))"),
    )
    examples = _with_features(examples, typical_log_budget=train_stats["log_budget"])
    train_df = examples.where("trains").withColumn(
        "label", F.expr("ln(revenue_usd) - scale")
    )
    predictions = ridge_predictions(
        train_df, train_stats["rows"], examples.where("NOT trains"), _PRIOR_ROWS
    )
    return evaluate_errors(
        predictions.selectExpr(
            "movie_id", "revenue_usd", "exp(scale + prediction) AS predicted_revenue"
        ),
        "ln(revenue)",
        model=F.log("predicted_revenue") - F.log("revenue_usd"),
        baseline=F.lit(train_stats["log_revenue"]) - F.log("revenue_usd"),
    )


def _aggregate_link_features(
    genre_links: DataFrame, company_links: DataFrame, country_links: DataFrame
) -> DataFrame:
    links = [
        genre_links.selectExpr("movie_id", "'genre ' || genre_id AS tag"),
        country_links.selectExpr("movie_id", "'country ' || iso_3166_1 AS tag"),
        company_links,
    ]
    per_movie = union_all(links).groupBy("movie_id")
    return per_movie.agg(
        F.collect_set("tag").alias("tags"), F.count("company_id").alias("n_companies")
    )


def _build_examples(
    movies: DataFrame, link_features: DataFrame, cutoff: date
) -> DataFrame:
    movie_tags_sql = "array('month ' || month(release_date), concat_ws(' ', 'language', original_language))"
    return (
        movies.withColumn("trains", F.col("release_date") < cutoff)
        .where(
            "budget_usd > 0 AND release_date IS NOT NULL AND (revenue_usd > 0 OR NOT trains)"
        )
        .join(link_features, "movie_id", "left")
        .selectExpr(
            "movie_id",
            "revenue_usd",
            "trains",
            f"IF(budget_usd >= {MIN_PLAUSIBLE_BUDGET}, ln(budget_usd), NULL) AS log_budget",
            "coalesce(ln(runtime_minutes / 100), 0) AS length",
            "ln(1 + coalesce(n_companies, 0)) AS backing",
            f"coalesce(tags, array()) || {movie_tags_sql} AS tags",
        )
    )


def _with_features(examples: DataFrame, typical_log_budget: float) -> DataFrame:
    centred = examples.withColumn(
        "scale", F.coalesce(F.col("log_budget") - typical_log_budget, F.lit(0.0))
    )
    hashed = HashingTF(
        inputCol="tags", outputCol="slots", numFeatures=_TAG_HASH_BUCKETS, binary=True
    ).transform(centred)
    return VectorAssembler(
        inputCols=["scale", "length", "backing", "slots"], outputCol="features"
    ).transform(hashed)
