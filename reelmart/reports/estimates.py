"""Approximate metrics over the full history, computed from compact per-group summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.runtime.scratch import materialise, materialise_with_metrics
from reelmart.schema import MEASURE

# 2^13 registers give a HyperLogLog sketch a standard error of about 1.1%.
_SKETCH_LOG_SIZE = 13
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# With six decimal places, measures up to this limit have 15 digits and round-trip through a double without loss.
_DOUBLE_PRECISION_LIMIT = 10**9


def active_movies(
    facts: DataFrame, links: DataFrame, window_days: int = 28
) -> DataFrame:
    """Count facts and estimate distinct movies over a rolling ``window_days`` window, per load day and genre.

    Each fact is aggregated once into a daily HyperLogLog sketch. Each window is a union of daily sketches.
    """
    daily_sketches = (
        facts.join(links, "movie_id")
        .groupBy("date_id", "genre_id")
        .agg(
            F.count("*").alias("n_facts"),
            F.hll_sketch_agg("movie_id", _SKETCH_LOG_SIZE).alias("sketch"),
        )
    )
    # Fill the date gaps between a genre's rows with empty rows, so that it also has a window on days without facts.
    days_to_next = F.datediff(
        F.lead("date_id").over(Window.partitionBy("genre_id").orderBy("date_id")),
        "date_id",
    )
    window = (
        Window.partitionBy("genre_id")
        .orderBy(F.unix_date("date_id"))
        .rangeBetween(1 - window_days, 0)
    )
    return (
        daily_sketches.withColumn("span", F.least(days_to_next, F.lit(window_days)))
        .withColumn("age", F.expr("explode(sequence(0, span - 1))"))
        .withColumn("date_id", F.date_add("date_id", "age"))
        .select(
            "date_id",
            "genre_id",
            F.sum(F.expr("IF(age = 0, n_facts, 0)")).over(window).alias("n_facts"),
            F.hll_union_agg(F.expr("IF(age = 0, sketch, NULL)"))
            .over(window)
            .alias("sketch"),
        )
        .select(
            "date_id",
            "genre_id",
            "n_facts",
            F.hll_sketch_estimate("sketch").alias("approx_movies"),
        )
        .join(facts.select("date_id").distinct(), "date_id")
    )


def popularity_quantiles(facts: DataFrame, links: DataFrame) -> DataFrame:
    """Count popularity values and estimate their p50, p90 and p99 per genre and month.

    Each estimate is an actual value from its group. The sketch stores doubles, so an estimate that exceeds double
    precision is recovered from the group's large values. Parquet statistics locate those without a second full scan.
    """
    group_keys = ["genre_id", "month_start"]
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    facts_with_month = facts.where("popularity IS NOT NULL").withColumn(
        "month_start", F.trunc("date_id", "month")
    )
    genre_facts = facts_with_month.join(links, "movie_id")
    sketch = F.percentile_approx(
        F.col("popularity").cast("double"), list(quantiles.values()), _QUANTILE_ACCURACY
    )
    estimates = materialise(
        genre_facts.groupBy(*group_keys).agg(
            F.count("*").alias("n_values"), sketch.alias("q")
        )
    )
    large_values = genre_facts.where(
        ~F.col("popularity").between(-_DOUBLE_PRECISION_LIMIT, _DOUBLE_PRECISION_LIMIT)
    )
    decimal_quantiles = [
        F.coalesce(
            F.expr(f"min(popularity) FILTER (WHERE double(popularity) = q[{i}])"),
            F.col("q")[i].try_cast(MEASURE),
        ).alias(name)
        for i, name in enumerate(quantiles)
    ]
    return (
        estimates.join(large_values, group_keys, "left")
        .groupBy(*estimates.columns)
        .agg(*decimal_quantiles)
        .drop("q")
    )


def frequent_companies(
    facts: DataFrame, links: DataFrame, threshold_denominator: int = 200
) -> DataFrame:
    """Return the companies with at least ``1 / threshold_denominator`` of all mentions.

    A mention is a fact row for one of the company's movies. Pre-aggregating facts per movie reduces the history
    to the size of the bridge table. A sketch would then save nothing, so the counts are exact.
    """
    link_counts = facts.groupBy("movie_id").count().join(links, "movie_id")
    mentions, metrics = materialise_with_metrics(
        link_counts.groupBy("company_id").agg(F.sum("count").alias("approx_mentions")),
        total=F.sum("approx_mentions"),
    )
    total = F.lit(metrics["total"]).cast("long")
    return mentions.withColumn("total_mentions", total).where(
        f"approx_mentions * {threshold_denominator} >= total_mentions"
    )
