"""Time-series reports on popularity and catalogue changes.

Windows here span one movie's days or runs, or one genre's weeks or months. Rows are first reduced to one per
period, so window partition size is bounded by the number of periods rather than the size of the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.dates import week_start
from reelmart.functions.measures import (
    PARTIAL_AGG_SCHEMA,
    avg_popularity,
    chart_order,
    mean,
    safe_divide,
    partial_aggregates,
    finalize_aggregates,
)
from reelmart.operators.dedup import last_per_key
from reelmart.operators.normalise import RECENCY_ORDER, movie_rows
from reelmart.operators.ranking import with_position, top_per_group
from reelmart.operators.validation import filter_valid_documents
from reelmart.reports.views import CHART_SIZE, latest_facts


def _movie_window(order_by: str = "date_id"):
    return Window.partitionBy("movie_id").orderBy(order_by)


def _with_load_age(df: DataFrame, facts: DataFrame) -> DataFrame:
    """Add ``load_age``: 1 on the latest day that has facts, 2 on the one before it, and so on."""
    load_days = with_position(
        facts.select("date_id").distinct(), [F.desc("date_id")]
    ).withColumnRenamed("position", "load_age")
    # Safe to broadcast: one row per calendar day is a few kilobytes a year.
    return df.join(F.broadcast(load_days), "date_id")


def genre_popularity_month_ends(facts: DataFrame, links: DataFrame) -> DataFrame:
    """Compute genre metrics as of each month end, using the current movie-genre links.

    A movie's last fact of a month replaces that of its previous month in the genre's aggregates. A running sum of
    these deltas avoids forward-filling every movie through every later month.
    """
    month_expr = "trunc(date_id, 'month')"
    movie_window = _movie_window("month")
    deltas = (
        latest_facts(facts.withColumn("month", F.expr(month_expr)), "month")
        .withColumn(
            "replaced",
            F.lag(F.expr("struct(popularity, vote_count, -1 AS weight)")).over(
                movie_window
            ),
        )
        .join(links, "movie_id")
        .selectExpr(
            "genre_id",
            "month",
            "inline(array(struct(popularity, vote_count, 1 AS weight), replaced))",
        )
        .groupBy("genre_id", "month")
        .agg(*partial_aggregates(F.col("weight")))
    )
    genre_window = Window.partitionBy("genre_id").orderBy("month")
    last_month = facts.selectExpr(f"max({month_expr})").scalar()
    return (
        deltas.withColumns(
            {
                name: F.sum(name).over(genre_window)
                for name in PARTIAL_AGG_SCHEMA.fieldNames()
            }
        )
        .withColumn(
            "holds_until",
            F.coalesce(
                F.add_months(F.lead("month").over(genre_window), -1), last_month
            ),
        )
        .withColumn(
            "month", F.expr("explode(sequence(month, holds_until, INTERVAL 1 MONTH))")
        )
        .withColumns(finalize_aggregates())
        .selectExpr(
            "last_day(month) AS month_end",
            "genre_id",
            "n_movies AS nb_movies",
            "avg_popularity",
            "total_votes",
        )
    )


def genre_freshness(facts: DataFrame, links: DataFrame, fresh_days: int) -> DataFrame:
    """Compute the age of each genre's latest snapshots, and its mean popularity over fresh snapshots only.

    A movie that leaves the listing keeps its last snapshot indefinitely, so a ranking can be based on stale data.
    Age is measured from the latest day with facts, and a snapshot is fresh if it is less than ``fresh_days`` old.
    """
    is_fresh = F.col("age") < fresh_days
    return (
        latest_facts(facts)
        .withColumn(
            "age", F.datediff(facts.agg(F.max("date_id")).scalar(), "snapshot_date")
        )
        .join(links, "movie_id")
        .groupBy("genre_id")
        .agg(
            F.count("*").alias("n_movies"),
            F.count_if(is_fresh).alias("n_fresh"),
            F.avg("age").alias("mean_age_days"),
            avg_popularity(),
            mean(F.when(is_fresh, F.col("popularity"))).alias("fresh_popularity"),
        )
    )


def genre_weekly_trend(facts: DataFrame, links: DataFrame) -> DataFrame:
    """Compute each genre's weekly mean popularity and its week-over-week ``growth`` factor."""
    movie_weeks = facts.groupBy(
        "movie_id", week_start("date_id").alias("week_start")
    ).agg(
        F.count("*").alias("n_facts"),
        F.sum("popularity").alias("total"),
        F.count("popularity").alias("n_values"),
    )
    genre_window = Window.partitionBy("genre_id").orderBy("week_start")
    is_consecutive = (
        F.datediff("week_start", F.lag("week_start").over(genre_window)) == 7
    )
    return (
        movie_weeks.join(links, "movie_id")
        .groupBy("genre_id", "week_start")
        .agg(
            F.weekofyear("week_start").alias("week"),
            F.sum("n_facts").alias("n_facts"),
            F.count("*").alias("n_movies"),
            safe_divide(F.sum("total"), F.sum("n_values")).alias("avg_popularity"),
        )
        .withColumn(
            "growth",
            F.when(
                is_consecutive,
                safe_divide(
                    "avg_popularity", F.lag("avg_popularity").over(genre_window)
                ),
            ),
        )
    )


def daily_chart_moves(facts: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Return each day's chart with positions on the previous load day, days in the chart and best positions to date."""
    movie_window = _movie_window()
    in_previous_chart = F.lag("load_age").over(movie_window) == F.col("load_age") + 1
    return _with_load_age(
        top_per_group(facts, ["date_id"], chart_order(), size), facts
    ).select(
        "date_id",
        "position",
        "movie_id",
        "popularity",
        F.when(in_previous_chart, F.lag("position").over(movie_window)).alias(
            "previous_position"
        ),
        F.count("*").over(movie_window).alias("days_in_chart"),
        F.min("position").over(movie_window).alias("best_position"),
    )


def popularity_momentum(facts: DataFrame) -> DataFrame:
    """Compute each snapshot's change since the movie's previous one, and rolling mean popularity over 7 calendar days."""
    movie_window = _movie_window("day_number")

    def diff_from_previous(name: str):
        return F.col(name) - F.lag(name).over(movie_window)

    return facts.selectExpr(
        "*", "unix_date(date_id) AS day_number", "double(popularity) AS level"
    ).select(
        "date_id",
        "movie_id",
        diff_from_previous("day_number").alias("gap_days"),
        diff_from_previous("popularity").alias("popularity_change"),
        diff_from_previous("vote_count").alias("votes_gained"),
        F.avg("level")
        .over(movie_window.rangeBetween(-6, 0))
        .alias("avg_popularity_7d"),
    )


def listing_streaks(facts: DataFrame) -> DataFrame:
    """Find each movie's streaks of consecutive load days. A day without any load does not break a streak."""
    streak_id = F.col("load_age") + F.row_number().over(_movie_window())
    return (
        _with_load_age(facts, facts)
        .withColumn("spell", streak_id)
        .groupBy("movie_id", "spell")
        .agg(
            F.min("date_id").alias("first_day"),
            F.max("date_id").alias("last_day"),
            F.count("*").alias("n_days"),
            F.max("popularity").alias("peak_popularity"),
            (F.min("load_age") == 1).alias("ongoing"),
        )
        .drop("spell")
    )


def daily_forward_fill(facts: DataFrame) -> DataFrame:
    """Forward-fill facts to one row per movie and day, from the movie's first fact to its last."""
    days_to_next = F.datediff(F.lead("date_id").over(_movie_window()), "date_id")
    return (
        facts.withColumn("days_standing", days_to_next)
        .withColumn(
            "age", F.expr("explode(sequence(0, coalesce(days_standing, 1) - 1))")
        )
        .selectExpr(
            "movie_id",
            "date_add(date_id, age) AS date_id",
            "date_id AS snapshot_date",
            "popularity",
            "vote_average",
            "vote_count",
        )
    )


def listing_retention(facts: DataFrame) -> DataFrame:
    """Compute weekly listing retention for each cohort of movies first listed in the same week."""
    cohort_counts = (
        facts.select("movie_id", week_start("date_id").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("movie_id")))
        .groupBy(
            "cohort_week",
            F.expr("int(datediff(week, cohort_week) DIV 7) AS weeks_since"),
        )
        .count()
    )
    return (
        cohort_counts.groupBy("cohort_week")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(weeks_since, count))) AS by_week"
            )
        )
        .withColumn("last_day", facts.agg(F.max("date_id")).scalar())
        .withColumn(
            "weeks_since",
            F.expr("explode(sequence(0, int(datediff(last_day, cohort_week) DIV 7)))"),
        )
        .selectExpr(
            "cohort_week",
            "weeks_since",
            "by_week[0] AS cohort_size",
            "coalesce(by_week[weeks_since], 0) AS n_listed",
        )
        .withColumn("share", safe_divide("n_listed", "cohort_size"))
    )


def movie_change_history(documents: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each movie's title, status, release date and budget, dated by run timestamp."""
    tracked_columns = ("title", "status", "release_date", "budget_usd")
    states = movie_rows(filter_valid_documents(documents), *RECENCY_ORDER).select(
        "movie_id", *RECENCY_ORDER, F.struct(*tracked_columns).alias("state")
    )
    movie_window = _movie_window("run_ts")
    return (
        last_per_key(states, ["movie_id", "run_ts"], ["fetch_id"])
        .withColumn(
            "unchanged", F.lag("state").over(movie_window).eqNullSafe(F.col("state"))
        )
        .where("NOT unchanged")
        .select(
            "movie_id",
            F.row_number().over(movie_window).alias("version"),
            "state.*",
            F.col("run_ts").alias("valid_from"),
            F.lead("run_ts").over(movie_window).alias("valid_to"),
        )
    )
