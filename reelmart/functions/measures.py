"""Sort orders and aggregate expressions for popularity, ratings and votes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from reelmart.schema import LONG, MEASURES, struct_of

MEASURE_COLUMNS = tuple(MEASURES.fieldNames())

# Partial aggregates hold a group's measures in additive form. They are exact, so they can be merged and retracted
# in any order, which lets a ranking be updated incrementally without rescanning unchanged movies.
PARTIAL_AGG_SCHEMA = struct_of(
    popularity_sum=DecimalType(38, 6),
    popularity_n=LONG,
    votes_sum=LONG,
    votes_n=LONG,
    n_movies=LONG,
)


def chart_order(tie_breaker: str = "movie_id") -> list[Column]:
    """Return the sort order used by all charts: popularity, rating and votes descending, nulls first."""
    return [*(F.desc_nulls_first(name) for name in MEASURE_COLUMNS), F.asc(tie_breaker)]


def top_movie_id() -> Column:
    """Aggregate to the ``movie_id`` that ranks first in chart order."""
    descending = [
        F.negative("popularity"),
        F.negative("vote_average"),
        F.bitwise_not("vote_count"),
    ]
    return F.min(F.struct(*descending, "movie_id"))["movie_id"]


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide as doubles, returning null if the divisor is 0."""
    dividend = F.col(dividend) if isinstance(dividend, str) else dividend
    return F.try_divide(dividend.cast("double"), divisor)


def mean(measure: Column | str) -> Column:
    """Average the non-null values. The calculation uses decimal arithmetic so that equal means compare equal."""
    return F.try_divide(F.sum(measure), F.count(measure)).cast("double")


def avg_popularity() -> Column:
    """Average the popularity, returning null if all values are null."""
    return mean("popularity").alias("avg_popularity")


def total_votes() -> Column:
    """Sum the vote counts, returning null if all values are null."""
    return F.sum("vote_count").alias("total_votes")


def sum_or_zero(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def partial_aggregates(weight: Column, movies: Column | None = None) -> list[Column]:
    """Return partial aggregate expressions that count each row ``weight`` times. A negative weight retracts the row.

    ``movies`` overrides a row's contribution to the movie count, which defaults to its weight.
    """
    popularity = F.col("popularity")
    votes = F.col("vote_count")
    return [
        F.sum(popularity * weight).alias("popularity_sum"),
        F.sum(F.when(popularity.isNotNull(), weight)).alias("popularity_n"),
        F.sum(votes * weight).alias("votes_sum"),
        F.sum(F.when(votes.isNotNull(), weight)).alias("votes_n"),
        F.sum(weight if movies is None else movies).alias("n_movies"),
    ]


def merge_partial_aggregates() -> list[Column]:
    """Return expressions that sum a group's partial aggregates."""
    return [F.sum(name).alias(name) for name in PARTIAL_AGG_SCHEMA.fieldNames()]


def finalize_aggregates() -> dict[str, Column]:
    """Derive mean popularity and total votes from partial aggregates. Each is null if it has no non-null inputs."""
    return {
        "avg_popularity": safe_divide("popularity_sum", "popularity_n"),
        "total_votes": F.when(F.col("votes_n") > 0, F.col("votes_sum")),
    }
