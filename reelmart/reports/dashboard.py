"""Dashboard panels. Each takes ``latest``, the output of ``views.movie_latest``, so it can be computed once."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.measures import MEASURE_COLUMNS, chart_order, mean, sum_or_zero
from reelmart.operators.ranking import with_position, top, top_per_group
from reelmart.reports import views
from reelmart.runtime.frames import create_empty_df, union_all
from reelmart.runtime.scratch import materialise, staged
from reelmart.schema import DIM_MOVIE, DOUBLE, INT, LONG, TEXT, struct_of
from reelmart.sources.store import TableStore

log = logging.getLogger(__name__)

DEFAULT_TOP_N = 10
MOVIE_LIST_SIZES = range(5, 51)
DEFAULT_MOVIE_LIST_SIZE = 20

PANEL_SCHEMA = struct_of(
    panel=TEXT,
    scope=TEXT,
    position=INT,
    label=TEXT,
    popularity=DOUBLE,
    rating=DOUBLE,
    votes=LONG,
    n_movies=LONG,
)


def has_data(store: TableStore) -> bool:
    """Return whether any movie is stored. A missing table counts as empty."""
    return not store.read(DIM_MOVIE).isEmpty()


def kpis(store: TableStore, latest: DataFrame) -> DataFrame:
    """Compute the headline KPIs. The mean rating is 0 if there are no snapshots, and null if none has a rating."""
    metrics = latest.agg(
        F.when(F.count("*") == 0, 0.0)
        .otherwise(mean("vote_average"))
        .alias("mean_rating"),
        sum_or_zero("vote_count").alias("total_votes"),
    )
    n_movies = store.read(DIM_MOVIE).agg(F.count("*")).scalar()
    return metrics.withColumn("n_movies", n_movies).selectExpr(
        "n_movies > 0 AS has_data", "n_movies", "mean_rating", "total_votes"
    )


def top_genres(
    store: TableStore, latest: DataFrame, limit: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the genres with the highest mean popularity. Genres that share a name are ranked separately."""
    order = [F.desc_nulls_first("avg_popularity"), "genre_id"]
    return top(views.genre_popularity(store, latest), order, limit).drop("genre_id")


def movie_chart(latest: DataFrame) -> DataFrame:
    """Return the top movies with their chart position."""
    return with_position(views.top_movies(latest), chart_order())


def top_n_movies(latest: DataFrame, limit: int = DEFAULT_MOVIE_LIST_SIZE) -> DataFrame:
    """Return the position, title and measures of the top ``limit`` movies in the chart."""
    if not 0 < limit <= views.CHART_SIZE:
        raise ValueError(f"the chart holds 1 to {views.CHART_SIZE} movies, not {limit}")
    return top(latest, chart_order(), limit).select(
        "position", "title", *MEASURE_COLUMNS
    )


def continent_ranking(store: TableStore, latest: DataFrame) -> DataFrame:
    """Rank all continents by mean popularity."""
    ranked = with_position(
        views.continent_popularity(store, latest),
        [F.desc_nulls_first("avg_popularity"), "continent"],
    )
    return ranked.select(
        "continent", "position", "avg_popularity", "n_movies", "total_votes"
    )


def top_movies_by_continent(
    store: TableStore,
    latest: DataFrame,
    continent: str | None = None,
    limit: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the top titles per continent, optionally filtered to an exact match on ``continent``.

    Rows are deduplicated on title and measures, which hides most movies that were entered twice.
    """
    titles = views.latest_by_continent(store, latest).select(
        "continent", "title", *MEASURE_COLUMNS
    )
    if continent is not None:
        titles = titles.where(F.col("continent") == continent)
    ranked = top_per_group(
        titles.distinct(), ["continent"], chart_order("title"), limit
    )
    return ranked.select("continent", "position", "title", *MEASURE_COLUMNS)


def refresh(
    store: TableStore, n_top_movies: int = DEFAULT_MOVIE_LIST_SIZE
) -> DataFrame:
    """Build all five panels as one table, from a consistent warehouse snapshot and a single scan of its history."""
    if n_top_movies not in MOVIE_LIST_SIZES:
        raise ValueError(
            f"the movie list holds {MOVIE_LIST_SIZES[0]} to {MOVIE_LIST_SIZES[-1]}, not {n_top_movies}"
        )
    if not has_data(store):
        log.warning("no data yet: %s holds no movie", store.folder.uri)
        return create_empty_df(store.spark, PANEL_SCHEMA)
    with staged(store.spark, views.movie_latest(store)) as latest:
        return materialise(_build_panels(store, latest, n_top_movies))


def _build_panels(store: TableStore, latest: DataFrame, n_top_movies: int) -> DataFrame:
    kpi_cols = {
        "position": "1",
        "rating": "mean_rating",
        "votes": "total_votes",
        "n_movies": "n_movies",
    }
    agg_cols = {"popularity": "avg_popularity", "votes": "total_votes"}
    movie_cols = {
        "label": "title",
        "popularity": "popularity",
        "rating": "vote_average",
        "votes": "vote_count",
    }
    return union_all(
        [
            _build_panel("kpis", kpis(store, latest), **kpi_cols),
            _build_panel(
                "genres",
                top_genres(store, latest),
                label="name",
                n_movies="nb_movies",
                **agg_cols,
            ),
            _build_panel("movies", top_n_movies(latest, n_top_movies), **movie_cols),
            _build_panel(
                "continents",
                continent_ranking(store, latest),
                label="continent",
                n_movies="n_movies",
                **agg_cols,
            ),
            _build_panel(
                "continent_movies",
                top_movies_by_continent(store, latest),
                scope="continent",
                **movie_cols,
            ),
        ]
    )


def _build_panel(name: str, rows: DataFrame, **exprs: str) -> DataFrame:
    exprs = {"panel": f"'{name}'", "scope": "''", "position": "position"} | exprs
    return rows.selectExpr(
        *(
            f"CAST({exprs.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in PANEL_SCHEMA
        )
    )
