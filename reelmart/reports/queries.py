"""Report entry points. Each reads a folder: a warehouse written by the jobs, or plain ``<name>.parquet`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators.continents import preview_continent_updates
from reelmart.reports import (
    catalogue,
    crawl,
    dashboard,
    estimates,
    history,
    overwrites,
    views,
)
from reelmart.schema import (
    API_RESPONSES,
    BRIDGE_MOVIE_COMPANY,
    BRIDGE_MOVIE_COUNTRY,
    BRIDGE_MOVIE_GENRE,
    CONTINENT_CSV,
    DIM_COMPANY,
    DIM_COUNTRY,
    DIM_GENRE,
    DIM_MOVIE,
    DISCOVERY_PAGES,
    FACT_MOVIE_DAILY,
    MOVIE_DOCUMENTS,
)
from reelmart.sources.continent_file import parse_lookup
from reelmart.sources.landed import read_landed
from reelmart.sources.store import TableStore, read_tables

COUNTRIES_OF_CONTINENT = """
    SELECT country.iso_3166_1,
           country.name,
           count(*) AS n_movies,
           double(try_divide(sum(latest.popularity), count(latest.popularity))) AS avg_popularity,
           sum(latest.vote_count) AS total_votes
    FROM dim_country AS country
    JOIN bridge_movie_country USING (iso_3166_1)
    JOIN vw_movie_latest AS latest USING (movie_id)
    WHERE country.continent = :cont
    GROUP BY ALL
"""


def _open_store_with_latest(
    spark: SparkSession, folder: str
) -> tuple[TableStore, DataFrame]:
    store = TableStore(spark, folder)
    return store, views.movie_latest(store)


# Views and dashboard.


def movie_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest snapshot of each movie."""
    return views.movie_latest(TableStore(spark, folder))


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard KPIs: a has-data flag, movie count, mean rating and total votes."""
    return dashboard.kpis(*_open_store_with_latest(spark, folder))


def genre_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean popularity, total votes and movie count per genre."""
    return views.genre_popularity(*_open_store_with_latest(spark, folder))


def top_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten genres with the highest mean popularity."""
    return dashboard.top_genres(*_open_store_with_latest(spark, folder))


def top_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the chart of the 200 most popular movies."""
    return dashboard.movie_chart(movie_latest(spark, folder))


def top_n_movies(
    spark: SparkSession, folder: str, size: int = dashboard.DEFAULT_MOVIE_LIST_SIZE
) -> DataFrame:
    """Return the top entries of the chart for the dashboard's movie list."""
    return dashboard.top_n_movies(movie_latest(spark, folder), size)


def continent_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Rank continents by mean popularity."""
    return dashboard.continent_ranking(*_open_store_with_latest(spark, folder))


def top_movies_by_continent(
    spark: SparkSession, folder: str, continent: str | None = None
) -> DataFrame:
    """Return the top ten titles per continent, optionally filtered to one continent."""
    return dashboard.top_movies_by_continent(
        *_open_store_with_latest(spark, folder), continent
    )


def dashboard_refresh(
    spark: SparkSession,
    folder: str,
    n_top_movies: int = dashboard.DEFAULT_MOVIE_LIST_SIZE,
) -> DataFrame:
    """Return all dashboard panels in one table."""
    return dashboard.refresh(TableStore(spark, folder), n_top_movies)


def sql_query(
    spark: SparkSession, folder: str, continent: str = "Eldmark"
) -> DataFrame:
    """Return per-country metrics for one continent using a parameterised SQL query."""
    return views.run_sql(
        TableStore(spark, folder), COUNTRIES_OF_CONTINENT, {"cont": continent}
    )


# Catalogue reports.


def company_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Return popularity, votes and the top movie per production company."""
    store, latest = _open_store_with_latest(spark, folder)
    return catalogue.company_popularity(
        latest, store.read(BRIDGE_MOVIE_COMPANY), store.read(DIM_COMPANY)
    )


def language_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Return popularity and votes per spoken language."""
    return catalogue.language_popularity(read_landed(spark, folder, MOVIE_DOCUMENTS))


def continent_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find countries without a continent and count the movies that the continent ranking therefore omits."""
    return catalogue.continent_coverage_gaps(
        *read_tables(spark, folder, BRIDGE_MOVIE_COUNTRY, DIM_COUNTRY)
    )


def genre_continent_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate by genre and continent, with subtotals that do not double-count movies."""
    store, latest = _open_store_with_latest(spark, folder)
    tables = map(store.read, (BRIDGE_MOVIE_GENRE, BRIDGE_MOVIE_COUNTRY, DIM_COUNTRY))
    return catalogue.genre_continent_totals(latest, *tables)


def top_movies_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most popular movies per genre, with their overall rank in the catalogue."""
    store, latest = _open_store_with_latest(spark, folder)
    return catalogue.top_movies_per_genre(
        latest, store.read(BRIDGE_MOVIE_GENRE), store.read(DIM_GENRE)
    )


def box_office_by_genre_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compute total budget, total revenue and median return per genre and release year."""
    return catalogue.box_office_by_genre_year(
        *read_tables(spark, folder, DIM_MOVIE, BRIDGE_MOVIE_GENRE)
    )


def coproduction_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of co-producing countries with their lift (observed over expected co-productions)."""
    return catalogue.coproduction_pairs(
        *read_tables(spark, folder, BRIDGE_MOVIE_COUNTRY, DIM_COUNTRY)
    )


# History reports.


def genre_popularity_month_ends(spark: SparkSession, folder: str) -> DataFrame:
    """Return genre metrics as of each month end."""
    return history.genre_popularity_month_ends(
        *read_tables(spark, folder, FACT_MOVIE_DAILY, BRIDGE_MOVIE_GENRE)
    )


def genre_freshness(spark: SparkSession, folder: str, fresh_days: int = 7) -> DataFrame:
    """Return the age of each genre's latest snapshots, and its mean popularity over fresh snapshots only."""
    store = TableStore(spark, folder)
    return history.genre_freshness(
        views.recent_facts(store), store.read(BRIDGE_MOVIE_GENRE), fresh_days
    )


def genre_weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each genre's weekly popularity and week-over-week growth."""
    return history.genre_weekly_trend(
        *read_tables(spark, folder, FACT_MOVIE_DAILY, BRIDGE_MOVIE_GENRE)
    )


def daily_chart_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's top 200 with previous positions and days in the chart."""
    return history.daily_chart_moves(*read_tables(spark, folder, FACT_MOVIE_DAILY))


def popularity_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Return each snapshot's change since the previous one and its seven-day rolling mean."""
    return history.popularity_momentum(*read_tables(spark, folder, FACT_MOVIE_DAILY))


def listing_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movie's streaks of consecutive load days in the listing."""
    return history.listing_streaks(*read_tables(spark, folder, FACT_MOVIE_DAILY))


def daily_forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Return a forward-filled daily series per movie."""
    return history.daily_forward_fill(*read_tables(spark, folder, FACT_MOVIE_DAILY))


def listing_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly movie cohorts and the share still listed in each later week."""
    return history.listing_retention(*read_tables(spark, folder, FACT_MOVIE_DAILY))


def movie_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD Type 2 history of each movie's title, status, release date and budget."""
    return history.movie_change_history(read_landed(spark, folder, MOVIE_DOCUMENTS))


def approx_active_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct movies listed in the last 28 days, per genre and day."""
    return estimates.active_movies(
        *read_tables(spark, folder, FACT_MOVIE_DAILY, BRIDGE_MOVIE_GENRE)
    )


def approx_popularity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of popularity per genre and month."""
    return estimates.popularity_quantiles(
        *read_tables(spark, folder, FACT_MOVIE_DAILY, BRIDGE_MOVIE_GENRE)
    )


def approx_frequent_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the companies with at least 0.5% of all company mentions in the daily listings."""
    return estimates.frequent_companies(
        *read_tables(spark, folder, FACT_MOVIE_DAILY, BRIDGE_MOVIE_COMPANY)
    )


# Crawl and data quality reports.


def failed_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lookups that never succeeded in a run and need to be retried."""
    return crawl.failed_lookups(read_landed(spark, folder, API_RESPONSES))


def response_field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report schema drift: the fields and JSON types that the source sends each day."""
    return crawl.field_drift(read_landed(spark, folder, API_RESPONSES))


def run_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Return document arrival latency and the number of listed movies with no document, per run."""
    return crawl.run_completeness(
        *(
            read_landed(spark, folder, table)
            for table in (DISCOVERY_PAGES, MOVIE_DOCUMENTS)
        )
    )


def listing_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Count retained, new, returning and dropped movies per run."""
    return crawl.listing_churn(read_landed(spark, folder, DISCOVERY_PAGES))


def enrichment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the updates that the continent file would apply to the stored countries."""
    (countries,) = read_tables(spark, folder, DIM_COUNTRY)
    return preview_continent_updates(
        countries, parse_lookup(read_landed(spark, folder, CONTINENT_CSV))
    )


def movie_overwrites(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored values that the documents would keep, fill, change or erase, per movie table column."""
    (movies,) = read_tables(spark, folder, DIM_MOVIE)
    return overwrites.movie_overwrites(
        movies, read_landed(spark, folder, MOVIE_DOCUMENTS)
    )


def name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find dimension keys with conflicting names, with the name the lenient load would store and the most common one."""
    return overwrites.name_conflicts(read_landed(spark, folder, MOVIE_DOCUMENTS))
