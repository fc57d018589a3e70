"""Reports on the current catalogue by company, language, genre and country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.measures import (
    avg_popularity,
    top_movie_id,
    chart_order,
    total_votes,
)
from reelmart.functions.text import blank_to_null, is_blank
from reelmart.operators.continents import movie_continents
from reelmart.operators.dedup import last_per_key
from reelmart.operators.normalise import RECENCY_ORDER
from reelmart.operators.ranking import (
    exact_median,
    top_per_group,
    with_overall_position,
)
from reelmart.operators.validation import filter_valid_documents


def company_popularity(
    latest: DataFrame, links: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return each company's movie count, mean popularity, votes and top movie. Names are joined after aggregating."""
    metrics = (
        latest.join(links, "movie_id")
        .groupBy("company_id")
        .agg(
            F.count("*").alias("n_movies"),
            avg_popularity(),
            total_votes(),
            top_movie_id().alias("top_movie_id"),
        )
    )
    return companies.select("company_id", "name").join(metrics, "company_id")


def language_popularity(documents: DataFrame) -> DataFrame:
    """Aggregate metrics per spoken language directly from the documents.

    As in the warehouse, a movie keeps every language it has ever listed and uses its latest document's measures.
    """
    code = F.explode_outer("spoken_languages.iso_639_1").alias("code")
    exploded = filter_valid_documents(documents).select(
        "id", *RECENCY_ORDER, "original_language", "popularity", "vote_count", code
    )
    return (
        last_per_key(exploded, ["id"], RECENCY_ORDER, codes=F.collect_set("code"))
        .withColumn("iso_639_1", F.explode("codes"))
        .groupBy("iso_639_1")
        .agg(
            F.count("*").alias("n_movies"),
            F.expr("count_if(original_language = iso_639_1) AS n_original"),
            avg_popularity(),
            total_votes(),
        )
    )


def continent_coverage_gaps(links: DataFrame, countries: DataFrame) -> DataFrame:
    """For each country with no continent, count its movies and those that no other country maps to a continent."""
    unmapped_countries = countries.where(is_blank("continent")).select(
        "iso_3166_1", "name"
    )
    mapped_movies = (
        movie_continents(links, countries)
        .selectExpr("movie_id", "true AS placed")
        .distinct()
    )
    counts = (
        links.join(unmapped_countries, "iso_3166_1", "left_semi")
        .join(mapped_movies, "movie_id", "left")
        .groupBy("iso_3166_1")
        .agg(
            F.count("*").alias("n_movies"),
            F.expr("count_if(placed IS NULL) AS n_unplaced_movies"),
        )
    )
    return unmapped_countries.join(counts, "iso_3166_1", "left").fillna(
        0, ["n_movies", "n_unplaced_movies"]
    )


def genre_continent_totals(
    latest: DataFrame,
    genre_links: DataFrame,
    country_links: DataFrame,
    countries: DataFrame,
) -> DataFrame:
    """Aggregate by genre and continent, with the empty string marking the "all" subtotals.

    A cube would count a movie once per genre and continent in the subtotals. Instead, "all" is appended to each
    movie's genres and continents, so every group counts the movie exactly once.
    """

    def collect_with_all(df: DataFrame, column: str, alias: str) -> DataFrame:
        return df.groupBy("movie_id").agg(
            F.expr(f"array_append(collect_set(string({column})), '') AS {alias}")
        )

    return (
        latest.join(collect_with_all(genre_links, "genre_id", "genres"), "movie_id")
        .join(
            collect_with_all(
                movie_continents(country_links, countries), "continent", "continents"
            ),
            "movie_id",
        )
        .withColumn("genre", F.explode("genres"))
        .withColumn("continent", F.explode("continents"))
        .groupBy("genre", "continent")
        .agg(F.count("*").alias("n_movies"), avg_popularity(), total_votes())
    )


def top_movies_per_genre(
    latest: DataFrame, links: DataFrame, genres: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top movies in each genre, with their overall rank among all movies."""
    ranked = with_overall_position(
        latest.drop("release_date", "snapshot_date"), chart_order()
    )
    top_movies = top_per_group(
        ranked.join(links, "movie_id"), ["genre_id"], ["overall_position"], limit
    )
    return top_movies.join(genres, "genre_id").select(
        "genre_id", "position", "movie_id", "title", "popularity", "overall_position"
    )


def box_office_by_genre_year(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Compute total budget, total revenue and median return per genre and release year.

    The load stores unknown amounts as 0, so these metrics include only ``costed`` movies, with both amounts above 0.
    """
    group_keys = ["genre_id", "release_year"]
    released = (
        movies.where("release_date IS NOT NULL")
        .selectExpr(
            "*",
            "year(release_date) AS release_year",
            "budget_usd > 0 AND revenue_usd > 0 AS costed",
        )
        .join(links, "movie_id")
    )
    totals = released.groupBy(*group_keys).agg(
        F.count("*").alias("n_movies"),
        F.count_if("costed").alias("n_costed"),
        F.expr("sum(budget_usd) FILTER (WHERE costed) AS total_budget"),
        F.expr("sum(revenue_usd) FILTER (WHERE costed) AS total_revenue"),
    )
    returns = released.where("costed").withColumn(
        "payback", F.try_divide("revenue_usd", "budget_usd")
    )
    medians = exact_median(returns, group_keys, "payback", tie_breaker="movie_id")
    return totals.join(
        medians.withColumnRenamed("median", "median_return"), group_keys, "left"
    )


def coproduction_pairs(links: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the country pairs that co-produce movies, with their ``lift`` over the count expected by chance.

    Movies are pre-aggregated by distinct set of countries, so pairs are generated once per set rather than once
    per movie. A set cannot be larger than the country table.
    """
    country_sets = (
        links.join(countries, "iso_3166_1", "left_semi")
        .groupBy("movie_id")
        .agg(F.sort_array(F.collect_set("iso_3166_1")).alias("codes"))
        .groupBy("codes")
        .count()
    )
    pairs = (
        country_sets.selectExpr("*", "posexplode(codes) AS (i, country_a)")
        .selectExpr(
            "count",
            "country_a",
            "explode(slice(codes, i + 2, size(codes))) AS country_b",
        )
        .groupBy("country_a", "country_b")
        .agg(F.sum("count").alias("n_movies"))
        .withColumn("all_movies", country_sets.agg(F.sum("count")).scalar())
    )
    country_counts = countries.join(
        links.groupBy("iso_3166_1").count(), "iso_3166_1"
    ).select("iso_3166_1", "count", blank_to_null("continent"))
    for side in "ab":
        side_counts = country_counts.toDF(
            f"country_{side}", f"movies_{side}", f"continent_{side}"
        )
        pairs = pairs.join(side_counts, f"country_{side}")
    return pairs.selectExpr(
        "country_a",
        "country_b",
        "n_movies",
        "double(n_movies) * all_movies / (double(movies_a) * movies_b) AS lift",
        "continent_a = continent_b AS same_continent",
    )
