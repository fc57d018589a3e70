"""Independent DuckDB SQL reference implementations of ``reports.queries``, used by the tests to verify results."""

from reelmart.schema import MOVIE_BODY
from reelmart.sources.queries_sql import (
    CLEAN_TITLE,
    CONTINENT_LOOKUP,
    PARSED_LOOKUPS,
    LISTED_IDS,
    MOVIE_COLUMNS,
    LATEST_DOCUMENTS,
    RESPONSES,
    RUN_DAY,
    VALID_DOCUMENTS,
    explode_facets_sql,
)

AVG_POPULARITY = "avg(popularity) AS avg_popularity"
TOTAL_VOTES = "CAST(sum(vote_count) AS BIGINT) AS total_votes"
GENRE_LINKS = "(SELECT DISTINCT * FROM bridge_movie_genre)"
COMPANY_LINKS = "(SELECT DISTINCT * FROM bridge_movie_company)"
COUNTRY_LINKS = "(SELECT DISTINCT * FROM bridge_movie_country)"
STORED_LINKS = """(
    SELECT 'genre' AS facet, movie_id, CAST(genre_id AS VARCHAR) AS item_key FROM bridge_movie_genre
    UNION ALL SELECT 'company', movie_id, CAST(company_id AS VARCHAR) FROM bridge_movie_company
    UNION ALL SELECT 'country', movie_id, iso_3166_1 FROM bridge_movie_country
)"""
STORED_ITEMS = """(
    SELECT 'genre' AS facet, CAST(genre_id AS VARCHAR) AS item_key, name, NULL AS origin_country, NULL AS continent
    FROM dim_genre
    UNION ALL SELECT 'company', CAST(company_id AS VARCHAR), name, origin_country, NULL FROM dim_company
    UNION ALL SELECT 'country', iso_3166_1, name, NULL, continent FROM dim_country
)"""
CONTINENT_LINKS = f"""(
    SELECT movie_id, continent FROM {COUNTRY_LINKS} JOIN dim_country USING (iso_3166_1) WHERE continent <> ''
)"""

_CHART_ORDER = "popularity DESC NULLS FIRST, vote_average DESC NULLS FIRST, vote_count DESC NULLS FIRST"


def _position_sql(window: str) -> str:
    return f"CAST(row_number() OVER ({window}) AS INTEGER) AS position"


MOVIE_LATEST_SQL = """
    SELECT movie_id, title, release_date, popularity, vote_average, vote_count, date_id AS snapshot_date
    FROM dim_movie JOIN fact_movie_daily USING (movie_id)
    QUALIFY date_id = max(date_id) OVER (PARTITION BY movie_id)
"""
_LATEST = f"({MOVIE_LATEST_SQL})"

DASHBOARD_KPIS_SQL = f"""
    SELECT EXISTS (FROM dim_movie) AS has_data, (SELECT count(*) FROM dim_movie) AS n_movies,
           CASE WHEN count(*) = 0 THEN 0 ELSE avg(vote_average) END AS mean_rating,
           CAST(coalesce(sum(vote_count), 0) AS BIGINT) AS total_votes
    FROM {_LATEST}
"""

GENRE_POPULARITY_SQL = f"""
    SELECT genre_id, name, {AVG_POPULARITY}, {TOTAL_VOTES}, count(*) AS nb_movies
    FROM {_LATEST} JOIN {GENRE_LINKS} USING (movie_id) JOIN dim_genre USING (genre_id)
    GROUP BY ALL
"""

TOP_GENRES_SQL = f"""
    SELECT {_position_sql("ORDER BY avg_popularity DESC NULLS FIRST, genre_id")}, * EXCLUDE (genre_id)
    FROM ({GENRE_POPULARITY_SQL}) QUALIFY position <= 10
"""

TOP_MOVIES_SQL = f"SELECT {_position_sql(f'ORDER BY {_CHART_ORDER}, movie_id')}, * FROM {_LATEST} QUALIFY position <= 200"

TOP_N_MOVIES_SQL = f"""
    SELECT position, title, popularity, vote_average, vote_count FROM ({TOP_MOVIES_SQL}) WHERE position <= 20
"""

CONTINENT_POPULARITY_SQL = f"""
    SELECT continent, {_position_sql("ORDER BY avg(popularity) DESC NULLS FIRST, continent")},
           {AVG_POPULARITY}, count(DISTINCT movie_id) AS n_movies, {TOTAL_VOTES}
    FROM {_LATEST} JOIN {CONTINENT_LINKS} USING (movie_id)
    GROUP BY continent
"""

TOP_MOVIES_BY_CONTINENT_SQL = f"""
    SELECT continent, {_position_sql(f"PARTITION BY continent ORDER BY {_CHART_ORDER}, title")}, * EXCLUDE (continent)
    FROM (SELECT DISTINCT continent, title, popularity, vote_average, vote_count
          FROM {_LATEST} JOIN {CONTINENT_LINKS} USING (movie_id))
    QUALIFY position <= 10
"""

DASHBOARD_REFRESH_SQL = f"""
    SELECT 'kpis' AS panel, '' AS scope, 1 AS position, CAST(NULL AS VARCHAR) AS label,
           CAST(NULL AS DOUBLE) AS popularity, mean_rating AS rating, total_votes AS votes, n_movies
    FROM ({DASHBOARD_KPIS_SQL}) WHERE has_data
    UNION ALL
    SELECT 'genres', '', position, name, avg_popularity, NULL, total_votes, nb_movies FROM ({TOP_GENRES_SQL})
    UNION ALL
    SELECT 'movies', '', position, title, popularity, vote_average, vote_count, NULL FROM ({TOP_N_MOVIES_SQL})
    UNION ALL
    SELECT 'continents', '', position, continent, avg_popularity, NULL, total_votes, n_movies
    FROM ({CONTINENT_POPULARITY_SQL})
    UNION ALL
    SELECT 'continent_movies', continent, position, title, popularity, vote_average, vote_count, NULL
    FROM ({TOP_MOVIES_BY_CONTINENT_SQL})
"""

COUNTRIES_OF_CONTINENT_SQL = f"""
    SELECT iso_3166_1, name, count(*) AS n_movies, {AVG_POPULARITY}, {TOTAL_VOTES}
    FROM {_LATEST} JOIN {COUNTRY_LINKS} USING (movie_id) JOIN dim_country USING (iso_3166_1)
    WHERE continent = 'Eldmark' GROUP BY ALL
"""

COMPANY_POPULARITY_SQL = f"""
    SELECT company_id, name, count(*) AS n_movies, {AVG_POPULARITY}, {TOTAL_VOTES},
           first(movie_id ORDER BY {_CHART_ORDER}, movie_id) AS top_movie_id
    FROM {_LATEST} JOIN {COMPANY_LINKS} USING (movie_id) JOIN dim_company USING (company_id)
    GROUP BY ALL
"""

LANGUAGE_POPULARITY_SQL = f"""
    SELECT iso_639_1, count(*) AS n_movies, count(*) FILTER (original_language = iso_639_1) AS n_original,
           {AVG_POPULARITY}, {TOTAL_VOTES}
    FROM (SELECT DISTINCT id, unnest(spoken_languages).iso_639_1 AS iso_639_1 FROM {VALID_DOCUMENTS})
    JOIN {LATEST_DOCUMENTS} USING (id)
    GROUP BY iso_639_1
"""

CONTINENT_COVERAGE_GAPS_SQL = f"""
    SELECT iso_3166_1, name, count(movie_id) AS n_movies,
           count(movie_id) FILTER (movie_id NOT IN (SELECT movie_id FROM {CONTINENT_LINKS})) AS n_unplaced_movies
    FROM dim_country LEFT JOIN {COUNTRY_LINKS} USING (iso_3166_1)
    WHERE continent IS NULL OR continent = '' GROUP BY iso_3166_1, name
"""

GENRE_CONTINENT_TOTALS_SQL = f"""
    SELECT coalesce(CAST(genre_id AS VARCHAR), '') AS genre, coalesce(continent, '') AS continent,
           count(*) AS n_movies, {AVG_POPULARITY}, {TOTAL_VOTES}
    FROM (SELECT movie_id, genre_id, continent FROM {GENRE_LINKS} JOIN {CONTINENT_LINKS} USING (movie_id)
          GROUP BY movie_id, CUBE (genre_id, continent))
    JOIN {_LATEST} USING (movie_id)
    GROUP BY ALL
"""

TOP_MOVIES_PER_GENRE_SQL = f"""
    SELECT genre_id, {_position_sql("PARTITION BY genre_id ORDER BY overall_position")},
           movie_id, title, popularity, overall_position
    FROM (SELECT *, row_number() OVER (ORDER BY {_CHART_ORDER}, movie_id) AS overall_position FROM {_LATEST})
    JOIN {GENRE_LINKS} USING (movie_id) JOIN dim_genre USING (genre_id)
    QUALIFY position <= 10
"""

BOX_OFFICE_BY_GENRE_YEAR_SQL = f"""
    SELECT genre_id, CAST(year(release_date) AS INTEGER) AS release_year,
           count(*) AS n_movies, count(*) FILTER (costed) AS n_costed,
           CAST(sum(budget_usd) FILTER (costed) AS BIGINT) AS total_budget,
           CAST(sum(revenue_usd) FILTER (costed) AS BIGINT) AS total_revenue,
           median(revenue_usd / budget_usd) FILTER (costed) AS median_return
    FROM (SELECT *, budget_usd > 0 AND revenue_usd > 0 AS costed FROM dim_movie WHERE release_date IS NOT NULL)
    JOIN {GENRE_LINKS} USING (movie_id)
    GROUP BY genre_id, release_year
"""

COPRODUCTION_PAIRS_SQL = f"""
    WITH links AS (
        SELECT movie_id, iso_3166_1, nullif(continent, '') AS continent, count(*) OVER (PARTITION BY iso_3166_1) AS own
        FROM {COUNTRY_LINKS} JOIN dim_country USING (iso_3166_1)
    )
    SELECT a.iso_3166_1 AS country_a, b.iso_3166_1 AS country_b, count(*) AS n_movies,
           count(*) * (SELECT count(DISTINCT movie_id) FROM links) / (a.own * b.own) AS lift,
           a.continent = b.continent AS same_continent
    FROM links a JOIN links b ON a.movie_id = b.movie_id AND a.iso_3166_1 < b.iso_3166_1
    GROUP BY country_a, country_b, a.own, b.own, same_continent
"""

GENRE_POPULARITY_MONTH_ENDS_SQL = f"""
    WITH months AS (
        SELECT last_day(unnest(generate_series(date_trunc('month', min(date_id)), max(date_id), INTERVAL 1 MONTH)))
               AS month_end
        FROM fact_movie_daily
    ), standing AS (
        SELECT * FROM months JOIN fact_movie_daily ON date_id <= month_end
        QUALIFY date_id = max(date_id) OVER (PARTITION BY month_end, movie_id)
    )
    SELECT month_end, genre_id, count(*) AS nb_movies, {AVG_POPULARITY}, {TOTAL_VOTES}
    FROM standing JOIN {GENRE_LINKS} USING (movie_id) GROUP BY ALL
"""

GENRE_FRESHNESS_SQL = f"""
    SELECT genre_id, count(*) AS n_movies, count(*) FILTER (age < 7) AS n_fresh, avg(age) AS mean_age_days,
           {AVG_POPULARITY}, avg(popularity) FILTER (age < 7) AS fresh_popularity
    FROM (SELECT *, max(date_id) OVER () - date_id AS age FROM fact_movie_daily
          QUALIFY date_id = max(date_id) OVER (PARTITION BY movie_id))
    JOIN {GENRE_LINKS} USING (movie_id) GROUP BY genre_id
"""

GENRE_WEEKLY_TREND_SQL = f"""
    WITH weeks AS (
        SELECT genre_id, CAST(date_trunc('week', date_id) AS DATE) AS week_start,
               CAST(week(date_id) AS INTEGER) AS week,
               count(*) AS n_facts, count(DISTINCT movie_id) AS n_movies, {AVG_POPULARITY}
        FROM fact_movie_daily JOIN {GENRE_LINKS} USING (movie_id) GROUP BY ALL
    )
    SELECT w.*, w.avg_popularity / nullif(p.avg_popularity, 0) AS growth
    FROM weeks w LEFT JOIN weeks p ON p.genre_id = w.genre_id AND p.week_start = w.week_start - 7
"""

_LOAD_DAYS = "(SELECT date_id, row_number() OVER (ORDER BY date_id) AS day_no FROM fact_movie_daily GROUP BY date_id)"

DAILY_CHART_MOVES_SQL = f"""
    WITH chart AS (
        SELECT *, {_position_sql(f"PARTITION BY date_id ORDER BY {_CHART_ORDER}, movie_id")}
        FROM fact_movie_daily JOIN {_LOAD_DAYS} USING (date_id) QUALIFY position <= 200
    )
    SELECT c.date_id, c.position, c.movie_id, c.popularity,
           min(p.position) FILTER (p.day_no = c.day_no - 1) AS previous_position,
           count(*) AS days_in_chart, min(p.position) AS best_position
    FROM chart c JOIN chart p ON p.movie_id = c.movie_id AND p.day_no <= c.day_no
    GROUP BY c.date_id, c.position, c.movie_id, c.popularity
"""

POPULARITY_MOMENTUM_SQL = """
    SELECT date_id, movie_id, CAST(date_id - lag(date_id) OVER w AS INTEGER) AS gap_days,
           popularity - lag(popularity) OVER w AS popularity_change,
           vote_count - lag(vote_count) OVER w AS votes_gained,
           avg(popularity) OVER (w RANGE INTERVAL 6 DAYS PRECEDING) AS avg_popularity_7d
    FROM fact_movie_daily WINDOW w AS (PARTITION BY movie_id ORDER BY date_id)
"""

LISTING_STREAKS_SQL = f"""
    SELECT movie_id, min(date_id) AS first_day, max(date_id) AS last_day, count(*) AS n_days,
           max(popularity) AS peak_popularity, max(date_id) = (SELECT max(date_id) FROM fact_movie_daily) AS ongoing
    FROM (SELECT *, day_no - row_number() OVER (PARTITION BY movie_id ORDER BY date_id) AS streak
          FROM fact_movie_daily JOIN {_LOAD_DAYS} USING (date_id))
    GROUP BY movie_id, streak
"""

DAILY_FORWARD_FILL_SQL = """
    SELECT d.movie_id, d.date_id, f.date_id AS snapshot_date, popularity, vote_average, vote_count
    FROM (SELECT movie_id, CAST(unnest(generate_series(min(date_id), max(date_id), INTERVAL 1 DAY)) AS DATE) AS date_id
          FROM fact_movie_daily GROUP BY movie_id) d
    ASOF JOIN fact_movie_daily f ON f.movie_id = d.movie_id AND f.date_id <= d.date_id
"""

LISTING_RETENTION_SQL = """
    WITH seen AS (SELECT DISTINCT movie_id, CAST(date_trunc('week', date_id) AS DATE) AS week FROM fact_movie_daily),
    grid AS (
        SELECT movie_id, cohort_week,
               CAST(unnest(generate_series(0, ((SELECT max(week) FROM seen) - cohort_week) // 7)) AS INTEGER)
               AS weeks_since
        FROM (SELECT movie_id, min(week) AS cohort_week FROM seen GROUP BY movie_id)
    )
    SELECT cohort_week, weeks_since, count(*) AS cohort_size, count(week) AS n_listed, count(week) / count(*) AS share
    FROM grid LEFT JOIN seen ON seen.movie_id = grid.movie_id AND week = cohort_week + 7 * weeks_since
    GROUP BY ALL
"""

MOVIE_CHANGE_HISTORY_SQL = f"""
    WITH states AS (
        SELECT run_ts, {MOVIE_COLUMNS} FROM {VALID_DOCUMENTS}
        QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY id, run_ts)
    ), starts AS (
        SELECT * FROM (SELECT *, row(title, status, release_date, budget_usd) AS state FROM states)
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY movie_id ORDER BY run_ts)
    )
    SELECT movie_id, CAST(row_number() OVER w AS INTEGER) AS version, title, status, release_date, budget_usd,
           run_ts AS valid_from, lead(run_ts) OVER w AS valid_to
    FROM starts WINDOW w AS (PARTITION BY movie_id ORDER BY run_ts)
"""

FREQUENT_COMPANIES_SQL = f"""
    SELECT company_id, count(*) AS approx_mentions, CAST(sum(count(*)) OVER () AS BIGINT) AS total_mentions
    FROM fact_movie_daily JOIN {COMPANY_LINKS} USING (movie_id)
    GROUP BY company_id QUALIFY approx_mentions >= 0.005 * total_mentions
"""

FAILED_LOOKUPS_SQL = f"""
    SELECT run_ts, movie_id, count(*) AS n_attempts, last(http_status ORDER BY response_id) AS last_status,
           CASE coalesce(last_status, -1)
               WHEN -1 THEN 'no_reply' WHEN 404 THEN 'not_found' WHEN 200 THEN 'bad_body' ELSE 'http_error'
           END AS reason
    FROM {PARSED_LOOKUPS} WHERE movie_id IS NOT NULL
    GROUP BY run_ts, movie_id HAVING NOT bool_or(usable)
"""

RESPONSE_FIELD_DRIFT_SQL = f"""
    WITH members AS (
        SELECT response_id, run_ts, member.key AS field, member.type AS kind
        FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM {RESPONSES}
              WHERE endpoint = 'movie' AND http_status = 200), json_each(j) AS member
        WHERE json_type(j) = 'OBJECT'
        QUALIFY member.id = max(member.id) OVER (PARTITION BY response_id, member.key)
    )
    SELECT {RUN_DAY} AS snapshot_date, field,
           CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
           count(*) AS n_bodies, field IN {tuple(MOVIE_BODY.fieldNames())} AS known
    FROM members GROUP BY ALL
"""

RUN_COMPLETENESS_SQL = f"""
    SELECT run_ts, count(*) AS n_listed, count(*) - count(landed) AS n_missing,
           count(*) FILTER (landed <= run_ts + INTERVAL 1 HOUR) / n_listed AS share_1h,
           count(*) FILTER (landed <= run_ts + INTERVAL 6 HOURS) / n_listed AS share_6h,
           count(*) FILTER (landed <= run_ts + INTERVAL 24 HOURS) / n_listed AS share_24h,
           IF(n_missing = 0, max(landed), NULL) AS complete_at
    FROM (SELECT l.run_ts, min(landed_at) AS landed
          FROM {LISTED_IDS} l LEFT JOIN movie_documents d ON d.run_ts = l.run_ts AND id = movie_id
          GROUP BY l.run_ts, movie_id)
    GROUP BY run_ts
"""

LISTING_CHURN_SQL = f"""
    WITH listings AS (
        SELECT run_ts, coalesce(list(DISTINCT movie_id) FILTER (movie_id IS NOT NULL), []) AS ids
        FROM (SELECT DISTINCT run_ts FROM discovery_pages) LEFT JOIN {LISTED_IDS} USING (run_ts) GROUP BY run_ts
    ), compared AS (
        SELECT *, coalesce(lag(ids) OVER w, []) AS previous,
               coalesce(flatten(list(ids) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), []) AS earlier
        FROM listings WINDOW w AS (ORDER BY run_ts)
    )
    SELECT run_ts, len(ids) AS n_listed, len(list_intersect(ids, previous)) AS n_kept,
           n_listed - len(list_intersect(ids, earlier)) AS n_new, n_listed - n_kept - n_new AS n_returned,
           len(previous) - n_kept AS n_dropped
    FROM compared
"""

ENRICHMENT_SUMMARY_SQL = f"""
    SELECT count(*) FILTER (NOT valid) AS dropped,
           count(c.iso_3166_1) FILTER (valid) AS updated,
           count(*) FILTER (valid AND c.iso_3166_1 IS NULL) AS skipped,
           count(c.iso_3166_1) FILTER (valid AND wins AND c.continent IS DISTINCT FROM l.continent) AS changed
    FROM (SELECT *, line_no = max(line_no) OVER (PARTITION BY iso_3166_1, valid) AS wins
          FROM ({CONTINENT_LOOKUP})) l
    LEFT JOIN dim_country c ON c.iso_3166_1 = l.iso_3166_1
"""

# The sentinel value that means "unknown" in each descriptive movie column, in addition to null.
_UNKNOWN_VALUES = {
    **dict.fromkeys(
        [
            "title",
            "original_title",
            "status",
            "original_language",
            "homepage",
            "imdb_id",
        ],
        "''",
    ),
    **dict.fromkeys(["budget_usd", "revenue_usd"], "0"),
    **dict.fromkeys(["release_date", "runtime_minutes", "adult"], "NULL"),
}
MOVIE_OVERWRITES_SQL = (
    f"WITH incoming AS (SELECT {MOVIE_COLUMNS} FROM {LATEST_DOCUMENTS})"
    + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) FILTER (was IS NOT DISTINCT FROM becomes) AS n_kept,
           count(becomes) FILTER (was IS NULL) AS n_filled, count(*) FILTER (was <> becomes) AS n_changed,
           count(was) FILTER (becomes IS NULL) AS n_erased
    FROM (SELECT nullif(m.{name}, {sentinel}) AS was, nullif(i.{name}, {sentinel}) AS becomes
          FROM dim_movie m JOIN incoming i USING (movie_id))
    HAVING count(*) > 0
    """ for name, sentinel in _UNKNOWN_VALUES.items())
)

NAME_CONFLICTS_SQL = f"""
    SELECT facet AS dimension, item_key, count(DISTINCT [name]) AS n_spellings,
           first(name ORDER BY run_ts DESC, fetch_id, entry_pos) AS lenient_load_name,
           first(n_movies ORDER BY run_ts DESC, fetch_id, entry_pos) AS lenient_load_name_movies,
           first(name ORDER BY n_movies DESC, name NULLS FIRST) AS usual_name, max(n_movies) AS usual_name_movies
    FROM (SELECT *, count(DISTINCT movie_id) OVER (PARTITION BY facet, item_key, name) AS n_movies
          FROM {explode_facets_sql(VALID_DOCUMENTS)})
    GROUP BY facet, item_key HAVING n_spellings > 1
"""

STALE_LINKS_SQL = f"""
    WITH newest AS {LATEST_DOCUMENTS}
    SELECT facet AS bridge, movie_id, item_key, run_ts
    FROM (FROM {STORED_LINKS} EXCEPT SELECT facet, movie_id, item_key FROM {explode_facets_sql("newest")})
    JOIN newest ON id = movie_id
"""

# All stored and staged rows as (source, table_name, movie_id, item_key, label), where label is the title or name.
_STORED_AND_STAGED_CTES = f"""
    entries AS {explode_facets_sql("movie_documents")},
    all_rows (source, table_name, movie_id, item_key, label) AS (
        SELECT 'stored', 'dim_movie', movie_id, '', title FROM dim_movie
        UNION ALL SELECT 'stored', 'dim_' || facet, 0, item_key, name FROM {STORED_ITEMS}
        UNION ALL SELECT 'stored', 'bridge_movie_' || facet, movie_id, item_key, '' FROM {STORED_LINKS}
        UNION ALL SELECT 'stored', 'fact_movie_daily', movie_id, CAST(date_id AS VARCHAR), '' FROM fact_movie_daily
        UNION ALL SELECT 'staged', 'dim_movie', id, '', {CLEAN_TITLE} FROM movie_documents
        UNION ALL SELECT 'staged', 'dim_' || facet, 0, item_key, name FROM entries
        UNION ALL SELECT 'staged', 'bridge_movie_' || facet, movie_id, item_key, '' FROM entries
        UNION ALL SELECT 'staged', 'fact_movie_daily', id, CAST({RUN_DAY} AS VARCHAR), '' FROM movie_documents
    ), checked AS (
        SELECT * FROM (
            SELECT unnest(['stored', 'staged']) AS source, * FROM (VALUES
                ('dim_movie', ['movie_id', 'title']), ('fact_movie_daily', ['date_id', 'movie_id']),
                ('dim_genre', ['genre_id', 'name']), ('bridge_movie_genre', ['movie_id', 'genre_id']),
                ('dim_company', ['company_id', 'name']), ('bridge_movie_company', ['movie_id', 'company_id']),
                ('dim_country', ['iso_3166_1']), ('bridge_movie_country', ['movie_id', 'iso_3166_1']),
                ('dim_language', ['iso_639_1']), ('bridge_movie_language', ['movie_id', 'iso_639_1'])
            ) AS t (table_name, required)
        ) WHERE source = 'staged' OR table_name NOT LIKE '%language'
    )
"""

CHECK_NOT_NULL_SQL = f"""
    WITH {_STORED_AND_STAGED_CTES}
    SELECT source, table_name, column_name, count(all_rows.source) AS n_rows,
           count(all_rows.source) FILTER (
               CASE WHEN column_name = 'movie_id' THEN movie_id IS NULL
                    WHEN column_name IN ('title', 'name') THEN label IS NULL ELSE item_key IS NULL END
           ) AS n_nulls
    FROM (SELECT *, unnest(required) AS column_name FROM checked) LEFT JOIN all_rows USING (source, table_name)
    GROUP BY 1, 2, 3
"""

CHECK_PRIMARY_KEYS_SQL = f"""
    WITH {_STORED_AND_STAGED_CTES}
    SELECT source, table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows,
           CAST(coalesce(sum(n) FILTER (NOT complete), 0) AS BIGINT) AS n_null_keys,
           count(*) FILTER (complete AND n > 1) AS n_repeated_keys,
           CAST(coalesce(sum(n - 1) FILTER (complete), 0) AS BIGINT) AS n_surplus_rows
    FROM checked LEFT JOIN (
        SELECT source, table_name, count(*) AS n, movie_id IS NOT NULL AND item_key IS NOT NULL AS complete
        FROM all_rows GROUP BY source, table_name, movie_id, item_key
    ) USING (source, table_name)
    GROUP BY 1, 2
"""
