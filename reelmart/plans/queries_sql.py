"""Independent DuckDB SQL implementations of ``plans.queries``, used as reference results in the tests."""

from reelmart.reports.queries_sql import (
    AVG_POPULARITY,
    COMPANY_LINKS,
    CONTINENT_POPULARITY_SQL,
    COUNTRY_LINKS,
    GENRE_LINKS,
    GENRE_POPULARITY_SQL,
    MOVIE_LATEST_SQL,
    STORED_ITEMS,
    STORED_LINKS,
    TOP_MOVIES_SQL,
    TOTAL_VOTES,
)
from reelmart.sources.queries_sql import (
    CHECK_DOCUMENTS_SQL,
    CONTINENT_LOOKUP,
    PARSED_LOOKUPS,
    PARSED_PAGES,
    IS_INVALID,
    MOVIE_COLUMNS,
    LATEST_DOCUMENTS,
    RUN_DAY,
    VALID_DOCUMENTS,
    explode_facets_sql,
)

_PLURALS = {
    "genre": "genres",
    "company": "companies",
    "country": "countries",
    "language": "languages",
}
_FACET_COUNTS = ", ".join(f"n_{plural}" for plural in _PLURALS.values())
_NEW_CONTINENTS = f"""(
    SELECT iso_3166_1, arg_max(continent, line_no) AS new_continent
    FROM ({CONTINENT_LOOKUP}) WHERE valid GROUP BY 1
)"""


def _date_series_sql(start: str, end: str) -> str:
    return f"CAST(unnest(generate_series({start}, {end}, INTERVAL 1 DAY)) AS DATE) AS date_id"


def _load_ctes(landing_table: str, pages_sql: str, documents_sql: str) -> str:
    """Build the CTEs for a load: ``runs``, the ``taken`` and ``accepted`` documents, and their facet ``entries``."""
    distinct_key_counts = ", ".join(
        f"""(SELECT count(DISTINCT item_key) FROM taken_entries e WHERE e.run_ts = r.run_ts AND facet = '{facet}')
            AS n_{plural}"""
        for facet, plural in _PLURALS.items()
    )
    return f"""
        listing AS MATERIALIZED ({pages_sql}),
        listed AS (
            SELECT * FROM (SELECT run_ts, page, listing_id, unnest(results).id AS id,
                                  generate_subscripts(results, 1) AS pos FROM listing)
            WHERE id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY run_ts, id ORDER BY page NULLS LAST, listing_id, pos) = 1
        ), taken AS MATERIALIZED (
            SELECT *, {IS_INVALID} AS faulty FROM listed JOIN ({documents_sql}) USING (run_ts, id)
            QUALIFY row_number() OVER (PARTITION BY run_ts, id ORDER BY fetch_id) = 1
        ), taken_entries AS MATERIALIZED {explode_facets_sql("taken")},
        runs AS MATERIALIZED (
            SELECT *, n_faulty = 0 AND n_missing_pages = 0 AND in_calendar AS committed FROM (
                SELECT run_ts, {RUN_DAY} BETWEEN DATE '2022-01-31' AND DATE '2027-01-31' AS in_calendar,
                       (SELECT count(*) FROM listing p WHERE p.run_ts = r.run_ts AND NOT usable) AS n_missing_pages,
                       (SELECT count(*) FROM taken t WHERE t.run_ts = r.run_ts) AS n_movies,
                       (SELECT count(*) FROM taken t WHERE t.run_ts = r.run_ts AND faulty) AS n_faulty,
                       (SELECT count(*) FROM listed l ANTI JOIN taken USING (run_ts, id) WHERE l.run_ts = r.run_ts)
                       AS n_skipped, {distinct_key_counts}
                FROM (SELECT DISTINCT run_ts FROM {landing_table}) r
            )
        ), accepted AS (SELECT * FROM taken WHERE run_ts IN (SELECT run_ts FROM runs WHERE committed)),
        entries AS (SELECT e.*, page, pos FROM taken_entries e JOIN accepted USING (fetch_id))
    """


_RAW_LOAD_CTES = _load_ctes(
    "api_responses",
    f"""SELECT run_ts, page, response_id AS listing_id, results, usable FROM {PARSED_PAGES}
        QUALIFY row_number() OVER (PARTITION BY run_ts, page ORDER BY usable DESC, response_id) = 1""",
    f"SELECT response_id AS fetch_id, * EXCLUDE (page, movie_id) FROM {PARSED_LOOKUPS} WHERE usable",
)
_DECODED_LOAD_CTES = _load_ctes(
    "discovery_pages",
    "SELECT *, true AS usable FROM discovery_pages",
    "FROM movie_documents",
)


def _merged_facts_sql(documents: str) -> str:
    return f"""
        SELECT date_id, movie_id, popularity, vote_average, vote_count,
               first_value(inserted_at) OVER (PARTITION BY date_id, movie_id ORDER BY run_ts NULLS FIRST) AS inserted_at
        FROM (SELECT {RUN_DAY} AS date_id, id AS movie_id, popularity, vote_average, vote_count,
                     run_ts AS inserted_at, run_ts, fetch_id FROM {documents}
              UNION ALL BY NAME FROM fact_movie_daily)
        QUALIFY row_number() OVER (PARTITION BY date_id, movie_id ORDER BY run_ts DESC NULLS LAST, fetch_id DESC) = 1
    """


_STORED_TABLES = (
    "dim_movie dim_genre dim_company dim_country "
    "bridge_movie_genre bridge_movie_company bridge_movie_country fact_movie_daily"
).split()
_WAREHOUSE_OBJECTS = {name: name for name in _STORED_TABLES} | {
    "dim_language": "range(0)",
    "bridge_movie_language": "range(0)",
    "dim_date": "generate_series(DATE '2022-01-31', DATE '2027-01-31', INTERVAL 1 DAY)",
    "vw_movie_latest": f"({MOVIE_LATEST_SQL})",
    "vw_genre_popularity": f"({GENRE_POPULARITY_SQL})",
    "vw_top_movies": f"({TOP_MOVIES_SQL})",
    "vw_continent_popularity": f"({CONTINENT_POPULARITY_SQL})",
}
INIT_WAREHOUSE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS object_name, IF('{name}' ^@ 'vw_', 'view', 'table') AS kind, count(*) AS n_rows FROM {source}"
    for name, source in _WAREHOUSE_OBJECTS.items()
)

EXTEND_CALENDAR_SQL = f"""
    SELECT date_id, CAST(year(date_id) AS INTEGER) AS year, CAST(quarter(date_id) AS INTEGER) AS quarter,
           CAST(month(date_id) AS INTEGER) AS month, CAST(day(date_id) AS INTEGER) AS day,
           CAST(week(date_id) AS INTEGER) AS week, CAST(dayofweek(date_id) AS INTEGER) AS dow, bool_and(later) AS added
    FROM (SELECT {_date_series_sql("DATE '2021-02-28'", "DATE '2026-02-28'")}, false AS later
          UNION ALL
          SELECT {_date_series_sql("max(date_id) - INTERVAL 3 YEAR", "max(date_id) + INTERVAL 2 YEAR")}, true
          FROM fact_movie_daily)
    GROUP BY date_id
"""

CHECK_FOREIGN_KEYS_SQL = f"""
    WITH pairs AS (
        SELECT * FROM (
            FROM {STORED_LINKS}
            UNION SELECT facet, movie_id, item_key FROM {explode_facets_sql("movie_documents")}
            UNION SELECT 'date', movie_id, CAST(date_id AS VARCHAR) FROM fact_movie_daily
            UNION SELECT 'date', id, CAST({RUN_DAY} AS VARCHAR) FROM movie_documents
        ) WHERE movie_id IS NOT NULL AND item_key IS NOT NULL
    ), parents AS (
        SELECT 'dim_' || facet AS parent_table, item_key AS value, true AS found FROM {STORED_ITEMS}
        UNION ALL SELECT 'dim_movie', CAST(movie_id AS VARCHAR), true FROM dim_movie
        UNION ALL SELECT 'dim_date', CAST(date_id AS VARCHAR), true
        FROM (SELECT {_date_series_sql("DATE '2020-02-08'", "DATE '2025-02-08'")})
    ), checked AS (
        SELECT facet, unnest(['dim_movie', 'dim_' || facet]) AS parent_table
        FROM (SELECT unnest({[*_PLURALS, "date"]}) AS facet)
    )
    SELECT IF(facet = 'date', 'fact_movie_daily', 'bridge_movie_' || facet) AS child_table, parent_table,
           count(value) AS n_rows, count(value) FILTER (found IS NULL) AS n_orphans,
           count(DISTINCT value) FILTER (found IS NULL) AS n_missing_keys
    FROM (SELECT *, IF(parent_table = 'dim_movie', CAST(movie_id AS VARCHAR), item_key) AS value
          FROM checked LEFT JOIN pairs USING (facet))
    LEFT JOIN parents USING (parent_table, value)
    GROUP BY 1, 2
"""

LOAD_SUMMARY_SQL = f"""
    WITH {_RAW_LOAD_CTES}
    SELECT run_ts, committed, n_movies, n_faulty, n_skipped, {_FACET_COUNTS},
           nullif(concat_ws('; ', 'missing pages: ' || nullif(n_missing_pages, 0),
                            'faulty documents: ' || nullif(n_faulty, 0),
                            IF(in_calendar, NULL, 'day outside the calendar')), '') AS rejection,
           (SELECT max(landed_at) FROM api_responses a WHERE a.run_ts = runs.run_ts) AS landed_through,
           (SELECT count(DISTINCT response_id) FROM api_responses a WHERE a.run_ts = runs.run_ts) AS n_landed,
           IF(committed, 'loaded', 'rejected') AS outcome
    FROM runs
"""

_GAPS = f"""(
    SELECT * EXCLUDE (answered),
           CASE WHEN n_attempts = 0 THEN 'not_asked' WHEN answered THEN 'other_id'
                WHEN last_status IS NULL THEN 'no_reply' WHEN last_status = 404 THEN 'not_found'
                WHEN last_status = 200 THEN 'bad_body' ELSE 'http_error' END AS reason
    FROM (SELECT run_ts, page, 'missing_page' AS problem, count(*) AS n_attempts,
                 last(http_status ORDER BY response_id) AS last_status, bool_or(usable) AS answered
          FROM {PARSED_PAGES} GROUP BY run_ts, page HAVING NOT answered
          UNION ALL BY NAME
          SELECT run_ts, movie_id, 'no_document' AS problem, count(response_id) AS n_attempts,
                 last(http_status ORDER BY response_id) AS last_status, bool_or(usable) AS answered
          FROM (SELECT run_ts, id AS movie_id FROM listed ANTI JOIN taken USING (run_ts, id))
          LEFT JOIN {PARSED_LOOKUPS} USING (run_ts, movie_id) GROUP BY run_ts, movie_id)
)"""

LOAD_PROBLEMS_SQL = f"""
    WITH {_RAW_LOAD_CTES}, movie_documents AS (FROM taken)
    SELECT run_ts, movie_id, page, problem, fetch_id, n_attempts, last_status, reason FROM (
        SELECT run_ts, movie_id, rule AS problem, fetch_id FROM ({CHECK_DOCUMENTS_SQL}) JOIN taken USING (fetch_id)
        UNION ALL BY NAME FROM {_GAPS}
        UNION ALL BY NAME SELECT run_ts, 'outside_calendar' AS problem FROM runs WHERE NOT in_calendar)
"""

REFETCH_QUEUE_SQL = f"""
    WITH {_RAW_LOAD_CTES}
    SELECT run_ts, IF(problem = 'missing_page', 'discover', 'movie') AS endpoint, concat(page, movie_id) AS item_key,
           n_attempts, last_status, reason, committed,
           (SELECT min(a.run_ts) FROM accepted a WHERE a.id = g.movie_id AND a.run_ts > g.run_ts) AS filled_at
    FROM {_GAPS} g JOIN runs USING (run_ts)
"""

MOVIE_STAMPS_AFTER_LOAD_SQL = f"""
    WITH {_RAW_LOAD_CTES}
    SELECT movie_id, title, inserted_at, updated_at, coalesce(n_links, 0) AS n_links, coalesce(n_facts, 0) AS n_facts,
           popularity, fact_inserted_at
    FROM (SELECT movie_id, last(title ORDER BY run_ts NULLS FIRST) AS title,
                 first(inserted_at ORDER BY run_ts NULLS FIRST) AS inserted_at,
                 last(updated_at ORDER BY run_ts NULLS FIRST) AS updated_at
          FROM (SELECT {MOVIE_COLUMNS}, run_ts AS inserted_at, run_ts AS updated_at, run_ts FROM accepted
                UNION ALL BY NAME FROM dim_movie) GROUP BY movie_id)
    LEFT JOIN (SELECT movie_id, count(*) AS n_links
               FROM (FROM {STORED_LINKS} UNION SELECT facet, movie_id, item_key FROM entries)
               GROUP BY 1) USING (movie_id)
    LEFT JOIN (SELECT movie_id, count(*) AS n_facts, last(popularity ORDER BY date_id) AS popularity,
                      last(inserted_at ORDER BY date_id) AS fact_inserted_at
               FROM ({_merged_facts_sql("accepted")}) GROUP BY 1) USING (movie_id)
"""

_LINKS_PER_FACET = ", ".join(
    f"(SELECT count(*) FROM links l WHERE l.movie_id = m.movie_id AND facet = '{facet}') AS n_{plural}"
    for facet, plural in _PLURALS.items()
)
LOAD_SNAPSHOT_SQL = f"""
    WITH {_RAW_LOAD_CTES}, facts AS ({_merged_facts_sql("accepted")}),
    links AS (FROM {STORED_LINKS} UNION SELECT facet, movie_id, item_key FROM entries),
    movies AS (
        SELECT * FROM (SELECT {MOVIE_COLUMNS}, run_ts AS updated_at, run_ts FROM accepted
                       UNION ALL BY NAME FROM dim_movie)
        QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY run_ts DESC NULLS LAST) = 1
    )
    SELECT movie_id, title, release_date, budget_usd, updated_at, {_LINKS_PER_FACET},
           (SELECT count(*) FROM facts f WHERE f.movie_id = m.movie_id) AS n_facts,
           (SELECT last(popularity ORDER BY date_id) FROM facts f WHERE f.movie_id = m.movie_id) AS popularity
    FROM movies m
"""

ENRICH_COUNTRIES_SQL = f"""
    SELECT iso_3166_1, name, coalesce(new_continent, continent) AS continent
    FROM dim_country LEFT JOIN {_NEW_CONTINENTS} USING (iso_3166_1)
"""

_CUMULATIVE_MOVIE_COUNT = """(
    SELECT count(*) FROM (SELECT movie_id FROM dim_movie UNION SELECT id FROM accepted a WHERE a.run_ts <= r.run_ts)
)"""

LOAD_THEN_ENRICH_SQL = f"""
    WITH {_RAW_LOAD_CTES}, lookup AS (SELECT iso_3166_1 FROM ({CONTINENT_LOOKUP}) WHERE valid),
    countries AS (
        SELECT iso_3166_1, bool_or(continent <> '') AS placed, min(run_ts) AS since,
               iso_3166_1 IN (FROM lookup) AS in_file
        FROM (SELECT iso_3166_1, continent, TIMESTAMPTZ '-infinity' AS run_ts FROM dim_country
              UNION ALL SELECT item_key, NULL, run_ts FROM entries WHERE facet = 'country')
        GROUP BY iso_3166_1
    )
    SELECT run_ts, committed, {_CUMULATIVE_MOVIE_COUNT} AS n_movies,
           (SELECT count(*) FROM countries WHERE since <= r.run_ts) AS n_countries,
           (SELECT count(*) FROM countries WHERE since <= r.run_ts AND (placed OR in_file AND r.enriched)) AS n_placed,
           IF(committed, matched, NULL) AS updated,
           IF(committed, (SELECT count(*) FROM lookup) - matched, NULL) AS skipped
    FROM (SELECT run_ts, committed, bool_or(committed) OVER (ORDER BY run_ts) AS enriched,
                 (SELECT count(*) FROM lookup JOIN countries USING (iso_3166_1) WHERE since <= run_ts) AS matched
          FROM runs) r
"""

COLD_START_TO_DASHBOARD_SQL = f"""
    WITH {_RAW_LOAD_CTES},
    latest AS (
        SELECT id AS movie_id, popularity, vote_count FROM accepted QUALIFY run_ts = max(run_ts) OVER (PARTITION BY id)
    ), linked AS (SELECT * FROM (SELECT DISTINCT facet, movie_id, item_key FROM entries) JOIN latest USING (movie_id)),
    names AS (
        SELECT facet, item_key, first(name ORDER BY run_ts DESC, page NULLS LAST, pos, entry_pos) AS name
        FROM entries WHERE facet = 'genre' GROUP BY ALL
    )
    SELECT 'genre' AS panel, item_key, name, {AVG_POPULARITY}, {TOTAL_VOTES}, count(*) AS n_movies
    FROM linked JOIN names USING (facet, item_key) GROUP BY item_key, name
    UNION ALL
    SELECT 'continent', new_continent, new_continent, {AVG_POPULARITY}, {TOTAL_VOTES}, count(DISTINCT movie_id)
    FROM linked JOIN {_NEW_CONTINENTS} ON facet = 'country' AND item_key = iso_3166_1 GROUP BY new_continent
"""

LOAD_RESTART_SQL = f"""
    WITH {_RAW_LOAD_CTES}
    SELECT date_id, count(*) AS n_facts, CAST(sum(popularity) AS DOUBLE) AS total_popularity, {TOTAL_VOTES},
           min(inserted_at) AS first_inserted_at, max(inserted_at) AS last_inserted_at,
           count(*) FILTER (inserted_at = earliest) AS n_first_inserted
    FROM (SELECT *, min(inserted_at) OVER (PARTITION BY date_id) AS earliest FROM ({_merged_facts_sql("accepted")}))
    GROUP BY date_id
"""

BACKFILL_RUNS_SQL = f"""
    WITH {_DECODED_LOAD_CTES}
    SELECT run_ts, committed, n_movies, n_faulty, n_skipped, {_FACET_COUNTS}, {_CUMULATIVE_MOVIE_COUNT} AS movies_after,
           (SELECT count(*) FROM (FROM {STORED_LINKS} UNION
                                  SELECT facet, movie_id, item_key FROM entries e WHERE e.run_ts <= r.run_ts))
           AS links_after,
           (SELECT count(*) FROM (SELECT date_id, movie_id FROM fact_movie_daily UNION
                                  SELECT {RUN_DAY}, id FROM accepted a WHERE a.run_ts <= r.run_ts))
           AS facts_after
    FROM runs r
"""

LOAD_WITH_QUARANTINE_SQL = f"""
    WITH sound AS {VALID_DOCUMENTS}, entries AS {explode_facets_sql("sound")},
    all_keys (supplied, table_name, movie_id, item_key) AS (
        SELECT false, 'dim_movie', movie_id, '' FROM dim_movie
        UNION ALL SELECT false, 'dim_' || facet, 0, item_key FROM {STORED_ITEMS}
        UNION ALL SELECT false, 'bridge_movie_' || facet, movie_id, item_key FROM {STORED_LINKS}
        UNION ALL SELECT false, 'fact_movie_daily', movie_id, CAST(date_id AS VARCHAR) FROM fact_movie_daily
        UNION ALL SELECT true, 'dim_movie', id, '' FROM sound
        UNION ALL SELECT true, 'dim_' || facet, 0, item_key FROM entries
        UNION ALL SELECT true, 'bridge_movie_' || facet, movie_id, item_key FROM entries
        UNION ALL SELECT true, 'fact_movie_daily', id, CAST({RUN_DAY} AS VARCHAR) FROM sound
        UNION ALL SELECT true, 'quarantine', fetch_id, '' FROM movie_documents WHERE {IS_INVALID}
    )
    SELECT table_name, CAST(coalesce(sum(n_stored), 0) AS BIGINT) AS rows_before,
           count(*) FILTER (n_stored = 0) AS rows_inserted,
           count(*) FILTER (n_stored > 0 AND is_supplied) AS rows_matched, rows_before + rows_inserted AS rows_after
    FROM (SELECT unnest({[*_STORED_TABLES, "dim_language", "bridge_movie_language", "quarantine"]}) AS table_name)
    LEFT JOIN (SELECT table_name, count(*) FILTER (NOT supplied) AS n_stored, bool_or(supplied) AS is_supplied
               FROM all_keys GROUP BY table_name, movie_id, item_key) USING (table_name)
    GROUP BY table_name
"""

UPSERT_MOVIES_SQL = f"""
    WITH loaded AS (SELECT {MOVIE_COLUMNS}, run_ts FROM {LATEST_DOCUMENTS})
    SELECT l.* EXCLUDE (run_ts), IF(m.movie_id IS NULL, first_run, m.inserted_at) AS inserted_at, run_ts AS updated_at
    FROM loaded l
    JOIN (SELECT id, min(run_ts) AS first_run FROM {VALID_DOCUMENTS} GROUP BY id) ON id = l.movie_id
    LEFT JOIN dim_movie m ON m.movie_id = l.movie_id
    UNION ALL SELECT * FROM dim_movie ANTI JOIN loaded USING (movie_id)
"""

UPSERT_DIMENSIONS_SQL = f"""
    SELECT facet AS dimension, item_key, name, origin_country,
           max(continent) OVER (PARTITION BY facet, item_key) AS continent
    FROM (FROM {explode_facets_sql(VALID_DOCUMENTS)} UNION ALL BY NAME FROM {STORED_ITEMS})
    QUALIFY row_number() OVER (PARTITION BY facet, item_key ORDER BY run_ts DESC NULLS LAST, fetch_id, entry_pos) = 1
"""

APPEND_MOVIE_LINKS_SQL = f"""
    SELECT facet AS bridge, movie_id, item_key, bool_and(run_ts IS NOT NULL) AS is_new
    FROM (FROM {explode_facets_sql(VALID_DOCUMENTS)} UNION ALL BY NAME FROM {STORED_LINKS})
    GROUP BY ALL
"""

UPSERT_DAILY_FACTS_SQL = _merged_facts_sql(VALID_DOCUMENTS)

REFRESH_VIEWS_INCREMENTAL_SQL = f"""
    WITH sound AS {VALID_DOCUMENTS}, runs AS (SELECT DISTINCT run_ts AS after_run FROM sound),
    latest AS (
        SELECT * FROM runs JOIN (
            SELECT {RUN_DAY} AS date_id, id AS movie_id, popularity, vote_count, run_ts, fetch_id FROM sound
            UNION ALL BY NAME SELECT *, TIMESTAMPTZ '-infinity' AS run_ts FROM fact_movie_daily
        ) ON run_ts <= after_run
        QUALIFY row_number() OVER (PARTITION BY after_run, movie_id
                                   ORDER BY date_id DESC, run_ts DESC, fetch_id DESC) = 1
    ), links AS (
        SELECT DISTINCT after_run, movie_id, genre_id FROM runs JOIN (
            SELECT id AS movie_id, unnest(genres).id AS genre_id, run_ts FROM sound
            UNION ALL SELECT movie_id, genre_id, TIMESTAMPTZ '-infinity' FROM bridge_movie_genre
        ) ON run_ts <= after_run
    )
    SELECT after_run AS run_ts, genre_id, {AVG_POPULARITY}, {TOTAL_VOTES}, count(*) AS nb_movies
    FROM latest JOIN links USING (after_run, movie_id) GROUP BY after_run, genre_id
"""

CASCADE_DELETE_MOVIES_SQL = """
    WITH withdrawn AS (
        SELECT movie_id, true AS gone FROM api_responses WHERE endpoint = 'movie'
        GROUP BY movie_id HAVING last(http_status ORDER BY run_ts, response_id) = 404
    )
""" + " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS rows_before, count(gone) AS rows_deleted,
               count(*) - count(gone) AS rows_after, count(DISTINCT movie_id) FILTER (gone IS NULL) AS movies_after
        FROM {name} LEFT JOIN withdrawn USING (movie_id)"""
    for name in _STORED_TABLES
    if "movie" in name
)

CASCADE_DELETE_DIMENSIONS_SQL = f"""
    WITH doomed AS (
        SELECT facet, item_key, true AS gone FROM {STORED_ITEMS}
        WHERE IF(facet = 'genre', name = 'Caper', coalesce(origin_country, continent, '') = '')
    )
    SELECT movie_id,
           count(*) FILTER (gone IS NULL AND facet = 'genre') AS n_genres,
           count(*) FILTER (gone IS NULL AND facet = 'company') AS n_companies,
           count(*) FILTER (gone IS NULL AND facet = 'country') AS n_countries,
           count(gone) AS n_links_lost
    FROM dim_movie LEFT JOIN (SELECT DISTINCT * FROM {STORED_LINKS}) USING (movie_id)
    LEFT JOIN doomed USING (facet, item_key)
    GROUP BY movie_id
"""

PRUNE_CALENDAR_SQL = f"""
    SELECT date_id, count(movie_id) AS n_facts, count(movie_id) = 0 AS deleted
    FROM (SELECT {_date_series_sql("DATE '2022-01-31'", "DATE '2024-12-31'")}) LEFT JOIN fact_movie_daily USING (date_id)
    GROUP BY date_id
"""

MOVIE_CATALOGUE_EXPORT_SQL = f"""
    SELECT m.movie_id, m.title,
           (SELECT coalesce(string_agg(name, '|' ORDER BY genre_id), '')
            FROM {GENRE_LINKS} b JOIN dim_genre USING (genre_id) WHERE b.movie_id = m.movie_id) AS genres,
           (SELECT coalesce(string_agg(name, '|' ORDER BY company_id), '')
            FROM {COMPANY_LINKS} b JOIN dim_company USING (company_id) WHERE b.movie_id = m.movie_id) AS companies,
           (SELECT coalesce(string_agg(iso_3166_1, '|' ORDER BY iso_3166_1), '')
            FROM {COUNTRY_LINKS} b JOIN dim_country USING (iso_3166_1) WHERE b.movie_id = m.movie_id) AS countries,
           snapshot_date, popularity
    FROM dim_movie m LEFT JOIN ({MOVIE_LATEST_SQL}) l ON l.movie_id = m.movie_id
"""

ARCHIVE_OLD_FACTS_SQL = """
    SELECT *, date_id < max(date_id) OVER () - 30 AND date_id < max(date_id) OVER (PARTITION BY movie_id) AS archived
    FROM fact_movie_daily
"""

RECOVER_EXPIRED_CALENDAR_SQL = f"""
    WITH runs AS (SELECT DISTINCT run_ts, {RUN_DAY} AS day FROM movie_documents), sound AS {VALID_DOCUMENTS},
    stages AS (
        SELECT stage, run_ts, day,
               day BETWEEN DATE '2020-02-08' AND DATE '2025-02-08'
                   OR stage = 2 AND day >= max(day) OVER () - INTERVAL 3 YEAR AS accepted,
               greatest(DATE '2025-02-08', IF(stage = 2, CAST(max(day) OVER () + INTERVAL 2 YEAR AS DATE), NULL))
                   AS calendar_end
        FROM runs, (SELECT unnest([1, 2]) AS stage)
    ), loaded AS (SELECT stage, run_ts, day, id FROM sound JOIN stages USING (run_ts) WHERE accepted)
    SELECT stage, run_ts, accepted,
           (SELECT count(*) FROM (SELECT max(run_ts) AS last_run FROM loaded l WHERE l.stage = s.stage GROUP BY id)
            WHERE last_run = s.run_ts) AS n_movies,
           (SELECT count(*) FROM (SELECT movie_id FROM fact_movie_daily WHERE date_id = s.day
                                  UNION SELECT id FROM loaded l WHERE l.stage = s.stage AND l.day = s.day)) AS n_facts,
           (SELECT count(DISTINCT fetch_id) FROM movie_documents d
            WHERE d.run_ts = s.run_ts AND s.accepted AND fetch_id NOT IN (SELECT fetch_id FROM sound)) AS n_quarantined,
           calendar_end
    FROM stages s
"""

ROWS_LEFT_AFTER_DELETES_SQL = f"""
    WITH {_RAW_LOAD_CTES}, withdrawn AS (
        SELECT movie_id FROM api_responses WHERE endpoint = 'movie'
        GROUP BY movie_id HAVING last(http_status ORDER BY run_ts, response_id) = 404
    ), live (table_name, day, movie_id, item_key) AS (
        SELECT 'dim_movie', '', movie_id, '' FROM (SELECT movie_id FROM dim_movie UNION SELECT id FROM accepted)
        UNION SELECT 'dim_' || facet, '', NULL, item_key FROM (FROM {STORED_ITEMS} UNION ALL BY NAME FROM entries)
        UNION SELECT 'bridge_movie_' || facet, '', movie_id, item_key
              FROM (FROM {STORED_LINKS} UNION ALL BY NAME FROM entries)
        UNION SELECT 'fact_movie_daily', CAST(date_id AS VARCHAR), movie_id, '' FROM ({_merged_facts_sql("accepted")})
    )
    SELECT table_name, day, count(*) AS n_rows, nullif(count(DISTINCT movie_id), 0) AS n_movies
    FROM live ANTI JOIN withdrawn USING (movie_id) GROUP BY table_name, day
"""

MERGED_TABLE_CHECKSUMS_SQL = f"""
    WITH lines (table_name, line) AS (
        SELECT 'dim_movie', concat_ws('|', movie_id, title, original_title, release_date - DATE '1970-01-01', status,
                                      original_language, runtime_minutes, budget_usd, revenue_usd, adult, homepage,
                                      imdb_id, epoch_us(inserted_at), epoch_us(updated_at))
        FROM ({UPSERT_MOVIES_SQL})
        UNION ALL SELECT 'dim_' || dimension, concat_ws('|', item_key, name, origin_country, continent)
        FROM ({UPSERT_DIMENSIONS_SQL})
        UNION ALL SELECT 'bridge_movie_' || bridge, concat_ws('|', movie_id, item_key) FROM ({APPEND_MOVIE_LINKS_SQL})
        UNION ALL SELECT 'fact_movie_daily', concat_ws('|', date_id - DATE '1970-01-01', movie_id, popularity,
                                                       vote_average, vote_count, epoch_us(inserted_at))
        FROM ({UPSERT_DAILY_FACTS_SQL})
    )
    SELECT table_name, count(line) AS n_rows,
           CAST(coalesce(sum(CAST('0x' || md5(line)[:8] AS BIGINT)), 0) AS BIGINT) AS checksum
    FROM (SELECT unnest({[*_STORED_TABLES, "dim_language", "bridge_movie_language"]}) AS table_name)
    LEFT JOIN lines USING (table_name) GROUP BY table_name
"""
