"""DuckDB batch SQL reference implementations of ``streaming.queries``, used to check results in tests."""

from reelmart.reports.queries_sql import AVG_POPULARITY, CONTINENT_LINKS, TOTAL_VOTES
from reelmart.sources.queries_sql import (
    CLEAN_TITLE,
    PARSED_LOOKUPS,
    PARSED_PAGES,
    LISTED_IDS,
    LATEST_DOCUMENTS,
    RESPONSES,
    RUN_DAY,
    VALID_DOCUMENTS,
)

INGEST_RESPONSES_SQL = f"""
    SELECT run_ts, endpoint,
           CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed' WHEN usable THEN 'decoded' ELSE 'quarantined' END
           AS outcome, count(*) AS n_responses, len(list_distinct(flatten(list(ids)))) AS n_ids
    FROM {RESPONSES} LEFT JOIN (
        SELECT response_id, usable, [e.id FOR e IN results] AS ids FROM {PARSED_PAGES}
        UNION ALL SELECT response_id, usable, [id] FROM {PARSED_LOOKUPS}
    ) USING (response_id)
    GROUP BY 1, 2, 3
"""

DAILY_FACTS_SQL = f"""
    SELECT {RUN_DAY} AS date_id, id AS movie_id, popularity, vote_average, vote_count,
           min(run_ts) OVER (PARTITION BY date_id, id) AS inserted_at
    FROM {VALID_DOCUMENTS}
    QUALIFY row_number() OVER (PARTITION BY date_id, id ORDER BY run_ts DESC, fetch_id DESC) = 1
"""

MOVIE_LATEST_SQL = f"""
    SELECT id AS movie_id, {CLEAN_TITLE} AS title, popularity, vote_average, vote_count, {RUN_DAY} AS snapshot_date,
           count(*) OVER (PARTITION BY id) AS n_fetches, max(popularity) OVER (PARTITION BY id) AS peak_popularity
    FROM {VALID_DOCUMENTS}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_ts DESC, fetch_id DESC) = 1
"""

CONTINENT_POPULARITY_SQL = f"""
    SELECT continent, {AVG_POPULARITY}, count(DISTINCT id) AS n_movies, {TOTAL_VOTES}
    FROM {LATEST_DOCUMENTS} JOIN {CONTINENT_LINKS} ON movie_id = id GROUP BY continent
"""

POPULARITY_SPIKES_SQL = f"""
    WITH daily AS (
        SELECT id AS movie_id, {RUN_DAY} AS date_id, max(popularity) AS popularity FROM movie_documents GROUP BY ALL
    )
    SELECT d.*, p.popularity AS previous_popularity
    FROM daily d JOIN daily p ON p.movie_id = d.movie_id AND p.date_id = d.date_id - 1
    WHERE p.popularity > 0 AND d.popularity >= 2 * p.popularity
"""

FETCH_HEALTH_SQL = f"""
    SELECT to_timestamp(epoch_us(replied_at) // 600000000 * 600) AS window_start, endpoint, count(*) AS n_responses,
           count(*) FILTER (http_status = 200) AS n_ok, count(*) FILTER (http_status = 429) AS n_throttled,
           count(*) FILTER (http_status = 404) AS n_not_found,
           n_responses - n_ok - n_throttled - n_not_found AS n_other,
           count(*) FILTER (epoch_us(landed_at) - epoch_us(replied_at) > 3600000000) AS n_late
    FROM (SELECT *, coalesce(fetched_at, landed_at) AS replied_at FROM {RESPONSES})
    GROUP BY 1, 2
"""

LISTING_MATCH_SQL = f"""
    SELECT run_ts, movie_id,
           CASE WHEN page IS NULL THEN 'unlisted' WHEN fetch_id IS NULL THEN 'missing' ELSE 'matched' END AS state,
           page, fetch_id
    FROM (SELECT run_ts, movie_id, min(page) AS page FROM {LISTED_IDS} GROUP BY ALL)
    FULL JOIN (SELECT run_ts, id AS movie_id, min(fetch_id) AS fetch_id FROM movie_documents
               WHERE id IS NOT NULL GROUP BY ALL) USING (run_ts, movie_id)
"""
