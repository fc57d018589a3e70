"""Brute-force DuckDB SQL equivalents of ``networks.queries``, used as exact reference results in tests."""

from reelmart.reports.queries_sql import STORED_LINKS


def _connected_components_sql(nodes_sql: str, edges_sql: str) -> str:
    """Build a query that returns each node with the minimum node id and the size of its connected component."""
    return f"""
        WITH RECURSIVE edges (a, b) AS MATERIALIZED ({edges_sql}),
        reached (node, least) USING KEY (node) AS (
            SELECT node, node FROM ({nodes_sql}) AS n (node)
            UNION ALL
            SELECT b, min(r.least) FROM reached r JOIN edges ON a = r.node JOIN recurring.reached old ON old.node = b
            WHERE r.least < old.least GROUP BY b
        )
        SELECT node, least, count(*) OVER (PARTITION BY least) AS size FROM reached
    """


_PARTNER_EDGES_SQL = """
    SELECT DISTINCT a.company_id, b.company_id FROM bridge_movie_company a JOIN bridge_movie_company b USING (movie_id)
"""
COMPANY_NETWORKS_SQL = f"""
    SELECT node AS company_id, least AS network_id, size AS network_size
    FROM ({_connected_components_sql("SELECT company_id FROM dim_company", _PARTNER_EDGES_SQL)})
"""

_MATCH_EDGES_SQL = """
    SELECT a.movie_id, b.movie_id FROM dim_movie a JOIN dim_movie b USING (imdb_id) WHERE imdb_id <> ''
    UNION SELECT a.movie_id, b.movie_id FROM dim_movie a JOIN dim_movie b USING (title, release_date) WHERE title <> ''
"""
DUPLICATE_MOVIE_GROUPS_SQL = f"""
    SELECT node AS movie_id, least AS group_id, size AS group_size
    FROM ({_connected_components_sql("SELECT movie_id FROM dim_movie", _MATCH_EDGES_SQL)}) WHERE size > 1
"""

SIMILAR_MOVIES_SQL = f"""
    WITH features AS (
        SELECT movie_id, list(DISTINCT facet || ':' || item_key) AS f FROM {STORED_LINKS} GROUP BY movie_id
    ), scored AS (
        SELECT p.movie_id, similar_id, len(list_intersect(a.f, b.f)) / len(list_distinct(a.f || b.f)) AS similarity
        FROM (SELECT DISTINCT a.movie_id, b.movie_id AS similar_id
              FROM bridge_movie_company a JOIN bridge_movie_company b USING (company_id)
              WHERE a.movie_id <> b.movie_id) p
        JOIN features a ON a.movie_id = p.movie_id JOIN features b ON b.movie_id = similar_id
    )
    SELECT movie_id,
           CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_id) AS INTEGER) AS position,
           similar_id, similarity
    FROM scored QUALIFY position <= 5
"""
