"""Independent reference implementations of two corpus queries in DuckDB SQL."""

ARCHIVE_RECORDS_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
               max(page_id) OVER (PARTITION BY coalesce(html, '')) AS holder
        FROM pages)
    SELECT page_id, payload_bytes, payload_digest,
           IF(payload_bytes >= 1000 AND holder != page_id, 'revisit', 'response') AS record_type,
           IF(record_type = 'revisit', holder, NULL) AS refers_to
    FROM payloads
"""

URL_VERDICTS_SQL = """
    WITH rules(verdict, host, path) AS (
        VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
               ('allow', 'org', '/fr/')),
    tails AS (
        SELECT page_id,
               IF(contains(url, '://'), url[strpos(url, '://') + 3:], '') AS rest,
               split_part(split_part(rest, '#', 1), '?', 1) AS tail
        FROM pages),
    located AS (
        SELECT page_id,
               translate(split_part(tail, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               tail[length(split_part(tail, '/', 1)) + 1:] AS path
        FROM tails)
    SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
    FROM located u
    LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""
