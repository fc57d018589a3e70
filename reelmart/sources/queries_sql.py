"""The results of ``sources.queries`` stated independently in DuckDB SQL, which the tests compare them with.

The statements expect the data folder's tables as views. The fragments at the top serve the other packages too.
"""

from pyspark.sql.types import ArrayType, DataType, StructType

from reelmart.schema import MOVIE_BODY, PAGE_BODY

RUN_DAY = "CAST(make_timestamp(epoch_us(run_ts)) AS DATE)"
CLEAN_TITLE = "coalesce(nullif(title, ''), name)"

_RULE_VIOLATION_COUNTS = {
    "id": "CAST(id IS NULL AS BIGINT)",
    "title": f"CAST({CLEAN_TITLE} IS NULL AS BIGINT)",
    "release_date": """CAST(release_date <> '' AND (length(release_date) <> 10
        OR CAST(try_cast(release_date AS DATE) AS VARCHAR) IS DISTINCT FROM release_date) AS BIGINT)""",
    "genre_id": "len([1 FOR e IN genres IF e.id IS NULL])",
    "genre_name": "len([1 FOR e IN genres IF e.name IS NULL])",
    "company_id": "len([1 FOR e IN production_companies IF e.id IS NULL])",
    "company_name": "len([1 FOR e IN production_companies IF e.name IS NULL])",
    "country_code": "len([1 FOR e IN production_countries IF e.iso_3166_1 IS NULL])",
    "language_code": "len([1 FOR e IN spoken_languages IF e.iso_639_1 IS NULL])",
}
IS_INVALID = (
    "("
    + " + ".join(f"coalesce({count}, 0)" for count in _RULE_VIOLATION_COUNTS.values())
    + " > 0)"
)
VALID_DOCUMENTS = (
    f"(SELECT DISTINCT ON (fetch_id) * FROM movie_documents WHERE NOT {IS_INVALID})"
)
LATEST_DOCUMENTS = f"""(
    SELECT * FROM {VALID_DOCUMENTS} QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_ts DESC, fetch_id DESC) = 1
)"""
RESPONSES = "(SELECT DISTINCT ON (response_id) * FROM api_responses)"


def explode_facets_sql(documents: str) -> str:
    """One row per list entry of the documents, the four lists stacked as ``facet``."""
    lists = [
        ("genre", "genres", "e.id", "e.name", "NULL"),
        ("company", "production_companies", "e.id", "e.name", "e.origin_country"),
        ("country", "production_countries", "e.iso_3166_1", "e.name", "NULL"),
        (
            "language",
            "spoken_languages",
            "e.iso_639_1",
            "coalesce(nullif(e.english_name, ''), e.name)",
            "NULL",
        ),
    ]
    selects = [
        f"""SELECT run_ts, fetch_id, movie_id, '{facet}' AS facet, CAST({key} AS VARCHAR) AS item_key, entry_pos,
                   {name} AS name, CAST({origin} AS VARCHAR) AS origin_country
            FROM (SELECT run_ts, fetch_id, id AS movie_id, unnest({field}) AS e,
                         generate_subscripts({field}, 1) AS entry_pos FROM {documents})"""
        for facet, field, key, name, origin in lists
    ]
    return f"({' UNION ALL '.join(selects)})"


def _parse_json_node_sql(node: str, kind: DataType) -> tuple[str, str]:
    """The value of a JSON node, and the condition that the node is missing or of its type."""
    if isinstance(kind, StructType):
        members = {
            field.name: _parse_json_node_sql(
                f"json_extract({node}, '$.{field.name}')", field.dataType
            )
            for field in kind
        }
        value = (
            "{"
            + ", ".join(f"'{name}': {value}" for name, (value, _) in members.items())
            + "}"
        )
        types, check = "'OBJECT'", " AND ".join(check for _, check in members.values())
    elif isinstance(kind, ArrayType):
        entry, entry_check = _parse_json_node_sql("x", kind.elementType)
        value = f"[{entry} FOR x IN json_extract({node}, '$[*]')]"
        types, check = (
            "'ARRAY'",
            f"len([1 FOR x IN json_extract({node}, '$[*]') IF NOT {entry_check}]) = 0",
        )
    else:
        value = f"try_cast(json_extract_string({node}, '$') AS {kind.simpleString()})"
        by_type = {
            "string": "'VARCHAR'",
            "boolean": "'BOOLEAN'",
            "decimal": "'BIGINT', 'UBIGINT', 'DOUBLE'",
        }
        types, check = (
            by_type.get(kind.typeName(), "'BIGINT', 'UBIGINT'"),
            f"{value} IS NOT NULL",
        )
    return (
        f"CASE WHEN json_type({node}) IN ({types}) THEN {value} END",
        f"(coalesce(json_type({node}), 'NULL') = 'NULL' OR json_type({node}) IN ({types}) AND {check})",
    )


def _parse_responses_sql(endpoint: str, schema: StructType) -> str:
    value, check = _parse_json_node_sql("j", schema)
    return f"""(
        SELECT * EXCLUDE (fields), unnest(CASE WHEN usable THEN fields END)
        FROM (SELECT response_id, run_ts, endpoint, page, movie_id, http_status, {value} AS fields,
                     coalesce(json_type(j) = 'OBJECT' AND {check}, false) AS usable
              FROM (SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS j
                    FROM {RESPONSES} WHERE endpoint = '{endpoint}'))
    )"""


PARSED_PAGES = _parse_responses_sql("discover", PAGE_BODY)
PARSED_LOOKUPS = _parse_responses_sql("movie", MOVIE_BODY)

LISTED_IDS = """(
    SELECT * FROM (SELECT run_ts, page, listing_id, unnest(results).id AS movie_id,
                          CAST(generate_subscripts(results, 1) - 1 AS INTEGER) AS pos
                   FROM (SELECT DISTINCT ON (listing_id) * FROM discovery_pages))
    WHERE movie_id IS NOT NULL
)"""

SCAN_DISCOVERY_PAGES_SQL = f"""
    SELECT * FROM (SELECT response_id, CAST(generate_subscripts(results, 1) - 1 AS INTEGER) AS pos, run_ts, page,
                          unnest(results).id AS movie_id
                   FROM {PARSED_PAGES})
    WHERE movie_id IS NOT NULL
"""

SCAN_MOVIE_DOCUMENTS_SQL = f"""
    SELECT response_id, usable, id, title, name, release_date, runtime, budget, adult,
           popularity, vote_average, vote_count,
           CAST(len(genres) AS INTEGER) AS n_genres,
           CAST(len(production_companies) AS INTEGER) AS n_companies,
           CAST(len(production_countries) AS INTEGER) AS n_countries,
           CAST(len(spoken_languages) AS INTEGER) AS n_languages
    FROM {PARSED_LOOKUPS} WHERE http_status = 200
"""

_WHITESPACE_PATTERN = r"[\pZ\x09-\x0d\x1c-\x1f\x85]+"
CONTINENT_LOOKUP = f"""
    WITH split AS (
        SELECT line_no, [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
                         FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
        FROM continent_csv
    ), header AS (SELECT line_no AS header_no, fields AS names FROM split ORDER BY line_no LIMIT 1),
    stripped AS (
        SELECT line_no, names, [regexp_replace(f, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g') FOR f IN fields] AS fields
        FROM split JOIN header ON line_no > header_no
    )
    SELECT line_no,
           upper(coalesce(fields[list_position(names, 'iso_3166_1')], '')) AS iso_3166_1,
           coalesce(fields[list_position(names, 'continent')], '') AS continent,
           iso_3166_1 <> '' AND continent <> '' AS valid
    FROM stripped
"""

RESOLVE_DOCUMENTS_SQL = f"""
    WITH listed AS (
        SELECT *, count(*) OVER (PARTITION BY run_ts, movie_id) AS times_listed FROM {LISTED_IDS}
        QUALIFY row_number() OVER (PARTITION BY run_ts, movie_id ORDER BY page, listing_id, pos) = 1
    ), fetched AS (
        SELECT run_ts, id AS movie_id, fetch_id, title FROM movie_documents
        QUALIFY row_number() OVER (PARTITION BY run_ts, id ORDER BY fetch_id) = 1
    )
    SELECT run_ts, movie_id, page, pos, times_listed, fetch_id, title
    FROM listed LEFT JOIN fetched USING (run_ts, movie_id)
"""

CHECK_DOCUMENTS_SQL = " UNION ".join(
    f"SELECT fetch_id, '{rule}' AS rule, id AS movie_id, {count} AS n_violations FROM movie_documents WHERE {count} > 0"
    for rule, count in _RULE_VIOLATION_COUNTS.items()
)

MOVIE_COLUMNS = f"""
    id AS movie_id, {CLEAN_TITLE} AS title, original_title, try_cast(release_date AS DATE) AS release_date, status,
    original_language, runtime AS runtime_minutes, coalesce(budget, 0) AS budget_usd,
    coalesce(revenue, 0) AS revenue_usd, coalesce(adult, false) AS adult, homepage, imdb_id
"""

NORMALISE_MOVIES_SQL = f"""
    SELECT fetch_id, CAST({RUN_DAY} AS VARCHAR) AS snapshot_date, {MOVIE_COLUMNS} FROM {VALID_DOCUMENTS}
"""

NORMALISE_DIMENSIONS_SQL = f"""
    SELECT run_ts, facet AS dimension, item_key, name, origin_country FROM {explode_facets_sql(VALID_DOCUMENTS)}
    QUALIFY row_number() OVER (PARTITION BY run_ts, facet, item_key ORDER BY fetch_id, entry_pos) = 1
"""
