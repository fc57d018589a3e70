"""A synthetic dataset covering the edge cases that the table schemas allow.

Values are drawn from small ranges, so ties, duplicates and nulls are common. The data includes orphaned and duplicate
bridge rows, negative IDs and measures, facts dated after the runs, null page numbers, an unknown endpoint and runs
outside the calendar range.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from reelmart import schema
from tests.builders import parse_utc, make_document, make_response

MOVIES = [-(2**62), -3, 0, *range(1, 28), 2**62]
GENRES = [-1, 2, 3, 10, 11]
COMPANIES = [-7, *range(1, 25), 2**40]
COUNTRIES = ["NA", "na", "FR", "DE", "XX", "É", ""]
TEXTS = [
    "",
    " ",
    "Twin",
    "twin",
    'Say "when" \\',
    "two\nlines|",
    "映画",
    "\U0001f3ac",
    "\uff21",
]
RUNS = [
    parse_utc(timestamp)
    for timestamp in (
        "2021-12-31T12:00",
        "2025-01-02T00:00",
        "2025-01-02T23:59:59.999999",
        "2025-01-03T03:00",
        "2025-01-04T03:00",
        "2025-01-05T03:00",
        "2025-03-09T03:00",
    )
]
FAULTY_RUN, INCOMPLETE_RUN = RUNS[3:5]
CSV_LINES = [
    "note,continent,iso_3166_1",
    ",Eldmark,FR",
    'x,"Far, ""Far"" Away",\u00a0de\t',
    "",
    "short",
    ",\x1c,XX",
    ",Eldmark , na ,surplus",
    ",ELDMARK,NA",
    ",Nowhere,QQ",
    ",Eldmark,é",
    ",Blank,",
]


def generate_edge_case_tables(seed: int) -> dict[schema.Table, list]:
    rng = Random(seed)
    return _generate_warehouse_tables(rng) | _generate_landed_tables(rng)


def _generate_measures(rng: Random) -> dict:
    return {
        "popularity": rng.choice([None, -1.5, 0, 1, 2, 2, 4.000001, 9]),
        "vote_average": rng.choice([None, 0, 7.5, 7.5]),
        "vote_count": rng.choice([None, -1, 0, 5, 2**40]),
    }


def _generate_warehouse_tables(rng: Random) -> dict[schema.Table, list]:
    choice = rng.choice
    timestamps = [None, *RUNS[1:3], parse_utc("2024-01-01T00:00:00.000001")]
    days = [
        date(2024, 9, 30),
        *(date(2024, 12, 28) + timedelta(n) for n in (0, 1, 2, 4, 5, 7, 30)),
    ]
    movies = [
        {
            "movie_id": movie_id,
            "title": choice(TEXTS),
            "release_date": choice(
                [None, date(1, 1, 1), date(2019, 12, 31), date(2020, 1, 1)]
            ),
            "runtime_minutes": choice([None, 0, -5, 90]),
            "budget_usd": choice([None, -1, 0, 3, 4, 10**6]),
            "revenue_usd": choice([None, 0, 1, 7, 10**12]),
            "imdb_id": choice([None, None, "", "", " ", "a", "A"]),
            "inserted_at": choice(timestamps),
            "updated_at": choice(timestamps),
        }
        for movie_id in rng.sample(MOVIES, 24)
    ]
    continents = {
        "NA": "Eldmark",
        "FR": "Eldmark",
        "DE": " ",
        "XX": "",
        "ZZ": None,
        "na": None,
    }
    return {
        schema.DIM_MOVIE: movies,
        schema.DIM_GENRE: [
            (-1, "Caper"),
            (2, "caper"),
            (10, "Caper"),
            (11, ""),
            (12, "Unused"),
        ],
        schema.DIM_COMPANY: [
            (key, choice(TEXTS), choice([None, "", " ", "FR"]))
            for key in rng.sample(COMPANIES, 22)
        ],
        schema.DIM_COUNTRY: [
            (code, choice([None, *TEXTS]), continent)
            for code, continent in continents.items()
        ],
        schema.BRIDGE_MOVIE_GENRE: [
            (choice(MOVIES), choice(GENRES)) for _ in range(70)
        ],
        schema.BRIDGE_MOVIE_COMPANY: [
            (choice(MOVIES), choice(COMPANIES)) for _ in range(40)
        ]
        * 2,
        schema.BRIDGE_MOVIE_COUNTRY: [
            (choice(MOVIES), choice(COUNTRIES)) for _ in range(90)
        ],
        schema.FACT_MOVIE_DAILY: [
            {
                "date_id": day,
                "movie_id": movie_id,
                "inserted_at": choice(timestamps),
                **_generate_measures(rng),
            }
            for day in days
            for movie_id in rng.sample(MOVIES, 11)
        ],
    }


def _generate_movie_body(rng: Random, faulty: bool) -> dict:
    choice = rng.choice

    def generate_entries(key: str, values: list, **attributes: list) -> list | None:
        nulls = [None] if faulty else []
        fields = {key: values + nulls} | attributes
        entries = [
            {name: choice(options) for name, options in fields.items()}
            for _ in range(rng.randrange(4))
        ]
        return choice([None, entries, entries, entries + nulls])

    optional = [None, *TEXTS]
    required = optional if faulty else TEXTS
    return {
        "id": choice(MOVIES + [None] * faulty),
        "title": choice([None, "", "Twin", "Twin", "Twin", " "]),
        "name": choice(required),
        "release_date": choice(
            [None, "", "", "2024-02-29"]
            + ["2023-02-29", "2024", "2024-02-29\n"] * faulty
        ),
        "status": choice([None, None, None, "Out"]),
        "original_language": choice([None, "fr"]),
        "budget": choice([None, 0, 0, 5]),
        "adult": choice([None, True]),
        "genres": generate_entries("id", GENRES + [99], name=required),
        "production_companies": generate_entries(
            "id", COMPANIES, name=required, origin_country=[None, "", "DE"]
        ),
        "production_countries": generate_entries(
            "iso_3166_1", COUNTRIES, name=optional
        ),
        "spoken_languages": generate_entries(
            "iso_639_1",
            ["fr", "FR", ""],
            english_name=[None, "", "French"],
            name=optional,
        ),
        **_generate_measures(rng),
    }


def _generate_listing_results(rng: Random) -> list | None:
    entries = [
        rng.choice([None, {"id": None}, *({"id": movie_id} for movie_id in MOVIES)])
        for _ in range(12)
    ]
    return rng.choice([None, [], entries, entries, entries, entries])


def _generate_landed_tables(rng: Random) -> dict[schema.Table, list]:
    choice = rng.choice
    documents, pages, responses = [], [], []
    for run in RUNS:
        for page in (1, 2, 2, 3):
            pages.append(
                {
                    "listing_id": -len(pages),
                    "run_ts": run,
                    "page": page,
                    "results": _generate_listing_results(rng),
                }
            )
        for page in (None, 1, 1, 2):
            responses.append(
                make_response(
                    run, "discover", choice(["[]", '{"results":[4]}', None]), page=page
                )
            )
            status = 503 if (run, page) == (INCOMPLETE_RUN, 2) else 200
            responses.append(
                make_response(
                    run,
                    "discover",
                    {"results": _generate_listing_results(rng)},
                    page=page,
                    http_status=status,
                )
            )
        for _ in range(40):
            body = _generate_movie_body(rng, faulty=run == FAULTY_RUN)
            documents.append(make_document(run, body["id"], **body))
            payload = choice(
                [body] * 6
                + [body | {"title": 7}, body | {"genres": [1]}, '{"id": 1', "null", ""]
            )
            requested_id = choice([body["id"], body["id"], choice(MOVIES), None])
            responses.append(
                make_response(
                    run,
                    "movie",
                    payload,
                    movie_id=requested_id,
                    http_status=choice([200] * 6 + [404, 429, None]),
                )
            )
    responses.append(make_response(parse_utc("2025-04-01"), "person", {"id": 1}))
    pages.append(
        {
            "listing_id": 1,
            "run_ts": parse_utc("2025-01-04T12:00"),
            "page": 1,
            "results": None,
        }
    )
    return {
        schema.API_RESPONSES: _simulate_arrivals(rng, responses),
        schema.DISCOVERY_PAGES: _simulate_arrivals(rng, pages),
        schema.MOVIE_DOCUMENTS: _simulate_arrivals(rng, documents),
        schema.CONTINENT_CSV: [
            (3 * index - 4, line) for index, line in enumerate(CSV_LINES)
        ][::-1],
    }


def _simulate_arrivals(rng: Random, rows: list[dict]) -> list[dict]:
    """Assign arrival timestamps (some months late), duplicate a sample of the rows and shuffle the result."""

    def add_random_delay(run: datetime, *hours: float) -> datetime:
        return run + timedelta(hours=rng.choice(hours))

    for row in rows:
        row["fetched_at"] = rng.choice(
            [None, add_random_delay(row["run_ts"], 0, 0.2, 30)]
        )
        row["landed_at"] = add_random_delay(row["run_ts"], 0, 1, 1.2, 3000)
    rows = rows + rng.sample(rows, len(rows) // 5)
    return rng.sample(rows, len(rows))
