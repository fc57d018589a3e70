"""Test reports on small synthetic datasets with hand-computed results."""

from datetime import date, timedelta
from decimal import Decimal

from reelmart import schema
from reelmart.plans import quarantine
from reelmart.reports import crawl, estimates, overwrites
from tests.builders import parse_utc, make_document, make_df
from tests.compare import rows

FIRST = parse_utc("2025-02-01T03:00")
SECOND = parse_utc("2025-02-02T03:00")


def test_completeness_counts_only_listed_movies_and_requires_all_to_arrive(spark):
    listings = {FIRST: [1, 2, 2, 3, 4], SECOND: [1]}
    pages = [
        {"run_ts": run_ts, "results": [{"id": movie_id} for movie_id in ids]}
        for run_ts, ids in listings.items()
    ]
    delays = [
        (FIRST, 1, 0),
        (FIRST, 1, 30),
        (FIRST, 2, 5),
        (FIRST, 3, 25),
        (FIRST, 9, 0),
    ]
    delays += [(SECOND, 1, 2), (SECOND, 9, 50)]
    documents = [
        make_document(run_ts, movie_id, landed_at=run_ts + timedelta(hours=hours))
        for run_ts, movie_id, hours in delays
    ]
    input_dfs = make_df(spark, schema.DISCOVERY_PAGES, pages), make_df(
        spark, schema.MOVIE_DOCUMENTS, documents
    )
    actual = crawl.run_completeness(*input_dfs)
    assert rows(actual) == [
        (FIRST, 4, 1, 0.25, 0.5, 0.5, None),
        (SECOND, 1, 0, 0, 1, 1, SECOND + timedelta(hours=2)),
    ]


def test_name_conflicts_reports_name_stored_by_lenient_load(spark, store):
    genre_names = [
        (FIRST, 1, "Drama"),
        (FIRST, 2, "Drama"),
        *[(SECOND, 3, "Drame")] * 2,
        (SECOND, 4, "Drama"),
    ]
    document_rows = [
        make_document(run_ts, movie_id, genres=[{"id": 7, "name": name}])
        for run_ts, movie_id, name in genre_names
    ]
    documents = make_df(spark, schema.MOVIE_DOCUMENTS, document_rows)
    assert rows(overwrites.name_conflicts(documents)) == [
        ("genre", "7", 2, "Drame", 1, "Drama", 3)
    ]
    quarantine.merge_runs(store, documents, [FIRST, SECOND])
    assert rows(store.read(schema.DIM_GENRE)) == [(7, "Drame")]


def test_quantiles_preserve_decimal_values_beyond_double_precision(spark):
    values = list(
        map(
            Decimal,
            [
                "12345678901234.123456",
                "99999999999999.999999",
                "-5000000000.000001",
                "0.000001",
            ],
        )
    )
    facts = make_df(
        spark,
        schema.FACT_MOVIE_DAILY,
        [(date(2025, 1, 1), *movie) for movie in enumerate(values)],
    )
    links = make_df(
        spark, schema.BRIDGE_MOVIE_GENRE, [(i, i) for i in range(len(values))]
    )
    actual = rows(
        estimates.popularity_quantiles(facts, links), "genre_id", "p50", "p99"
    )
    assert actual == [(genre_id, value, value) for genre_id, value in enumerate(values)]
