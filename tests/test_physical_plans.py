"""Test the physical plan properties that keep the reports efficient at scale."""

import re

import pytest

from reelmart.reports import queries as reports
from reelmart.sources import queries as sources


@pytest.fixture
def plan_of(spark, generated_data, configure, capsys):
    """Return a function that captures a query's physical plan. Only genre and country tables fit the broadcast threshold."""
    configure("spark.sql.autoBroadcastJoinThreshold", 4000)
    configure("spark.sql.maxMetadataStringLength", 10_000)

    def explain_query(query, *args) -> str:
        query(spark, generated_data, *args).explain()
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    "query",
    [
        reports.dashboard_kpis,
        reports.coproduction_pairs,
        reports.genre_continent_totals,
        reports.genre_popularity_month_ends,
        reports.listing_retention,
        reports.approx_active_movies,
        reports.response_field_drift,
        reports.enrichment_summary,
        sources.scan_movie_documents,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_cross_joins_or_python_udfs(plan_of, query):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InPandas|InArrow", plan_of(query)
    )


@pytest.mark.parametrize(
    "query",
    [reports.genre_popularity, reports.continent_popularity],
    ids=lambda q: q.__name__,
)
def test_rankings_shuffle_each_large_table_once_and_prune_columns(plan_of, query):
    plan = plan_of(query)
    assert (
        plan.count("Exchange hashpartitioning(movie_id"),
        plan.count("Exchange hashpartitioning"),
    ) == (3, 4)
    assert "partial_max_by" in plan and "SortAggregate" not in plan
    assert "title" not in plan and "vote_average" not in plan


@pytest.mark.parametrize(
    "query",
    [
        reports.daily_chart_moves,
        reports.top_movies_by_continent,
        reports.top_movies_per_genre,
    ],
    ids=lambda query: query.__name__,
)
def test_top_n_queries_apply_group_limit_before_shuffle(plan_of, query):
    assert re.search("WindowGroupLimit .* Partial", plan_of(query))


def test_filters_are_pushed_down_to_file_scans(plan_of):
    assert "EqualTo(continent,Eldmark)" in plan_of(
        reports.top_movies_by_continent, "Eldmark"
    )
    pages_plan = plan_of(sources.scan_discovery_pages, 3)
    assert (
        "EqualTo(endpoint,discover)" in pages_plan
        and "LessThanOrEqual(page,3)" in pages_plan
    )


def test_filters_do_not_reparse_json_body(plan_of):
    assert not re.search("Filter .*from_json", plan_of(sources.scan_discovery_pages))
