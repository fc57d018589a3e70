"""Test the graph and similarity algorithms against brute-force reference results."""

from collections import defaultdict
from itertools import permutations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from reelmart.networks.influence import influence
from reelmart.operators.graph import connected_components
from reelmart.operators.similarity import SearchThresholds, nearest_items, assign_tiles
from reelmart.operators.skew import HOT_ROWS_SETTING
from reelmart.schema import BRIDGE_MOVIE_COMPANY, DIM_COMPANY
from reelmart.sources.store import read_tables
from tests.builders import make_df
from tests.compare import rows


@pytest.fixture
def as_if_large(configure):
    """Simulate large inputs by disabling automatic broadcast joins and lowering the hot-key threshold."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(HOT_ROWS_SETTING, 8)


def _make_company_network(spark, companies_by_movie, n_companies):
    links = [
        (movie_id, company_id)
        for movie_id, company_ids in enumerate(companies_by_movie)
        for company_id in company_ids
    ]
    return make_df(spark, BRIDGE_MOVIE_COMPANY, links), make_df(
        spark, DIM_COMPANY, [(i, "Co") for i in range(n_companies)]
    )


def _weights(links, companies):
    """Return the adjacency matrix of shared movie counts, ordered by company ID."""
    index = {
        company_id: i for i, (company_id,) in enumerate(rows(companies, "company_id"))
    }
    companies_by_movie = defaultdict(set)
    for movie_id, company_id in rows(links):
        if company_id in index:
            companies_by_movie[movie_id].add(index[company_id])
    weights = np.zeros((len(index), len(index)))
    for company_indices in companies_by_movie.values():
        for pair in permutations(company_indices, 2):
            weights[pair] += 1
    return weights


def _assert_influence_matches_pagerank(links, companies):
    weights = _weights(links, companies)
    n = len(weights)
    weighted_degree = weights.sum(axis=0)
    transition_matrix = np.where(
        weighted_degree > 0, weights / np.maximum(weighted_degree, 1), 1 / max(n, 1)
    )
    actual = rows(influence(links, companies))
    assert [row[1] for row in actual] == list((weights > 0).sum(axis=0))
    expected_scores = np.linalg.solve(
        np.eye(n) - 0.85 * transition_matrix, np.full(n, 0.15)
    )
    assert [row[2] for row in actual] == pytest.approx(expected_scores, rel=5e-4)


@pytest.mark.parametrize("data", ["generated_data", "awkward_data", "empty_data"])
def test_influence_matches_pagerank(spark, request, data):
    folder = request.getfixturevalue(data)
    _assert_influence_matches_pagerank(
        *read_tables(spark, folder, BRIDGE_MOVIE_COMPANY, DIM_COMPANY)
    )


def test_influence_handles_hub_and_large_overlapping_cliques(spark, as_if_large):
    companies_by_movie = [
        range(40),
        range(30, 60),
        *([0, partner] for partner in range(50, 80)),
        [81, 82],
        [83],
        [84, 999],
    ]
    _assert_influence_matches_pagerank(
        *_make_company_network(spark, companies_by_movie, 90)
    )


def test_connected_components_handles_long_chains_and_hub_across_file_splits(
    spark, as_if_large, configure
):
    configure("spark.sql.files.maxRecordsPerFile", 100)
    edges = [(i, i + 1) for i in range(1200) if i != 700] + [
        (-5, leaf) for leaf in range(2000, 2300)
    ]
    Random(3).shuffle(edges)
    actual = rows(
        connected_components(spark.createDataFrame(edges, "node long, neighbour long"))
    )
    components = [[-5, *range(2000, 2300)], range(701), range(701, 1201)]
    assert actual == sorted(
        (node, nodes[0], len(nodes)) for nodes in components for node in nodes
    )


@pytest.mark.parametrize(
    "effort",
    [
        SearchThresholds(),
        SearchThresholds(small_group=2, pairs_per_tail=0, wide_tail=4, vast_item=3),
    ],
    ids=["usual", "every way"],
)
def test_nearest_items_match_brute_force_regardless_of_thresholds(
    spark, as_if_large, effort
):
    rng = Random(11)
    blocking_keys = {
        item: {rng.choice([0, 0, 0, *range(12)]) for _ in range(rng.randrange(5))}
        for item in range(300)
    }
    attributes = {
        item: set(rng.sample(range(100, 108), rng.randrange(6)))
        for item in blocking_keys
    }
    for duplicate_id in range(-12, 0):
        blocking_keys[duplicate_id], attributes[duplicate_id] = {0, 1}, {100}
    for near_duplicate_id in range(300, 330):
        blocking_keys[near_duplicate_id], attributes[near_duplicate_id] = {0}, set(
            rng.sample(range(100, 150), 45)
        )
    features = {item: blocking_keys[item] | attributes[item] for item in blocking_keys}

    expected = []
    for item, item_features in sorted(features.items()):
        candidates = [
            other
            for other in features
            if other != item and blocking_keys[other] & blocking_keys[item]
        ]
        ranked = sorted(
            (
                -len(item_features & features[other])
                / len(item_features | features[other]),
                other,
            )
            for other in candidates
        )
        expected += [
            (item, rank, other, -neg_jaccard)
            for rank, (neg_jaccard, other) in enumerate(ranked[:5], start=1)
        ]

    def make_feature_df(feature_sets):
        return spark.createDataFrame(
            [
                (item, feature)
                for item in feature_sets
                for feature in feature_sets[item]
            ],
            "item long, feature long",
        )

    assert (
        rows(
            nearest_items(
                make_feature_df(blocking_keys), make_feature_df(attributes), 5, effort
            )
        )
        == expected
    )


def test_large_block_of_wide_items_has_exact_neighbours_and_is_split_across_tiles(
    spark,
):
    n_items, n_attributes = 20_000, 60
    has_attribute = (
        np.random.default_rng(1).random((n_items, n_attributes)).argsort(axis=1) < 21
    )
    blocking_keys = spark.range(n_items).selectExpr("id AS item", "-1L AS feature")
    attributes = spark.createDataFrame(
        pa.table(dict(zip(["item", "feature"], np.nonzero(has_attribute))))
    )
    actual = rows(
        nearest_items(blocking_keys, attributes, 5), "item", "position", "neighbour"
    )
    for item in range(0, n_items, 500):
        ranked = [
            other
            for other in np.argsort(
                -(has_attribute & has_attribute[item]).sum(axis=1), kind="stable"
            )[:6]
            if other != item
        ]
        assert [
            neighbour for *_, neighbour in actual[5 * item : 5 * item + 5]
        ] == ranked[:5]

    tails = blocking_keys.selectExpr(
        "item AS tail_id", "array(feature, item) AS tail", "array(item) AS smallest"
    )
    tile_sizes = rows(
        assign_tiles(tails, SearchThresholds().wide_block).groupBy("tile").count(),
        "count",
    )
    assert max((size / 2) ** 2 for (size,) in tile_sizes) < 0.02 * n_items**2
