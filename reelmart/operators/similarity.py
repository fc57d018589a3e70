"""Exact nearest neighbours by Jaccard similarity, without comparing all pairs.

Items are sets of features. Some features are *anchors* (blocking keys), and only items that share one are neighbours.
Three properties keep the work proportional to the input, even when one anchor occurs in a third of the items:

* With features in a fixed order, anchors first, the intersection of two items lies in their *suffixes* (the ``tail``
  column) starting at the first shared anchor. Frequent anchors sort last, so they yield few distinct, short suffixes.
* Among items whose suffixes have the same overlap with a given suffix, the smallest are the most similar.
* A large group of suffixes with common features therefore needs only its smallest items as candidates for all members.
  Suffixes with a larger overlap are compared again when the group is split by each additional feature.

Very long (wide) suffixes cannot be split this way. They are hashed into blocks per anchor, and each pair of blocks is
compared with one matrix product, which emits only the neighbours that are not dominated in both overlap and size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.planning import evaluate_once
from reelmart.operators.ranking import top_per_group
from reelmart.operators.skew import SaltingPlan, plan_salting, summarise_keys
from reelmart.runtime.frames import get_fixed_partition_count, union_all
from reelmart.runtime.scratch import materialise, materialise_with_metrics


@dataclass(frozen=True)
class SearchThresholds:
    """Thresholds for switching between comparison strategies. They affect performance only, never the result."""

    # Groups with at most this many suffixes are compared pairwise instead of being split.
    small_group: int = 24
    # All splitting stops once pairwise comparison needs at most this many pairs per suffix.
    pairs_per_tail: int = 24
    # Suffixes longer than ``wide_tail`` never trigger a split, as a few similar ones would cause exponentially many.
    # They are still assigned to subgroups, but are compared with each other in blocks of about ``wide_block``.
    wide_tail: int = 16
    wide_block: int = 2048
    # Items with more anchors than this get no suffixes, whose total size would be quadratic in the item's size.
    vast_item: int = 500


def nearest_items(
    anchors: DataFrame,
    traits: DataFrame,
    k: int,
    thresholds: SearchThresholds = SearchThresholds(),
) -> DataFrame:
    """Return each item's ``k`` most similar neighbours as (item, position, neighbour, similarity) rows.

    Both inputs are (item, feature) rows of longs, with disjoint features. Ties are broken by lowest neighbour id.
    """
    items, metrics = materialise_with_metrics(
        _build_item_features(anchors, traits).withColumn(
            "vast", F.size("anchors") > thresholds.vast_item
        ),
        vast=F.count_if("vast"),
    )
    # Keep one extra candidate, since the candidates may include the item itself.
    scored = _score_by_suffixes(items.where("NOT vast"), k + 1, thresholds)
    if metrics["vast"]:
        scored = scored.union(_score_large_items(items))
    top_k = top_per_group(scored, ["item"], [F.desc("similarity"), "neighbour"], k)
    return top_k.select("item", "position", "neighbour", "similarity")


def _build_item_features(anchors: DataFrame, traits: DataFrame) -> DataFrame:
    """Collect each item's anchors (rarest first) and traits, with the total feature count as ``length``."""
    return (
        union_all([summarise_keys(anchors, ["feature"]).attach(anchors), traits])
        .groupBy("item")
        .agg(
            F.expr(
                "sort_array(collect_set(nvl2(n_rows, struct(n_rows, feature), NULL))).feature AS anchors"
            ),
            F.expr("sort_array(collect_set(nvl2(n_rows, NULL, feature))) AS traits"),
        )
        .selectExpr("*", "size(anchors) + size(traits) AS length")
    )


def _score_large_items(items: DataFrame) -> DataFrame:
    """Score all neighbours of the few large items, in both directions, joining on anchors before comparing traits."""
    exploded = items.selectExpr(
        "item", "length", "vast", "traits", "explode(anchors) AS feature"
    )
    large_items = (
        exploded.where("vast")
        .toDF("neighbour", "other_length", "vast", "other_traits", "feature")
        .drop("vast")
    )
    scored = (
        plan_salting(exploded, ["feature"])
        .join(exploded, large_items)
        .where("item != neighbour")
        .groupBy(
            "item", "neighbour", "vast", F.expr("length + other_length AS both_lengths")
        )
        .agg(
            F.expr(
                "count(*) + max(size(array_intersect(traits, other_traits))) AS shared"
            )
        )
        .withColumn("similarity", F.expr("shared / (both_lengths - shared)"))
    )
    reversed_pairs = scored.where("NOT vast").select("neighbour", "item", "similarity")
    return scored.select("item", "neighbour", "similarity").union(reversed_pairs)


def _score_by_suffixes(
    items: DataFrame, max_candidates: int, thresholds: SearchThresholds
) -> DataFrame:
    """Score a small candidate set per item that includes its nearest neighbours.

    A pair also matches on its later shared anchors with a smaller overlap, so the maximum similarity is the true one.
    """
    suffixes = items.selectExpr("*", "posexplode(anchors)").selectExpr(
        "item", "length", "slice(anchors, pos + 1, size(anchors)) || traits AS tail"
    )
    score_expr = "c -> struct(-c.overlap / (length + c.other_length - c.overlap) AS negated, c.neighbour AS neighbour)"
    return (
        plan_salting(suffixes, ["tail"])
        .join(suffixes, _get_candidate_items(suffixes, max_candidates, thresholds))
        .selectExpr(
            "item",
            f"inline(slice(sort_array(transform(candidates, {score_expr})), 1, {max_candidates}))",
        )
        .where("neighbour != item")
        .repartition("item")
        .groupBy("item", "neighbour")
        .agg(F.expr("-min(negated) AS similarity"))
    )


def _get_candidate_items(
    suffixes: DataFrame, max_candidates: int, thresholds: SearchThresholds
) -> DataFrame:
    """Return each distinct suffix with its ``candidates``: up to ``max_candidates`` smallest items per overlap size."""
    distinct_suffixes, metrics = materialise_with_metrics(
        top_per_group(suffixes, ["tail"], ["length", "item"], max_candidates)
        .groupBy("tail")
        .agg(F.expr("sort_array(collect_list(struct(length, item))) AS smallest"))
        .withColumn("tail_id", F.monotonically_increasing_id()),
        n_tails=F.count("*"),
    )
    overlaps = _compute_overlaps(
        distinct_suffixes,
        max_candidates,
        thresholds,
        pair_budget=thresholds.pairs_per_tail * metrics["n_tails"],
    )
    return (
        top_per_group(
            overlaps, ["tail_id", "overlap"], ["length", "item"], max_candidates
        )
        .groupBy("tail_id")
        .agg(
            F.expr(
                "collect_list(struct(overlap, length AS other_length, item AS neighbour)) AS candidates"
            )
        )
        .join(distinct_suffixes.drop("smallest"), "tail_id")
    )


def _compute_overlaps(
    suffixes: DataFrame,
    max_candidates: int,
    thresholds: SearchThresholds,
    pair_budget: int,
) -> DataFrame:
    """Return each suffix's candidate items with their ``overlap``, including the smallest relevant ones per overlap.

    A pair of suffixes may occur in many groups but is counted only in the deepest one along their shared features.
    """
    members, salting = _assign_groups(suffixes, thresholds, pair_budget)
    candidates = (
        top_per_group(members.where("split"), ["group"], ["smallest"], max_candidates)
        .drop("position")
        .union(members.where("NOT split"))
        .selectExpr("group", "smallest", "tail AS other_tail", "wide AS other_wide")
    )
    return (
        salting.join_dealt(salting.partition(members.drop("smallest")), candidates)
        .where("NOT (wide AND other_wide)")
        .selectExpr("*", evaluate_once(["array_intersect(tail, other_tail) AS shared"]))
        .where(
            "get(shared, depth - 1) = tail[last] AND (NOT split OR size(shared) = depth)"
        )
        .selectExpr("tail_id", "size(shared) AS overlap", "inline(smallest)")
        .union(
            _compute_wide_overlaps(
                suffixes.where(F.size("tail") > thresholds.wide_tail),
                max_candidates,
                thresholds.wide_block,
            )
        )
    )


def assign_tiles(suffixes: DataFrame, block_size: int) -> DataFrame:
    """Replicate each suffix to every ``tile`` where its block is the query side (``asks``) or the candidate side.

    A tile covers about ``block_size`` squared pairs.
    """
    with_anchor = suffixes.withColumn("anchor", F.col("tail")[0])
    roles = "array(struct(block AS a, other AS b, true AS asks), struct(other AS a, block AS b, false AS asks))"
    return (
        summarise_keys(
            with_anchor, ["anchor"], n_blocks=F.ceil(F.count("*") / block_size)
        )
        .attach(with_anchor)
        .selectExpr(
            "*",
            "pmod(xxhash64(tail), n_blocks) AS block",
            "explode(sequence(0, n_blocks - 1)) AS other",
        )
        .selectExpr("*", f"inline({roles})")
        .withColumn("smallest", F.expr("IF(asks, array(), smallest)"))
        .selectExpr(
            "xxhash64(anchor, a, b) AS tile", "asks", "tail_id", "tail", "smallest"
        )
    )


def _compute_wide_overlaps(
    suffixes: DataFrame, max_candidates: int, block_size: int
) -> DataFrame:
    # Nested so that it is pickled by value and executors do not need this package installed.
    def compute_tile_overlaps(tile: pa.Table) -> pa.Table:
        features = tile["tail"].combine_chunks()
        smallest = tile["smallest"].combine_chunks()
        query_rows = np.flatnonzero(tile["asks"].to_numpy())
        items = smallest.flatten()
        size_order = np.lexsort([items.field("item"), items.field("length")])
        candidate_rows = smallest.value_parent_indices().to_numpy()[size_order]

        rows = features.value_parent_indices().to_numpy()
        _, columns = np.unique(features.flatten(), return_inverse=True)
        overlap = np.zeros((len(query_rows), len(candidate_rows)), np.float32)
        for start in range(0, columns.max() + 1, 1024):
            in_chunk = (columns >= start) & (columns < start + 1024)
            incidence = np.zeros(
                (len(tile), columns[in_chunk].max() - start + 1), np.float32
            )
            incidence[rows[in_chunk], columns[in_chunk] - start] = 1
            overlap += incidence[query_rows] @ incidence[candidate_rows].T

        # Keep an item only if fewer than ``max_candidates`` smaller items have at least the same overlap.
        # Extracting the running maxima that many times covers all such items.
        remaining = overlap.astype(np.int32)
        keep_mask = np.zeros(overlap.shape, bool)
        for _ in range(max_candidates):
            is_new_max = (
                np.diff(
                    np.maximum.accumulate(remaining, axis=1),
                    axis=1,
                    prepend=np.int32(0),
                )
                > 0
            )
            keep_mask |= is_new_max
            remaining[is_new_max] = 0
        query_idx, candidate_idx = np.nonzero(keep_mask)
        item_columns = items.take(size_order[candidate_idx]).flatten()
        columns = [
            tile["tail_id"].take(query_rows[query_idx]),
            overlap[query_idx, candidate_idx].astype(np.int32),
            *item_columns,
        ]
        return pa.table(columns, ["tail_id", "overlap", "length", "item"])

    tiles = assign_tiles(suffixes, block_size).repartition(
        get_fixed_partition_count(suffixes.sparkSession), "tile"
    )
    return tiles.groupBy("tile").applyInArrow(
        compute_tile_overlaps, "tail_id long, overlap int, length int, item long"
    )


def _assign_groups(
    suffixes: DataFrame, thresholds: SearchThresholds, pair_budget: int
) -> tuple[DataFrame, SaltingPlan]:
    """Return one row per suffix and group, flagged if the group was ``split`` further, and the groups' salting plan.

    A group is defined by ``depth`` features: an anchor followed by others, the final one at index ``last`` of the
    member's suffix. Groups are split only on features after that index, so each combination is generated once.
    """
    passthrough = ("tail_id", "tail", "smallest", "wide")
    level = suffixes.selectExpr(
        "*",
        f"size(tail) > {thresholds.wide_tail} AS wide",
        "1 AS depth",
        "0 AS last",
        "tail[0] AS group",
    )
    levels, salt_buckets = [], {}
    while True:
        groups = summarise_keys(
            level,
            ["group"],
            large=F.expr(f"count_if(NOT wide) > {thresholds.small_group}"),
        )
        salt_buckets |= groups.spread.lanes
        if groups.n_pairs <= pair_budget:
            return union_all(
                [*levels, level.withColumn("split", F.lit(False))]
            ), SaltingPlan(("group",), salt_buckets)
        levels.append(
            materialise(
                groups.attach(level).drop("n_rows").withColumnRenamed("large", "split")
            )
        )
        level = (
            levels[-1]
            .where("split")
            .selectExpr(
                "*", "posexplode(slice(tail, last + 2, size(tail))) AS (i, feature)"
            )
            .selectExpr(
                *passthrough,
                "depth + 1 AS depth",
                "last + 1 + i AS last",
                "xxhash64(group, feature) AS group",
            )
        )
