"""Tests for shard balance, contiguous positions and minimal data movement when rebalancing."""

import re
from collections import Counter, defaultdict
from random import Random

import pytest

from reelmart.llm import queries, sharding
from reelmart.llm.__main__ import main
from tests.compare import rows
from tests.llm.corpus import documents, generate_text


def _assert_balanced_and_gapless(assignments, n_shards, tolerance):
    shard_bytes = Counter()
    positions = defaultdict(list)
    for shard, position, size in assignments:
        shard_bytes[shard] += size
        positions[shard].append(position)
    assert sorted(shard_bytes) == list(range(n_shards))
    assert max(shard_bytes.values()) <= (1 + tolerance) * shard_bytes.total() / n_shards
    assert all(actual == list(range(len(actual))) for actual in positions.values())


def test_shard_assignment_balances_bytes_and_colocates_duplicates_without_udfs(
    spark, generated_data, capsys
):
    assigned_df = queries.shard_assignment(spark, generated_data)
    _assert_balanced_and_gapless(rows(assigned_df, "shard", "slot", "size"), 8, 0.001)
    assert len(set(rows(assigned_df, "text_crc32", "shard"))) == len(
        set(rows(assigned_df, "text_crc32"))
    )
    assigned_df.explain()
    assert not re.search(
        "Python|Pandas|Arrow|RDD|SinglePartition", capsys.readouterr().out
    )


def test_cli_saves_slot_map_to_map_folder(spark, generated_data, tmp_path):
    output_path = str(tmp_path / "placed")
    map_folder = str(tmp_path / "maps")
    main(
        [
            "shard_assignment",
            generated_data,
            output_path,
            "--n-shards",
            "3",
            "--map-folder",
            map_folder,
        ],
        spark,
    )
    assert set(rows(spark.read.parquet(output_path), "shard")) == {(0,), (1,), (2,)}
    assert sharding.SlotMap.load(spark, map_folder).n_shards == 3


def test_rebalance_minimises_data_movement_and_retains_all_versions(spark, tmp_path):
    rng = Random(1)
    docs = documents(
        spark,
        [(doc_id, generate_text(rng, rng.randrange(60))) for doc_id in range(4000)],
    )
    records = sharding.to_shard_records(docs)
    initial_map, unchanged_map, grown_map, shrunk_map = (
        sharding.rebalance(records, tmp_path / "maps", n_shards)
        for n_shards in (4, 4, 5, 3)
    )
    assert unchanged_map.shards == initial_map.shards and shrunk_map.version == 4
    assert [
        sharding.SlotMap.load(spark, tmp_path / "maps", version)
        for version in (1, None)
    ] == [initial_map, shrunk_map]
    moved_sizes = rows(
        sharding.find_moved_records(records, unchanged_map, grown_map), "size"
    )
    total_bytes = sum(sharding.slot_bytes(records, grown_map))
    assert sum(size for (size,) in moved_sizes) == pytest.approx(
        total_bytes / 5, rel=0.05
    )
    for slot_map in (grown_map, shrunk_map):
        assigned_df = sharding.assign_shards(records, slot_map)
        _assert_balanced_and_gapless(
            rows(assigned_df, "shard", "position", "size"), slot_map.n_shards, 0.01
        )
    with pytest.raises(FileExistsError):
        shrunk_map.save(spark, tmp_path / "maps")

    sharding.write_shards(docs, shrunk_map, str(tmp_path / "shards"))
    assert rows(
        spark.read.parquet(str(tmp_path / "shards")), "doc_id", "shard"
    ) == rows(assigned_df, "doc_id", "shard")


def test_heavily_duplicated_text_is_spread_across_shards(spark, tmp_path):
    rng = Random(2)
    duplicate_text = generate_text(rng, 20)
    records = sharding.to_shard_records(
        documents(
            spark,
            [
                (i, generate_text(rng, 20) if i % 3 else duplicate_text)
                for i in range(3000)
            ],
        )
    )
    assigned_df = sharding.assign_shards(
        records, sharding.rebalance(records, tmp_path, 8)
    )
    _assert_balanced_and_gapless(
        rows(assigned_df, "shard", "position", "size"), 8, 0.02
    )


def test_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    edge_case_df = sharding.to_shard_records(
        documents(
            spark, [(None, None), (1, ""), (2, "é"), (2, "é"), (3, "x" * 2_000_000)]
        )
    )
    assigned_df = sharding.assign_shards(
        edge_case_df, sharding.rebalance(edge_case_df, tmp_path, 8)
    )
    assert rows(assigned_df, "doc_id", "size") == [
        (None, 1),
        (1, 1),
        (2, 3),
        (2, 3),
        (3, 2_000_001),
    ]
    assert len(set(rows(assigned_df, "shard", "position"))) == 5
    empty_df = sharding.to_shard_records(documents(spark, []))
    slot_map = sharding.rebalance(empty_df, tmp_path, 8)
    assert (
        set(Counter(slot_map.shards).values()) == {512}
        and rows(sharding.assign_shards(empty_df, slot_map)) == []
    )
