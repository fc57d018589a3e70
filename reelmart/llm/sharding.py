"""Partition documents into shards of nearly equal byte size, using a fixed number of virtual slots.

A document's slot is derived from its text hash, so it is stable and duplicates are co-located. Only the small
slot-to-shard map is planned, based on the bytes per slot. The map is versioned, and rebalancing updates it by moving
whole slots. All document processing uses DataFrame operations.

A document's size is its UTF-8 byte length plus one for a separator. Null text is treated as empty, and text length is
unlimited. Null IDs, duplicate IDs and duplicate rows are assigned normally. Empty input gives a valid map and no rows.
"""

from __future__ import annotations

import heapq
import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.runtime.files import Folder
from reelmart.runtime.scratch import materialise

# Target number of row-numbering buckets across all shards, so that no task has to sort a whole shard.
_NUMBERING_CELLS = 1 << 14
_UNASSIGNED = -1


@dataclass(frozen=True)
class SlotMap:
    """Versioned slot-to-shard mapping. ``spread`` lists the skewed slots, whose documents are rehashed by ID."""

    version: int
    n_shards: int
    shards: tuple[int, ...]
    spread: tuple[int, ...] = ()

    def slot_sql(self) -> str:
        by_text = f"pmod(text_hash, {len(self.shards)})"
        by_id = f"pmod(xxhash64(doc_id), {len(self.shards)})"
        slot = (
            f"IF({by_text} IN ({', '.join(map(str, self.spread))}), {by_id}, {by_text})"
            if self.spread
            else by_text
        )
        return f"CAST({slot} AS INT)"

    def shard_sql(self) -> str:
        return f"array({', '.join(map(str, self.shards))})[{self.slot_sql()}]"

    def loads(self, slot_sizes: Sequence[int]) -> list[int]:
        """Return the total bytes in each shard."""
        totals = [0] * self.n_shards
        for shard, size in zip(self.shards, slot_sizes):
            totals[shard] += size
        return totals

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write this version atomically. Raises an error if the version already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        Folder(spark, folder).publish_text(
            f"slot-map-{self.version:06d}.json", json.dumps(asdict(self)), temp_name
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> SlotMap | None:
        """Load the given version. By default, load the latest one or return None if no map has been saved."""
        map_folder = Folder(spark, folder)
        file_name = (
            map_folder.last_name("slot-map-*.json")
            if version is None
            else f"slot-map-{version:06d}.json"
        )
        if file_name is None:
            return None
        payload = json.loads(map_folder.read_text(file_name))
        return cls(
            payload["version"],
            payload["n_shards"],
            tuple(payload["shards"]),
            tuple(payload["spread"]),
        )


def to_shard_records(docs_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the sharding columns (``doc_id``, ``size`` and ``text_hash``) plus any extra SQL expressions."""
    size_expr = "CAST(coalesce(octet_length(text), 0) AS BIGINT) + 1 AS size"
    return docs_df.selectExpr(
        "doc_id", size_expr, "xxhash64(coalesce(text, '')) AS text_hash", *extra_exprs
    )


def rebalance(
    records_df: DataFrame,
    folder: str,
    n_shards: int,
    n_slots: int = 4096,
    tolerance: float = 0.02,
) -> SlotMap:
    """Save and return the next version of the folder's slot map, or an initial map with ``n_slots`` slots.

    Slots keep their shard unless a move improves the balance. Duplicates are split up only if co-locating them would
    leave a shard more than ``tolerance`` above the mean load. Ties are broken by the lowest slot and shard index.
    """
    spark = records_df.sparkSession
    current_map = SlotMap.load(spark, folder) or SlotMap(
        0, n_shards, (_UNASSIGNED,) * n_slots
    )
    if not 0 < n_shards <= len(current_map.shards):
        raise ValueError(
            f"The number of shards must be from 1 to the number of slots, {len(current_map.shards)}."
        )
    sizes = slot_bytes(records_df, current_map)
    new_map = _reassign_slots(current_map, sizes, n_shards)
    mean_load = sum(sizes) / n_shards
    if (max_load := max(new_map.loads(sizes))) > mean_load * (1 + tolerance):
        skewed_slots = {
            slot for slot, size in enumerate(sizes) if size > mean_load * tolerance
        }
        current_map = replace(
            current_map, spread=tuple(sorted(skewed_slots.union(current_map.spread)))
        )
        sizes = slot_bytes(records_df, current_map)
        if (
            max(
                (rehashed_map := _reassign_slots(current_map, sizes, n_shards)).loads(
                    sizes
                )
            )
            < max_load
        ):
            new_map = rehashed_map
    new_map.save(spark, folder)
    return new_map


def slot_bytes(records_df: DataFrame, slot_map: SlotMap) -> list[int]:
    totals = dict(
        records_df.groupBy(F.expr(slot_map.slot_sql())).agg(F.sum("size")).collect()
    )
    return [totals.get(slot, 0) for slot in range(len(slot_map.shards))]


def assign_shards(records_df: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and a contiguous per-shard ``position``, replacing columns with those names.

    Positions are ordered by a hash of the ID and text hash, which gives a deterministic pseudo-random order.
    """
    shift = 64 - max(1, (_NUMBERING_CELLS // slot_map.n_shards).bit_length() - 1)
    assigned_df = records_df.drop("virtual_slot", "shard", "position").selectExpr(
        "struct(*) AS record",
        f"{slot_map.slot_sql()} AS virtual_slot",
        f"{slot_map.shard_sql()} AS shard",
        f"shiftright(xxhash64(doc_id, text_hash), {shift}) AS cell",
    )
    offset_expr = "sum(count) OVER (PARTITION BY shard ORDER BY cell) - count AS before"
    offsets_df = (
        assigned_df.groupBy("shard", "cell")
        .count()
        .selectExpr("shard", "cell", offset_expr)
    )
    row_number_expr = "row_number() OVER (PARTITION BY shard, cell ORDER BY xxhash64(record.doc_id, record.text_hash))"
    return assigned_df.join(
        F.broadcast(materialise(offsets_df)), ["shard", "cell"]
    ).selectExpr(
        "record.*",
        "virtual_slot",
        "shard",
        f"before + {row_number_expr} - 1 AS position",
    )


def find_moved_records(records_df: DataFrame, old: SlotMap, new: SlotMap) -> DataFrame:
    """Return ``doc_id``, ``size``, ``old_shard`` and ``new_shard`` for records whose shard differs between two maps."""
    shards_df = records_df.selectExpr(
        "doc_id",
        "size",
        f"{old.shard_sql()} AS old_shard",
        f"{new.shard_sql()} AS new_shard",
    )
    return shards_df.where("old_shard != new_shard")


def write_shards(docs_df: DataFrame, slot_map: SlotMap, folder: str) -> None:
    """Write the documents to a new folder as Parquet, partitioned by ``shard``."""
    sharded_df = to_shard_records(docs_df.drop("shard"), "struct(*) AS doc").selectExpr(
        "doc.*", f"{slot_map.shard_sql()} AS shard"
    )
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)


def _reassign_slots(
    current_map: SlotMap, sizes: Sequence[int], n_shards: int
) -> SlotMap:
    """Greedily place unassigned slots, largest first, then move slots from the most to the least loaded shard."""
    shard_slots: list[set[int]] = [set() for _ in range(n_shards)]
    loads, unassigned_slots = [0] * n_shards, []
    for slot, (shard, size) in enumerate(zip(current_map.shards, sizes)):
        if size and not 0 <= shard < n_shards:
            unassigned_slots.append(slot)
        else:
            # Empty slots cost nothing to move, so distribute them round-robin to balance future documents.
            shard = shard if size else slot % n_shards
            shard_slots[shard].add(slot)
            loads[shard] += size

    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in sorted(unassigned_slots, key=lambda slot: -sizes[slot]):
        shard = load_heap[0][1]
        shard_slots[shard].add(slot)
        loads[shard] += sizes[slot]
        heapq.heapreplace(load_heap, (loads[shard], shard))

    while True:
        source, target = loads.index(max(loads)), loads.index(min(loads))
        gap = loads[source] - loads[target]
        candidate_moves = [
            (abs(gap - 2 * sizes[slot]), slot)
            for slot in shard_slots[source]
            if 0 < sizes[slot] < gap
        ]
        if not candidate_moves:
            break
        _, slot = min(candidate_moves)
        shard_slots[source].remove(slot)
        shard_slots[target].add(slot)
        loads[source], loads[target] = (
            loads[source] - sizes[slot],
            loads[target] + sizes[slot],
        )

    slot_to_shard = {
        slot: shard for shard, slots in enumerate(shard_slots) for slot in slots
    }
    return SlotMap(
        current_map.version + 1,
        n_shards,
        tuple(map(slot_to_shard.get, range(len(sizes)))),
        current_map.spread,
    )
