"""Joins on skewed keys, where a few keys may account for a large share of all rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. These helpers do not
rely on it: they count the rows per key and salt the hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.runtime.frames import get_fixed_partition_count
from reelmart.runtime.scratch import materialise_with_metrics

# A key is hot if its row count exceeds both this per-task limit and 0.1% of all rows.
# This caps the number of hot keys at 1,000 regardless of data size.
HOT_ROWS_SETTING = "spark.reelmart.hotKeyRows"
_DEFAULT_HOT_ROWS = 200_000
_MAX_HOT_KEYS = 1000


@dataclass(frozen=True)
class SaltingPlan:
    """Salting plan for a skewed join. ``lanes`` maps each hot key's hash to its number of salt buckets.

    A hot key's rows are distributed across its salt buckets, and its lookup rows are replicated to every bucket.
    """

    key: tuple[str, ...]
    lanes: dict[int, int]

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join skewed ``df`` to a ``lookup_df`` with few rows per key. Supports inner, left, semi and anti joins."""
        return self.join_dealt(self._deal(df), lookup_df, how)

    def partition(self, df: DataFrame) -> DataFrame:
        """Salt and repartition the rows in preparation for ``join_dealt``.

        Cache the result to reuse it across joins. Spark also cannot coalesce its partitions, which helps when the
        join output is much larger than its input.
        """
        return self._deal(df).repartition(
            get_fixed_partition_count(df.sparkSession), *self._salted_key
        )

    def join_dealt(
        self, salted_df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Like ``join``, but for rows that are already salted."""
        if self.lanes:
            lookup_df = lookup_df.selectExpr(
                "*", f"explode(sequence(0, {self._n_lanes} - 1)) AS _lane"
            )
        return salted_df.join(lookup_df, self._salted_key, how).drop("_lane")

    def _deal(self, df: DataFrame) -> DataFrame:
        """Add a salt column, derived from the row's content so that task retries are deterministic."""
        if not self.lanes:
            return df
        # Spark cannot hash maps or variants, but it can cast them to strings.
        has_unhashable_type = any(
            "map<" in dtype or "variant" in dtype for _, dtype in df.dtypes
        )
        hash_input = "string(struct(*))" if has_unhashable_type else "*"
        return df.selectExpr(
            "*", f"pmod(xxhash64({hash_input}), {self._n_lanes}) AS _lane"
        )

    @property
    def _salted_key(self) -> list[str]:
        return [*self.key, "_lane"] if self.lanes else list(self.key)

    @property
    def _n_lanes(self) -> str:
        key_hash = f"xxhash64({', '.join(f'`{name}`' for name in self.key)})"
        hot_hashes = ", ".join(f"{hot_hash}L" for hot_hash in self.lanes)
        map_args = ", ".join(
            f"{hot_hash}L, {n_salts}" for hot_hash, n_salts in self.lanes.items()
        )
        return f"IF({key_hash} IN ({hot_hashes}), map({map_args})[{key_hash}], 1L)"


@dataclass(frozen=True)
class KeySummary:
    """Materialised per-key aggregates, the salting plan for hot keys, and the row count of a self-join on the key."""

    table: DataFrame
    spread: SaltingPlan
    n_pairs: float

    def attach(self, df: DataFrame) -> DataFrame:
        """Join each row to the aggregates for its key."""
        return self.spread.join(df, self.table)

    def attach_by_shuffle(self, df: DataFrame) -> DataFrame:
        """Like ``attach``, but with a shuffle hash join, for keys whose cardinality grows with the data."""
        return self.spread.join(df, hint_shuffle_hash(self.table))


def hint_shuffle_hash(lookup_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join with ``lookup_df``, which should have few rows per key, as the build side.

    Spark estimates a materialised table by its compressed size, so a few megabytes of ids can take hundreds when broadcast.
    """
    return lookup_df.hint("shuffle_hash")


def plan_salting(df: DataFrame, key_columns: Sequence[str]) -> SaltingPlan:
    """Build a salting plan for the hot keys of a stored DataFrame. Skips the per-key count for small inputs."""
    total_rows = df.count()
    return _build_salting_plan(
        df.groupBy(*key_columns).agg(F.expr("count(*) AS n_rows")),
        key_columns,
        total_rows,
        largest=total_rows,
    )


def summarise_keys(
    df: DataFrame,
    key_columns: Sequence[str],
    having: str = "true",
    **aggregates: Column,
) -> KeySummary:
    """Materialise ``n_rows`` and the named ``aggregates`` per key, detecting hot keys in the same pass.

    Only keys whose aggregates satisfy ``having`` are kept. If the rows are pre-aggregated counts or are
    weighted, pass the aggregate that sums them as ``n_rows``.
    """
    agg_exprs = [
        expr.alias(name)
        for name, expr in ({"n_rows": F.count("*")} | aggregates).items()
    ]
    summary_df, metrics = materialise_with_metrics(
        df.groupBy(*key_columns).agg(*agg_exprs).where(having),
        total=F.sum("n_rows"),
        largest=F.max("n_rows"),
        n_pairs=F.expr("sum(pow(n_rows, 2))"),
    )
    return KeySummary(
        summary_df,
        _build_salting_plan(
            summary_df, key_columns, metrics["total"] or 0, metrics["largest"] or 0
        ),
        metrics["n_pairs"] or 0,
    )


def _build_salting_plan(
    counts_df: DataFrame, key_columns: Sequence[str], total_rows: int, largest: int
) -> SaltingPlan:
    max_rows_per_task = int(
        counts_df.sparkSession.conf.get(HOT_ROWS_SETTING, str(_DEFAULT_HOT_ROWS))
    )
    rows_per_salt = max(max_rows_per_task, total_rows // _MAX_HOT_KEYS)
    if largest <= rows_per_salt:
        return SaltingPlan(tuple(key_columns), {})
    hot_keys_df = counts_df.where(F.col("n_rows") > rows_per_salt)
    return SaltingPlan(
        tuple(key_columns),
        dict(
            hot_keys_df.select(
                F.xxhash64(*key_columns), F.ceil(F.col("n_rows") / rows_per_salt)
            ).collect()
        ),
    )
