"""Detect anomalous snapshots that suggest source errors or manipulation.

The expected change in popularity, votes or rating is estimated per peer group: movies with a similar vote count,
proximity to release and gap between snapshots. Medians and quantiles keep the baselines robust to the anomalies
themselves. A snapshot is compared only with earlier ones, so the latest snapshot can be scored too.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.measures import MEASURE_COLUMNS
from reelmart.runtime.scratch import materialise

THRESHOLD = 5.0


class Signal(NamedTuple):
    """SQL expressions for a measure's level and minimum spread, and the reason codes for a rise and a fall."""

    level: str
    least_spread: str
    rise: str
    fall: str


_SIGNALS = {
    "reach": Signal(
        "IF(popularity >= 0, log1p(popularity), NULL)",
        "0.05d",
        "popularity_spike",
        "popularity_collapse",
    ),
    "votes": Signal(
        "IF(vote_count >= 0, ln(50d + vote_count), NULL)",
        "0.01d",
        "vote_surge",
        "votes_lost",
    ),
    # The mean of n votes varies by about 1 / sqrt(n) from sampling noise alone.
    "rating": Signal(
        "IF(vote_count > 0, double(vote_average), NULL)",
        "greatest(pow(10, -audience_class / 2), 0.05d)",
        "rating_jump",
        "rating_drop",
    ),
}
_OUT_OF_RANGE_CONDITION = (
    "popularity < 0 OR vote_count < 0 OR vote_average NOT BETWEEN 0 AND 10"
)
_SNAPSHOT_COLUMNS = ("date_id", "movie_id", *MEASURE_COLUMNS)
_PEER_GROUP_KEYS = ["signal", "gap_class", "audience_class", "near_release"]
# Weight of a signal's pooled prior, as a number of pseudo-observations per peer group.
_PRIOR_STEPS = 30
_NEAR_RELEASE_DAYS = 60
# Quantiles are computed from a histogram of the deltas, whose size does not depend on the number of facts.
_BIN_WIDTH = 0.005
# Widths of a normal distribution's central 90% interval and interquartile range, in standard deviations.
_NORMAL_SPAN, _QUARTILE_SPAN = 3.29, 1.349


def popularity_anomalies(
    facts: DataFrame, movies: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return one row per anomalous snapshot, with its title, measures, and most severe ``reason`` and ``score``.

    The score is the magnitude of the delta's robust z-score, or null for an out-of-range value.
    A snapshot must deviate from both of the previous two, so the return to normal after a spike is not flagged.
    """
    deltas = _signal_deltas(materialise(_build_histories(facts, movies)))
    outliers = (
        # Safe to broadcast: one baseline per peer group, and logarithmic bucketing yields a few thousand at most.
        deltas.join(F.broadcast(_peer_baselines(deltas)), _PEER_GROUP_KEYS)
        .withColumn("deviation", F.expr("(step - usual) / spread"))
        .withColumn(
            "confirmed", F.expr("(coalesce(double_step, step) - usual) / spread")
        )
        .withColumn(
            "score", F.expr("least(abs(deviation), signum(deviation) * confirmed)")
        )
        .where(F.col("score") >= threshold)
    )
    anomalies = outliers.selectExpr(
        *_SNAPSHOT_COLUMNS, "IF(deviation > 0, rise, fall) AS reason", "score"
    ).union(
        facts.where(_OUT_OF_RANGE_CONDITION).selectExpr(
            *_SNAPSHOT_COLUMNS, "'impossible_value'", "NULL"
        )
    )
    return (
        anomalies.groupBy(*_SNAPSHOT_COLUMNS)
        .agg(F.expr("max(struct(score IS NULL, score, reason)) AS worst"))
        .join(movies, "movie_id", "left")
        .select(
            "date_id",
            "movie_id",
            "title",
            *MEASURE_COLUMNS,
            "worst.reason",
            "worst.score",
        )
    )


def _build_histories(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each fact with its peer group attributes and each signal's deltas from its last two non-null values."""
    window_clause = "IGNORE NULLS OVER (PARTITION BY movie_id ORDER BY date_id)"
    delta_exprs = [
        expr
        for name in _SIGNALS
        for expr in (
            f"float({name} - lag({name}, 1) {window_clause}) AS {name}_step",
            f"float({name} - lag({name}, 2) {window_clause}) AS {name}_double_step",
            f"datediff(date_id, lag(nvl2({name}, date_id, NULL)) {window_clause}) AS {name}_gap",
        )
    ]
    return (
        facts.join(movies.select("movie_id", "release_date"), "movie_id", "left")
        .selectExpr(
            "*", *(f"{signal.level} AS {name}" for name, signal in _SIGNALS.items())
        )
        .selectExpr(
            *_SNAPSHOT_COLUMNS,
            f"coalesce(int(log10(lag(vote_count) {window_clause})), 0) AS audience_class",
            f"abs(datediff(date_id, release_date)) <= {_NEAR_RELEASE_DAYS} IS TRUE AS near_release",
            *delta_exprs,
        )
    )


def _signal_deltas(histories: DataFrame) -> DataFrame:
    """Unpivot to one row per fact and signal, dropping rows without a delta."""
    stack_args = ", ".join(
        f"""'{name}', {signal.least_spread}, '{signal.rise}', '{signal.fall}',
            {name}_step, {name}_double_step, int(log2({name}_gap))"""
        for name, signal in _SIGNALS.items()
    )
    columns = "signal, least_spread, rise, fall, step, double_step, gap_class"
    return histories.selectExpr(
        "*", f"stack({len(_SIGNALS)}, {stack_args}) AS ({columns})"
    ).where("step IS NOT NULL")


def _peer_baselines(steps: DataFrame) -> DataFrame:
    """Estimate the expected delta (``usual``) and its ``spread`` for every peer group, so all deltas can be scored.

    Estimates are shrunk towards zero change and the signal's pooled spread scaled to the group's gap, more strongly
    for smaller groups. The pooled spread uses the interquartile range, which is robust even for a short history.
    """
    bin_col = F.expr(f"rint(step / {_BIN_WIDTH}d) * {_BIN_WIDTH}d AS bin")
    histogram = materialise(
        steps.groupBy(*_PEER_GROUP_KEYS, "least_spread", bin_col).count()
    )
    pooled_stats = histogram.groupBy("signal").agg(
        F.percentile("bin", [0.25, 0.75], F.col("count")).alias("quartiles"),
        F.percentile("gap_class", 0.5, F.col("count")).alias("usual_gap"),
    )
    group_spread = f"greatest((q[2] - q[0]) / {_NORMAL_SPAN}, least_spread)"
    gap_factor = "pow(2, greatest(gap_class - usual_gap, 0))"
    prior_spread = f"greatest((quartiles[1] - quartiles[0]) / {_QUARTILE_SPAN}, least_spread) * {gap_factor}"
    return (
        histogram.groupBy(*_PEER_GROUP_KEYS, "least_spread")
        .agg(
            F.expr(f"sum(count) / (sum(count) + {_PRIOR_STEPS}) AS trust"),
            F.percentile("bin", [0.05, 0.5, 0.95], F.col("count")).alias("q"),
        )
        .join(pooled_stats, "signal")
        .selectExpr(
            *_PEER_GROUP_KEYS,
            "trust * q[1] AS usual",
            f"pow({group_spread}, trust) * pow({prior_spread}, 1 - trust) AS spread",
        )
    )
