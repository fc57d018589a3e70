"""URL filtering with allow and block rules on hosts and paths, for rule sets of any size.

Each URL is expanded into (host suffix, path prefix) lookup keys. These are joined to the rules on the first four
bytes of their SHA-256, matches are verified against the full digest, and the longest matching rule is applied. Only
suffix and prefix lengths that occur in the rules are generated, so even a very long URL has few lookup keys.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.operators.skew import plan_salting, summarise_keys
from reelmart.runtime.frames import create_report_df
from reelmart.runtime.scratch import materialise_with_metrics, working_tables

VERDICTS = ("allow", "block")
_RULE_COLUMNS = ("verdict", "host", "path")
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Create a DataFrame from a small collection of (verdict, host, path) rules."""
    schema = StructType.fromDDL(", ".join(f"{name} string" for name in _RULE_COLUMNS))
    return create_report_df(
        spark, (dict(zip(_RULE_COLUMNS, rule)) for rule in rules), schema
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from ``url``, the best matching ``rule`` and the ``verdict`` to each row.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is lower-cased (ASCII only). The path runs from
    there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. A rule (verdict, host, path) matches
    its host and all subdomains if its path is a prefix of the URL's path. The longest rule takes precedence; ties are
    broken by the longer host, then by block over allow. If no rule matches, ``rule`` is null and the verdict is
    ``default``.

    A null rule path is treated as empty, rules without a host or verdict are ignored, and an unknown verdict raises
    ``ValueError``. Duplicate rows are preserved, and existing columns with the output names are replaced.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default must be one of {VERDICTS}.")
    parsed = pages.drop("host", "path", "rule", "verdict").selectExpr(
        "struct(*) AS page",
        _ascii_lower_sql(f"coalesce(regexp_extract(url, '{_HOST_AND_PATH}', 1), '')")
        + " AS host",
        f"coalesce(regexp_extract(url, '{_HOST_AND_PATH}', 2), '') AS path",
    )
    with working_tables() as keep:
        index, rule_stats = _build_rule_index(rules)
        # Truncate to the rules' maximum host depth and path length, so each (site, section) is evaluated only once.
        parsed = parsed.selectExpr(
            "*",
            f"substring_index(host, '.', {-max(rule_stats['depths'], default=0)}) AS site",
            f"left(path, {max(rule_stats['lengths'], default=0)}) AS section",
        )
        sections = summarise_keys(parsed, ["site", "section"])
        best_rules = keep(_find_best_rules(sections.table, index, rule_stats))
    return sections.spread.join(parsed, best_rules, "left").select(
        "page.*",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )


def drop_blocked(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return the allowed rows with their original columns."""
    evaluated = apply_url_rules(
        pages.selectExpr("url", "struct(*) AS whole"), rules, default
    )
    return evaluated.where("verdict = 'allow'").select("whole.*")


def _build_rule_index(rules: DataFrame) -> tuple[DataFrame, dict]:
    """Return the deduplicated rules and statistics on their distinct host ``depths`` and path ``lengths``."""
    valid_rules = rules.where("host != '' AND verdict IS NOT NULL")
    cleaned = valid_rules.selectExpr(
        "verdict",
        f"{_ascii_lower_sql('host')} AS suffix",
        "coalesce(path, '') AS prefix",
    )
    is_known = F.col("verdict").isin(*VERDICTS)
    deduped = cleaned.groupBy("suffix", "prefix").agg(
        F.max("verdict").alias("verdict"), F.every(is_known).alias("known")
    )
    index, rule_stats = materialise_with_metrics(
        _with_digests(deduped),
        depths=F.expr(r"collect_set(size(split(suffix, '\\.')))"),
        lengths=F.expr("collect_set(length(prefix))"),
        unknown=F.expr("count_if(NOT known)"),
    )
    if rule_stats["unknown"]:
        raise ValueError(
            f"{rule_stats['unknown']} rules have a verdict other than {' or '.join(VERDICTS)}."
        )
    return index, rule_stats


def _find_best_rules(
    sections: DataFrame, index: DataFrame, rule_stats: dict
) -> DataFrame:
    depths, lengths = (
        f"CAST(array({', '.join(map(str, rule_stats[name]))}) AS ARRAY<INT>)"
        for name in ("depths", "lengths")
    )
    suffixes = f"explode(array_distinct(transform({depths}, depth -> substring_index(site, '.', -depth)))) AS suffix"
    prefixes = f"explode(array_distinct(transform({lengths}, length -> left(section, length)))) AS prefix"
    expanded = _with_digests(
        sections.selectExpr("*", suffixes).selectExpr("*", prefixes)
    )
    lookup_keys = expanded.selectExpr(
        "site", "section", "short_hash", "digest AS sought"
    )
    # Salt the join to handle skew: all sites under one top-level domain share a lookup key.
    candidates = plan_salting(lookup_keys, ["short_hash"]).join(lookup_keys, index)
    # Verify the full digest inside the aggregate so that the optimizer does not make it a second join key.
    precedence = "struct(length(suffix || prefix), length(suffix), verdict, suffix || prefix AS rule)"
    best = candidates.groupBy("site", "section").agg(
        F.expr(f"max(IF(digest = sought, {precedence}, NULL)) AS best")
    )
    return best.where("best IS NOT NULL").select(
        "site", "section", "best.rule", "best.verdict"
    )


def _with_digests(df: DataFrame) -> DataFrame:
    """Add ``digest`` and ``short_hash`` columns. Hosts never contain ``#``, so it is an unambiguous delimiter."""
    hashed = df.selectExpr("*", "unhex(sha2(suffix || '#' || prefix, 256)) AS digest")
    return hashed.selectExpr("*", "substring(digest, 1, 4) AS short_hash")


def _ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"
