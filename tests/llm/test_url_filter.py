"""Tests for URL filter verdicts against brute-force rule matching. All URLs are synthetic."""

from random import Random

import pytest

from reelmart.llm import queries, queries_sql, url_filter
from tests.compare import assert_matches_sql, rows
from tests.llm.corpus import table, add_conflicting_columns

PAGES = "page_id long, url string"
EDGE_CASE_URLS = [
    *(None, "", "example.net/en/", "://", "http://NET", "http://net/"),
    *("x://a.Example.NET/en/?q#f", "http://É.net/a\nb"),
    *(
        "http://notexample.net/en/",
        "http://example.net/EN/",
        "http://example.net:80/en/",
        "http://a.org?x=/fr/",
    ),
    *(
        "/go?to=http://example.com/de/x://y",
        "http://a..org/fr/",
        "http://.net/",
        "http://example.com/de",
    ),
    "http://" + "a." * 50_000 + "org/fr/" + "b/" * 50_000,
]


@pytest.mark.parametrize("urls", [EDGE_CASE_URLS, []], ids=["odd", "empty"])
def test_url_verdicts_match_reference_sql(spark, tmp_path, urls):
    table(spark, PAGES, enumerate(urls)).write.parquet(str(tmp_path / "pages.parquet"))
    assert_matches_sql(
        queries.url_verdicts(spark, str(tmp_path)).toArrow(),
        tmp_path,
        queries_sql.URL_VERDICTS_SQL,
    )


def test_url_verdicts_match_reference_sql_on_generated_pages(spark, generated_data):
    verdicts = queries.url_verdicts(spark, generated_data).toArrow()
    assert_matches_sql(verdicts, generated_data, queries_sql.URL_VERDICTS_SQL)


def test_overlapping_rules_use_longest_match_without_broadcast_join(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = Random(1)

    def generate_host_and_path():
        labels = rng.choices(["a", "b", "ab"], k=rng.randint(1, 4))
        path_chars = rng.choices("x/", k=4)
        return ".".join(labels), ("/" + "".join(path_chars))[: rng.randrange(6)]

    rules = [
        (rng.choice(url_filter.VERDICTS), *generate_host_and_path()) for _ in range(80)
    ]
    url_parts = [generate_host_and_path() for _ in range(500)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule[1]}")]
        matches = [
            (len(h + p), len(h), verdict, h + p)
            for verdict, h, p in host_rules
            if path.startswith(p)
        ]
        expected.append((page_id, *max(matches, default=(0, 0, "block", None))[2:]))
    pages = table(
        spark, PAGES, enumerate(f"https://{host}{path}" for host, path in url_parts)
    )
    verdicts = url_filter.apply_url_rules(
        pages, url_filter.rule_table(spark, rules), "block"
    )
    assert rows(verdicts, "page_id", "verdict", "rule") == expected


def test_hash_prefix_collision_is_not_a_match(spark):
    hosts = spark.range(300_000).selectExpr("'h' || id AS suffix", "'' AS prefix")
    hosts_by_hash = (
        url_filter._with_digests(hosts)
        .groupBy("short_hash")
        .agg({"suffix": "collect_list"})
        .toDF("hash", "hosts")
    )
    blocked_host, colliding_host = hosts_by_hash.where("size(hosts) = 2").first().hosts
    pages = table(
        spark, PAGES, [(1, f"http://{blocked_host}"), (2, f"http://{colliding_host}")]
    )
    verdicts = url_filter.apply_url_rules(
        pages, url_filter.rule_table(spark, [("block", blocked_host, "")])
    )
    assert rows(verdicts, "page_id", "verdict") == [(1, "block"), (2, "allow")]


def test_handles_edge_case_rules_duplicate_rows_and_conflicting_columns(spark):
    input_rows = [(None, "http://a.b/c", "mine")] * 2 + [(1, "http://c", "mine")]
    pages = add_conflicting_columns(table(spark, f"{PAGES}, host string", input_rows))
    ignored_rules = [(None, "b", ""), ("block", None, "/"), ("block", "", "")]
    rules = url_filter.rule_table(spark, [("block", "C", None), *ignored_rules])
    allowed_df = url_filter.drop_blocked(pages, rules)
    assert (
        allowed_df.columns == pages.columns
        and rows(allowed_df, "page_id", "host") == [(None, "mine")] * 2
    )
    unmatched_df = url_filter.apply_url_rules(pages, url_filter.rule_table(spark, []))
    assert rows(unmatched_df, "host", "rule") == [
        ("a.b", None),
        ("a.b", None),
        ("c", None),
    ]
    with pytest.raises(ValueError, match="verdict"):
        url_filter.apply_url_rules(
            pages, url_filter.rule_table(spark, [("deny", "b", "/")])
        )
