"""Tests for salted joins on skewed corpora, where one text, passage, site or payload makes up a third of the rows."""

from random import Random

import pytest
from pyspark.sql import functions as F

from reelmart.llm import decontamination, fingerprints, suffix_dedup, url_filter
from reelmart.llm.frames import key_by_digest, plan_digest_join
from reelmart.operators.skew import HOT_ROWS_SETTING, SaltingPlan
from tests.compare import rows
from tests.llm.corpus import documents, generate_text, table

N_ROWS = 300


@pytest.fixture(autouse=True)
def as_if_large(configure):
    """Simulate a large dataset by disabling automatic broadcast joins and lowering the hot key threshold."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(HOT_ROWS_SETTING, 10)


@pytest.fixture
def salted_keys(monkeypatch):
    """Record the join key of every salted join during the test."""
    join_keys, original_join = set(), SaltingPlan.join

    def spy_join(salting_plan, *args):
        if salting_plan.lanes:
            join_keys.add(salting_plan.key)
        return original_join(salting_plan, *args)

    monkeypatch.setattr(SaltingPlan, "join", spy_join)
    return join_keys


def _add_map_column(df):
    return df.withColumn("tags", F.expr("map('kind', 'unhashable')"))


def _measure_max_task_rows(df, configure):
    """Return the largest output partition's row count, with AQE off so partitions are not split or coalesced."""
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", 32)
    return max(rows(df.groupBy(F.spark_partition_id()).count(), "count"))[0]


def test_hot_key_detection_is_weighted_by_text_length(spark):
    texts = [*["long " * 1000] * 2, *[None, ""] * 15, "short", "short", "alone " * 1000]
    docs_df = documents(spark, enumerate(texts))
    salting_plan = plan_digest_join(docs_df)
    assert sorted(salting_plan.lanes.values()) == [3, 4]
    assert salting_plan.join(
        key_by_digest(docs_df), key_by_digest(docs_df).select("digest").distinct()
    ).count() == len(texts)


def test_strip_repeats_handles_hot_text_and_passage(spark, configure):
    rng = Random(1)
    duplicate_text = generate_text(rng, 90)
    passage = generate_text(rng, 90)
    texts = [
        (duplicate_text, chr(1 + n // 3) + passage, generate_text(rng, 90))[n % 3]
        for n in range(N_ROWS)
    ]
    deduplicated_df = suffix_dedup.strip_repeats(
        _add_map_column(documents(spark, enumerate(texts)))
    )
    expected = [
        text and text.replace(duplicate_text, "").replace(passage, "") for text in texts
    ]
    assert rows(deduplicated_df, "doc_id", "text") == list(enumerate(expected))
    assert _measure_max_task_rows(deduplicated_df, configure) < N_ROWS / 4


def test_decontamination_handles_hot_contaminated_and_clean_texts(spark, configure):
    rng = Random(2)
    item = generate_text(rng, 30)
    clean_text = generate_text(rng, 30)
    docs_df = _add_map_column(
        documents(
            spark,
            [
                (n, (item, clean_text, generate_text(rng, 30))[n % 3])
                for n in range(N_ROWS)
            ],
        )
    )
    clean_df = decontamination.drop_contaminated(
        docs_df, table(spark, "item_id long, text string", [(1, item)])
    )
    assert clean_df.dtypes == docs_df.dtypes and rows(clean_df, "doc_id") == [
        (n,) for n in range(N_ROWS) if n % 3
    ]
    assert _measure_max_task_rows(clean_df, configure) < N_ROWS / 4


def test_url_filter_handles_hot_site(spark, configure):
    urls = [
        (None, f"http://hot.example/{n}", f"http://site{n}.test/")[n % 3]
        for n in range(N_ROWS)
    ]
    pages_df = _add_map_column(
        table(spark, "page_id long, url string", enumerate(urls))
    )
    result_df = url_filter.apply_url_rules(
        pages_df, url_filter.rule_table(spark, [("block", "hot.example", "/")])
    )
    assert rows(result_df, "page_id", "verdict") == [
        (n, "block" if n % 3 == 1 else "allow") for n in range(N_ROWS)
    ]
    assert _measure_max_task_rows(result_df, configure) < N_ROWS / 4


def test_url_filter_salts_join_for_hot_top_level_domain(spark, salted_keys):
    urls = [f"http://site{n}.{'invalid' if n % 3 else 'test'}/" for n in range(N_ROWS)]
    rules_df = url_filter.rule_table(
        spark, [("block", "test", "/"), ("allow", "site0.test", "/")]
    )
    result_df = url_filter.apply_url_rules(
        table(spark, "page_id long, url string", enumerate(urls)), rules_df
    )
    assert rows(result_df.where("verdict = 'block'"), "page_id") == list(
        zip(range(3, N_ROWS, 3))
    )
    assert ("short_hash",) in salted_keys


def test_find_leaks_salts_joins_for_hot_benchmark_item(spark, salted_keys):
    rng = Random(3)
    item = generate_text(rng, 30)
    docs_df = documents(
        spark,
        [
            (n, f"{n} {generate_text(rng, 30) if n % 3 else item}")
            for n in range(N_ROWS)
        ],
    )
    leaks_df = decontamination.find_leaks(
        docs_df, table(spark, "item_id long, text string", [(1, item)])
    )
    assert rows(leaks_df, "doc_id") == list(zip(range(0, N_ROWS, 3)))
    assert {("seed",), ("item",)} <= salted_keys


def test_count_neighbours_salts_join_for_hot_posting_list(spark, salted_keys):
    values = Random(4).sample(range(1 << 12), N_ROWS)
    counts_df = fingerprints.count_neighbours(
        table(spark, "fingerprint long", zip(values)), radius=2
    )
    expected = [
        (value, sum(0 < (value ^ other).bit_count() <= 2 for other in values))
        for value in sorted(values)
    ]
    assert rows(counts_df, "fingerprint", "n_neighbours") == expected
    assert ("table", "list_key") in salted_keys
