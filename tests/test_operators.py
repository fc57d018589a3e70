from datetime import date
from decimal import Decimal
from random import Random
from statistics import median

from pyspark.sql import functions as F

from reelmart import schema
from reelmart.functions.dates import parse_iso_date
from reelmart.functions.text import strip
from reelmart.operators import normalise
from reelmart.operators.dedup import first_per_key, last_per_key
from reelmart.operators.merge import absent_rows, upsert
from reelmart.operators.ranking import exact_median, with_overall_position
from reelmart.operators.skew import HOT_ROWS_SETTING, summarise_keys
from tests.builders import parse_utc, make_document, make_df
from tests.compare import rows

RUN_TS = parse_utc("2024-01-02T23:30")


def _apply_to_texts(spark, column_fn, texts):
    lines = make_df(spark, schema.CONTINENT_CSV, enumerate(texts))
    return [value for _, value in rows(lines.select("line_no", column_fn("line")))]


def test_strip_matches_python_str_strip(spark):
    whitespace = "".join(filter(str.isspace, map(chr, range(0x3100))))
    texts = [
        f"{whitespace}a {whitespace} b{whitespace}",
        whitespace,
        "\u200bzero width\ufeff",
        "x\n",
        None,
    ]
    assert _apply_to_texts(spark, strip, texts) == [
        (text or "").strip() for text in texts
    ]


def test_parse_iso_date_accepts_only_valid_iso_dates(spark):
    invalid_dates = [
        "",
        " ",
        "2024",
        "2024-02-30",
        "2021-6-4",
        "2020-05-01T00:00:00",
        "2020-05-01\n",
        "0000-01-01",
        None,
    ]
    assert _apply_to_texts(spark, parse_iso_date, ["2024-02-29", *invalid_dates]) == [
        date(2024, 2, 29),
        *[None] * len(invalid_dates),
    ]


def test_complete_document_populates_all_movie_and_fact_columns(spark):
    text_fields = {
        "title": "Kites",
        "original_title": "Drachen",
        "status": "Released",
        "original_language": "de",
    }
    numeric_fields = {
        "runtime": 97,
        "budget": 5,
        "revenue": 8,
        "popularity": 3.25,
        "vote_average": 6.5,
        "vote_count": 12,
    }
    complete_document = make_document(
        RUN_TS,
        9,
        release_date="2023-11-05",
        adult=True,
        homepage="",
        imdb_id="x9",
        **text_fields,
        **numeric_fields,
    )
    documents = make_df(spark, schema.MOVIE_DOCUMENTS, [complete_document])
    assert rows(normalise.movie_rows(documents)) == [
        (
            9,
            "Kites",
            "Drachen",
            date(2023, 11, 5),
            "Released",
            "de",
            97,
            5,
            8,
            True,
            "",
            "x9",
        )
    ]
    assert rows(normalise.fact_rows(documents)) == [
        (date(2024, 1, 2), 9, Decimal("3.25"), Decimal("6.5"), 12)
    ]
    assert all(
        normalise.entry_rows(documents, facet).isEmpty() for facet in schema.FACETS
    )


def test_deduplication_keeps_entire_row_including_nulls(spark):
    companies = make_df(
        spark,
        schema.DIM_COMPANY,
        [(1, "b", "FR"), (1, "a", None), (1, "c", None), (2, "z", "DE")],
    )
    assert rows(first_per_key(companies, ["company_id"], ["name"])) == [
        (1, "a", None),
        (2, "z", "DE"),
    ]
    last_with_counts = last_per_key(companies, ["company_id"], ["name"], n=F.count("*"))
    assert rows(last_with_counts) == [(1, "c", None, 3), (2, "z", "DE", 1)]


def test_upsert_overwrites_supplied_columns_only(spark):
    target = make_df(
        spark, schema.DIM_COUNTRY, [("FR", "France", "Europe"), ("JP", "Japan", None)]
    )
    source = make_df(
        spark, schema.DIM_COUNTRY, [("FR", None, "Mars"), ("PE", "Peru", "America")]
    )
    key = schema.DIM_COUNTRY.key
    expected_existing = [("FR", None, "Europe"), ("JP", "Japan", None)]
    assert rows(upsert(target, source.drop("continent"), key)) == [
        *expected_existing,
        ("PE", "Peru", None),
    ]
    assert rows(upsert(target, source, key, ["continent"])) == [
        *expected_existing,
        ("PE", "Peru", "America"),
    ]
    assert rows(upsert(target, source.limit(0), key)) == rows(target)
    assert rows(absent_rows(target, source.union(source), key)) == [
        ("PE", "Peru", "America")
    ]


def test_positions_and_medians_are_exact_across_many_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", 7)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = Random(1)
    values = [
        (rng.choice("aaaabc"), rng.choice([1.0, 1.0, rng.random()]), i)
        for i in range(1000)
    ]
    values += [("one", 5.0, -1), ("two", 1.0, -2), ("two", 4.0, -3)]
    df = spark.createDataFrame(values, "name string, value double, id long")
    positions = rows(with_overall_position(df, df.columns), "overall_position", "id")
    assert positions == [
        (position, row[2]) for position, row in enumerate(sorted(values), start=1)
    ]
    expected = {
        name: median(value for row_name, value, _ in values if row_name == name)
        for name, _, _ in values
    }
    assert dict(rows(exact_median(df, ["name"], "value", "id"))) == expected


def test_hot_key_is_spread_across_partitions_without_changing_join_result(
    spark, configure
):
    configure(HOT_ROWS_SETTING, 100)
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed = spark.range(9000).selectExpr("id", "IF(id < 4500, 0, id) AS key")
    joined = summarise_keys(skewed, ["key"], least=F.min("id")).attach(skewed)
    assert rows(joined, "id", "n_rows", "least") == [
        (i, 4500, 0) if i < 4500 else (i, 1, i) for i in range(9000)
    ]
    assert (
        max(size for _, size in rows(joined.groupBy(F.spark_partition_id()).count()))
        < 1500
    )
