"""Validation rules for movie documents loaded into the warehouse.

A document is *valid* if it violates no rule and *invalid* otherwise. Together, the rules cover every key and
required value of the ten loaded tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import parse_iso_date
from reelmart.functions.text import is_blank, text_fallback
from reelmart.schema import LONG, TEXT, array_of_structs

VIOLATIONS_TYPE = array_of_structs(rule=TEXT, n_violations=LONG)

# Maps each rule to a field required in every array entry. A null entry violates all rules for its array.
ENTRY_RULES = {
    "genre_id": "genres.id",
    "genre_name": "genres.name",
    "company_id": "production_companies.id",
    "company_name": "production_companies.name",
    "country_code": "production_countries.iso_3166_1",
    "language_code": "spoken_languages.iso_639_1",
}


def _document_rules() -> dict[str, Column]:
    return {
        "id": F.isnull("id"),
        "title": text_fallback("title", "name").isNull(),
        "release_date": ~is_blank("release_date")
        & parse_iso_date("release_date").isNull(),
    }


def is_invalid() -> Column:
    """Return a boolean column that is true if a document violates any rule. Never null."""
    any_violation = F.expr(
        " OR ".join(
            f"exists({path}, value -> value IS NULL) IS TRUE"
            for path in ENTRY_RULES.values()
        )
    )
    for is_violated in _document_rules().values():
        any_violation = is_violated | any_violation
    return any_violation


def filter_valid_documents(documents: DataFrame) -> DataFrame:
    """Return the documents that pass all validation rules."""
    return documents.where(~is_invalid())


def with_violations(documents: DataFrame) -> DataFrame:
    """Add a ``faults`` column listing each violated rule and its violation count, or null for valid documents."""
    violation_counts = _document_rules() | {
        rule: F.expr(f"array_size(filter({path}, value -> value IS NULL))")
        for rule, path in ENTRY_RULES.items()
    }
    count_map = F.create_map(
        *(
            item
            for rule, count in violation_counts.items()
            for item in (F.lit(rule), count.cast("long"))
        )
    )
    violated_rules = F.map_entries(F.map_filter(count_map, lambda _, count: count > 0))
    return documents.withColumn(
        "faults", F.when(is_invalid(), violated_rules.cast(VIOLATIONS_TYPE))
    )


def violations(documents: DataFrame) -> DataFrame:
    """Return one row per document and violated rule, with fetch_id, rule, movie_id and n_violations."""
    return (
        with_violations(documents.where(is_invalid()))
        .selectExpr("fetch_id", "id AS movie_id", "inline(faults)")
        .select("fetch_id", "rule", "movie_id", "n_violations")
        .distinct()
    )
