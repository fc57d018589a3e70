"""Export the catalogue as one nested JSON record per movie, for consumers that do not use the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reelmart.operators.skew import plan_salting
from reelmart.reports.views import latest_facts, recent_facts
from reelmart.schema import CATALOGUE_FACETS, DATE, DIM_MOVIE, MEASURES, struct_of
from reelmart.sources.store import TableStore

CATALOGUE_SCHEMA = struct_of(
    DIM_MOVIE.schema,
    **{facet.plural: ArrayType(facet.dimension.schema) for facet in CATALOGUE_FACETS},
    latest=struct_of(MEASURES, snapshot_date=DATE),
)

# Spark's default format would truncate timestamps to milliseconds.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def build_catalogue_records(store: TableStore) -> DataFrame:
    """Return each movie with its genres, companies and countries, sorted by key, and its ``latest`` snapshot."""
    records_df = store.read(DIM_MOVIE)
    for facet in CATALOGUE_FACETS:
        salting_plan = plan_salting(store.read_verbatim(facet.bridge), [facet.key])
        entries_df = salting_plan.join(
            store.read(facet.bridge), store.read(facet.dimension)
        )
        sorted_entries = F.sort_array(
            F.collect_list(F.struct(*facet.dimension.columns))
        )
        records_df = records_df.join(
            entries_df.groupBy("movie_id").agg(sorted_entries.alias(facet.plural)),
            "movie_id",
            "left",
        )
    latest_df = latest_facts(recent_facts(store)).selectExpr(
        "movie_id", "struct(* EXCEPT (movie_id)) AS latest"
    )
    array_columns = {
        facet.plural: F.coalesce(facet.plural, F.array()) for facet in CATALOGUE_FACETS
    }
    return records_df.join(latest_df, "movie_id", "left").withColumns(array_columns)


def export_catalogue(store: TableStore, folder: str) -> None:
    """Write the catalogue as JSON Lines to ``folder``, which must not already exist."""
    build_catalogue_records(store).write.options(**_JSON_OPTIONS).json(str(folder))


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Read an exported catalogue with its declared schema, failing on malformed records."""
    return (
        spark.read.schema(CATALOGUE_SCHEMA)
        .options(mode="FAILFAST", **_JSON_OPTIONS)
        .json(str(folder))
    )
