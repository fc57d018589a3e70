"""Definitions of the landed tables and the star schema: columns, types, primary keys and foreign keys.

These definitions drive storage, merges, validation and deletes.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
MEASURE = DecimalType(20, 6)
TEXT = StringType()
TIMESTAMP = TimestampType()


def struct_of(*base_structs: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``base_structs``, followed by one nullable field per keyword argument."""
    base_fields = [field for struct in base_structs for field in struct]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def array_of_structs(**fields: DataType) -> ArrayType:
    return ArrayType(struct_of(**fields))


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from ``column`` to ``parent``. Without ``cascade``, a referenced parent row cannot be deleted."""

    column: str
    parent: Table
    cascade: bool = True


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    If ``day_column`` is set, the table is partitioned into one folder per day. If ``bucket_column`` is set, it is
    bucketed on that column, provided the warehouse has bucketing enabled.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    day_column: str | None = None
    bucket_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


# Source API payload schemas.

MEASURES = struct_of(popularity=MEASURE, vote_average=MEASURE, vote_count=LONG)
PAGE_BODY = struct_of(results=array_of_structs(id=LONG))
MOVIE_BODY = struct_of(
    struct_of(
        id=LONG,
        title=TEXT,
        name=TEXT,
        original_title=TEXT,
        release_date=TEXT,
        status=TEXT,
        original_language=TEXT,
        runtime=INT,
        budget=LONG,
        revenue=LONG,
        adult=BOOLEAN,
        homepage=TEXT,
        imdb_id=TEXT,
    ),
    MEASURES,
    genres=array_of_structs(id=LONG, name=TEXT),
    production_companies=array_of_structs(id=LONG, name=TEXT, origin_country=TEXT),
    production_countries=array_of_structs(iso_3166_1=TEXT, name=TEXT),
    spoken_languages=array_of_structs(iso_639_1=TEXT, english_name=TEXT, name=TEXT),
)

# Landed tables. A run is one crawl of the source. These tables may contain exact duplicate rows.

INGESTION_FIELDS = struct_of(
    run_ts=TIMESTAMP, fetched_at=TIMESTAMP, landed_at=TIMESTAMP
)
API_RESPONSES = Table(
    "api_responses",
    struct_of(
        struct_of(response_id=LONG),
        INGESTION_FIELDS,
        endpoint=TEXT,
        page=LONG,
        movie_id=LONG,
        http_status=INT,
        body=TEXT,
    ),
    key=("response_id",),
)
DISCOVERY_PAGES = Table(
    "discovery_pages",
    struct_of(
        struct_of(listing_id=LONG), INGESTION_FIELDS, struct_of(page=LONG), PAGE_BODY
    ),
    key=("listing_id",),
)
MOVIE_DOCUMENTS = Table(
    "movie_documents",
    struct_of(struct_of(fetch_id=LONG), INGESTION_FIELDS, MOVIE_BODY),
    key=("fetch_id",),
)
CONTINENT_CSV = Table(
    "continent_csv", struct_of(line_no=LONG, line=TEXT), key=("line_no",)
)

# The star schema.

DIM_MOVIE = Table(
    "dim_movie",
    struct_of(
        movie_id=LONG,
        title=TEXT,
        original_title=TEXT,
        release_date=DATE,
        status=TEXT,
        original_language=TEXT,
        runtime_minutes=INT,
        budget_usd=LONG,
        revenue_usd=LONG,
        adult=BOOLEAN,
        homepage=TEXT,
        imdb_id=TEXT,
        inserted_at=TIMESTAMP,
        updated_at=TIMESTAMP,
    ),
    key=("movie_id",),
    required=("title",),
    bucket_column="movie_id",
)
DIM_GENRE = Table(
    "dim_genre",
    struct_of(genre_id=LONG, name=TEXT),
    key=("genre_id",),
    required=("name",),
)
DIM_COMPANY = Table(
    "dim_company",
    struct_of(company_id=LONG, name=TEXT, origin_country=TEXT),
    key=("company_id",),
    required=("name",),
)
DIM_COUNTRY = Table(
    "dim_country",
    struct_of(iso_3166_1=TEXT, name=TEXT, continent=TEXT),
    key=("iso_3166_1",),
)
DIM_LANGUAGE = Table(
    "dim_language", struct_of(iso_639_1=TEXT, name=TEXT), key=("iso_639_1",)
)
DIM_DATE = Table(
    "dim_date",
    struct_of(
        date_id=DATE, year=INT, quarter=INT, month=INT, day=INT, week=INT, dow=INT
    ),
    key=("date_id",),
)


def _build_bridge_table(name: str, dimension: Table) -> Table:
    (dimension_key,) = dimension.key
    return Table(
        name,
        struct_of(
            movie_id=LONG, **{dimension_key: dimension.schema[dimension_key].dataType}
        ),
        key=("movie_id", dimension_key),
        foreign_keys=(
            ForeignKey("movie_id", DIM_MOVIE),
            ForeignKey(dimension_key, dimension),
        ),
        bucket_column="movie_id",
    )


BRIDGE_MOVIE_GENRE = _build_bridge_table("bridge_movie_genre", DIM_GENRE)
BRIDGE_MOVIE_COMPANY = _build_bridge_table("bridge_movie_company", DIM_COMPANY)
BRIDGE_MOVIE_COUNTRY = _build_bridge_table("bridge_movie_country", DIM_COUNTRY)
BRIDGE_MOVIE_LANGUAGE = _build_bridge_table("bridge_movie_language", DIM_LANGUAGE)
FACT_MOVIE_DAILY = Table(
    "fact_movie_daily",
    struct_of(struct_of(date_id=DATE, movie_id=LONG), MEASURES, inserted_at=TIMESTAMP),
    key=("date_id", "movie_id"),
    foreign_keys=(
        ForeignKey("movie_id", DIM_MOVIE),
        ForeignKey("date_id", DIM_DATE, cascade=False),
    ),
    day_column="date_id",
)
# The latest fact per movie as of the last compaction. When present, views only scan the partitions written since.
FACT_DIGEST = Table(
    "fact_digest",
    FACT_MOVIE_DAILY.schema,
    key=("movie_id",),
    foreign_keys=(ForeignKey("movie_id", DIM_MOVIE),),
    bucket_column="movie_id",
)
# Archived historical facts. A movie's latest fact is never archived.
FACT_ARCHIVE = replace(FACT_MOVIE_DAILY, name="fact_archive")


@dataclass(frozen=True)
class Facet:
    """One of a movie document's four array fields, with the dimension and bridge tables it populates."""

    name: str
    plural: str
    list_field: str
    entry_key: str
    dimension: Table
    bridge: Table

    @property
    def key(self) -> str:
        """The join key between the dimension and the bridge table."""
        return self.dimension.key[0]

    @property
    def listed_keys(self) -> str:
        """The nested column path that selects the array of keys from a document."""
        return f"{self.list_field}.{self.entry_key}"


GENRE = Facet("genre", "genres", "genres", "id", DIM_GENRE, BRIDGE_MOVIE_GENRE)
COMPANY = Facet(
    "company",
    "companies",
    "production_companies",
    "id",
    DIM_COMPANY,
    BRIDGE_MOVIE_COMPANY,
)
COUNTRY = Facet(
    "country",
    "countries",
    "production_countries",
    "iso_3166_1",
    DIM_COUNTRY,
    BRIDGE_MOVIE_COUNTRY,
)
LANGUAGE = Facet(
    "language",
    "languages",
    "spoken_languages",
    "iso_639_1",
    DIM_LANGUAGE,
    BRIDGE_MOVIE_LANGUAGE,
)

FACETS = (GENRE, COMPANY, COUNTRY, LANGUAGE)
CATALOGUE_FACETS = (GENRE, COMPANY, COUNTRY)
BRIDGES = tuple(facet.bridge for facet in FACETS)
LOADED_TABLES = (
    DIM_MOVIE,
    *(facet.dimension for facet in FACETS),
    *BRIDGES,
    FACT_MOVIE_DAILY,
)
WAREHOUSE_TABLES = (*LOADED_TABLES, DIM_DATE)
