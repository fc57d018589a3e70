from pyspark.sql import functions as F

from reelmart.operators.validation import filter_valid_documents
from reelmart.plans import export, incremental, setup
from reelmart.plans.queries_sql import REFRESH_VIEWS_INCREMENTAL_SQL
from reelmart.reports.views import latest_facts
from reelmart.schema import DIM_MOVIE, FACT_MOVIE_DAILY, MOVIE_DOCUMENTS
from reelmart.sources.landed import read_landed
from reelmart.sources.store import TableStore
from tests.compare import rows


def test_incremental_refresh_with_late_data_and_rebuild_match_single_refresh(
    spark, generated_data
):
    documents = read_landed(spark, generated_data, MOVIE_DOCUMENTS)
    baseline_store, incremental_store = (
        setup.create_scratch_clone(spark, generated_data) for _ in range(2)
    )
    incremental.refresh(baseline_store, documents)
    for cutoff in ("2025-02-04", "2025-02-10", "2030-01-01"):
        incremental.refresh(
            incremental_store, documents.where(F.col("landed_at") < cutoff)
        )
    assert rows(incremental.genre_ranking(incremental_store)) == rows(
        incremental.genre_ranking(baseline_store)
    )
    incremental.rebuild(incremental_store)
    incremental.refresh(incremental_store, documents)
    assert rows(incremental.genre_ranking(incremental_store)) == rows(
        incremental.genre_ranking(baseline_store)
    )


def test_catalogue_export_round_trip_is_lossless(spark, awkward_data, tmp_path):
    store = TableStore(spark, awkward_data)
    export.export_catalogue(store, tmp_path / "catalogue")
    exported_df = export.read_catalogue(spark, tmp_path / "catalogue")
    assert rows(exported_df) == rows(export.build_catalogue_records(store))
    assert rows(exported_df, *DIM_MOVIE.columns) == rows(store.read(DIM_MOVIE))
