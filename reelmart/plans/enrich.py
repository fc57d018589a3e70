"""Enrich the country dimension with continents from a CSV lookup file."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from reelmart.operators.continents import preview_continent_updates, set_continents
from reelmart.schema import DIM_COUNTRY
from reelmart.sources.continent_file import read_lookup
from reelmart.sources.store import Replace, TableStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EnrichmentReport:
    """CSV row counts by outcome, and the number of countries whose continent ``changed``."""

    dropped: int
    updated: int
    skipped: int
    changed: int


def enrich(store: TableStore, csv_path: str) -> EnrichmentReport:
    """Update ``dim_country`` from the CSV file. Raises if the file is missing and skips the write if nothing changes."""
    lookup_df = read_lookup(store.spark, csv_path)
    countries_df = store.read(DIM_COUNTRY)
    report = EnrichmentReport(
        **preview_continent_updates(countries_df, lookup_df).first().asDict()
    )
    if not report.updated and not report.skipped:
        log.warning("%s has no valid row, so no continent was set", csv_path)
    if report.changed:
        store.commit([Replace(DIM_COUNTRY, set_continents(countries_df, lookup_df))])
    log.info("enriched the countries: %s", report)
    return report
