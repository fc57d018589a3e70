"""Date expressions that are independent of the session time zone and ANSI mode."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp. For ``run_ts``, this is the run's snapshot date."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def parse_iso_date(text: Column | str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null if invalid. A plain cast would also accept ``2024``."""
    return F.regexp_extract(text, _ISO_DATE, 0).try_cast("date")


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(date_col, F.weekday(date_col))


def add_years(date_col: Column | str, years: int) -> Column:
    """Add ``years`` to a date; 29 February becomes the 28th in a non-leap year."""
    return F.add_months(date_col, 12 * years)


def date_parts(date_col: Column | str) -> dict[str, Column]:
    """Return the date dimension columns: ``week`` is the ISO week, ``year`` the calendar year and ``dow`` 0 on Sunday."""
    return {
        "year": F.year(date_col),
        "quarter": F.quarter(date_col),
        "month": F.month(date_col),
        "day": F.dayofmonth(date_col),
        "week": F.weekofyear(date_col),
        "dow": F.dayofweek(date_col) - 1,
    }


def micros_to_datetime(micros: int | None) -> datetime | None:
    """Convert epoch microseconds to a UTC datetime. Collecting timestamps directly would use the driver's time zone."""
    return (
        None
        if micros is None
        else datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)
    )


def collect_distinct_timestamps(df: DataFrame, column: str) -> list[datetime]:
    """Collect the sorted distinct values of a low-cardinality timestamp column, such as a batch's run timestamps."""
    return sorted(
        micros_to_datetime(micros)
        for (micros,) in df.select(F.unix_micros(column)).distinct().collect()
    )
