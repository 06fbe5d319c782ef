"""Date expressions for rating timestamps and release dates."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_diff,
    when,
    year,
)

SECONDS_PER_DAY = 86_400
MAX_EPOCH_SECONDS = 253_402_300_799
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null outside the years 1970 to 9999."""
    days = floor(epoch_seconds / SECONDS_PER_DAY).try_cast("int")
    return when(epoch_seconds.between(0, MAX_EPOCH_SECONDS), date_from_unix_date(days))


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Convert a UTC `timestamp_ntz` to epoch seconds, rounded down to a multiple of `seconds`."""
    micros = timestamp_diff(
        "MICROSECOND", lit("1970-01-01").cast("timestamp_ntz"), timestamp
    )
    return call_function("div", micros - pmod(micros, seconds * 10**6), lit(10**6))


def year_of_iso_date(text: Column) -> Column:
    """Extract the year from a valid date in strict YYYY-MM-DD format, or return null."""
    return when(text.rlike(ISO_DATE_PATTERN), year(text.try_cast("date")))
