"""Reading the layers' ISO 8601 time text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def read_timestamp(text: Column) -> Column:
    """ISO 8601 text without zone, with or without fractional seconds; null if unreadable."""
    return text.try_cast("timestamp_ntz")


def capture_day(text: Column) -> Column:
    """Date part of an ingestion timestamp, null when null or unreadable."""
    return F.to_date(read_timestamp(text))


def utc_instant(wall: Column) -> Column:
    """The moment at which clocks in UTC show ``wall`` (a timestamp without zone), whatever the session's zone."""
    return F.make_timestamp(F.year(wall), F.month(wall), F.day(wall), F.hour(wall), F.minute(wall), F.extract(F.lit("SECOND"), wall), F.lit("UTC"))
