"""Instants rendered in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86400


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever `spark.sql.session.timeZone` says."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / _SECONDS_PER_DAY).cast("int"))


def utc_hhmmss(ts: Column) -> Column:
    """The UTC wall-clock time of an instant as `HHMMSS` text."""
    sod = F.pmod(F.unix_seconds(ts), F.lit(_SECONDS_PER_DAY))
    return F.concat(
        F.lpad(F.floor(sod / 3600).cast("string"), 2, "0"),
        F.lpad(F.floor(F.pmod(sod, F.lit(3600)) / 60).cast("string"), 2, "0"),
        F.lpad(F.pmod(sod, F.lit(60)).cast("string"), 2, "0"),
    )


def date_parts(d: Column) -> tuple[Column, Column, Column]:
    """Zero-padded year, month and day texts of a date ('2025', '03', '04')."""
    return F.date_format(d, "yyyy"), F.date_format(d, "MM"), F.date_format(d, "dd")
