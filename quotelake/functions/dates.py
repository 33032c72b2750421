"""Calendar helpers: dates from path segments and the refinement date switch."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.functions.paths import path_part
from quotelake.functions.utc import date_parts


def parts_to_date(year: Column, month: Column, day: Column) -> Column:
    """A date from year, month and day texts, padded or not; NULL when they name no date."""
    return F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-M-d")


def path_date(path: Column) -> Column:
    """The date named by a path's first `year=`, `month=` and `day=` segments."""
    return parts_to_date(path_part(path, "year"), path_part(path, "month"), path_part(path, "day"))


def is_auto(mode: Column) -> Column:
    """True when the date switch asks for today's date: 'auto' in any case, not trimmed."""
    return F.coalesce(F.lower(mode) == F.lit("auto"), F.lit(False))


def resolve_ref_parts(mode: Column, today: Column, path: Column) -> tuple[Column, Column, Column]:
    """Partition day texts of a refinement run.

    With the switch on auto the day is `today` as zero-padded texts; otherwise it is
    the first `year=`, `month=`, `day=` path segments, as written in the path.
    """
    y, m, d = date_parts(today)
    auto = is_auto(mode)
    return (
        F.when(auto, y).otherwise(path_part(path, "year")),
        F.when(auto, m).otherwise(path_part(path, "month")),
        F.when(auto, d).otherwise(path_part(path, "day")),
    )
