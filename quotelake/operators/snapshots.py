"""Raw snapshot rows: capture days, current rows, renames and conforming to the table layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake import schemas
from quotelake.functions.coerce import nan_to_null
from quotelake.functions.dates import path_date
from quotelake.functions.utc import date_parts


def with_capture_date(raw: DataFrame, key_col: str = "object_key", out: str = "capture_date") -> DataFrame:
    """Add the capture day named by each row's object key (first year=/month=/day= segments)."""
    return raw.withColumn(out, path_date(F.col(key_col)))


def keep_latest_per(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per `keys`: the row with the greatest `order` tuple.

    Written as an aggregate (`max_by` over a struct) rather than a ranking window,
    so Spark combines map-side before the shuffle and a hot key never has to be
    sorted in one task.
    """
    others = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*others), F.struct(*order)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others])


def keep_first_per(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per `keys`: the row with the smallest `order` tuple (map-side combined)."""
    others = [c for c in df.columns if c not in keys]
    best = F.min_by(F.struct(*others), F.struct(*order)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others])


def current_rows(raw: DataFrame, columns: list[str] | None = None, order: list[str] | None = None) -> DataFrame:
    """Per (capture_date, ticker), the row of the most recently landed file.

    Ties on `file_written_at` go to the greater object key. Repeated rows of one file
    are identical, so any copy serves. Pass `columns` to carry only those measure
    columns: the aggregate packs its inputs into a struct, which the optimizer
    cannot prune, so naming them keeps the scan down to what the job reads. `order` names
    other columns that rank the files.
    """
    if columns is not None:
        keep = ["object_key", "file_written_at", "ticker"] + [c for c in columns if c not in ("object_key", "file_written_at", "ticker")]
        raw = raw.select(*keep, *(["capture_date"] if "capture_date" in raw.columns else []))
    dated = raw if "capture_date" in raw.columns else with_capture_date(raw)
    return keep_latest_per(dated, ["capture_date", "ticker"], order or ["file_written_at", "object_key"])


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Give raw columns their published names; renames of absent columns are ignored."""
    mapping = schemas.RENAMES if mapping is None else mapping
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def stamp_partition_columns(df: DataFrame, day_col: str = "capture_date") -> DataFrame:
    """Add zero-padded year, month and day texts of the day column, and the ticker as text."""
    y, m, d = date_parts(F.col(day_col))
    return df.withColumns({
        "dat_ano_rffc": y, "dat_mes_rffc": m, "dat_dia_rffc": d,
        "ticker": F.col("ticker").cast("string"),
    })


def conform_schema(df: DataFrame, target: T.StructType) -> DataFrame:
    """Select, order and type columns to `target`; extra columns are dropped.

    A target column missing from the input raises instead of becoming a NULL column.
    Doubles lose NaN (it becomes NULL), as the published table stores no NaN.
    """
    missing = [f.name for f in target.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks target columns: {missing}")
    cols = []
    for f in target.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = nan_to_null(c.try_cast("double")).cast(f.dataType)
        elif isinstance(f.dataType, T.StringType):
            c = c.cast("string")
        else:
            c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)
