"""Landing raw snapshots: new files under `year=YYYY/month=MM/day=DD/`, earlier files kept."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.utc import date_parts
from quotelake.sinks import files


def raw_snapshot_write(df: DataFrame, root: str, day_col: str = "capture_date",
                       written_at: dt.datetime | None = None) -> list[str]:
    """Append `df` as raw snapshot files under the folder of each row's capture day.

    Each file is named `tickers_data_YYYYMMDD_HHMMSS_<n>.parquet` after the write
    time (UTC) and never replaces an existing file. The day folder values are
    zero-padded text. Spark writes into a private staging folder first; the
    finished files are then moved into place, so readers never see partial files.
    Returns the new file paths.
    """
    spark = df.sparkSession
    written_at = written_at or dt.datetime.now(dt.timezone.utc)
    stamp = written_at.strftime("%Y%m%d_%H%M%S")
    y, m, d = date_parts(F.col(day_col))
    staged = df.withColumns({"year": y, "month": m, "day": d}).drop(day_col)
    staging = f"{root.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    staged.write.mode("errorifexists").partitionBy("year", "month", "day").parquet(staging)
    moved = []
    run = uuid.uuid4().hex[:8]
    for i, path in enumerate(files.list_files(spark, staging)):
        inside_staging = path[path.index("/_staging-") + 1:].split("/", 1)[1]
        day_dir = inside_staging.rsplit("/", 1)[0]
        target = f"{root.rstrip('/')}/{day_dir}/tickers_data_{stamp}_{run}{i:05d}.parquet"
        files.move(spark, path, target)
        moved.append(target)
    files.delete_own(spark, staging)
    return moved


def read_raw_tree(spark, root: str, schema) -> DataFrame:
    """Read a raw tree back with day columns as text ('01' stays '01')."""
    from pyspark.sql import types as T

    full = T.StructType(list(schema.fields) + [T.StructField(c, T.StringType()) for c in ("year", "month", "day")])
    return spark.read.schema(full).option("basePath", root).parquet(f"{root.rstrip('/')}/year=*/month=*/day=*")
