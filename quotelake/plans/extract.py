"""Extraction: provider answers to typed raw snapshot rows, landed as one file per run.

A payload is parsed once; everything after works on the parsed calls. A call is usable when its
payload is a JSON object with at least one key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.functions.symbols import strip_suffix
from quotelake.functions.utc import date_parts, utc_date, utc_hhmmss
from quotelake.operators.fetchlog import rejected_keys
from quotelake.operators.payloads import payload_fields, typed_snapshot_columns
from quotelake.operators.snapshots import keep_first_per
from quotelake.sinks.named import write_named_files
from quotelake.tables import shared_dir

SNAPSHOT_COLUMNS = ["run_id", "capture_date", "ticker"] + schemas.SNAPSHOT_ATTRIBUTES


def parsed_calls(log: DataFrame) -> DataFrame:
    """The calls with `f`, the value texts of the nine snapshot attributes and the payload's key count, in the payload's place."""
    fields = payload_fields(F.col("payload"), schemas.SNAPSHOT_ATTRIBUTES)
    return log.select("response_id", "run_id", "symbol", "attempt", "requested_at", "error",
                      F.col("payload").isNotNull().alias("answered"), fields.alias("f"))


def rows_of_calls(calls: DataFrame) -> DataFrame:
    """Per run and ticker with a usable call: the run's days and first request, and the typed attributes.

    When two symbols of a run give the same ticker, the earliest usable answer wins (ties to the
    smaller symbol). The capture day is the UTC date of the run's last request.
    """
    runs = calls.groupBy("run_id").agg(F.min("requested_at").alias("first_call"), F.max("requested_at").alias("last_call"))
    usable = calls.where(F.col("f.n_keys") > 0).select("run_id", strip_suffix(F.col("symbol")).alias("ticker"), "requested_at", "symbol", "f")
    first = keep_first_per(usable, ["run_id", "ticker"], ["requested_at", "symbol"])
    return first.join(runs, "run_id").select("run_id", utc_date(F.col("last_call")).alias("capture_date"), "ticker",
                                             *typed_snapshot_columns("f"), "first_call", "last_call")


def snapshot_rows(log: DataFrame) -> DataFrame:
    """Per run and ticker with a usable payload: the nine snapshot attributes, typed; nothing is stored."""
    return rows_of_calls(parsed_calls(log)).select(*SNAPSHOT_COLUMNS)


def run_file(day, first_call, run_id):
    """The path of a run's raw file below the raw root: its capture day's folder, its first request and its id.

    The same run always gets the same name, so landing it again replaces its file.
    """
    y, m, d = date_parts(day)
    fy, fm, fd = date_parts(utc_date(first_call))
    return F.concat(F.lit("year="), y, F.lit("/month="), m, F.lit("/day="), d, F.lit("/tickers_data_"), fy, fm, fd,
                    F.lit("_"), utc_hhmmss(first_call), F.lit("_"), run_id.cast("string"), F.lit(".parquet"))


def land_runs(rows: DataFrame, root: str) -> DataFrame:
    """Write each run of `rows_of_calls` as one raw file under its capture day; other files of the day stay.

    Returns (path, n_rows) per file; the files hold the declared raw columns only.
    """
    path = run_file(F.col("capture_date"), F.col("first_call"), F.col("run_id"))
    return write_named_files(rows.select(*schemas.RAW_FILE.fieldNames(), path.alias("path")), root, order=["ticker"])


@dataclass
class Extraction:
    """What extraction runs left behind below `root`: raw files, and the keys without a usable payload as reject rows."""

    root: str
    rows: DataFrame
    files: DataFrame
    rejects: DataFrame

    def failed_runs(self) -> DataFrame:
        """The runs that landed no file, since none of their keys had a usable payload."""
        return self.rejects.select("run_id").distinct().join(self.rows.select("run_id").distinct(), "run_id", "left_anti")

    def landed_rows(self) -> DataFrame:
        """The rows as read from their files, with run, capture day and `written_at`, the time of the run's last request."""
        spark = self.rows.sparkSession
        runs = self.rows.select("run_id", "capture_date", F.col("last_call").alias("written_at")).distinct()
        if self.files.isEmpty():
            return spark.createDataFrame([], schemas.RAW_FILE).withColumn("run_id", F.lit(None).cast("long")).join(runs, "run_id")
        stored = (spark.read.schema(schemas.RAW_FILE).option("recursiveFileLookup", "true").option("pathGlobFilter", "tickers_data_*.parquet")
                  .parquet(f"{self.root}/raw"))
        run = F.regexp_extract(F.col("_metadata.file_name"), r"_([0-9]+)\.parquet$", 1).cast("long")
        return stored.select("*", run.alias("run_id")).join(runs, "run_id")


def extract_runs(log: DataFrame, root: str) -> Extraction:
    """Extract every run of the call log: land its rows below `<root>/raw`, and keep what failed in `<root>/rejects`.

    A run without any usable payload lands no file. Running it again on the same log changes nothing.
    """
    spark = log.sparkSession
    shared_dir(spark)
    calls = parsed_calls(log).checkpoint()
    rows = rows_of_calls(calls).checkpoint()
    rejected_keys(calls.withColumn("n_keys", F.col("f.n_keys"))).write.mode("overwrite").parquet(f"{root}/rejects")
    return Extraction(root, rows, land_runs(rows, f"{root}/raw"), spark.read.parquet(f"{root}/rejects"))
