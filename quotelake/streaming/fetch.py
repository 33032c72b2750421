"""Building raw snapshots continuously from the provider call log.

The log doesn't say when a run ends. A run counts as complete when the log has moved past its
latest call by a quiet period; only then its raw file is written. A later call opens it again,
and its file is replaced once the run is quiet again.

Two queries read the log, each with its own checkpoint. The first parses the calls and stages them
by run. The second keeps the time of each run's latest call as keyed state, with an event-time timer
that fires after the quiet period and lands the run from its staged calls. Both write what they
write under names that the batch or the run decides, so repeating a batch after a stop changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from quotelake import schemas
from quotelake.functions.dates import path_date
from quotelake.plans.extract import SNAPSHOT_COLUMNS, land_runs, parsed_calls, rows_of_calls, run_file
from quotelake.sinks import files
from quotelake.workers import ship_package_by_value

ship_package_by_value()

RUN_BUCKETS = 64
_LANDED = "run_id long, last_call timestamp, path string"


def _quiet_runs(quiet_ms: int):
    def watch(key, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            yield pd.DataFrame({"run_id": [key[0]]})
            return
        last = max([state.get[0]] if state.exists else [0])
        for pdf in frames:
            last = max(last, int(pdf["at_ms"].max()))
        state.update((last,))
        state.setTimeoutTimestamp(max(last + quiet_ms, state.getCurrentWatermarkMs()) + 1)
    return watch


class CallLogExtract:
    """The files, staged calls and checkpoints of one such stream below `state_dir`."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir
        self.calls_dir, self.raw_dir, self.landed_dir = (f"{state_dir}/{d}" for d in ("calls", "raw", "landed"))

    def stage(self, batch: DataFrame, batch_id: int) -> None:
        calls = parsed_calls(batch).withColumns({"run_bucket": F.pmod("run_id", F.lit(RUN_BUCKETS)).cast("int"), "batch_id": F.lit(batch_id)})
        (calls.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_bucket", "batch_id").parquet(self.calls_dir))

    def _landed(self) -> DataFrame:
        """The latest landing of each run."""
        if not files.exists(self.spark, self.landed_dir):
            return self.spark.createDataFrame([], _LANDED)
        return self.spark.read.schema(_LANDED).parquet(self.landed_dir).groupBy("run_id").agg(
            F.max("last_call").alias("last_call"), F.max_by("path", "last_call").alias("path"))

    def land(self, runs: DataFrame, name: str) -> None:
        """Write the raw files of the given runs from all their staged calls."""
        runs = runs.select("run_id").distinct().checkpoint()  # runs that ended since the last batch
        buckets = [r.b for r in runs.select(F.pmod("run_id", F.lit(RUN_BUCKETS)).alias("b")).distinct().collect()]
        if not buckets:
            return
        staged = self.spark.read.option("basePath", self.calls_dir).parquet(*(f"{self.calls_dir}/run_bucket={b}" for b in sorted(buckets)))
        rows = rows_of_calls(staged.join(runs, "run_id", "left_semi")).checkpoint()
        before = self._landed().join(runs, "run_id", "left_semi").select("path").checkpoint()
        land_runs(rows, self.raw_dir)
        now = rows.select("run_id", "last_call", run_file(F.col("capture_date"), F.col("first_call"), F.col("run_id")).alias("path")).distinct()
        now.write.mode("overwrite").parquet(f"{self.landed_dir}/batch={name}")
        # A run that went on past midnight belongs to another day: its earlier file is left without rows.
        for gone in before.join(now, "path", "left_anti").toLocalIterator():
            files.write_empty(f"{self.raw_dir}/{gone.path}", schemas.RAW_FILE)

    def land_rest(self) -> None:
        """Land every run with calls that its file doesn't hold yet: the log has ended."""
        if files.exists(self.spark, self.calls_dir):
            last = self.spark.read.parquet(self.calls_dir).groupBy("run_id").agg(F.max("requested_at").alias("last_call"))
            self.land(last.join(self._landed(), ["run_id", "last_call"], "left_anti"), "rest")

    def snapshots(self) -> DataFrame:
        """The rows of all landed files, with the run and the capture day that their names tell."""
        if not files.exists(self.spark, self.raw_dir):
            return self.spark.createDataFrame([], schemas.RAW_FILE).selectExpr("CAST(NULL AS LONG) run_id", "CAST(NULL AS DATE) capture_date", "*").select(*SNAPSHOT_COLUMNS)
        stored = (self.spark.read.schema(schemas.RAW_FILE).option("recursiveFileLookup", "true")
                  .option("pathGlobFilter", "tickers_data_*.parquet").parquet(self.raw_dir))
        path = F.replace(F.col("_metadata.file_path"), F.lit("%3D"), F.lit("="))
        return stored.select("*", F.regexp_extract(path, r"_([0-9]+)\.parquet$", 1).cast("long").alias("run_id"),
                             path_date(path).alias("capture_date")).select(*SNAPSHOT_COLUMNS)


def run_call_log_extract(spark: SparkSession, source: str, state_dir: str, files_per_trigger: int = 8, quiet_minutes: int = 60,
                         ended: bool = False) -> CallLogExtract:
    """Process every call-log file landed so far (resuming from the checkpoints), then stop.

    With `ended`, no more calls are expected and runs still open are landed too.
    """
    handler = CallLogExtract(spark, state_dir)

    def run(stream: DataFrame, each, name: str) -> None:
        (stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{state_dir}/checkpoint-{name}")
         .trigger(availableNow=True).start().awaitTermination())

    log = spark.readStream.schema(schemas.FETCH_RESPONSES).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    run(log, handler.stage, "calls")
    calls = log.withWatermark("requested_at", "0 seconds").select("run_id", "requested_at", F.unix_millis("requested_at").alias("at_ms"))
    quiet = calls.groupBy("run_id").applyInPandasWithState(
        _quiet_runs(quiet_minutes * 60_000), "run_id long", "last long", "append", GroupStateTimeout.EventTimeTimeout)
    run(quiet, lambda runs, batch_id: handler.land(runs, str(batch_id)), "runs")
    if ended:
        handler.land_rest()
    return handler
