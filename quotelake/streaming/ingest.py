"""Refining raw snapshot files continuously as they land.

Each micro-batch stages its raw rows (idempotently, by day and batch id), then
recomputes only the days it affects: the days it holds and, for each, the next
table day, whose change is measured against it. Those days are published: stored,
and registered under the table's name.
Replaying a batch rewrites the same folders with the same rows, so a restart from
the checkpoint neither loses nor repeats anything. One writer per table: plain
Parquet has no transactions, so two ingests must not share an output.
"""

from __future__ import annotations

import datetime as dt
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.catalog import recover_partitions
from quotelake.functions.dates import parts_to_date
from quotelake.operators.snapshots import with_capture_date
from quotelake.plans.publish import open_table, publish
from quotelake.plans.refine import refine_history
from quotelake.schemas import DAY_KEYS
from quotelake.sinks import files


class FileArrivalIngest:
    """foreachBatch handler keeping a published table equal to the batch refinement of all files seen."""

    def __init__(self, spark: SparkSession, state_dir: str, stored: DataFrame, table: str | None = None):
        self.spark = spark
        self.stored = stored.withColumn("_day", parts_to_date(*[F.col(c) for c in DAY_KEYS]))
        self.raw_dir = f"{state_dir}/raw"
        self.out_dir = f"{state_dir}/refined"
        self.table = table or f"quotes_ingest_{zlib.crc32(state_dir.encode()):08x}"
        # Stored days are calendar-bounded: one value per day reaches the driver.
        self.stored_days = {r[0] for r in self.stored.select("_day").distinct().collect() if r[0] is not None}

    def _raw_days(self) -> set[dt.date]:
        """The days that have staged rows, as their folders tell."""
        return {dt.date.fromisoformat(name.split("=")[1]) for name in files.list_folders(self.spark, self.raw_dir) if name.startswith("capture_date=")}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        dated = with_capture_date(batch.select(*schemas.RAW_SNAPSHOT.fieldNames())).where(F.col("capture_date").isNotNull())
        (dated.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("capture_date", "batch_id").parquet(self.raw_dir))
        raw_days = self._raw_days()
        # The batch's files are read once: what was just staged tells its days.
        batch_days = {d for d in raw_days if files.exists(self.spark, f"{self.raw_dir}/capture_date={d}/batch_id={batch_id}")}
        if not batch_days:
            return
        table_days = sorted(raw_days | self.stored_days)
        after = {d: later for d, later in zip(table_days, table_days[1:])}
        before = {later: d for d, later in after.items()}
        affected = batch_days | {after[d] for d in batch_days if after.get(d) in raw_days}
        needed = affected | {before[d] for d in affected if d in before}
        folders = [f"{self.raw_dir}/capture_date={d}" for d in sorted(needed & raw_days)]
        staged = self.spark.read.schema(schemas.RAW_SNAPSHOT).option("basePath", self.raw_dir).parquet(*folders)
        refined = refine_history(staged.select(*schemas.RAW_SNAPSHOT.fieldNames()), self.stored.where(F.col("_day").isin(sorted(needed))))
        publish(refined.where(parts_to_date(*[F.col(c) for c in DAY_KEYS]).isin(sorted(affected))), self.table, self.out_dir)

    def published(self) -> DataFrame:
        """The refined rows written so far, read by the table's name in the published column order."""
        open_table(self.spark, self.table, self.out_dir)
        recover_partitions(self.spark, self.table)  # after a restart the catalog may not know the table's days
        return self.spark.table(self.table).select(*schemas.REFINED_COLUMNS)


def run_file_arrival_ingest(spark: SparkSession, landing: str, state_dir: str, stored: DataFrame,
                            bytes_per_trigger: int = 64 << 20) -> FileArrivalIngest:
    """Process every snapshot file landed so far (resuming from the checkpoint), then stop.

    A micro-batch takes files up to a size, however many they are: each one rewrites the days
    it affects, so many batches of a few small files would rewrite the same days over and over.
    """
    handler = FileArrivalIngest(spark, state_dir, stored)
    stream = (spark.readStream.schema(schemas.RAW_SNAPSHOT).option("pathGlobFilter", "*.parquet")
              .option("maxBytesPerTrigger", bytes_per_trigger).parquet(landing))
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", f"{state_dir}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return handler
