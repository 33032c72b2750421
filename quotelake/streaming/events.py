"""Dropping redelivered storage notifications from the notification stream.

Each event_id is emitted once, at its first arrival, however late a redelivery
comes. This needs the set of seen ids as keyed state without a watermark (a
watermark would eventually let a very late redelivery through); keep it in the
RocksDB state store on large streams (`spark.sql.streaming.stateStore.providerClass`).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from quotelake.workers import ship_package_by_value

ship_package_by_value()

FIRST_DELIVERY = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("first_received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])
_STATE = T.StructType([T.StructField("first_received_at", T.TimestampType())])


def _first_arrival(key, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    if state.exists:
        for _ in frames:
            pass
        return
    best = None
    for pdf in frames:
        row = pdf.loc[pdf["received_at"].idxmin()]
        if best is None or row["received_at"] < best["received_at"]:
            best = row
    state.update((best["received_at"],))
    yield pd.DataFrame({"event_id": [key[0]], "first_received_at": [best["received_at"]], "body": [best["body"]]})


def first_deliveries(events: DataFrame) -> DataFrame:
    """One row per event_id at its first arrival: (event_id, first_received_at, body)."""
    return events.select("event_id", "received_at", "body").groupBy("event_id").applyInPandasWithState(
        _first_arrival, FIRST_DELIVERY, _STATE, "append", GroupStateTimeout.NoTimeout)


def run_event_dedup(spark, source: str, output: str, checkpoint: str, files_per_trigger: int = 8):
    """Run the de-duplication over Parquet notification files until caught up, then stop.

    The Parquet file sink and the checkpoint together make the output exactly-once:
    a restarted query resumes from the checkpoint and never emits an id twice.
    """
    from quotelake.schemas import OBJECT_EVENTS

    stream = (spark.readStream.schema(OBJECT_EVENTS).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(source))
    q = (first_deliveries(stream).writeStream.format("parquet").option("path", output)
         .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    return q
