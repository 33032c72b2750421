"""Alerts on price moves, raised as the provider's answers arrive.

A ticker's first price is its reference. Each later price that lies at least a threshold away
from the reference, as a share of it, raises one alert and becomes the new reference. Prices are
compared as the decimal numbers that the payloads state, so a move of exactly the threshold counts.

The state of a ticker is its reference and the last call seen. Calls come in the order of their
time and id; one that is not after the last one seen is a redelivery and changes nothing. With the
file sink and the checkpoint, a restarted stream raises no alert twice and misses none.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from quotelake import schemas
from quotelake.functions.coerce import text_to_double
from quotelake.functions.symbols import strip_suffix
from quotelake.operators.payloads import payload_fields
from quotelake.workers import ship_package_by_value

ship_package_by_value()

ALERTS = "response_id long, ticker string, alerted_at timestamp, price double, reference_price double, reference_at timestamp"
_STATE = "last_us long, last_id long, reference string, reference_us long"


def _watch(threshold: str):
    def watch(key, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        last_us, last_id, reference, reference_us = state.get if state.exists else (-2**63, 0, None, 0)
        calls = sorted({call for pdf in frames for call in zip(pdf["at_us"].tolist(), pdf["response_id"].tolist(), pdf["price"].tolist())})
        alerts = []
        for at_us, response_id, text in calls:
            if (at_us, response_id) <= (last_us, last_id):
                continue
            last_us, last_id, price = at_us, response_id, Decimal(text)
            if reference is not None:
                old = Decimal(reference)
                if abs(price - old) < Decimal(threshold) * old:
                    continue
                alerts.append((response_id, key[0], pd.Timestamp(at_us, unit="us"), float(price), float(old), pd.Timestamp(reference_us, unit="us")))
            reference, reference_us = text, at_us
        state.update((last_us, last_id, reference, reference_us))
        yield pd.DataFrame(alerts, columns=["response_id", "ticker", "alerted_at", "price", "reference_price", "reference_at"])
    return watch


def price_alerts(calls: DataFrame, threshold: str = "0.05") -> DataFrame:
    """The alerts that a stream of provider calls raises; `threshold` is a decimal share as text."""
    text = payload_fields(F.col("payload"), ["regularMarketPrice"])["regularMarketPrice"]
    priced = calls.where(F.col("payload").isNotNull()).select(
        "response_id", strip_suffix(F.col("symbol")).alias("ticker"), F.unix_micros("requested_at").alias("at_us"), text.alias("price"))
    number = text_to_double(F.col("price"))
    return priced.where((number > 0) & (number < float("inf"))).groupBy("ticker").applyInPandasWithState(
        _watch(threshold), ALERTS, _STATE, "append", GroupStateTimeout.NoTimeout)


def run_price_alerts(spark: SparkSession, source: str, output: str, checkpoint: str, threshold: str = "0.05", files_per_trigger: int = 8) -> DataFrame:
    """Process every call-log file landed so far (resuming from the checkpoint), then stop; returns all alerts raised."""
    log = spark.readStream.schema(schemas.FETCH_RESPONSES).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    (price_alerts(log, threshold).writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
     .outputMode("append").trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(ALERTS).parquet(output)
