"""Following raw files and tickers through the tables that mention them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.dates import parts_to_date
from quotelake.functions.paths import object_uri_split
from quotelake.functions.symbols import strip_suffix
from quotelake.functions.utc import utc_date
from quotelake.operators.events import decode_records
from quotelake.operators.snapshots import with_capture_date
from quotelake.schemas import DAY_KEYS


def delivery_trace(raw: DataFrame, events: DataFrame, runs: DataFrame) -> DataFrame:
    """Per landed raw file: when it landed, was announced and was first published, and by how many messages and runs.

    Files, messages and runs are brought to one shape and reduced by object key together, so the
    tables meet in a single shuffle of partial results.
    """
    landed = raw.select("object_key", F.col("file_written_at").alias("landed_at"))
    messages = decode_records(events).select("object_key", "event_id", "received_at")
    refined = runs.where(F.col("job_name") == "refine_quotes").select(
        object_uri_split(F.get_json_object("arguments", "$['--URI_OBJECT_RAW']"))[1].alias("object_key"),
        (F.col("status") == "SUCCEEDED").alias("succeeded"), "ended_at")
    facts = landed.unionByName(messages, allowMissingColumns=True).unionByName(refined, allowMissingColumns=True)
    traced = facts.where(F.col("object_key").isNotNull()).groupBy("object_key").agg(
        F.max("landed_at").alias("landed_at"), F.min("received_at").alias("first_notified_at"),
        F.count_distinct("event_id").alias("n_messages"), F.count("succeeded").alias("n_runs"),
        F.count_if(~F.col("succeeded")).alias("n_unsuccessful"),
        F.min(F.when(F.col("succeeded"), F.col("ended_at"))).alias("published_at"))
    late = (F.unix_micros("published_at") - F.unix_micros("landed_at")) / 1e6
    return traced.where(F.col("landed_at").isNotNull()).withColumn("delay_seconds", late)


def ticker_lifecycle(tickers: DataFrame, raw: DataFrame, refined: DataFrame, log: DataFrame) -> DataFrame:
    """Per ticker of any table: its listing dates against the days on which it was quoted, looked up and answered.

    A day is unlisted when it lies before `listed_on`, or on or after `delisted_on` where there is one.
    """
    quoted = with_capture_date(raw).select("ticker", F.col("capture_date").alias("day"), F.lit(1).alias("kind"))
    stored = refined.select("ticker", parts_to_date(*DAY_KEYS).alias("day"), F.lit(1).alias("kind"))
    called = log.select(strip_suffix(F.col("symbol")).alias("ticker"), utc_date(F.col("requested_at")).alias("day"),
                        F.when(F.col("payload").isNull(), 2).otherwise(6).alias("kind"))
    # One row per ticker and day, however often it was polled.
    days = quoted.unionByName(stored).unionByName(called).groupBy("ticker", "day").agg(F.bit_or("kind").alias("kind"))
    known = tickers.select("ticker", "listed_on", "delisted_on", F.lit(True).alias("known"))
    unlisted = (F.col("day") < F.col("listed_on")) | F.coalesce(F.col("day") >= F.col("delisted_on"), F.lit(False))

    def on(bit: int, extra=F.lit(True)):
        return F.when((F.col("kind").bitwiseAND(bit) > 0) & extra, F.col("day"))

    return days.join(known, "ticker", "full").groupBy("ticker").agg(
        F.any_value("listed_on", True).alias("listed_on"), F.any_value("delisted_on", True).alias("delisted_on"),
        F.min(on(1)).alias("first_quoted"), F.max(on(1)).alias("last_quoted"),
        F.min(on(2)).alias("first_lookup"), F.max(on(2)).alias("last_lookup"), F.max(on(4)).alias("last_answered"),
        *(F.when(F.max("known"), F.count(on(bit, unlisted))).alias(name) for bit, name in ((1, "n_quoted_unlisted"), (2, "n_lookup_unlisted"))))
