"""Jobs over the provider call log: outcomes, rejects, payload attributes and raw snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.functions.coerce import text_to_double
from quotelake.functions.symbols import lookup_symbol, strip_suffix as strip
from quotelake.operators import fetchlog
from quotelake.operators.payloads import payload_entries, payload_fields
from quotelake.plans.extract import SNAPSHOT_COLUMNS, extract_runs
from quotelake.tables import new_work_dir, read_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fetch_responses")


def distinct_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct lookup symbols of the call log, compared exactly."""
    return _log(spark, tables_dir).select("symbol").distinct()


DISTINCT_SYMBOLS_SQL = "SELECT DISTINCT symbol FROM fetch_responses"


def strip_suffix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct lookup symbol with its ticker: every literal '.SA' removed."""
    return distinct_symbols(spark, tables_dir).select("symbol", strip(F.col("symbol")).alias("ticker"))


STRIP_SUFFIX_SQL = "SELECT DISTINCT symbol, replace(symbol, '.SA', '') AS ticker FROM fetch_responses"


def symbol_universe(spark: SparkSession, tables_dir: str, suffix: str = schemas.EXCHANGE_SUFFIX) -> DataFrame:
    """Provider lookup keys of every listed ticker: the ticker followed by the exchange suffix."""
    return read_table(spark, tables_dir, "tickers").select(lookup_symbol(F.col("ticker"), suffix).alias("id_ticker"))


SYMBOL_UNIVERSE_SQL = "SELECT ticker || '.SA' AS id_ticker FROM tickers"


def drop_failed_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calls that returned a payload, once per response_id; a run with none fails the job."""
    kept, _failed = fetchlog.drop_failed_fetches(_log(spark, tables_dir))
    return kept.select("response_id", "run_id", "symbol", "attempt", "requested_at", "payload")


DROP_FAILED_FETCHES_SQL = """
SELECT DISTINCT response_id, run_id, symbol, attempt, requested_at, payload
FROM fetch_responses WHERE payload IS NOT NULL
"""


def fetch_outcome_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and lookup key: attempts used, success, the first payload or the last error."""
    return fetchlog.outcome_per_key(_log(spark, tables_dir))


FETCH_OUTCOME_PER_KEY_SQL = """
WITH c AS (SELECT DISTINCT * FROM fetch_responses)
SELECT run_id, symbol, max(attempt) AS attempts, bool_or(payload IS NOT NULL) AS succeeded,
       arg_min(payload, (epoch_us(requested_at), response_id)) FILTER (WHERE payload IS NOT NULL) AS payload,
       CASE WHEN NOT bool_or(payload IS NOT NULL)
            THEN arg_max_null(error, (attempt, response_id)) FILTER (WHERE payload IS NULL) END AS error
FROM c GROUP BY run_id, symbol
"""


def fetch_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the lookup keys without a usable payload, with the reason and the last error."""
    return fetchlog.rejects(_log(spark, tables_dir))


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and suffix-stripped ticker, the first provider answer to arrive."""
    return fetchlog.first_answer_per_ticker(_log(spark, tables_dir)).select(
        "run_id", "ticker", "symbol", "response_id", "requested_at")


DEDUP_KEEP_FIRST_SQL = """
SELECT run_id, ticker, symbol, response_id, requested_at FROM (
  SELECT *, replace(symbol, '.SA', '') AS ticker,
         row_number() OVER (PARTITION BY run_id, replace(symbol, '.SA', '') ORDER BY requested_at, response_id) AS rn
  FROM (SELECT DISTINCT * FROM fetch_responses WHERE payload IS NOT NULL)
) WHERE rn = 1
"""


def run_health_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extraction run: keys requested and answered, calls, retries and timing, with status."""
    return fetchlog.run_health(_log(spark, tables_dir), read_table(spark, tables_dir, "job_runs"))


RUN_HEALTH_SUMMARY_SQL = """
WITH c AS (SELECT DISTINCT * FROM fetch_responses)
SELECT c.run_id, any_value(j.status) AS status, count(DISTINCT symbol) AS n_symbols,
       count(DISTINCT symbol) FILTER (WHERE payload IS NOT NULL) AS n_answered,
       count(*) AS n_calls, count(*) FILTER (WHERE attempt > 1) AS n_retries,
       min(requested_at) AS first_request, max(requested_at) AS last_request
FROM c LEFT JOIN job_runs j ON j.run_id = c.run_id GROUP BY c.run_id
"""


def delisting_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup symbols that failed in every one of their latest runs, three or more in a row."""
    return fetchlog.trailing_failures(_log(spark, tables_dir), read_table(spark, tables_dir, "job_runs"))


DELISTING_WATCH_SQL = """
WITH c AS (SELECT DISTINCT * FROM fetch_responses),
pr AS (SELECT c.symbol, c.run_id, bool_or(c.payload IS NOT NULL) AS ok, any_value(j.scheduled_for) AS sf
       FROM c LEFT JOIN job_runs j ON j.run_id = c.run_id GROUP BY c.symbol, c.run_id),
ord AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY sf NULLS FIRST, run_id) AS n FROM pr),
lastok AS (SELECT symbol, max(n) FILTER (WHERE ok) AS lo, arg_max(run_id, n) FILTER (WHERE ok) AS lar FROM ord GROUP BY symbol),
tf AS (SELECT o.symbol, count(*) AS t FROM ord o JOIN lastok l USING (symbol) WHERE l.lo IS NULL OR o.n > l.lo GROUP BY o.symbol),
le AS (SELECT symbol, arg_max_null(error, (epoch_us(requested_at), response_id)) AS e FROM c WHERE payload IS NULL GROUP BY symbol)
SELECT tf.symbol, CAST(tf.t AS INT) AS trailing_failures, l.lar AS last_answered_run, le.e AS last_error
FROM tf JOIN lastok l USING (symbol) LEFT JOIN le USING (symbol) WHERE tf.t >= 3
"""


def payload_unpivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payload as long attribute rows: one per key occurrence, in source order."""
    kept, _ = fetchlog.split_failed(_log(spark, tables_dir))
    return payload_entries(kept, keep=["response_id", "symbol"]).drop("kind")


def attribute_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per JSON-object payload with the nine snapshot attributes as value text."""
    kept, _ = fetchlog.split_failed(_log(spark, tables_dir))
    names = schemas.SNAPSHOT_ATTRIBUTES
    wide = kept.select("response_id", "symbol", payload_fields(F.col("payload"), names).alias("f"))
    return wide.where(F.col("f.n_keys") > 0).select("response_id", "symbol", *[F.col(f"f.{n}").alias(n) for n in names])


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five measure attributes of each payload read as numbers; unusable values are NULL."""
    kept, _ = fetchlog.split_failed(_log(spark, tables_dir))
    rows = payload_entries(kept, keep=["response_id"], only=schemas.MEASURE_ATTRIBUTES)
    return rows.select("response_id", "pos", "attribute", "value",
                       F.nanvl(text_to_double(F.col("value")), F.lit(None).cast("double")).alias("number"))


def payload_attribute_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payload attribute: how often it appears, is null, text, a number or other, and repeats."""
    kept, _ = fetchlog.split_failed(_log(spark, tables_dir))
    rows = payload_entries(kept, keep=["response_id"])
    per_payload = rows.groupBy("attribute", "response_id").agg(
        F.count("*").alias("occ"),
        F.count(F.when(F.col("kind") == "null", True)).alias("nul"),
        F.count(F.when(F.col("kind") == "text", True)).alias("txt"),
        F.count(F.when(F.col("kind") == "number", True)).alias("num"),
        F.count(F.when(F.col("kind") == "other", True)).alias("oth"))
    return per_payload.groupBy("attribute").agg(
        F.count("*").alias("n_payloads"), F.sum("nul").alias("n_null"), F.sum("txt").alias("n_text"),
        F.sum("num").alias("n_number"), F.sum("oth").alias("n_other"),
        F.count(F.when(F.col("occ") > 1, True)).alias("n_repeated"))


def extract_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each extraction run's provider answers as the raw snapshot it lands: one typed row per ticker.

    Lands one raw file per run and keeps failed keys as reject rows, in a fresh folder of the shared space.
    """
    return extract_runs(_log(spark, tables_dir), new_work_dir(spark, "extraction")).rows.select(*SNAPSHOT_COLUMNS)
