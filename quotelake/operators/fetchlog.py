"""The provider call log: outcomes per key, rejects, run health and failing symbols.

The log repeats some rows verbatim. Minima, maxima and distinct counts are blind to
copies, so only operators that count or return calls first keep one row per
`response_id`, and payload texts are not shuffled for it. All groupings aggregate map-side first, so a symbol polled far
more often than others (a hot key) costs no more than its partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.symbols import strip_suffix
from quotelake.operators.payloads import payload_fields
from quotelake.operators.snapshots import keep_first_per


def distinct_calls(log: DataFrame) -> DataFrame:
    """One row per response_id; repeated log rows are exact copies."""
    return log.dropDuplicates(["response_id"])


def split_failed(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(calls that returned a payload, calls that did not), each once per response_id."""
    calls = distinct_calls(log)
    return calls.where(F.col("payload").isNotNull()), calls.where(F.col("payload").isNull())


def runs_without_payload(log: DataFrame) -> DataFrame:
    """Runs in which no call returned a payload."""
    return (log.groupBy("run_id").agg(F.count("payload").alias("n"))
            .where(F.col("n") == 0).select("run_id"))


def drop_failed_fetches(log: DataFrame, fail_empty_runs: bool = True) -> tuple[DataFrame, DataFrame]:
    """Keep the calls that returned a payload ('{}' included); the rest is the second output.

    A run in which no call returned a payload is a failed run: with
    `fail_empty_runs` this raises, naming such runs.
    """
    kept, failed = split_failed(log)
    if fail_empty_runs:
        bad = runs_without_payload(log)
        n, first = bad.agg(F.count("run_id"), F.min("run_id")).first()
        if n:
            raise RuntimeError(f"{n} runs with no payload at all, the first {first}; runs_without_payload() lists them")
    return kept, failed


def outcome_per_key(log: DataFrame) -> DataFrame:
    """Per (run_id, symbol): attempts used, success, the first payload, else the last error."""
    ok = F.col("payload").isNotNull()
    return (
        log.groupBy("run_id", "symbol").agg(
            F.max("attempt").alias("attempts"),
            F.max(ok).alias("succeeded"),
            F.min_by("payload", F.when(ok, F.struct("requested_at", "response_id"))).alias("payload"),
            F.max_by("error", F.when(~ok, F.struct("attempt", "response_id"))).alias("_last_error"),
        )
        .withColumn("error", F.when(~F.col("succeeded"), F.col("_last_error")))
        .select("run_id", "symbol", "attempts", "succeeded", "payload", "error")
    )


def with_key_count(calls: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add `n_keys`: top-level key occurrences of the payload; NULL unless a JSON object."""
    return calls.withColumn("n_keys", payload_fields(F.col(payload_col), [])["n_keys"])


def rejected_keys(calls: DataFrame) -> DataFrame:
    """Per (run_id, symbol) without a usable call: reason, attempts and last error.

    `calls` carry `answered` (a payload came back) and `n_keys` (its key count). The reason is
    'empty' when some payload came back but none was usable, else 'error'.
    """
    return (
        calls.groupBy("run_id", "symbol").agg(
            F.max(F.coalesce(F.col("n_keys"), F.lit(0)) > 0).alias("_usable"),
            F.max("answered").alias("_answered"),
            F.max("attempt").alias("attempts"),
            F.max_by("error", F.when(~F.col("answered"), F.struct("attempt", "response_id"))).alias("last_error"),
        )
        .where(~F.col("_usable"))
        .select("run_id", "symbol",
                F.when(F.col("_answered"), F.lit("empty")).otherwise(F.lit("error")).alias("reason"),
                "attempts", "last_error")
    )


def rejects(log: DataFrame) -> DataFrame:
    """Per (run_id, symbol) without a usable payload, a JSON object with at least one key: see `rejected_keys`."""
    return rejected_keys(with_key_count(log).withColumn("answered", F.col("payload").isNotNull()))


def first_answer_per_ticker(log: DataFrame) -> DataFrame:
    """Per (run_id, ticker): the earliest call that returned a payload (ties: smaller response_id)."""
    cands = log.where(F.col("payload").isNotNull()).select("run_id", strip_suffix(F.col("symbol")).alias("ticker"),
                        "symbol", "response_id", "requested_at")
    return keep_first_per(cands, ["run_id", "ticker"], ["requested_at", "response_id"])


def run_health(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run in the log: keys requested and answered, calls, retries and timing, with status."""
    calls = distinct_calls(log.select("run_id", "response_id", "symbol", "attempt", "requested_at",
                                      F.col("payload").isNotNull().alias("answered")))
    per_run = calls.groupBy("run_id").agg(
        F.count_distinct("symbol").alias("n_symbols"),
        F.count_distinct(F.when(F.col("answered"), F.col("symbol"))).alias("n_answered"),
        F.count("response_id").alias("n_calls"),
        F.count(F.when(F.col("attempt") > 1, True)).alias("n_retries"),
        F.min("requested_at").alias("first_request"),
        F.max("requested_at").alias("last_request"),
    )
    return per_run.join(runs.select("run_id", "status"), "run_id", "left").select(
        "run_id", "status", "n_symbols", "n_answered", "n_calls", "n_retries", "first_request", "last_request")


def trailing_failures(log: DataFrame, runs: DataFrame, min_failures: int = 3) -> DataFrame:
    """Symbols whose most recent runs all failed, `min_failures` or more in a row.

    Runs are ordered by their scheduled time, ties by run_id. The log is read once and
    reduced to one row per symbol and run; a symbol then has as many rows as there were runs.
    """
    failed = F.col("payload").isNull()
    per_run = (
        log.groupBy("symbol", "run_id").agg(
            F.max(~failed).alias("ok"),
            F.max(F.when(failed, F.struct("requested_at", "response_id", "error"))).alias("last_failure"))
        .join(runs.select("run_id", "scheduled_for"), "run_id", "left")
        .withColumn("ord", F.struct("scheduled_for", "run_id"))
    )
    whole = Window.partitionBy("symbol")
    return (
        per_run.withColumn("last_ok", F.max(F.when(F.col("ok"), F.col("ord"))).over(whole))
        .groupBy("symbol").agg(
            F.count(F.when(F.col("last_ok").isNull() | (F.col("ord") > F.col("last_ok")), True)).cast("int").alias("trailing_failures"),
            F.max("last_ok")["run_id"].alias("last_answered_run"),
            F.max("last_failure")["error"].alias("last_error"))
        .where(F.col("trailing_failures") >= min_failures)
    )
