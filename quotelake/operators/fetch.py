"""Keyed lookups against the quote provider, in parallel on the executors.

The provider is any picklable callable `provider(key) -> str` that returns the
payload text or raises. Each task looks up its keys in batches, pausing after
each batch (throttling), and retries a failing key with growing back-off; a key
that fails every attempt gets no payload and keeps its last error.

Fetching is a side effect: a retried task or a second action fetches again, so
callers materialise the result once (see `materialise`) before using it twice.
The partition count sets the total request rate: `partitions * batch_size`
keys are in flight per pause.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from quotelake.workers import ship_package_by_value

ship_package_by_value()

FETCH_RESULT = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("error", T.StringType()),
])


def lookup_with_retries(provider: Callable[[str], str], key: str, attempts: int,
                        backoff_s: float, sleep=time.sleep) -> tuple[str | None, int, str | None]:
    """(payload, attempts used, last error) for one key; waits backoff_s * 2**i between tries."""
    error = None
    for i in range(attempts):
        try:
            payload = provider(key)
            if payload is None:
                raise ValueError("provider returned no payload")
            return payload, i + 1, None
        except Exception as exc:  # the provider's failures are data here
            error = f"{type(exc).__name__}: {exc}"
            if i + 1 < attempts and backoff_s > 0:
                sleep(backoff_s * (2 ** i))
    return None, attempts, error


def keyed_fetch(keys: DataFrame, provider: Callable[[str], str], key_col: str = "id_ticker",
                partitions: int | None = None, batch_size: int = 20, pause_s: float = 0.5,
                attempts: int = 3, backoff_s: float = 1.0) -> DataFrame:
    """Look up one payload per key: `symbol, payload, attempts, error`.

    Keys are spread over `partitions` tasks (default: the input's partitioning).
    """
    src = keys.select(key_col)
    if partitions:
        src = src.repartition(partitions)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: list[str] = []
        for pdf in batches:
            pending.extend(pdf[key_col].tolist())
        for start in range(0, len(pending), batch_size):
            chunk = pending[start:start + batch_size]
            rows = [(k, *lookup_with_retries(provider, k, attempts, backoff_s)) for k in chunk]
            out = pd.DataFrame(rows, columns=["symbol", "payload", "attempts", "error"])
            out["attempts"] = out["attempts"].astype("int32")
            yield out
            if pause_s > 0:
                time.sleep(pause_s)

    return src.mapInPandas(run, FETCH_RESULT)


def materialise(df: DataFrame) -> DataFrame:
    """Pin a side-effecting result with a reliable checkpoint in the shared checkpoint folder."""
    from quotelake.tables import shared_dir

    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
