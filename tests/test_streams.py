"""Streams across stops, on call logs made up for the tests."""

import datetime as dt

from quotelake import schemas
from quotelake.streaming.alerts import run_price_alerts
from quotelake.tables import new_work_dir


def _call(i, run, ticker, day, hour, minute, price):
    at = dt.datetime(2024, 3, day, hour, minute, tzinfo=dt.timezone.utc)
    return (i, run, f"{ticker}.SA", 1, at, f'{{"open": {price}}}', None)


def test_alerts_compare_decimals_and_ignore_redeliveries(spark):
    base = new_work_dir(spark, "t-alerts")

    def arrive(*prices):
        calls = [(i, 1, t + ".SA", 1, dt.datetime(2024, 3, 5, 12, i, tzinfo=dt.timezone.utc), f'{{"regularMarketPrice": {p}}}', None) for i, t, p in prices]
        spark.createDataFrame(calls, schemas.FETCH_RESPONSES).coalesce(1).write.mode("append").parquet(f"{base}/log")
        return sorted((r.response_id, r.ticker, r.price, r.reference_price, r.reference_at.minute)
                      for r in run_price_alerts(spark, f"{base}/log", f"{base}/out", f"{base}/checkpoint").collect())

    first = [(1, "AAAA3", "1.10"), (2, "BBBB4", '"2.0"'), (3, "AAAA3", "1.1549999"), (4, "AAAA3", "1.155"), (5, "AAAA3", "NaN")]
    assert arrive(*first) == [(4, "AAAA3", 1.155, 1.1, 1)]
    # A price that was seen before comes again; it is not compared with the newer reference.
    assert arrive(first[0], (6, "AAAA3", "1.16"), (7, "BBBB4", "1.9"), (8, "BBBB4", "-5")) == [(4, "AAAA3", 1.155, 1.1, 1), (7, "BBBB4", 1.9, 2.0, 2)]
