"""Jobs that follow raw files and tickers through all tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.jobs.sql_parts import capture_date_sql
from quotelake.operators import lifecycle
from quotelake.tables import read_table


def snapshot_delivery_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed raw file through its notifications and refinement runs, to find unannounced, unrefined and late ones."""
    return lifecycle.delivery_trace(*(read_table(spark, tables_dir, t) for t in ("raw_snapshots", "object_events", "job_runs")))


SNAPSHOT_DELIVERY_TRACE_SQL = """
WITH f AS (SELECT object_key, max(file_written_at) AS landed_at FROM raw_snapshots GROUP BY 1),
m AS (SELECT url_decode(replace(key, '+', ' ')) AS object_key, min(received_at) AS first_notified_at, count(DISTINCT event_id) AS n
      FROM (SELECT event_id, received_at, unnest(CAST(json_extract_string(body, '$.Records[*].s3.object.key') AS VARCHAR[])) AS key FROM object_events)
      GROUP BY 1),
r AS (SELECT regexp_replace(replace(json_extract_string(arguments, '$."--URI_OBJECT_RAW"'), 's3://', ''), '^[^/]*/', '') AS object_key,
             count(*) AS n, count(*) FILTER (WHERE status <> 'SUCCEEDED') AS bad, min(ended_at) FILTER (WHERE status = 'SUCCEEDED') AS published_at
      FROM job_runs WHERE job_name = 'refine_quotes' GROUP BY 1)
SELECT f.object_key, landed_at, first_notified_at, coalesce(m.n, 0) AS n_messages, coalesce(r.n, 0) AS n_runs,
       coalesce(bad, 0) AS n_unsuccessful, published_at, (epoch_us(published_at) - epoch_us(landed_at)) / 1e6 AS delay_seconds
FROM f LEFT JOIN m USING (object_key) LEFT JOIN r USING (object_key)
"""


def ticker_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticker's listing and delisting days against the days it was quoted and looked up."""
    return lifecycle.ticker_lifecycle(*(read_table(spark, tables_dir, t) for t in ("tickers", "raw_snapshots", "refined_quotes", "fetch_responses")))


TICKER_LIFECYCLE_SQL = f"""
WITH q AS (SELECT ticker, {capture_date_sql()} AS d FROM raw_snapshots
           UNION SELECT ticker, make_date(CAST(dat_ano_rffc AS INT), CAST(dat_mes_rffc AS INT), CAST(dat_dia_rffc AS INT)) FROM refined_quotes),
l AS (SELECT replace(symbol, '.SA', '') AS ticker, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS d, bool_or(payload IS NOT NULL) AS ok
      FROM fetch_responses GROUP BY 1, 2),
a AS (SELECT ticker FROM tickers UNION SELECT ticker FROM q UNION SELECT ticker FROM l)
SELECT a.ticker, t.listed_on, t.delisted_on,
       (SELECT min(d) FROM q WHERE q.ticker = a.ticker) AS first_quoted, (SELECT max(d) FROM q WHERE q.ticker = a.ticker) AS last_quoted,
       (SELECT min(d) FROM l WHERE l.ticker = a.ticker) AS first_lookup, (SELECT max(d) FROM l WHERE l.ticker = a.ticker) AS last_lookup,
       (SELECT max(d) FROM l WHERE l.ticker = a.ticker AND ok) AS last_answered,
       CASE WHEN t.ticker IS NOT NULL THEN (SELECT count(*) FROM q WHERE q.ticker = a.ticker AND (d < t.listed_on OR d >= t.delisted_on)) END AS n_quoted_unlisted,
       CASE WHEN t.ticker IS NOT NULL THEN (SELECT count(*) FROM l WHERE l.ticker = a.ticker AND (d < t.listed_on OR d >= t.delisted_on)) END AS n_lookup_unlisted
FROM a LEFT JOIN tickers t USING (ticker)
"""
