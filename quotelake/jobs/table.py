"""Jobs over the published table and its partition registrations, and the refinement runs."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.jobs.sql_parts import CURRENT_ROWS_SQL, capture_date_sql, nan_null_sql
from quotelake.operators import partitions as parts
from quotelake.operators.snapshots import with_capture_date
from quotelake.plans import refine
from quotelake.plans.publish import declare_leaf_table, open_table, publish
from quotelake.plans.recovery import recover_registrations, register_stored_leaves
from quotelake.schemas import REFINED_COLUMNS
from quotelake.sources.raw import landed_rows
from quotelake.tables import job_table, new_work_dir, read_table

LOG = logging.getLogger(__name__)

ROOT = parts.DEFAULT_ROOT
_REFINED_COLS_SQL = ", ".join(REFINED_COLUMNS)


def _refined(spark, tables_dir):
    return read_table(spark, tables_dir, "refined_quotes")


def _catalog(spark, tables_dir):
    return read_table(spark, tables_dir, "catalog_partitions")


def catalog_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published table as SQL consumers see it: rows of registered leaves only."""
    visible = parts.visible_rows(_refined(spark, tables_dir), _catalog(spark, tables_dir))
    visible.select(*REFINED_COLUMNS).createOrReplaceTempView("quotes_spec")
    return spark.sql("SELECT * FROM quotes_spec")


_FOUR_SQL = ("(SELECT partition_values[1] AS dat_ano_rffc, partition_values[2] AS dat_mes_rffc, "
             "partition_values[3] AS dat_dia_rffc, partition_values[4] AS ticker, location, created_at "
             "FROM catalog_partitions WHERE len(partition_values) = 4)")

CATALOG_TABLE_SCAN_SQL = f"""
SELECT {_REFINED_COLS_SQL} FROM refined_quotes q
WHERE EXISTS (SELECT 1 FROM {_FOUR_SQL} c WHERE c.dat_ano_rffc = q.dat_ano_rffc AND c.dat_mes_rffc = q.dat_mes_rffc
              AND c.dat_dia_rffc = q.dat_dia_rffc AND c.ticker = q.ticker)
"""


def partition_day_filter(spark: SparkSession, tables_dir: str, year: str = "2025", month: str = "02",
                         day: str = "15") -> DataFrame:
    """Stored rows of one day, by exact equality on the three day texts ('2' is not '02')."""
    q = _refined(spark, tables_dir)
    return q.where((F.col("dat_ano_rffc") == year) & (F.col("dat_mes_rffc") == month) & (F.col("dat_dia_rffc") == day))


PARTITION_DAY_FILTER_SQL = f"""
SELECT {_REFINED_COLS_SQL} FROM refined_quotes
WHERE dat_ano_rffc = '2025' AND dat_mes_rffc = '02' AND dat_dia_rffc = '15'
"""


def partition_location(spark: SparkSession, tables_dir: str, root: str = ROOT) -> DataFrame:
    """The storage location of every stored leaf under the table root."""
    return parts.with_location(parts.stored_leaves(_refined(spark, tables_dir)), root)


PARTITION_LOCATION_SQL = f"""
SELECT DISTINCT dat_ano_rffc, dat_mes_rffc, dat_dia_rffc, ticker,
       '{ROOT}' || dat_ano_rffc || '/' || dat_mes_rffc || '/' || dat_dia_rffc || '/' || ticker || '/' AS location
FROM refined_quotes
"""


def list_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered partitions as columns, skipping entries with fewer than three values."""
    return parts.list_partitions(_catalog(spark, tables_dir))


LIST_PARTITIONS_SQL = """
SELECT location, partition_values[1] AS dat_ano_rffc, partition_values[2] AS dat_mes_rffc,
       partition_values[3] AS dat_dia_rffc, partition_values[4] AS ticker, created_at
FROM catalog_partitions WHERE len(partition_values) >= 3
"""


def latest_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest registered day, comparing year, month and day as text."""
    return parts.latest_partition(_catalog(spark, tables_dir))


LATEST_PARTITION_SQL = """
SELECT max(partition_values[1]) AS dat_ano_rffc, max(partition_values[2]) AS dat_mes_rffc,
       max(partition_values[3]) AS dat_dia_rffc
FROM (SELECT partition_values FROM catalog_partitions WHERE len(partition_values) >= 3
      ORDER BY partition_values[1] DESC, partition_values[2] DESC, partition_values[3] DESC LIMIT 1)
"""


def _raw_leaves(spark, tables_dir):
    dated = with_capture_date(read_table(spark, tables_dir, "raw_snapshots").select("object_key", "ticker"))
    return parts.raw_leaves(dated)


_RAW_LEAVES_SQL = f"""(SELECT DISTINCT strftime(d, '%Y') AS dat_ano_rffc, strftime(d, '%m') AS dat_mes_rffc,
       strftime(d, '%d') AS dat_dia_rffc, ticker FROM (SELECT *, {capture_date_sql()} AS d FROM raw_snapshots))"""


def missing_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaves of the landed raw batch that the catalog does not list yet."""
    return parts.unregistered(_raw_leaves(spark, tables_dir), _catalog(spark, tables_dir))


MISSING_PARTITIONS_SQL = f"""
SELECT * FROM {_RAW_LEAVES_SQL} r
WHERE NOT EXISTS (SELECT 1 FROM {_FOUR_SQL} c WHERE c.dat_ano_rffc = r.dat_ano_rffc AND c.dat_mes_rffc = r.dat_mes_rffc
                  AND c.dat_dia_rffc = r.dat_dia_rffc AND c.ticker = r.ticker)
"""


def stale_partition_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-value registrations pointing at leaves that hold no stored rows."""
    return parts.stale_registrations(_catalog(spark, tables_dir), _refined(spark, tables_dir))


STALE_PARTITION_REGISTRATIONS_SQL = f"""
SELECT location, dat_ano_rffc, dat_mes_rffc, dat_dia_rffc, ticker, created_at FROM {_FOUR_SQL} c
WHERE NOT EXISTS (SELECT 1 FROM refined_quotes q WHERE c.dat_ano_rffc = q.dat_ano_rffc AND c.dat_mes_rffc = q.dat_mes_rffc
                  AND c.dat_dia_rffc = q.dat_dia_rffc AND c.ticker = q.ticker)
"""


def _leaf_table(spark: SparkSession, tables_dir: str, job: str) -> str:
    """A table over a copy of the stored rows, one folder per leaf, that lists what the given registrations list."""
    name = job_table(spark, tables_dir, job)[0]
    declare_leaf_table(_refined(spark, tables_dir), _catalog(spark, tables_dir), name, new_work_dir(spark, job))
    return name


def _report(errors: list[str], table: str) -> None:
    for e in errors:
        LOG.error("%s: registration failed: %s", table, e)


def register_partitions(spark: SparkSession, tables_dir: str, root: str = ROOT) -> DataFrame:
    """Register the stored leaves that the catalog doesn't list yet; returns them with their locations.

    `root` is the address under which readers know the table's storage.
    """
    table = _leaf_table(spark, tables_dir, "register")
    added, errors = register_stored_leaves(spark, table)
    _report(errors, table)
    return parts.with_location(added, root)


REGISTER_PARTITIONS_SQL = f"""
SELECT *, '{ROOT}' || dat_ano_rffc || '/' || dat_mes_rffc || '/' || dat_dia_rffc || '/' || ticker || '/' AS location
FROM (SELECT DISTINCT dat_ano_rffc, dat_mes_rffc, dat_dia_rffc, ticker FROM refined_quotes) q
WHERE NOT EXISTS (SELECT 1 FROM {_FOUR_SQL} c WHERE c.dat_ano_rffc = q.dat_ano_rffc AND c.dat_mes_rffc = q.dat_mes_rffc
                  AND c.dat_dia_rffc = q.dat_dia_rffc AND c.ticker = q.ticker)
"""


def refine_restart_recovery(spark: SparkSession, tables_dir: str, root: str = ROOT) -> DataFrame:
    """What the catalog lists after recovery: every stored leaf, and none without rows."""
    table = _leaf_table(spark, tables_dir, "recovery")
    listed, errors = recover_registrations(spark, table)
    _report(errors, table)
    return parts.with_location(listed, root)


REFINE_RESTART_RECOVERY_SQL = f"""
SELECT DISTINCT dat_ano_rffc, dat_mes_rffc, dat_dia_rffc, ticker,
       '{ROOT}' || dat_ano_rffc || '/' || dat_mes_rffc || '/' || dat_dia_rffc || '/' || ticker || '/' AS location
FROM refined_quotes
"""


def raw_to_catalog_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaves missing from the raw files, the stored table or the catalog, with where each one is."""
    registered = parts.registered_leaves(_catalog(spark, tables_dir))
    return parts.reconcile(_raw_leaves(spark, tables_dir), parts.stored_leaves(_refined(spark, tables_dir)), registered)


RAW_TO_CATALOG_RECONCILE_SQL = f"""
WITH r AS {_RAW_LEAVES_SQL},
s AS (SELECT DISTINCT dat_ano_rffc, dat_mes_rffc, dat_dia_rffc, ticker FROM refined_quotes),
c AS (SELECT DISTINCT dat_ano_rffc, dat_mes_rffc, dat_dia_rffc, ticker FROM {_FOUR_SQL}),
a AS (SELECT * FROM r UNION SELECT * FROM s UNION SELECT * FROM c)
SELECT a.*, r.ticker IS NOT NULL AS in_raw, s.ticker IS NOT NULL AS in_stored, c.ticker IS NOT NULL AS in_catalog
FROM a LEFT JOIN r USING (dat_ano_rffc, dat_mes_rffc, dat_dia_rffc, ticker)
       LEFT JOIN s USING (dat_ano_rffc, dat_mes_rffc, dat_dia_rffc, ticker)
       LEFT JOIN c USING (dat_ano_rffc, dat_mes_rffc, dat_dia_rffc, ticker)
WHERE NOT (r.ticker IS NOT NULL AND s.ticker IS NOT NULL AND c.ticker IS NOT NULL)
"""


def refined_delta_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows whose stored range or price change disagrees with the stored prices."""
    from quotelake.plans.audit import delta_audit

    return delta_audit(_refined(spark, tables_dir))


REFINED_DELTA_AUDIT_SQL = f"""
WITH q AS (SELECT DISTINCT * FROM refined_quotes),
days AS (SELECT *, lag(struct_pack(y := dat_ano_rffc, m := dat_mes_rffc, d := dat_dia_rffc))
                   OVER (ORDER BY dat_ano_rffc, dat_mes_rffc, dat_dia_rffc) AS p
         FROM (SELECT DISTINCT dat_ano_rffc, dat_mes_rffc, dat_dia_rffc FROM refined_quotes)),
px AS (SELECT dat_ano_rffc, dat_mes_rffc, dat_dia_rffc, ticker, max({nan_null_sql('preco_mercado')}) AS bp
       FROM refined_quotes GROUP BY ALL),
e AS (
  SELECT q.*, coalesce({nan_null_sql('q.preco_mercado')} - px.bp, 0.0) AS expected_change,
         {nan_null_sql('q.maximo_dia')} - {nan_null_sql('q.minimo_dia')} AS expected_range
  FROM q JOIN days USING (dat_ano_rffc, dat_mes_rffc, dat_dia_rffc)
  LEFT JOIN px ON px.ticker = q.ticker AND px.dat_ano_rffc = days.p.y AND px.dat_mes_rffc = days.p.m
               AND px.dat_dia_rffc = days.p.d)
SELECT dat_ano_rffc, dat_mes_rffc, dat_dia_rffc, ticker, delta_variacao_dia_anterior AS stored_change, expected_change,
       delta_variacao_do_dia AS stored_range, expected_range
FROM e
WHERE (delta_variacao_dia_anterior IS NULL) <> (expected_change IS NULL)
   OR abs(delta_variacao_dia_anterior - expected_change) > 1e-9 * greatest(1, abs(expected_change))
   OR (delta_variacao_do_dia IS NULL) <> (expected_range IS NULL)
   OR abs(delta_variacao_do_dia - expected_range) > 1e-9 * greatest(1, abs(expected_range))
"""


def _latest_file(raw: DataFrame) -> str:
    """The object key of the most recently landed raw file (one value to the driver)."""
    return raw.select(F.max_by("object_key", F.struct("file_written_at", "object_key"))).first()[0]


def published(rows: DataFrame, tables_dir: str, job: str) -> DataFrame:
    """The rows after publishing them to the job's table, which starts with the stored rows, read by its name.

    The table keeps its name and place from run to run, so publishing again changes nothing.
    """
    name, root = job_table(rows.sparkSession, tables_dir, job)
    open_table(rows.sparkSession, name, root, _refined(rows.sparkSession, tables_dir))
    return publish(rows, name, root)


def refine_snapshot(spark: SparkSession, tables_dir: str, object_key: str | None = None, dt_ref: str | None = None,
                    today: dt.date | None = None) -> DataFrame:
    """Refine one landed raw file (default: the latest landed) into published rows.

    `dt_ref` 'auto' in any case files the rows under `today`; any other value under
    the file's path day. The baseline is the latest registered day.
    """
    raw = landed_rows(spark, tables_dir)
    key = object_key or _latest_file(raw)
    rows = raw.where(F.col("object_key") == key)
    return published(refine.refine_snapshot(rows, _refined(spark, tables_dir), _catalog(spark, tables_dir), dt_ref,
                                            today or dt.datetime.now(dt.timezone.utc).date()), tables_dir, "snapshot")


def refine_history_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed raw file refined at once, as day-by-day runs in date order would store it."""
    return published(refine.refine_history(landed_rows(spark, tables_dir), _refined(spark, tables_dir)), tables_dir, "history")


def _published_sql(src: str, change: str, y: str, m: str, d: str) -> str:
    nn = nan_null_sql
    return (f"coalesce({src}.longName, 'None') AS nome_completo, coalesce({src}.sector, 'None') AS setor, "
            f"CAST({src}.marketCap AS DOUBLE) AS capitalizao_mercado, CAST(NULL AS VARCHAR) AS volume, "
            f"coalesce({src}.quoteType, 'None') AS tipo_acao, {nn(src + '.regularMarketPrice')} AS preco_mercado, "
            f"{nn(src + '.open')} AS abertura, {nn(src + '.dayLow')} AS minimo_dia, {nn(src + '.dayHigh')} AS maximo_dia, "
            f"{nn(src + '.dayHigh')} - {nn(src + '.dayLow')} AS delta_variacao_do_dia, "
            f"{change} AS delta_variacao_dia_anterior, {y} AS dat_ano_rffc, {m} AS dat_mes_rffc, {d} AS dat_dia_rffc, "
            f"{src}.ticker")


REFINE_HISTORY_BACKFILL_SQL = f"""
WITH cur AS ({CURRENT_ROWS_SQL}),
stored AS (SELECT make_date(CAST(dat_ano_rffc AS INT), CAST(dat_mes_rffc AS INT), CAST(dat_dia_rffc AS INT)) AS d,
                  ticker, max({nan_null_sql('preco_mercado')}) AS p FROM refined_quotes GROUP BY ALL),
ser AS (SELECT d, ticker, arg_max_null(p, is_raw) AS p FROM (
          SELECT capture_date AS d, ticker, {nan_null_sql('regularMarketPrice')} AS p, 1 AS is_raw FROM cur
          UNION ALL SELECT d, ticker, p, 0 FROM stored) GROUP BY d, ticker),
days AS (SELECT d, lag(d) OVER (ORDER BY d) AS prev FROM (SELECT DISTINCT d FROM ser))
SELECT {_published_sql('c', "coalesce(" + nan_null_sql('c.regularMarketPrice') + " - b.p, 0.0)",
                       "strftime(c.capture_date, '%Y')", "strftime(c.capture_date, '%m')", "strftime(c.capture_date, '%d')")}
FROM cur c JOIN days ON days.d = c.capture_date LEFT JOIN ser b ON b.ticker = c.ticker AND b.d = days.prev
"""


REFINE_SNAPSHOT_SQL = f"""
WITH f AS (SELECT object_key FROM raw_snapshots ORDER BY file_written_at DESC, object_key DESC LIMIT 1),
r AS (SELECT DISTINCT raw_snapshots.* FROM raw_snapshots JOIN f USING (object_key)),
bd AS (SELECT partition_values[1] AS y, partition_values[2] AS m, partition_values[3] AS d FROM catalog_partitions
       WHERE len(partition_values) >= 3 ORDER BY 1 DESC, 2 DESC, 3 DESC LIMIT 1),
bp AS (SELECT q.ticker, max({nan_null_sql('q.preco_mercado')}) AS p FROM refined_quotes q
       JOIN bd ON q.dat_ano_rffc = bd.y AND q.dat_mes_rffc = bd.m AND q.dat_dia_rffc = bd.d GROUP BY q.ticker)
SELECT {_published_sql('r', "coalesce(" + nan_null_sql('r.regularMarketPrice') + " - bp.p, 0.0)",
                       "regexp_extract('/' || r.object_key, '/year=([^/=]*)', 1)",
                       "regexp_extract('/' || r.object_key, '/month=([^/=]*)', 1)",
                       "regexp_extract('/' || r.object_key, '/day=([^/=]*)', 1)")}
FROM r LEFT JOIN bp ON bp.ticker = r.ticker
"""


def refine_arrival_order_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What triggered runs leave behind when raw files are refined one by one in landing order."""
    return refine.replay_in_arrival_order(read_table(spark, tables_dir, "raw_snapshots"), _refined(spark, tables_dir),
                                          _catalog(spark, tables_dir))
